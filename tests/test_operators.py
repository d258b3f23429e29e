"""Unit tests of the standalone operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.operators import aggregates as agg
from churnkit.operators import cleaning, features, joins
from churnkit.operators.scoring import percentage_text, scoring_inputs
from churnkit.sources.raw import publish_views, scan_excluding

D = dt.date


def test_cleaning_operators(spark):
    df = spark.createDataFrame(
        [("a", " Básico ", "R$ 1.234,50", None, "x"), ("b", "PROO", "R$ 12,30", "Alta", "y"),
         ("c", None, "Inválido", "Baixa", "z"), ("d", "premium", None, None, "w")],
        "id string, plano string, mrr_raw string, prioridade string, other string")
    out = (df.transform(cleaning.normalize_plan)
           .transform(cleaning.parse_currency)
           .transform(cleaning.fill_category)
           .transform(lambda d: cleaning.parse_currency(d, out="mrr_thousands", thousands=".")))
    rows = {r["id"]: r for r in out.collect()}
    assert [rows[k]["plan"] for k in "abcd"] == ["basic", "pro", "undefined", "undefined"]
    assert rows["a"]["mrr"] is None and rows["a"]["mrr_thousands"] == pytest.approx(1234.5)
    assert rows["b"]["mrr"] == pytest.approx(12.3)
    assert [rows[k]["priority"] for k in "abcd"] == ["Não Definida", "Alta", "Baixa", "Não Definida"]
    kept = cleaning.drop_sentinel(df)
    assert sorted(r["id"] for r in kept.collect()) == ["a", "b"]
    renamed = cleaning.rename_columns(df, {"id": "customer_id", "plano": "plan_text"})
    assert renamed.columns == ["customer_id", "plan_text"]


def test_ticket_type_synonyms(spark):
    df = spark.createDataFrame([("BUG CRÍTICO",), ("\tsolicitação ",), ("Reclamação",),
                                ("bug  critico",), (None,), ("Dúvida",)], "tipo_chamado string")
    got = [r["ticket_type"] for r in cleaning.normalize_ticket_type(df).collect()]
    assert got == ["bug", "feature_request", "other", "other", "other", "question"]


def test_prepare_features_and_unlabeled(spark):
    df = spark.createDataFrame([("a", None, 3, 1), ("b", 2.5, None, None)],
                               "customer_id string, mrr double, total_tickets long, churn_status long")
    out = cleaning.prepare_features(cleaning.drop_unlabeled(df), features=["mrr", "total_tickets"])
    assert out.collect()[0].asDict() == {"customer_id": "a", "mrr": 0.0, "total_tickets": 3,
                                         "churn_status": 1}
    assert dict(out.dtypes)["churn_status"] == "int"


def test_aggregate_builders(spark):
    rows = [("c1", "t1", D(2025, 6, 1), "bug", "Alta", "feature_A_financeiro", 10),
            ("c1", None, D(2025, 4, 1), "bug", "Alta", "Feature_nfe", None),
            ("c1", "t3", None, "other", "Alta", None, 5),
            ("c2", "t4", D(2025, 6, 29), "question", "Baixa", "feature_D_usuarios", 7)]
    df = spark.createDataFrame(rows, "k string, id string, d date, ticket_type string, "
                                     "priority string, f string, m long")
    crit = agg.critical_condition()
    out = {r["k"]: r for r in df.groupBy("k").agg(
        agg.count_events("id").alias("n"),
        agg.count_matching("id", crit).alias("crit"),
        agg.count_recent("id", "d", D(2025, 6, 30)).alias("recent"),
        agg.last_event_date("d").alias("last"),
        agg.matching_ratio("id", crit).alias("ratio"),
        agg.sum_measure("m").alias("sum"),
        agg.avg_measure("m").alias("avg"),
        agg.count_distinct_values("f").alias("distinct"),
        agg.any_match_flag("f", ["%financeiro%", "%nfe%"]).alias("flag")).collect()}
    c1 = out["c1"]
    assert (c1["n"], c1["crit"], c1["recent"], c1["last"]) == (2, 1, 1, D(2025, 6, 1))
    assert c1["ratio"] == pytest.approx(0.5)
    assert (c1["sum"], c1["avg"], c1["distinct"], c1["flag"]) == (15, 7.5, 2, 1)
    assert out["c2"]["flag"] == 0


def test_features_and_joins(spark):
    customers = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    feats = spark.createDataFrame([("a", 3, 0)], "customer_id string, n long, logins long")
    joined = joins.join_ticket_features(customers, feats)
    filled = features.zero_fill_metrics(joined, ["n", "logins"])
    rows = {r["customer_id"]: r for r in filled.select(
        "customer_id", "n", "logins",
        features.safe_ratio(F.col("n"), F.col("logins")).alias("ratio")).collect()}
    assert rows["b"]["n"] == 0 and rows["a"]["ratio"] is None
    events = spark.createDataFrame([("a", 1), ("a", 2), ("zz", 3), (None, 4)],
                                   "customer_id string, v long")
    assert sorted(r["v"] for r in joins.drop_orphans(events, customers).collect()) == [1, 2]
    assert sorted(r["v"] for r in joins.orphans(events, customers).collect()) == [3, 4]
    dates = spark.createDataFrame([(D(2025, 6, 20), None)], "a date, b date")
    row = dates.select(features.tenure_days("a", D(2025, 6, 30)).alias("t"),
                       features.combined_recency([features.recency("a", D(2025, 6, 30)),
                                                  features.recency("b", D(2025, 6, 30))])
                       .alias("r")).first()
    assert (row["t"], row["r"]) == (10, 10)


def test_scoring_inputs_defaults_and_negatives(spark):
    df = spark.createDataFrame([(1, None, -2), (2, 5.0, 3)], "id long, mrr double, total_tickets long")
    out = scoring_inputs(df, features=["mrr", "total_tickets", "total_logins"],
                         keep=[F.col("id")], defaults={"total_logins": 7}).collect()
    assert [(r["mrr"], r["total_logins"], r["negative_features"], r["valid"]) for r in out] == \
        [(0.0, 7, 1, False), (5.0, 7, 0, True)]
    text = spark.range(1).select(percentage_text(F.lit(0.4567)).alias("p")).first()["p"]
    assert text == "45.7%"


def test_views_and_excluding_scan(spark):
    df = spark.createDataFrame([("a", "n", 1)], "customer_id string, company_name string, x long")
    publish_views({"kpi_view_for_test": df})
    assert scan_excluding(spark, "kpi_view_for_test", ["company_name"]).columns == ["customer_id", "x"]


def test_command_line_lists_every_job():
    from churnkit.__main__ import jobs
    names = set(jobs())
    assert {"build_customer_kpis", "nightly_churn_refresh", "stream_customer_kpis",
            "kpi_snapshots_monthly", "raw_quality_report"} <= names
