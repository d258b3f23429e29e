"""Jobs without hindsight, retention, restatements and what the model says."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit import config
from churnkit.operators.ranking import rank_rows
from churnkit.plans import backtesting, insights, restatements, retention, revenue, scoring, snapshots, training
from churnkit.schemas import RAW_CHURN_DATES, RAW_SCHEMAS
from churnkit.sources.raw import read_raw
from tests.compare import assert_matches_sql
from tests.test_plans import plan_text

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (backtesting.point_in_time_training_set, backtesting.POINT_IN_TIME_TRAINING_SET_SQL),
    (retention.retention_curve_by_plan, retention.RETENTION_CURVE_BY_PLAN_SQL),
    (restatements.kpi_restatements_monthly, restatements.KPI_RESTATEMENTS_MONTHLY_SQL),
    (revenue.monthly_revenue_movement, revenue.MONTHLY_REVENUE_MOVEMENT_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    source = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, source), source, sql)


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return training.trained_model(spark, sf_dir)


def copy_tables(spark, source, folder, **changed):
    for name in RAW_SCHEMAS:
        changed.get(name, read_raw(spark, source, name)).write.parquet(f"{folder}/{name}.parquet")


def test_later_events_change_no_training_row(spark, sf_dir, tmp_path):
    decided = read_raw(spark, sf_dir, RAW_CHURN_DATES).select("id_cliente", "data_referencia")

    def before_decision(name, day):
        table = read_raw(spark, sf_dir, name)
        return table.join(decided, "id_cliente", "left").where(
            F.col(day) < F.col("data_referencia")).select(*table.columns)

    copy_tables(spark, sf_dir, tmp_path, raw_uso_produto=before_decision("raw_uso_produto", "data_log"),
                raw_chamados_suporte=before_decision("raw_chamados_suporte", "data_abertura"))
    rows, known = (backtesting.point_in_time_training_set(spark, str(s)) for s in (sf_dir, tmp_path))
    assert rows.count() > 100 and rows.exceptAll(known).isEmpty() and known.exceptAll(rows).isEmpty()


def test_a_quarter_is_predicted_from_earlier_decisions_alone(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(config.GBT_PARAMS, "maxIter", 5)
    monkeypatch.setitem(config.GBT_PARAMS, "minInstancesPerNode", 3)
    rows, quarter = backtesting.point_in_time_training_set(spark, sf_dir), D(2025, 4, 1)
    # Made-up outcomes from the quarter on: were they learned from, the probabilities would differ.
    later = F.col("reference_date") >= F.lit(quarter)
    other = rows.withColumn("churn_status", F.when(later, 1 - F.col("churn_status")).otherwise(F.col("churn_status")))
    results, probabilities = [], []
    for name, table in (("own", rows), ("other", other)):
        results.append(backtesting.backtest_quarter(table, quarter, f"{tmp_path}/{name}"))
        written = spark.read.parquet(f"{tmp_path}/{name}/predictions")
        assert written.where(~later | (F.col("reference_date") >= "2025-07-01")).isEmpty()
        probabilities.append({r.customer_id: r.probability for r in written.collect()})
    assert probabilities[0] == probabilities[1] and len(set(probabilities[0].values())) > 5
    assert results[0][3] == pytest.approx(1 - results[1][3])
    early = backtesting.backtest_quarter(rows, D(2024, 1, 1), f"{tmp_path}/early")
    assert early == (0, 0, 0, None)


def test_retention_counts_customers_known_only_so_far(spark):
    rows = [("pro", 10, True), ("pro", 20, False), ("pro", 30, True), ("basic", 5, False)]
    curve = retention.retention_curve(spark.createDataFrame(rows, "plan string, tenure_days long, churned boolean"))
    assert [tuple(r)[:4] for r in curve.orderBy("tenure_days").collect()] == [("pro", 10, 3, 1), ("pro", 30, 1, 1)]
    assert [r.retained_share for r in curve.orderBy("tenure_days").collect()] == [pytest.approx(2 / 3), 0]


def test_a_ticket_counts_for_the_row_known_at_the_time(spark):
    """Made-up rows: an earlier opening of ticket t, by another customer, lands two months late."""
    customers = spark.createDataFrame([("cli_1", D(2024, 1, 1)), ("cli_2", D(2024, 1, 1))],
                                      "customer_id string, contract_date date")
    tickets = spark.createDataFrame(
        [("t", "cli_1", D(2024, 8, 20), "Bug", "Alta", dt.datetime(2024, 8, 21, 3)),
         ("t", "cli_2", D(2024, 8, 10), "Bug", "Alta", dt.datetime(2024, 10, 15, 3))], RAW_SCHEMAS["raw_chamados_suporte"])
    usage = spark.createDataFrame([("u", "cli_1", D(2024, 9, 30), "f", 7, dt.datetime(2024, 10, 2, 3))],
                                  RAW_SCHEMAS["raw_uso_produto"])
    days = [D(2024, 7, 31), D(2024, 8, 31), D(2024, 9, 30), D(2024, 10, 31)]
    got = restatements.restatements(customers, tickets, usage, days).orderBy("snapshot_date").collect()
    # From August to September the ticket moves from one customer to the other, which adds up to none.
    assert [tuple(r)[1:] for r in got] == [(2, 0, 0, 0, 0), (2, 2, 0, 0, 0), (2, 2, 1, 7, 0), (2, 0, 0, 0, 0)]


def test_one_huge_revenue_stops_nothing(spark, sf_dir, tmp_path):
    customers = read_raw(spark, sf_dir, "raw_clientes")
    huge = F.when(F.col("id_cliente") == "cli_1000", "1e21").when(F.col("id_cliente") == "cli_1001", "1e300")
    copy_tables(spark, sf_dir, tmp_path, raw_clientes=customers.withColumn("mrr_raw", F.coalesce(huge, "mrr_raw")))
    assert revenue.monthly_revenue_movement(spark, str(tmp_path)).agg(F.max("new_mrr")).first()[0] >= 1e21


def test_rows_are_numbered_in_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("tied"), F.col("id").cast("string").alias("id")).repartition(9)
    ranked = rank_rows(rows, [-F.col("tied"), F.col("id")], per_task=300)
    got = [(r.tied, r.id) for r in ranked.orderBy("position").collect()]
    assert got == sorted(((r.tied, r.id) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert [r.position for r in ranked.orderBy("position").collect()] == list(range(1, 5001))
    biggest = ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert biggest < 5000
    assert rank_rows(rows.where("false"), [F.col("id")]).count() == 0


def test_gains_add_up(spark):
    rows = [(f"c{i:03}", i / 100 if i % 3 else 0.5, int(i > 60)) for i in range(95)]
    got = insights.gains_by_decile(spark.createDataFrame(rows, "customer_id string, probability double, churn_status int"))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    deciles = [-(-10 * rank // 95) for rank in range(1, 96)]
    found = got.orderBy("decile").collect()
    assert {r.decile: r.customers for r in found} == Counter(deciles)
    for r in found:
        assert r.churned == sum(row[2] for row, d in zip(ranked, deciles) if d == r.decile)
        assert r.captured_pct == pytest.approx(100 * sum(row[2] for row, d in zip(ranked, deciles) if d <= r.decile) / 34)


def test_dealt_features_use_every_value_once(spark, sf_dir, model):
    test = spark.read.parquet(training.split_path(spark, sf_dir)).where("split = 'test'")
    features = list(config.MODEL_FEATURES)
    dealt = insights.with_one_feature_dealt_anew(test, features, 7)
    again = insights.with_one_feature_dealt_anew(test.repartition(5), features, 7)
    assert dealt.exceptAll(again).isEmpty() and dealt.count() == 10 * test.count()
    rows = [r.asDict() for r in test.collect()]
    for f in features:
        got = [r.asDict() for r in dealt.where(F.col("feature") == f).collect()]
        assert Counter(r[f] for r in got) == Counter(r[f] for r in rows)
        rest = [g for g in (*features, "churn_status") if g != f]
        assert Counter(tuple(r[g] for g in rest) for r in got) == Counter(tuple(r[g] for g in rest) for r in rows)


def test_importance_of_a_constant_feature_is_none(spark, sf_dir, model, tmp_path):
    test = spark.read.parquet(training.split_path(spark, sf_dir)).where("split = 'test'").withColumn("mrr", F.lit(3.0))
    got = {r.feature: r for r in insights.feature_importance(model, test, f"{tmp_path}/a").collect()}
    assert got["mrr"].importance == 0 and sorted(r.position for r in got.values()) == list(range(1, 11))
    retained = insights.feature_importance(model, test.where("churn_status = 0"), f"{tmp_path}/b").collect()
    assert len(retained) == 10 and all(r.base_auc is None and r.importance is None for r in retained)


def test_absent_features_take_the_form_defaults(spark, sf_dir, model, tmp_path):
    requests = read_raw(spark, sf_dir, "score_requests").drop("total_logins", "mrr")
    requests.write.parquet(f"{tmp_path}/score_requests.parquet")
    inputs = scoring.scoring_inputs(spark, str(tmp_path))
    assert [tuple(r) for r in inputs.select("total_logins", "mrr").distinct().collect()] == [(150, 500.0)]
    effects = insights.feature_effects(model, inputs)
    assert effects.count() == 10 * inputs.where("valid").count()
    assert effects.where("value = default_value and effect <> 0").isEmpty()
    assert not effects.where("effect <> 0").isEmpty()


def test_tier_moves_add_up(spark, sf_dir, model):
    moves = insights.risk_tier_migration(spark, sf_dir).collect()
    days = sorted({r.snapshot_date for r in moves})
    rows = {r.snapshot_date: r["count"] for r in snapshots.kpi_snapshots_frame(spark, sf_dir).groupBy("snapshot_date").count().collect()}
    for before, day in zip([None, *days], days):
        here = [r for r in moves if r.snapshot_date == day]
        assert sum(r.customers for r in here) == rows[day]
        for tier in ("low", "medium", "high"):
            came = sum(r.customers for r in here if r.previous_tier == tier)
            assert came == sum(r.customers for r in moves if r.snapshot_date == before and r.risk_tier == tier)


def test_health_scores_by_hand(spark):
    schema = ("customer_id string, plan string, mrr double, total_minutes long, customer_tenure_days long, total_logins long, "
              "days_since_last_login long, tickets_last_30d long, critical_ticket_ratio double")
    rows = [("a", "pro", 1.0, 300, 100, 9, 0, 0, 0.0), ("b", "pro", 1.0, 100, 100, 3, 30, 1, 0.5), ("c", "basic", None, 0, None, 0, 9999, 0, 0.0)]
    got = {r.customer_id: r for r in insights.health_scores(spark.createDataFrame(rows, schema)).collect()}
    assert got["a"].health_score == pytest.approx(40 * 3 / 5 + 30 + 30) and got["a"].health_band == "healthy"
    assert got["b"].health_score == pytest.approx(40 * 1 / 3 + 15 + 30 / 2.5) and got["b"].health_band == "watch"
    assert got["c"].health_score == 30 and got["c"].health_band == "at_risk"


def test_scoring_reads_no_event_table(spark, sf_dir, model):
    text = plan_text(scoring.score_request_batch(spark, sf_dir))
    assert "raw_uso_produto" not in text and "score_requests" in text
    text = plan_text(scoring.at_risk_mrr_by_tier(spark, sf_dir))
    assert text.count("Scan parquet") <= 2 * 4 and text.count("raw_uso_produto.parquet") == 1


def test_scoring_without_a_model_is_an_error(spark, sf_dir):
    with pytest.raises(FileNotFoundError):
        scoring.score_customers(spark, sf_dir, as_of="2024-12-31")
