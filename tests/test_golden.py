"""Hand-derived golden rows of the KPI table and small edge cases of the operators.

All rows here are made up for the tests: a few customers, tickets, usage
rows and labels chosen to hit each cleaning rule and KPI edge case.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.operators.cleaning import filter_id_pattern
from churnkit.operators.model import accuracy, classification_report
from churnkit.operators.sampling import balanced_weights, class_quotas, exact_count
from churnkit.operators.scoring import risk_tiers
from churnkit.plans.kpis import customer_kpis
from churnkit.plans.staging import (stage_customers_frame, stage_labels_frame,
                                    stage_tickets_frame, stage_usage_frame)
from churnkit.schemas import RAW_SCHEMAS

D = dt.date
AS_OF = D(2025, 6, 30)
TS = dt.datetime(2025, 7, 1, 3, 0)

CUSTOMERS = [
    ("cli_1000", "Alfa", " basic", "R$ 99,90", D(2025, 1, 1)),
    ("cli_1001", "Beta", "Proo", "350.5", D(2024, 6, 30)),
    ("cli_1002", "Gama", None, "R$ 1234,50", D(2025, 5, 1)),
    ("cli_1003", "Delta", "ENTERPRISE", "R$ 1.234,50", D(2025, 4, 1)),
    ("cli_1004", "Eta", "Básico", "Inválido", D(2025, 3, 1)),
    ("cli_1005", "Teta", "Pro", None, D(2025, 3, 1)),
]
TICKETS = [
    ("tic_1", "cli_1000", D(2025, 5, 31), "Bug Crítico", "Alta", TS),
    ("tic_1", "cli_1000", D(2025, 5, 31), "Bug Crítico", "Alta", TS),
    ("tic_2", "cli_1000", D(2025, 5, 30), "Bug Baixo", "Alta", TS),
    ("tic_3", "cli_1000", D(2025, 6, 20), "bug critico", None, TS),
    ("tic_4", "cli_1000", D(2025, 6, 1), " Dúvida", "Baixa", TS),
    ("tic_5", "cli_1002", D(2025, 6, 10), "Bug", "Alta", TS),
    ("tic_5", "cli_1002", D(2025, 5, 10), "solicitação", "Média", TS),
    ("tic_6", "cli_1002", D(2025, 7, 2), "duvida", "Alta", TS),
]
USAGE = [
    ("log_1", "cli_1000", D(2025, 6, 23), "feature_A_financeiro", 10, TS),
    ("log_2", "cli_1000", D(2025, 6, 23), "feature_B_relatorios", 20, TS),
    ("log_3", "cli_1001", D(2025, 6, 29), "feature_D_usuarios", 5, TS),
    ("log_4", "cli_1001", D(2025, 6, 1), "feature_D_usuarios", None, TS),
    ("log_5", "cli_1004", D(2025, 6, 29), "feature_C_nfe", 12, TS),
    ("log_orfao_0", "cli_99999", D(2025, 6, 15), "feature_C_nfe", 7, TS),
    ("log_6", "tmp_1", D(2025, 6, 15), "feature_C_nfe", 9, TS),
]
LABELS = [("cli_1000", 1), ("cli_1001", 0), ("cli_1002", 1), ("cli_1004", 0)]

EXPECTED = {
    "cli_1000": ("Alfa", "basic", 99.9, D(2025, 1, 1), 180, 4, 1, 3, 0.25, 2, 30, 15.0, 2, 1,
                 7, 10, 7, 2.0, 1),
    "cli_1001": ("Beta", "pro", 350.5, D(2024, 6, 30), 365, 0, 0, 0, 0.0, 2, 5, 5.0, 1, 0,
                 1, 9999, 1, 0.0, 0),
    "cli_1002": ("Gama", "undefined", 1234.5, D(2025, 5, 1), 60, 2, 0, 1, 0.0, 0, 0, 0.0, 0, 0,
                 9999, -2, -2, None, 1),
    "cli_1003": ("Delta", "enterprise", None, D(2025, 4, 1), 90, 0, 0, 0, 0.0, 0, 0, 0.0, 0, 0,
                 9999, 9999, 9999, None, None),
}


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "customers": spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["raw_clientes"]),
        "tickets": spark.createDataFrame(TICKETS, RAW_SCHEMAS["raw_chamados_suporte"]),
        "usage": spark.createDataFrame(USAGE, RAW_SCHEMAS["raw_uso_produto"]),
        "labels": spark.createDataFrame(LABELS, RAW_SCHEMAS["raw_churn_target"]),
    }


def test_golden_kpi_rows(raw):
    customers = stage_customers_frame(raw["customers"])
    tickets = stage_tickets_frame(raw["tickets"])
    usage = stage_usage_frame(raw["usage"])
    labels = stage_labels_frame(raw["labels"])
    assert (customers.count(), tickets.count(), usage.count(), labels.count()) == (4, 6, 6, 4)
    rows = {r["customer_id"]: tuple(r)[1:] for r in
            customer_kpis(customers, tickets, usage, labels, AS_OF).collect()}
    assert rows.keys() == EXPECTED.keys()
    for cid, expected in EXPECTED.items():
        for got, want in zip(rows[cid], expected):
            if isinstance(want, float):
                assert got == pytest.approx(want)
            else:
                assert got == want, (cid, rows[cid], expected)


def test_staged_ticket_types(raw):
    staged = {r["ticket_id"]: (r["ticket_type"], r["priority"], r["opened_at"])
              for r in stage_tickets_frame(raw["tickets"]).collect()}
    assert staged["tic_2"][0] == "other"
    assert staged["tic_3"][:2] == ("bug", "Não Definida")
    assert staged["tic_4"][0] == "question"
    assert staged["tic_5"] == ("feature_request", "Média", D(2025, 5, 10))
    assert staged["tic_6"][0] == "other"


def test_id_pattern_underscore_is_a_wildcard(spark):
    df = spark.createDataFrame([("clix",), ("cli",), ("CLI_1",), (None,), ("cli_1 ",)], "id_cliente string")
    kept = sorted(r[0] for r in filter_id_pattern(df).collect())
    assert kept == ["cli_1 ", "clix"]


def test_repeated_label_repeats_the_row(spark, raw):
    labels = spark.createDataFrame([("cli_1000", 1), ("cli_1000", 0)], RAW_SCHEMAS["raw_churn_target"])
    kpis = customer_kpis(stage_customers_frame(raw["customers"]), stage_tickets_frame(raw["tickets"]),
                         stage_usage_frame(raw["usage"]), stage_labels_frame(labels), AS_OF)
    assert kpis.where("customer_id = 'cli_1000'").count() == 2


def test_white_space_and_accents(spark):
    raw = spark.createDataFrame(
        [("a", "n", "\tPro", "10", None), ("b", "n", "basico", "10", None),
         ("c", "n", " ENTERPRISE ", "1e2", None), ("d", "n", "BÁSICO", "12d", None),
         ("e", "n", "Pro", "", None), ("f", "n", "Pro", "R$ 1.234,50", None)],
        RAW_SCHEMAS["raw_clientes"])
    rows = {r["customer_id"]: (r["plan"], r["mrr"]) for r in stage_customers_frame(raw).collect()}
    assert rows == {"a": ("pro", 10.0), "b": ("undefined", 10.0), "c": ("enterprise", 100.0),
                    "d": ("basic", None), "e": ("pro", None), "f": ("pro", None)}


def test_exact_counts_round_half_even():
    assert exact_count(0.1, 25) == 2
    assert exact_count(0.1, 35) == 4
    assert exact_count(0.3, 5) == 2


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 7610, 1: 2190}, 1960) == {0: 1522, 1: 438}
    assert class_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def test_balanced_weights(spark):
    train = spark.createDataFrame([(0,), (0,), (0,), (1,)], "churn_status int")
    weights = {r["churn_status"]: r["weight"] for r in balanced_weights(train, "churn_status").collect()}
    assert weights[0] == pytest.approx(2 / 3) and weights[1] == pytest.approx(2.0)


def test_accuracy_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (1, 0)],
                               "churn_status int, prediction int")
    assert accuracy(df).first()["accuracy"] == pytest.approx(0.6)
    report = {r["label"]: r for r in classification_report(df).collect()}
    assert report["0"]["f1"] == pytest.approx(2 / 3)
    assert report["1"]["precision"] == pytest.approx(0.5)
    assert report["macro avg"]["f1"] == pytest.approx(7 / 12)
    assert report["weighted avg"]["f1"] == pytest.approx(0.6)
    assert report["weighted avg"]["support"] == 5


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.2999,), (0.3,), (0.4999,), (0.5,), (None,), (float("nan"),)],
                               "probability double")
    tiers = [r["risk_tier"] for r in risk_tiers(df).collect()]
    assert tiers == ["low", "medium", "medium", "high", None, None]
    actions = {r["risk_tier"]: r["recommended_action"] for r in risk_tiers(df).collect()}
    assert actions["high"] == "immediate_csm_contact"
    assert actions["medium"] == "monitor_nps_and_check_in"
    assert actions["low"] == "standard_engagement_and_upsell"


def test_try_divide_gives_null_on_zero(spark):
    row = spark.range(1).select(F.try_divide(F.lit(1.0), F.lit(0.0)).alias("x")).first()
    assert row["x"] is None


def test_small_operators(spark):
    from churnkit.operators.cleaning import append_rows, select_numeric
    from churnkit.operators.features import zero_fill_metrics
    a = spark.createDataFrame([("x", None, 1.0)], "k string, n long, d double")
    assert zero_fill_metrics(a, ["n"]).first()["n"] == 0
    assert append_rows(a, a).count() == 2
    assert select_numeric(a, exclude=["d"]).columns == ["n"]
