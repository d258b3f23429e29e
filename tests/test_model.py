"""Training, evaluation and scoring of the churn model."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from churnkit.operators import model as mdl
from churnkit.plans import scoring, training


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, sf01):
    return training.train_churn_model(spark, sf01).first()


def test_training_report(trained):
    assert trained["test_rows"] >= 300
    assert trained["test_auc"] >= 0.65
    assert 0 <= trained["test_accuracy"] <= 1


def test_predictions_and_reload(spark, sf01, trained):
    preds = training.predict_test_labels(spark, sf01)
    assert preds.count() == trained["test_rows"]
    bounds = preds.agg(F.min("probability"), F.max("probability")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 1
    assert preds.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0
    model = mdl.load_model(training.model_path(spark, sf01))
    split = spark.read.parquet(training.split_path(spark, sf01))
    again = training.predictions_frame(model, split)
    diff = preds.alias("a").join(again.alias("b"), "customer_id").where(
        F.col("a.probability") != F.col("b.probability"))
    assert diff.count() == 0


def test_auc_matches_pairwise_definition(spark, sf01, trained):
    preds = training.predict_test_labels(spark, sf01).collect()
    pos = [r["probability"] for r in preds if r["churn_status"] == 1]
    neg = [r["probability"] for r in preds if r["churn_status"] == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    auc = training.holdout_auc(spark, sf01).first()
    assert auc["positives"] == len(pos) and auc["negatives"] == len(neg)
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)],
                               "churn_status int, probability double")
    assert mdl.area_under_roc(df) == pytest.approx((1 + 1 + 1 + 0.5) / 4)


def test_scores_cover_every_kpi_row(spark, sf01, trained):
    scores = scoring.score_customers(spark, sf01)
    from churnkit.plans.kpis import customer_kpis_from_source
    assert scores.count() == customer_kpis_from_source(spark, sf01).count()
    tiers = scoring.churn_rate_by_risk_tier(spark, sf01).collect()
    rate = {r["risk_tier"]: r["churn_rate_pct"] for r in tiers}
    assert rate["high"] > rate["low"]
    at_risk = scoring.at_risk_mrr_by_tier(spark, sf01)
    assert at_risk.agg(F.sum("customers")).first()[0] == scores.count()
    top = scoring.high_risk_accounts(spark, sf01).collect()
    assert all(r["probability"] >= 0.5 for r in top)
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))


def test_missing_model_is_an_error(spark, sf01):
    with pytest.raises(FileNotFoundError):
        scoring.score_customers(spark, sf01, model_file="/nonexistent/churn-model")


def test_request_scoring(spark, sf01, trained):
    inputs = scoring.scoring_inputs(spark, sf01)
    assert inputs.count() == inputs.select("request_id").distinct().count()
    assert inputs.where(F.col("valid") != (F.col("negative_features") == 0)).count() == 0
    scored = scoring.score_request_batch(spark, sf01)
    assert scored.where(~F.col("valid") & F.col("probability").isNotNull()).count() == 0
    assert scored.where(F.col("valid") & F.col("risk_tier").isNull()).count() == 0


def test_nightly_refresh_reruns_to_the_same_scores(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    first = {r["customer_id"]: (r["probability"], r["risk_tier"])
             for r in scoring.nightly_churn_refresh(spark, src).collect()}
    second = {r["customer_id"]: (r["probability"], r["risk_tier"])
              for r in scoring.nightly_churn_refresh(spark, src).collect()}
    from churnkit.plans.kpis import customer_kpis_from_source
    assert len(first) == customer_kpis_from_source(spark, src).count()
    assert first == second


def test_nightly_refresh_stops_on_duplicate_ids(spark, sf_dir):
    import tempfile

    from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
    from churnkit.sources.raw import read_raw
    dest = tempfile.mkdtemp(prefix="dup-labels-")
    for name in (RAW_CUSTOMERS, RAW_TICKETS, RAW_USAGE):
        read_raw(spark, sf_dir, name).write.parquet(f"{dest}/{name}.parquet")
    labels = read_raw(spark, sf_dir, RAW_LABELS)
    # A made-up second label row for one customer makes its KPI row appear twice.
    labels.unionByName(labels.limit(1)).write.parquet(f"{dest}/{RAW_LABELS}.parquet")
    with pytest.raises(RuntimeError, match="duplicate customer ids"):
        scoring.nightly_churn_refresh(spark, dest)
    with pytest.raises(FileNotFoundError):
        mdl.load_model(training.model_path(spark, dest))
