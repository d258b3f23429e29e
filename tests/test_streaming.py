"""Streaming jobs over a landing folder filled in two phases, one file per micro-batch.

The second phase lands after the streams have stopped, so each job restarts
from its checkpoint; its final table must equal the batch job over all rows.
Tickets of the second phase are the *earlier* load days, so kept versions
get replaced by earlier-dated ones arriving later.
"""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.functions.dates import utc_date
from churnkit.operators import model as mdl
from churnkit.plans import kpis, reports, scoring, staging
from churnkit.plans.kpis import customer_kpis_from_source, training_features_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE, SCORE_REQUESTS
from churnkit.sources.raw import read_raw
from churnkit.streaming import kpis as stream_kpis
from churnkit.streaming import requests as stream_requests
from churnkit.streaming import tickets as stream_tickets
from churnkit.streaming import usage as stream_usage
from tests.compare import normalized_rows

SPLIT_DAY = dt.date(2025, 1, 1)


def same_rows(a, b):
    return normalized_rows([tuple(r) for r in a.collect()]) == \
        normalized_rows([tuple(r) for r in b.collect()])


def _land(spark, src, dest, name, cond, files):
    rows = read_raw(spark, src, name).withColumn("_d", utc_date(
        "solicitado_em" if name == SCORE_REQUESTS else "carregado_em")).where(cond)
    if name == SCORE_REQUESTS:
        # Requests arrive nearly in time order: land one file per month, oldest first.
        months = sorted(r[0] for r in rows.select(F.trunc("_d", "month")).distinct().collect())
        for m in months:
            (rows.where(F.trunc("_d", "month") == F.lit(m)).drop("_d").coalesce(1)
             .write.mode("append").parquet(f"{dest}/{name}.parquet"))
        return
    rows.drop("_d").repartition(files).write.mode("append").parquet(f"{dest}/{name}.parquet")


@pytest.fixture(scope="module")
def landing(spark, sf_dir):
    dest = tempfile.mkdtemp(prefix="landing-")
    for name in (RAW_CUSTOMERS, RAW_LABELS):
        read_raw(spark, sf_dir, name).write.parquet(f"{dest}/{name}.parquet")
    early, late = F.col("_d") < F.lit(SPLIT_DAY), F.col("_d") >= F.lit(SPLIT_DAY)
    phases = [
        {RAW_USAGE: early, RAW_TICKETS: late, SCORE_REQUESTS: early},
        {RAW_USAGE: late, RAW_TICKETS: early, SCORE_REQUESTS: late},
    ]
    features = training_features_frame(customer_kpis_from_source(spark, sf_dir))
    model = mdl.train_classifier(features.withColumn("weight", F.lit(1.0)), params={"maxIter": 5})
    model_file = os.path.join(dest, "model")
    mdl.persist_model(model, model_file)
    return dest, phases, model_file




def run_all(spark, dest, model_file):
    return {
        "usage_features": stream_usage.stream_usage_features(spark, dest, 1),
        "daily": stream_usage.stream_daily_usage_counts(spark, dest, 1),
        "orphans": stream_usage.stream_orphan_usage(spark, dest, 1),
        "tickets": stream_tickets.stream_ticket_dedup(spark, dest, 1),
        "kpis": stream_kpis.stream_customer_kpis(spark, dest, max_files_per_trigger=1),
        "requests": stream_requests.stream_score_requests(spark, dest, model_file=model_file,
                                                          max_files_per_trigger=1),
        "tiers": stream_requests.stream_request_tier_counts(spark, dest, model_file=model_file,
                                                            max_files_per_trigger=1),
    }


@pytest.fixture(scope="module")
def streamed(spark, sf_dir, landing):
    dest, phases, model_file = landing
    for name, cond in phases[0].items():
        _land(spark, sf_dir, dest, name, cond, 3)
    first = {k: normalized_rows([tuple(r) for r in v.collect()])
             for k, v in run_all(spark, dest, model_file).items()}
    for name, cond in phases[1].items():
        _land(spark, sf_dir, dest, name, cond, 3)
    return first, run_all(spark, dest, model_file), dest, model_file


def test_first_phase_was_partial(streamed):
    first, final, _, _ = streamed
    assert len(first["daily"]) < final["daily"].count()


def test_usage_features(spark, streamed):
    _, final, dest, _ = streamed
    assert same_rows(final["usage_features"], kpis.usage_features(spark, dest))


def test_daily_counts(spark, streamed):
    _, final, dest, _ = streamed
    batch = reports.daily_usage_activity(spark, dest).drop("active_customers")
    assert same_rows(final["daily"], batch)


def test_orphan_alerts(spark, streamed):
    _, final, dest, _ = streamed
    staged = staging.stage_usage(spark, dest)
    kept = reports.drop_orphan_usage(spark, dest)
    expected = Counter(tuple(r) for r in staged.collect()) - Counter(tuple(r) for r in kept.collect())
    assert Counter(tuple(r) for r in final["orphans"].collect()) == expected


def test_ticket_dedup(spark, streamed):
    _, final, dest, _ = streamed
    assert same_rows(final["tickets"], staging.stage_tickets(spark, dest))


def test_customer_kpis(spark, streamed):
    _, final, dest, _ = streamed
    batch = customer_kpis_from_source(spark, dest).select(*stream_kpis.STREAM_KPI_COLUMNS)
    assert same_rows(final["kpis"], batch)


def test_request_scores(spark, streamed):
    _, final, dest, model_file = streamed
    batch = scoring.score_request_batch(spark, dest, model_file=model_file)
    assert final["requests"].count() == final["requests"].select("request_id").distinct().count()
    assert same_rows(final["requests"], batch)


def test_request_tier_counts(spark, streamed):
    _, final, dest, model_file = streamed
    scores = scoring.score_request_batch(spark, dest, model_file=model_file)
    times = scoring.scoring_inputs(spark, dest).select("request_id", "requested_at")
    batch = (scores.join(times, "request_id")
             .groupBy(F.date_trunc("hour", "requested_at").alias("hour_start"),
                      F.coalesce("risk_tier", F.lit("invalid")).alias("risk_tier"))
             .agg(F.count(F.lit(1)).alias("requests")))
    assert same_rows(final["tiers"], batch)


def test_rerun_changes_nothing(spark, streamed):
    _, final, dest, model_file = streamed
    before = {k: normalized_rows([tuple(r) for r in v.collect()]) for k, v in final.items()}
    again = run_all(spark, dest, model_file)
    for k, v in again.items():
        assert normalized_rows([tuple(r) for r in v.collect()]) == before[k], k
