"""Streaming scoring of what-if requests and hourly request counts per risk tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import utc_hour_start
from churnkit.operators import model as mdl
from churnkit.plans.scoring import (REQUEST_SCORE_COLUMNS, score_requests_frame,
                                    scoring_inputs_of_requests)
from churnkit.plans.training import saved_model
from churnkit.schemas import SCORE_REQUESTS
from churnkit.session import job_path
from churnkit.streaming.state import (STREAM_LAYOUT, BatchVersions, raw_stream,
                                     run_until_caught_up)

TIER_COUNT_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("risk_tier", T.StringType()),
    T.StructField("requests", T.LongType())])

def _model(spark, source_dir, as_of, model_file):
    return mdl.load_model(model_file) if model_file else saved_model(spark, source_dir, as_of)


def stream_score_requests(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          model_file: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive, each request id once, into an append-only table.

    The ids seen stay in the checkpoint's state store, so a request counts however late it is.
    The file sink commits each batch's files with the checkpoint, so a
    restart neither drops nor repeats an output row.
    """
    root = job_path(spark, source_dir, "streams", STREAM_LAYOUT, "score_requests")
    model = _model(spark, source_dir, as_of, model_file)
    requests = raw_stream(spark, source_dir, SCORE_REQUESTS, max_files_per_trigger)
    scores = score_requests_frame(model, scoring_inputs_of_requests(requests))
    run_until_caught_up(scores.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{root}/scores")
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema(scores.schema).parquet(f"{root}/scores").select(
        *REQUEST_SCORE_COLUMNS)


def stream_request_tier_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               model_file: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per UTC hour of request time and risk tier ('invalid' when not scored).

    Deduplicated, scored requests feed a streaming count per (hour, tier)
    kept in the checkpoint's state store; each batch writes the current
    counts (one row per hour and tier) as a new version of the result table.
    """
    root = job_path(spark, source_dir, "streams", STREAM_LAYOUT, "request_tier_counts")
    model = _model(spark, source_dir, as_of, model_file)
    # The streaming count needs a watermark.  A century behind a clock that stops in 2100, it calls
    # no request of this century late, whatever far-off time another one names.
    clock = F.least("solicitado_em", F.lit("2100-01-01").cast("timestamp"))
    requests = (raw_stream(spark, source_dir, SCORE_REQUESTS, max_files_per_trigger)
                .withColumn("clock", clock).withWatermark("clock", "36500 days")
                .dropDuplicates(["request_id", "clock"]))
    hour = utc_hour_start("requested_at").alias("hour_start")
    scored = score_requests_frame(model, scoring_inputs_of_requests(requests), keep=[hour])
    counts = (scored.groupBy("hour_start",
                             F.coalesce("risk_tier", F.lit("invalid")).alias("risk_tier"))
              .agg(F.count(F.lit(1)).alias("requests")))
    result = BatchVersions(spark, f"{root}/result", TIER_COUNT_SCHEMA)
    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .foreachBatch(lambda df, batch_id: result.write(df, batch_id))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return result.latest()
