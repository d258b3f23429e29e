"""Streaming jobs over the usage log: per-customer features, daily counts, orphan alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators.aggregates import usage_features_from_pairs, usage_pairs
from churnkit.operators.joins import orphans
from churnkit.plans.staging import stage_customers_frame, stage_usage_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_USAGE, STAGED_USAGE_COLUMNS
from churnkit.session import job_path
from churnkit.sources.raw import read_raw
from churnkit.streaming.state import (STREAM_LAYOUT, BatchVersions, raw_stream,
                                     run_until_caught_up)

USAGE_FEATURES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("total_logins", T.LongType()),
    T.StructField("total_minutes", T.LongType()),
    T.StructField("avg_session_minutes", T.DoubleType()),
    T.StructField("distinct_features_used", T.LongType()),
    T.StructField("last_login_date", T.DateType()),
    T.StructField("used_financial_features_flag", T.LongType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()), T.StructField("usage_rows", T.LongType()),
    T.StructField("total_minutes", T.LongType())])


def _root(spark, source_dir, name):
    return job_path(spark, source_dir, "streams", STREAM_LAYOUT, name)


def stream_usage_features(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer usage features kept current from the usage stream.

    A streaming aggregation keeps one mergeable row per (customer, feature)
    in the checkpoint's state store; re-sent copies count each time, as in
    batch.  After each micro-batch the per-customer features are derived from
    the complete pair table and written as that batch's version, so a
    restart neither repeats nor skips a batch.
    """
    root = _root(spark, source_dir, "usage_features")
    result = BatchVersions(spark, f"{root}/result", USAGE_FEATURES_SCHEMA)
    pairs = usage_pairs(stage_usage_frame(
        raw_stream(spark, source_dir, RAW_USAGE, max_files_per_trigger)))
    run_until_caught_up(pairs.writeStream.outputMode("complete")
                        .foreachBatch(lambda df, batch_id: result.write(
                            usage_features_from_pairs(df), batch_id))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return result.latest()


def stream_daily_usage_counts(spark: SparkSession, source_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage rows and minutes per event day from the usage stream, late rows included.

    A streaming aggregation keeps the per-day counts in the checkpoint's state
    store.  No watermark is set, so a row landing weeks after its day still
    updates that day; the state is one row per day.  Each batch writes the
    complete, current table as a new version.
    """
    root = _root(spark, source_dir, "daily_usage_counts")
    result = BatchVersions(spark, f"{root}/result", DAILY_SCHEMA)
    counts = (stage_usage_frame(raw_stream(spark, source_dir, RAW_USAGE, max_files_per_trigger))
              .where(F.col("log_date").isNotNull())
              .groupBy("log_date")
              .agg(F.count(F.lit(1)).alias("usage_rows"),
                   F.coalesce(F.sum("minutes_on_feature"), F.lit(0).cast("long"))
                   .alias("total_minutes")))
    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .foreachBatch(lambda df, batch_id: result.write(df, batch_id))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return result.latest()


def stream_orphan_usage(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append, as they arrive, staged usage rows whose customer is not a staged customer.

    A stream-static anti-join against the staged customer ids; the file sink
    and the checkpoint make the alert table exactly-once across restarts.
    """
    root = _root(spark, source_dir, "orphan_usage")
    customers = stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))
    usage = stage_usage_frame(raw_stream(spark, source_dir, RAW_USAGE, max_files_per_trigger))
    alerts = orphans(usage, customers).select(*STAGED_USAGE_COLUMNS)
    run_until_caught_up(alerts.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{root}/alerts")
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")
