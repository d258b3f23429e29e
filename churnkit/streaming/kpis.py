"""The KPI table kept current from the usage and ticket streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.operators.aggregates import ticket_features, usage_features_from_pairs
from churnkit.operators.joins import join_labels, join_ticket_features, join_usage_features
from churnkit.plans.kpis import kpi_columns
from churnkit.plans.staging import (TICKET_TIE_BREAK, stage_customers_frame, stage_labels_frame,
                                    stage_usage_frame, staged_ticket_columns)
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_SCHEMAS, RAW_TICKETS, RAW_USAGE
from churnkit.session import job_path
from churnkit.sources.raw import read_raw
from churnkit.streaming.state import (STREAM_LAYOUT, BatchVersions, raw_stream,
                                     run_until_caught_up)

STREAM_KPI_COLUMNS = [
    "customer_id", "plan", "mrr", "customer_tenure_days", "total_tickets",
    "total_critical_tickets", "tickets_last_30d", "total_logins", "total_minutes",
    "avg_session_minutes", "distinct_features_used", "days_since_last_login",
    "days_since_last_ticket", "days_since_last_interaction", "tickets_per_login", "churn_status",
]
STREAM_KPI_SCHEMA = T.StructType([
    T.StructField(c, T.StringType() if c in ("customer_id", "plan") else
                  T.DoubleType() if c in ("mrr", "avg_session_minutes", "tickets_per_login")
                  else T.LongType()) for c in STREAM_KPI_COLUMNS])


USAGE, TICKET = "usage", "ticket"
_TICKET_ROW = T.StructType([T.StructField(c, RAW_SCHEMAS[RAW_TICKETS][c].dataType)
                           for c in TICKET_TIE_BREAK])


def _keyed_events(spark, source_dir, max_files_per_trigger):
    """Usage and ticket streams in one shape, keyed for a single streaming aggregation.

    Staged usage rows are keyed by (customer, feature); raw ticket rows by
    ticket id, carrying their staging sort key as a struct.  Columns of the
    other kind are NULL, so each aggregate below only sees rows of its kind.
    """
    usage = stage_usage_frame(raw_stream(spark, source_dir, RAW_USAGE, max_files_per_trigger))
    tickets = raw_stream(spark, source_dir, RAW_TICKETS, max_files_per_trigger)
    return usage.select(
        F.lit(USAGE).alias("kind"), F.col("customer_id").alias("k1"),
        F.col("feature_used").alias("k2"), "usage_log_id", "minutes_on_feature", "log_date",
        F.lit(None).cast(_TICKET_ROW).alias("ticket")).unionByName(tickets.select(
            F.lit(TICKET).alias("kind"), F.col("id_chamado").alias("k1"),
            F.lit(None).cast("string").alias("k2"),
            F.lit(None).cast("string").alias("usage_log_id"),
            F.lit(None).cast("long").alias("minutes_on_feature"),
            F.lit(None).cast("date").alias("log_date"),
            F.struct(*TICKET_TIE_BREAK).alias("ticket")))


def stream_customer_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """KPI table updated after every micro-batch of the usage and ticket streams.

    Both streams feed one streaming aggregation keyed by (kind, key): usage
    (customer, feature) pairs with mergeable counts and sums, and the kept
    row per ticket id (the minimum in staging order, so a later-arriving
    earlier version replaces it).  That state lives in the checkpoint's state
    store.  After each batch the KPI table is rebuilt from the complete state
    and the static customers and labels, and written as that batch's version.
    """
    date_dir = f"as_of={as_date(as_of).isoformat()}"
    root = job_path(spark, source_dir, "streams", STREAM_LAYOUT, "customer_kpis", date_dir)
    result = BatchVersions(spark, f"{root}/result", STREAM_KPI_SCHEMA)
    customers = stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))
    labels = stage_labels_frame(read_raw(spark, source_dir, RAW_LABELS))
    events = _keyed_events(spark, source_dir, max_files_per_trigger)
    state = events.groupBy("kind", "k1", "k2").agg(
        F.count("usage_log_id").alias("rows"),
        F.sum("minutes_on_feature").alias("minutes"),
        F.count("minutes_on_feature").alias("minute_rows"),
        F.max("log_date").alias("last_date"),
        F.min("ticket").alias("kept"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            pairs = batch.where(F.col("kind") == USAGE).select(
                F.col("k1").alias("customer_id"), F.col("k2").alias("feature_used"),
                "rows", "minutes", "minute_rows", "last_date")
            kept = batch.where(F.col("kind") == TICKET).select(
                F.col("k1").alias("id_chamado"), *[F.col(f"kept.{c}").alias(c)
                                                   for c in TICKET_TIE_BREAK])
            tf = ticket_features(staged_ticket_columns(kept), as_of)
            uf = usage_features_from_pairs(pairs)
            joined = join_labels(join_usage_features(join_ticket_features(customers, tf), uf),
                                 labels)
            result.write(joined.select(*kpi_columns(as_of)).select(*STREAM_KPI_COLUMNS),
                         batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(state.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return result.latest()
