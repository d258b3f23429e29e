"""Streaming deduplication of support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.plans.staging import TICKET_TIE_BREAK, staged_ticket_columns
from churnkit.schemas import RAW_TICKETS
from churnkit.session import job_path
from churnkit.streaming.state import (STREAM_LAYOUT, BatchVersions, raw_stream,
                                     run_until_caught_up)

STAGED_TICKETS_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("opened_at", T.DateType()), T.StructField("ticket_type", T.StringType()),
    T.StructField("priority", T.StringType())])


def kept_ticket_rows(raw: DataFrame) -> DataFrame:
    """The kept raw row per ticket id: the minimum in the staging order.

    As a streaming aggregation this keeps one row per ticket id in the state
    store; a later-arriving version with an earlier opening date (or a
    winning tie-break) replaces the kept one, copies change nothing.
    """
    return (raw.groupBy("id_chamado")
            .agg(F.min(F.struct(*TICKET_TIE_BREAK)).alias("_kept"))
            .select("id_chamado", *[F.col(f"_kept.{c}").alias(c) for c in TICKET_TIE_BREAK]))


def stream_ticket_dedup(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged tickets kept current from the ticket stream, earliest row per ticket id.

    The kept row per ticket id lives in the stream checkpoint's state store.
    After each micro-batch the complete set of kept rows is staged and written
    as that batch's version of the table, so a replayed batch rewrites its own
    version and a restart resumes from the checkpoint.
    """
    root = job_path(spark, source_dir, "streams", STREAM_LAYOUT, "ticket_dedup")
    result = BatchVersions(spark, f"{root}/staged", STAGED_TICKETS_SCHEMA)
    kept = kept_ticket_rows(raw_stream(spark, source_dir, RAW_TICKETS, max_files_per_trigger))
    run_until_caught_up(kept.writeStream.outputMode("complete")
                        .foreachBatch(lambda df, batch_id: result.write(
                            staged_ticket_columns(df), batch_id))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return result.latest()
