"""Landing and incremental loading of the raw tables.

Every load is idempotent: a batch is written by overwriting its own
partition (or the whole table for the first batch of a full load), and a
ledger of applied load days is appended only after the batch is written.  A
run that stops part way is simply run again: applied days are skipped, and a
partly written day is overwritten, never appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.dates import utc_date
from churnkit.operators.dedup import dedup_keep_first
from churnkit.plans.staging import TICKET_TIE_BREAK, stage_tickets_frame
from churnkit.schemas import (RAW_CUSTOMERS, RAW_LABELS, RAW_SCHEMAS, RAW_TICKETS, RAW_USAGE,
                              STAGED_TICKET_COLUMNS)
from churnkit.session import job_path, path_exists
from churnkit.sources.raw import publish_views, read_raw, scan_source, table_location

LEDGER_SCHEMA = T.StructType([T.StructField("load_date", T.DateType(), True),
                              T.StructField("rows_appended", T.LongType(), True)])


def load_batches(batches: list[DataFrame], target: str) -> None:
    """Write batches to a table: the first replaces it, later ones append."""
    for i, batch in enumerate(batches):
        batch.write.mode("overwrite" if i == 0 else "append").parquet(target)


def load_raw_tables(spark: SparkSession, source_dir: str,
                    names=(RAW_CUSTOMERS, RAW_LABELS, RAW_USAGE, RAW_TICKETS)) -> DataFrame:
    """Land each raw table whole, with its fixed schema, under its own name.

    One parallel write replaces the table, so a rerun (also after a stop) never leaves a
    second copy.  Returns the row count of every written table.
    """
    counts = None
    for name in names:
        schema = RAW_SCHEMAS[name]
        target = job_path(spark, source_dir, "raw_tables", name)
        load_batches([scan_source(spark, table_location(source_dir, name), schema)], target)
        table = spark.read.schema(schema).parquet(target)
        publish_views({name: table})
        row = table.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _applied(ledger: DataFrame) -> DataFrame:
    """Latest row count of every applied day; a day only ever grows."""
    return ledger.groupBy("load_date").agg(F.max("rows_appended").alias("rows_appended"))


def _pending_days(batches: DataFrame, ledger: DataFrame, max_days: int | None) -> list:
    """Load days that are new or have more rows than when they were applied, in date order.

    The list holds one date per nightly batch (a few hundred a year), not data.
    """
    days = (batches.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))
            .join(_applied(ledger), "load_date", "left")
            .where(F.col("rows_appended").isNull() | (F.col("rows") > F.col("rows_appended")))
            .select("load_date").orderBy("load_date"))
    if max_days is not None:
        days = days.limit(max_days)
    return [r["load_date"] for r in days.collect()]


def append_usage_batches(spark: SparkSession, source_dir: str, target: str | None = None,
                         max_days: int | None = None) -> DataFrame:
    """Append each night's landed usage rows to the usage table exactly once.

    Rows are split by the UTC date of ``carregado_em``.  Pending days are
    written in one job into their own ``load_date`` partitions (dynamic
    partition overwrite, so a replayed day replaces itself), then recorded
    in the ledger with their row counts; a day that has grown since is written again.  ``max_days`` limits a run to the oldest pending days.
    Returns, per applied day, the rows appended and the running total.
    """
    root = target or job_path(spark, source_dir, "usage_table")
    table_path, ledger_path = f"{root}/data", f"{root}/ledger"
    raw = read_raw(spark, source_dir, RAW_USAGE).withColumn("load_date",
                                                            utc_date("carregado_em"))
    pending = _pending_days(raw, _ledger(spark, ledger_path), max_days)
    if pending:
        batch = raw.where(F.col("load_date").isin(*pending))
        (batch.repartition("load_date", F.pmod(F.xxhash64("id_log"), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(table_path))
        written = (spark.read.parquet(table_path).where(F.col("load_date").isin(*pending))
                   .groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_appended")))
        written.select("load_date", "rows_appended").write.mode("append").parquet(ledger_path)
    ledger = _applied(_ledger(spark, ledger_path))
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return ledger.withColumn("rows_total", F.sum("rows_appended").over(running))


def merge_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge raw ticket rows into the kept-row-per-id state.

    The kept row of an id is the minimum in the staging order over every row
    seen so far, so merging is order-free and re-merging a batch is a no-op.
    """
    return dedup_keep_first(state.unionByName(batch), ["id_chamado"], TICKET_TIE_BREAK)


def merge_ticket_batches(spark: SparkSession, source_dir: str, target: str | None = None,
                         max_days: int | None = None) -> DataFrame:
    """Maintain the staged ticket table by merging nightly raw ticket loads.

    The state (one kept raw row per ticket id) is versioned by the number of
    applied load days; pending days are merged into the latest version and
    written as a new one before the ledger records them, so a stop at any
    point resumes at the first unapplied day.  Returns the staged tickets.
    """
    root = target or job_path(spark, source_dir, "ticket_merge")
    ledger_path = f"{root}/ledger"
    raw = read_raw(spark, source_dir, RAW_TICKETS).withColumn("load_date",
                                                              utc_date("carregado_em"))
    ledger = _ledger(spark, ledger_path)
    # Versions are numbered by ledger entries, so a day that lands late or grows
    # still produces a new version, never a rewrite of the one read.
    applied = ledger.count()
    schema = RAW_SCHEMAS[RAW_TICKETS]
    state = spark.createDataFrame([], schema)
    if applied:
        if path_exists(spark, f"{root}/state/v={applied}"):
            state = spark.read.schema(schema).parquet(f"{root}/state/v={applied}")
        else:
            # The recorded state is missing: merge every landed day again, which
            # gives the same table because merging is idempotent and order-free.
            state = spark.createDataFrame([], schema)
            ledger = ledger.limit(0)
            applied = 0
    pending = _pending_days(raw, ledger, max_days)
    if pending:
        batch = raw.where(F.col("load_date").isin(*pending)).select(*schema.fieldNames())
        version = f"{root}/state/v={applied + len(pending)}"
        merge_batch(state, batch).write.mode("overwrite").parquet(version)
        (raw.where(F.col("load_date").isin(*pending)).groupBy("load_date")
         .agg(F.count(F.lit(1)).alias("rows_appended"))
         .write.mode("append").parquet(ledger_path))
        state = spark.read.schema(schema).parquet(version)
    staged = stage_tickets_frame(state).select(*STAGED_TICKET_COLUMNS)
    publish_views({"stg_tickets": staged})
    return staged
