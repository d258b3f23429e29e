"""Exactly-once result tables for ``foreachBatch`` streaming jobs, and stream helpers.

Stateful work (aggregation, deduplication) keeps its state in the stream
checkpoint's state store.  Each micro-batch writes its result as a folder
named by its batch id and then records the id in a commit log.  Structured
Streaming replays an unfinished batch with the same id after a restart; the
replay recomputes the same result and overwrites the same folder, so no
batch is counted twice and none is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.schemas import RAW_SCHEMAS
from churnkit.session import path_exists
from churnkit.sources.raw import table_location

# Layout version of stream checkpoints and state folders; a change to a stream's
# plan or state schema bumps it, so the stream starts afresh instead of failing
# on an incompatible checkpoint.
STREAM_LAYOUT = "layout-3"

_COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), False)])


class BatchVersions:
    """A table kept as one folder per committed micro-batch: ``<root>/v=<batch id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        path = f"{self.root}/_commits"
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def committed_before(self, batch_id: int | None = None) -> int | None:
        """Latest committed batch id, below ``batch_id`` when given."""
        commits = self._commits()
        if commits is None:
            return None
        if batch_id is not None:
            commits = commits.where(F.col("batch_id") < F.lit(batch_id))
        return commits.agg(F.max("batch_id")).first()[0]

    def read(self, batch_id: int | None) -> DataFrame:
        """The table as of a committed batch; empty before the first one."""
        if batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={batch_id}")

    def latest(self) -> DataFrame:
        return self.read(self.committed_before())

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the version of ``batch_id`` (replacing a partial one) and commit it."""
        path = f"{self.root}/v={batch_id}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        (self.spark.createDataFrame([(batch_id,)], _COMMIT_SCHEMA)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        return self.read(batch_id)


def raw_stream(spark: SparkSession, source_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed raw table as a file stream; each new file becomes new input.

    A table landed as a folder is streamed as that folder.  A table landed as
    a single file is streamed through a glob matching just that file name, as
    the file stream source needs a folder or a pattern.
    """
    location = table_location(source_dir, name)
    if os.path.isfile(location):
        folder, base = os.path.split(location)
        location = os.path.join(folder, f"[{base[0]}]{base[1:]}")
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it to finish.

    The query processes everything landed so far, in as many micro-batches
    as the source options give, commits its checkpoint and stops; the next
    run resumes after the last committed batch.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
