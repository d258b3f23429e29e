"""Arrow batches of few rows, for jobs that send whole texts to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TEXT_ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = TEXT_ROWS) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python in the jobs that run inside the block.

    Both the JVM and Python hold a whole batch, so its size bounds what texts take of an
    executor's memory.  A smaller limit of the session stays, and its setting returns afterwards.
    """
    before = spark.conf.get(_SETTING)
    if not 0 < int(before) <= rows:
        spark.conf.set(_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)
