"""First-row-per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, ascending, NULLs first.

    ``order_by`` should list every other column so ties are broken on values
    and the kept row never depends on input order.  Spark plans a rank-1
    filter over a window as a group limit on both sides of the shuffle, so a
    key repeated many times is cut down to one row per map task before it is
    exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
