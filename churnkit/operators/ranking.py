"""Ordering of small reports and top-k lists."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_groups(report: DataFrame, order: Sequence[Column],
                position: str = "position") -> DataFrame:
    """Number the rows of a small, already aggregated report in ``order``.

    The window has no partition key, so it runs in one task; use it only on
    reports whose size is bounded by a category count (plans, tiers).
    """
    w = Window.orderBy(*order)
    return report.withColumn(position, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so no full sort or shuffle of the input is
    needed; the numbering window then sees only those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


RANKED_PER_TASK = 1_000_000


def rank_rows(df: DataFrame, order: Sequence[Column], position: str = "position",
              per_task: int = RANKED_PER_TASK) -> DataFrame:
    """Number all rows of a large table from 1 in an ascending order without ties.

    Rows are dealt into ranges of about ``per_task`` rows, numbered within their range, and moved
    up by the rows of the ranges before it.  The ranges' bounds come from a sample that depends on
    the rows alone; it decides the tasks' sizes, never a row's number.  ``df`` is read several
    times, so it should be a written table.
    """
    keyed = df.withColumn("_order", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    ranges = math.ceil(df.count() / per_task)
    bounds = []
    if ranges > 1:
        sample = keyed.select("_order").orderBy(F.xxhash64("_order"), "_order").limit(20 * ranges)
        bounds = [r["_order"] for r in sample.orderBy("_order").collect()][20::20]
    types = {f.name: f.dataType for f in keyed.schema["_order"].dataType}
    literals = [F.struct(*[F.lit(b[name]).cast(t).alias(name) for name, t in types.items()]) for b in bounds]
    place = F.size(F.filter(F.array(*literals), lambda b: b <= F.col("_order"))) if literals else F.lit(0)
    placed = keyed.withColumn("_range", place)
    before = placed.groupBy("_range").count().select(
        "_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy("_order"))
    return (placed.withColumn("_own", own).join(F.broadcast(before), "_range")
            .select(*df.columns, (F.col("_before") + F.col("_own")).alias(position)))
