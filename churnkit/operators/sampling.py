"""Exact-size, seeded sampling without replacement.

A row's place in the draw is a seeded hash of its key: the first 15 hex
digits of ``md5("<seed>:<tag>:<key>")``.  The sample is the k rows with the
smallest (hash, row) pairs, so it depends only on the seed, the tag and the
data, never on partitioning or row order; each step uses its own tag so
two draws with the same seed are unrelated.

Finding the k-th pair needs no sort of the table.  Rows are counted per
hash-prefix bucket (a partial aggregation to at most 65,536 rows), the
bucket holding the k-th row is found from those counts, and the search
descends into that bucket only, until it holds few enough distinct rows to
rank them in one small task.  Exact copies of a row share one (hash, row)
pair and are counted, not listed, so a row copied millions of times costs
nothing extra; if the k-th row falls inside such a group, only the needed
number of its copies is marked, using a generated range of that many rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASH_HEX_DIGITS = 15
HASH_BITS = 4 * HASH_HEX_DIGITS
LEVEL_BITS = 16
FINAL_RANK_LIMIT = 200_000


def exact_count(fraction, n: int) -> int:
    """``round(fraction * n)`` with halves to even, from the decimal text of ``fraction``."""
    return round(Fraction(str(fraction)) * n)


def seeded_hash(seed, tag: str, key: Column) -> Column:
    """A 60-bit non-negative integer drawn from the seed, the step tag and the key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key)
    return F.conv(F.substring(F.md5(text), 1, HASH_HEX_DIGITS), 16, 10).cast("long")


def row_key(cols) -> Column:
    """Text identifying a row by its values (NULLs included), equal for exact copies.

    Timestamps are written in UTC with microseconds, whatever the session's time zone.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def _boundary_row(counts: DataFrame, order: list[str], k: int):
    """The row of an ordered count table at which the running count reaches ``k``.

    ``counts`` is small (bounded by the bucket count or the final rank limit),
    so the unpartitioned running-sum window runs in one short task; only the
    single boundary row reaches the driver.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_n").over(w))
    return (ranked.where(F.col("_cum") >= F.lit(k)).orderBy(*order).limit(1)
            .withColumn("_before", F.col("_cum") - F.col("_n")).collect()[0])


def mark_smallest(df: DataFrame, k: int, hash_col: Column, tie_col: Column | None = None,
                  flag: str = "_picked") -> DataFrame:
    """Add boolean ``flag``, true on exactly ``k`` rows: those of smallest (hash, row).

    ``df`` may hold exact copies; as a bag the result depends only on the
    data and the hash.  Works in a bounded number of passes whatever the skew.
    """
    spark: SparkSession = df.sparkSession
    cols = df.columns
    tie_col = tie_col if tie_col is not None else row_key(cols)
    keyed = df.withColumn("_h", hash_col).withColumn("_rk", tie_col)
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    n = keyed.count()
    if k >= n:
        return df.withColumn(flag, F.lit(True))

    # Descend through hash-prefix buckets until the boundary bucket is small.
    scope = F.lit(True)
    remaining = k
    in_scope = n
    shift = HASH_BITS
    while in_scope > FINAL_RANK_LIMIT and shift > LEVEL_BITS:
        shift -= LEVEL_BITS
        bucket = F.shiftrightunsigned(F.col("_h"), shift)
        counts = (keyed.where(scope).groupBy(bucket.alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        row = _boundary_row(counts, ["_b"], remaining)
        scope = bucket == F.lit(row["_b"])
        remaining -= row["_before"]
        in_scope = row["_n"]

    # Rank the distinct rows of the boundary bucket, copies counted.
    groups = keyed.where(scope).groupBy("_h", "_rk").agg(F.count(F.lit(1)).alias("_n"))
    edge = _boundary_row(groups, ["_h", "_rk"], remaining)
    h_star, rk_star = edge["_h"], edge["_rk"]
    take = remaining - edge["_before"]
    copies = edge["_n"]

    below = (F.col("_h") < F.lit(h_star)) | ((F.col("_h") == F.lit(h_star))
                                             & (F.col("_rk") < F.lit(rk_star)))
    is_edge = (F.col("_h") == F.lit(h_star)) & (F.col("_rk") == F.lit(rk_star))
    if take == copies:
        return keyed.withColumn(flag, below | is_edge).select(*cols, flag)
    # Only some copies of the boundary row are picked: emit them from a range.
    rest = keyed.where(~is_edge).withColumn(flag, below).select(*cols, flag)
    values = keyed.where(is_edge).select(*cols).limit(1).collect()[0]
    fields = {f.name: f.dataType for f in df.schema.fields}
    generated = spark.range(copies).select(
        *[F.lit(values[c]).cast(fields[c]).alias(c) for c in cols],
        (F.col("id") < F.lit(take)).alias(flag))
    return rest.unionByName(generated)


def sample_exact(df: DataFrame, fraction, seed, key_cols=None, tag: str = "sample") -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (halves to even), seeded, without replacement."""
    key_cols = list(key_cols or df.columns)
    k = exact_count(fraction, df.count())
    marked = mark_smallest(df, k, seeded_hash(seed, tag, row_key(key_cols)))
    return marked.where(F.col("_picked")).drop("_picked")


def class_quotas(counts: dict, size: int) -> dict:
    """Share ``size`` test rows between classes: floor share, then largest remainder.

    Ties of remainder go to the smaller class value first.
    """
    n = sum(counts.values())
    base = {c: size * m // n for c, m in counts.items()}
    left = size - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-(size * counts[c] % n), c))
    for c in by_remainder[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_size=0.2, seed=42,
                     tag: str = "split", split_col: str = "split") -> DataFrame:
    """Mark each row 'train' or 'test' with an exact per-class test quota.

    The test side has ``ceil(test_size * n)`` rows, shared between classes by
    largest remainder; within a class the rows of smallest seeded hash of the
    key are the test rows.  Class counts are one small aggregate.
    """
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return df.withColumn(split_col, F.lit("train"))
    n = sum(counts.values())
    size = math.ceil(Fraction(str(test_size)) * n)
    quotas = class_quotas(counts, size)
    parts = []
    for c, quota in quotas.items():
        rows = df.where(F.col(label) == F.lit(c))
        parts.append(mark_smallest(rows, quota, seeded_hash(seed, tag, F.col(key).cast("string")),
                                   F.col(key).cast("string")))
    marked = parts[0]
    for p in parts[1:]:
        marked = marked.unionByName(p)
    return marked.withColumn(split_col, F.when(F.col("_picked"), "test").otherwise("train")) \
                 .drop("_picked")


def balanced_weights(train: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Per class: training rows and weight ``m / (k * m_c)``."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    m = F.sum("train_rows").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return per_class.withColumn(weight_col, m / (k * F.col("train_rows")))
