"""Exploratory statistics of a feature table, as tables of numbers.

Wide tables are unpivoted into ``(column_name, value)`` pairs so that one
grouped aggregation computes a statistic for every feature at once.  Per
feature summaries (bounded by the number of columns) are small and are joined
back by broadcast; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators.ranking import rank_groups
from churnkit.session import work_dir


def type_name(dtype: T.DataType) -> str:
    """Short type name as used in column listings: long, int, double, string, date."""
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, T.IntegerType):
        return "int"
    return dtype.simpleString()


def stable(df: DataFrame) -> DataFrame:
    """Checkpoint a table that several passes read, so its inputs are computed once."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unpivot_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column) with the value as a double; NULL values dropped."""
    long_form = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keep), list(cols), "column_name", "value")
    return long_form.where(F.col("value").isNotNull())


# Largest group whose values the exact ``percentile`` aggregate may hold in one task.
IN_MEMORY_QUANTILE_LIMIT = 1_000_000


def exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    value: str = "value", accuracy: int = 10000,
                    band: float = 0.002,
                    in_memory_limit: int = IN_MEMORY_QUANTILE_LIMIT) -> DataFrame:
    """Exact, linearly interpolated quantiles per group with bounded memory per task.

    For each group and probability ``p`` the result is the value at position
    ``p * (n - 1)`` of the sorted values, interpolated between its neighbours
    (as ``percentile``).  Instead of holding a group's values in one task, a
    mergeable sketch (``percentile_approx``, rank error at most ``n / accuracy``)
    brackets each target rank between the quantiles ``p - band`` and
    ``p + band``; one pass counts the values below each bracket, and only the
    values inside it (about ``2 * band * n``) are ranked.  A bracket that
    misses its target (never expected) is widened to the whole group.

    Groups of at most ``in_memory_limit`` values (checked first, with one
    count per group) take the direct route: the exact ``percentile``
    aggregate, which holds a group's distinct values in one task.

    Returns the group keys, ``n`` and one column ``q<i>`` per probability.
    """
    largest = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is not None and largest <= in_memory_limit:
        return (values.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n"),
                     F.percentile(F.col(value), list(probs)).alias("_q"))
                .select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]))
    lows = [max(0.0, p - band) for p in probs]
    highs = [min(1.0, p + band) for p in probs]
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col(value), lows, accuracy).alias("_lo"),
        F.percentile_approx(F.col(value), highs, accuracy).alias("_hi"))
    result, missed = _quantiles_in_brackets(values, keys, probs, value, stats)
    if missed.count() > 0:
        wide = (stats.join(missed.select(*keys).distinct(), list(keys), "left_semi")
                .withColumn("_lo", F.array(*[F.lit(float("-inf"))] * len(probs)))
                .withColumn("_hi", F.array(*[F.lit(float("inf"))] * len(probs))))
        redone, _ = _quantiles_in_brackets(values, keys, probs, value, wide)
        result = result.join(missed.select(*keys).distinct(), list(keys), "left_anti") \
                       .unionByName(redone)
    return result


def _quantiles_in_brackets(values, keys, probs, value, stats):
    """Quantiles from per-group brackets; also the (group, target) pairs a bracket missed."""
    keys = list(keys)
    k = len(probs)
    x = F.col(value)
    # One row per group: bounded by the number of groups.
    v = values.join(F.broadcast(stats), keys)
    inside = [(x >= F.col("_lo")[i]) & (x <= F.col("_hi")[i]) for i in range(k)]
    below = v.groupBy(*keys).agg(
        *[F.count(F.when(x < F.col("_lo")[i], F.lit(1))).alias(f"_below{i}") for i in range(k)],
        *[F.count(F.when(inside[i], F.lit(1))).alias(f"_in{i}") for i in range(k)])
    targets = (stats.join(below, keys)
               .select(*keys, "_n", F.explode(F.array(*[
                   F.struct(F.lit(i).alias("t"), F.lit(float(p)).alias("p"),
                            F.col(f"_below{i}").alias("below"), F.col(f"_in{i}").alias("inside"))
                   for i, p in enumerate(probs)])).alias("_t"))
               .select(*keys, "_n", "_t.*")
               .withColumn("pos", F.col("p") * (F.col("_n") - 1))
               .withColumn("r_lo", F.floor("pos").cast("long"))
               .withColumn("r_hi", F.ceil("pos").cast("long")))
    band_rows = (v.select(*keys, x.alias("_v"), F.explode(F.array(
        *[F.when(inside[i], F.lit(i)) for i in range(k)])).alias("t"))
        .where(F.col("t").isNotNull()))
    distinct = band_rows.groupBy(*keys, "t", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*keys, "t").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (distinct.withColumn("_cum", F.sum("_c").over(w))
              .join(F.broadcast(targets.select(*keys, "t", "below", "r_lo", "r_hi")),
                    [*keys, "t"]))
    reached = F.col("below") + F.col("_cum")
    picks = ranked.groupBy(*keys, "t").agg(
        F.min(F.when(reached >= F.col("r_lo") + 1, F.col("_v"))).alias("v_lo"),
        F.min(F.when(reached >= F.col("r_hi") + 1, F.col("_v"))).alias("v_hi"))
    # One row per (group, target): small, and read twice (result and misses).
    solved = targets.join(picks, [*keys, "t"], "left").checkpoint(eager=True)
    ok = ((F.col("below") <= F.col("r_lo"))
          & (F.col("below") + F.col("inside") >= F.col("r_hi") + 1))
    missed = solved.where(~ok)
    q = F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))
    result = (solved.where(ok).groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("t") == i, q)).alias(f"q{i}") for i in range(k)]))
    return result, missed


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, row count, NULL count, and min/median/max of numeric columns."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, (T.LongType, T.IntegerType,
                                                                  T.DoubleType))]
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    meta = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                              F.lit(type_name(f.dataType)).alias("data_type"),
                              F.col(f"n{i}").alias("non_null"))
                     for i, f in enumerate(fields)])
    per_column = counts.select("rows", F.explode(meta).alias("m")).select(
        "m.pos", "m.column_name", "m.data_type", "rows",
        (F.col("rows") - F.col("m.non_null")).alias("nulls"))
    values = stable(unpivot_values(df, numeric))
    medians = exact_quantiles(values, ["column_name"], [0.5]).select(
        "column_name", F.col("q0").alias("median_value"))
    stats = (values.groupBy("column_name")
             .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
             .join(medians, "column_name"))
    return (per_column.join(F.broadcast(stats), "column_name", "left")
            .orderBy("pos")
            .select("column_name", "data_type", "rows", "nulls", "min_value", "median_value",
                    "max_value"))


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and percentage per label value; NULL labels are left out of both."""
    labeled = df.where(F.col(label).isNotNull())
    counts = labeled.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    return _with_share(counts, "customers", "percentage")


def category_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows and percentage per category, most frequent first (position 1)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("customers"))
    shared = _with_share(counts, "customers", "percentage")
    return rank_groups(shared, [F.desc("customers"), F.asc(col)])


def _with_share(counts: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add ``100 * count / total`` over a report bounded by its category count."""
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(out, F.lit(100.0) * F.col(count_col) / total)


def rate_by_group(df: DataFrame, by: Sequence[str], label: str,
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Labeled rows, churned rows and churn percentage per group; NULL labels ignored."""
    labeled = df.where(F.col(label).isNotNull())
    churned = F.count(F.when(F.col(label) == 1, F.lit(1)))
    return labeled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("labeled"),
        churned.alias("churned"),
        (F.lit(100.0) * churned / F.count(F.lit(1))).alias("churn_rate_pct"),
        *extra,
    )


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins per column over its non-null range, empty bins included.

    A constant column spans its value +/- 0.5.  Value ``x`` falls in bin
    ``floor((x - lo) / w)``, and the maximum in the last bin.
    """
    values = stable(unpivot_values(df, cols))
    ranges = (values.groupBy("column_name")
              .agg(F.min("value").alias("v_min"), F.max("value").alias("v_max"))
              .withColumn("lo", F.when(F.col("v_min") == F.col("v_max"), F.col("v_min") - 0.5)
                          .otherwise(F.col("v_min")))
              .withColumn("hi", F.when(F.col("v_min") == F.col("v_max"), F.col("v_max") + 0.5)
                          .otherwise(F.col("v_max")))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
              .select("column_name", "lo", "w"))
    binned = (values.join(F.broadcast(ranges), "column_name")
              .withColumn("bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")),
                                         F.lit(bins - 1)).cast("int"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
            .withColumn("lower", F.col("lo") + F.col("bin") * F.col("w"))
            .withColumn("upper", F.col("lo") + (F.col("bin") + 1) * F.col("w")))
    return (grid.join(binned, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count")))


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Interpolated quartiles, 1.5 IQR whiskers and outlier count per column and group.

    Quartiles are exact (linear interpolation at ``p * (n - 1)``, see
    :func:`exact_quantiles`); the fences are joined back by broadcast (one row
    per column and group) and a second pass finds whiskers and outliers.
    """
    values = stable(unpivot_values(df, cols, keep=[by]))
    quartiles = (exact_quantiles(values, ["column_name", by], [0.25, 0.5, 0.75])
                 .select("column_name", by, "n", F.col("q0").alias("q1"),
                         F.col("q1").alias("median"), F.col("q2").alias("q3"))
                 .withColumn("fence_low", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
                 .withColumn("fence_high", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    inside = (F.col("value") >= F.col("fence_low")) & (F.col("value") <= F.col("fence_high"))
    whiskers = (values.join(F.broadcast(quartiles.select("column_name", by, "fence_low",
                                                          "fence_high")), ["column_name", by])
                .groupBy("column_name", by)
                .agg(F.min(F.when(F.col("value") >= F.col("fence_low"), F.col("value")))
                     .alias("whisker_low"),
                     F.max(F.when(F.col("value") <= F.col("fence_high"), F.col("value")))
                     .alias("whisker_high"),
                     F.count(F.when(~inside, F.lit(1))).alias("outliers")))
    return (quartiles.join(whiskers, ["column_name", by])
            .select("column_name", by, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers"))


def approx_quartiles(df: DataFrame, cols: Sequence[str], by: str,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per column and group with bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory does
    not grow with the group; its rank error is at most ``n / accuracy``.
    """
    values = unpivot_values(df, cols, keep=[by])
    return (values.groupBy("column_name", by)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select("column_name", by, "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
