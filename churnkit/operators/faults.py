"""Seeded data-quality fault injection, for testing the cleaning jobs at scale.

Each operator corrupts an exact share of an existing table: the rows are
chosen with :func:`churnkit.operators.sampling.mark_smallest` under a tag of
their own, so two steps sharing a seed never pick the same rows merely
because of it, and the result is fixed by the seed and the data alone.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import as_date
from churnkit.operators.sampling import exact_count, mark_smallest, row_key, seeded_hash

# Misspelled plans written by the plan-variant fault.
PLAN_VARIANTS = (" basic", "pro ", "ENTERPRISE", "Básico", "Proo")
# Misspelled ticket types written by the ticket-type-variant fault.
TICKET_TYPE_VARIANTS = ("bug critico", " Dúvida", "solicitação", "Bug")


def _draw(df: DataFrame, fraction, seed, tag: str, key_cols: Sequence[str] | None) -> DataFrame:
    """Mark exactly round(fraction * n) rows (halves to even) in column ``_picked``."""
    key = row_key(list(key_cols) if key_cols else df.columns)
    k = exact_count(fraction, df.count())
    return mark_smallest(df, k, seeded_hash(seed, tag, key))


def _overwrite_picked(df: DataFrame, col: str, value: Column, fraction, seed, tag,
                      key_cols) -> DataFrame:
    marked = _draw(df, fraction, seed, tag, key_cols)
    out = [F.when(F.col("_picked"), value).otherwise(F.col(c)).alias(c) if c == col else F.col(c)
           for c in df.columns]
    return marked.select(*out)


def _choice(options: Sequence[str], seed, tag: str, key: Column) -> Column:
    """One of ``options`` per row, drawn from the seed and the row, not from its value."""
    idx = F.pmod(seeded_hash(seed, tag, key), F.lit(len(options))) + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx.cast("int"))


def inject_nulls(df: DataFrame, col: str, fraction, seed, key_cols=None,
                 tag: str = "nulls") -> DataFrame:
    """Blank ``col`` on an exact share of rows; nothing else changes."""
    return _overwrite_picked(df, col, F.lit(None).cast(df.schema[col].dataType), fraction, seed,
                             f"{tag}:{col}", key_cols)


def inject_variants(df: DataFrame, col: str, variants: Sequence[str], fraction, seed,
                    key_cols=None, tag: str = "variants") -> DataFrame:
    """Overwrite ``col`` on an exact share of rows with a seeded pick among ``variants``."""
    key = row_key(list(key_cols) if key_cols else df.columns)
    value = _choice(variants, seed, f"{tag}:{col}:choice", key)
    return _overwrite_picked(df, col, value, fraction, seed, f"{tag}:{col}", key_cols)


def inject_sentinel(df: DataFrame, col: str, value: str, fraction, seed, key_cols=None,
                    tag: str = "sentinel") -> DataFrame:
    """Set ``col`` to a marker text on an exact share of rows."""
    return _overwrite_picked(df, col, F.lit(value), fraction, seed, f"{tag}:{col}", key_cols)


def money_text(amount: Column, decimal_mark: str = ".", prefix: str = "") -> Column:
    """Amount rounded to cents as text with two decimals and no thousands separator.

    Written from a decimal of two places, so the text never depends on a locale; amounts of
    1e36 and more, or not finite, give NULL.
    """
    cents = F.round(amount, 2).try_cast("decimal(38,2)").cast("string")
    return F.concat(F.lit(prefix), F.replace(cents, F.lit("."), F.lit(decimal_mark)))


def inject_currency_format(df: DataFrame, col: str, out: str, fraction, seed, key_cols=None,
                           symbol: str = config.CURRENCY_SYMBOL,
                           tag: str = "currency") -> DataFrame:
    """Turn a numeric amount into text; an exact share gets the local form ``R$ 1234,50``."""
    marked = _draw(df, fraction, seed, f"{tag}:{col}", key_cols)
    amount = F.col(col)
    text = F.when(F.col("_picked"), money_text(amount, ",", symbol)).otherwise(money_text(amount))
    cols = [text.alias(out) if c == col else F.col(c) for c in df.columns]
    return marked.select(*cols)


def inject_duplicates(df: DataFrame, fraction, seed, tag: str = "duplicates") -> DataFrame:
    """Append one exact copy of each of max(1, floor(fraction * n)) rows; empty stays empty."""
    n = df.count()
    if n == 0:
        return df
    d = max(1, math.floor(Fraction(str(fraction)) * n))
    marked = mark_smallest(df, d, seeded_hash(seed, tag, row_key(df.columns)))
    return df.unionByName(marked.where(F.col("_picked")).drop("_picked"))


def orphan_usage_rows(spark, n: int, orphan_id: str, as_of, seed, loaded_at: dt.datetime,
                      features: Sequence[str] = config.PRODUCT_FEATURES,
                      days: int = 30, min_minutes: int = 5, max_minutes: int = 15,
                      tag: str = "orphans") -> DataFrame:
    """``n`` usage rows of one unknown customer, dated within ``days`` up to ``as_of``."""
    ids = spark.range(n)
    key = F.col("id").cast("string")
    day = F.pmod(seeded_hash(seed, f"{tag}:day", key), F.lit(days)).cast("int")
    minutes = F.pmod(seeded_hash(seed, f"{tag}:minutes", key),
                     F.lit(max_minutes - min_minutes + 1)) + F.lit(min_minutes)
    return ids.select(
        F.concat(F.lit("log_orfao_"), key).alias("id_log"),
        F.lit(orphan_id).alias("id_cliente"),
        F.date_sub(F.lit(as_date(as_of)), day).alias("data_log"),
        _choice(features, seed, f"{tag}:feature", key).alias("feature_usada"),
        minutes.cast("long").alias("minutos_na_feature"),
        F.lit(loaded_at).cast("timestamp").alias("carregado_em"))


def inject_orphans(events: DataFrame, customers: DataFrame, n: int, orphan_id: str, as_of, seed,
                   loaded_at: dt.datetime | None = None, key: str = "id_cliente") -> DataFrame:
    """Append ``n`` usage rows of ``orphan_id``; an id that is a real customer is rejected."""
    if customers.where(F.col(key) == F.lit(orphan_id)).limit(1).count() > 0:
        raise ValueError(f"orphan id {orphan_id!r} is a real customer id")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    return events.unionByName(orphan_usage_rows(events.sparkSession, n, orphan_id, as_of, seed,
                                                loaded_at))
