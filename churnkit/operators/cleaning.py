"""Projection, filter and cleaning operators.

Each operator is a ``DataFrame -> DataFrame`` function, composable with
``DataFrame.transform``.  All of them are narrow (no shuffle) and built from
JVM-side expressions, so they fuse into one whole-stage-codegen span and
their filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import config
from churnkit.functions.text import like_with_prefix, map_synonyms, parse_decimal_text


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns, renamed, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def normalize_plan(df: DataFrame, col: str = "plano", out: str = "plan",
                   synonyms: Mapping[str, Iterable[str]] = config.PLAN_SYNONYMS,
                   default: str = config.PLAN_DEFAULT) -> DataFrame:
    """Trim and lower-case the plan, then map synonyms onto clean plans."""
    return df.withColumn(out, map_synonyms(col, synonyms, default))


def normalize_ticket_type(df: DataFrame, col: str = "tipo_chamado", out: str = "ticket_type",
                          synonyms: Mapping[str, Iterable[str]] = config.TICKET_TYPE_SYNONYMS,
                          default: str = config.TICKET_TYPE_DEFAULT) -> DataFrame:
    """Trim and lower-case the ticket type, then map synonyms onto clean types."""
    return df.withColumn(out, map_synonyms(col, synonyms, default))


def parse_currency(df: DataFrame, col: str = "mrr_raw", out: str = "mrr",
                   symbol: str = config.CURRENCY_SYMBOL, thousands: str | None = None) -> DataFrame:
    """Parse money text into a double column, NULL where it does not parse."""
    return df.withColumn(out, parse_decimal_text(col, symbol=symbol, thousands=thousands))


def drop_sentinel(df: DataFrame, col: str = "mrr_raw",
                  value: str = config.MRR_SENTINEL) -> DataFrame:
    """Drop rows holding the sentinel text; NULL rows are dropped as well."""
    return df.where(F.col(col) != F.lit(value))


def fill_category(df: DataFrame, col: str = "prioridade", out: str = "priority",
                  default: str = config.PRIORITY_DEFAULT) -> DataFrame:
    """Replace a NULL category by a default label."""
    return df.withColumn(out, F.coalesce(F.col(col), F.lit(default)))


def filter_id_pattern(df: DataFrame, col: str = "id_cliente",
                      pattern: str = config.CUSTOMER_ID_PATTERN) -> DataFrame:
    """Keep ids matching a SQL LIKE pattern; NULL ids are dropped."""
    return df.where(like_with_prefix(col, pattern))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the long, int and double columns, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep only numeric columns except the excluded ones."""
    return df.select(*numeric_columns(df, exclude))


def drop_unlabeled(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Drop rows without a label."""
    return df.na.drop(subset=[label])


def prepare_features(df: DataFrame, features: Sequence[str] = config.MODEL_FEATURES,
                     label: str | None = config.LABEL, keep: Sequence[str] = ("customer_id",),
                     doubles: Sequence[str] = config.DOUBLE_FEATURES) -> DataFrame:
    """Take the model features in order, NULL as 0, and the label as an integer.

    ``doubles`` are cast to double and the other features to long, so the
    matrix has the same types whatever the input's.
    """
    cols = [F.col(k) for k in keep]
    for f in features:
        dtype = "double" if f in doubles else "long"
        cols.append(F.coalesce(F.col(f).cast(dtype), F.lit(0).cast(dtype)).alias(f))
    if label is not None:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols)


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay (no shuffle)."""
    return df.unionByName(other)
