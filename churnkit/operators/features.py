"""Scalar derived features of the KPI table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import days_since, recency_days


def tenure_days(date_col: str, as_of) -> Column:
    """Days since the contract start; NULL stays NULL."""
    return days_since(date_col, as_of)


def zero_filled(col: str, dtype: str = "long") -> Column:
    """An aggregate with 0 where the customer had no rows."""
    return F.coalesce(F.col(col), F.lit(0).cast(dtype)).cast(dtype)


def zero_fill_metrics(df: DataFrame, cols: Iterable[str], dtype: str = "long") -> DataFrame:
    """Set aggregates that a left join left NULL to 0."""
    fill = set(cols)
    return df.select(*[zero_filled(c, dtype).alias(c) if c in fill else F.col(c)
                       for c in df.columns])


def recency(date_col: str, as_of, missing: int = config.MISSING_RECENCY_DAYS) -> Column:
    """Days since the last event, ``missing`` when there was none."""
    return recency_days(date_col, as_of, missing)


def combined_recency(cols: Iterable[Column]) -> Column:
    """Smallest of several recencies (each already filled)."""
    return F.least(*list(cols))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
