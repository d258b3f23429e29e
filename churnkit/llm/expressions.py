"""Column expressions shared by the text operators, all evaluated by Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def unused_name(table: DataFrame, stem: str) -> str:
    """``stem``, or a longer name if ``table`` has a column of that name."""
    taken = {name.lower() for name in table.columns}
    while stem.lower() in taken:
        stem = f"_{stem}"
    return stem
