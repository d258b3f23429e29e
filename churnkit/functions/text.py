"""Column expressions for cleaning text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalized(c) -> Column:
    """Trimmed, lower-cased text (no accent folding, inner spaces kept)."""
    return F.lower(strip_space(c))


def map_synonyms(c, synonyms: Mapping[str, Iterable[str]], default: str) -> Column:
    """Map normalized text onto a clean value; anything else, or NULL, gives ``default``."""
    norm = normalized(c)
    expr = None
    for clean, variants in synonyms.items():
        cond = norm.isin(*list(variants))
        expr = F.when(cond, F.lit(clean)) if expr is None else expr.when(cond, F.lit(clean))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_decimal_text(c, symbol: str = "R$ ", decimal_mark: str = ",",
                       thousands: str | None = None) -> Column:
    """Parse money text into a double; NULL when it is not a plain number.

    Removes every ``symbol``, optionally every ``thousands`` separator, then
    turns ``decimal_mark`` into a point.  Text such as ``R$ 1.234,50`` (with a
    thousands point and no ``thousands`` argument) therefore gives NULL.
    """
    s = F.replace(_col(c), F.lit(symbol), F.lit(""))
    if thousands:
        s = F.replace(s, F.lit(thousands), F.lit(""))
    if decimal_mark != ".":
        s = F.replace(s, F.lit(decimal_mark), F.lit("."))
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def like_prefix(pattern: str) -> str:
    """The literal text a LIKE pattern starts with, up to its first wildcard."""
    out = []
    for ch in pattern:
        if ch in "%_\\":
            break
        out.append(ch)
    return "".join(out)


def like_with_prefix(c, pattern: str) -> Column:
    """``LIKE pattern``, plus the equivalent starts-with test on its literal prefix.

    The starts-with form can be pushed into the Parquet reader (row-group
    statistics), which a pattern with a ``_`` wildcard cannot.
    """
    col = _col(c)
    prefix = like_prefix(pattern)
    cond = col.like(pattern)
    return col.startswith(prefix) & cond if prefix else cond


def like_any(c, patterns: Iterable[str]) -> Column:
    """True when the text matches any SQL LIKE pattern (case-sensitive)."""
    col = _col(c)
    cond = None
    for p in patterns:
        cond = col.like(p) if cond is None else (cond | col.like(p))
    return cond if cond is not None else F.lit(False)
