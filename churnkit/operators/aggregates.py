"""Per-key aggregate expressions and the two per-customer feature aggregates.

The building blocks return aggregate ``Column`` expressions, so several of
them run in one ``groupBy().agg()`` pass over a table: one scan, one
partial (map-side) aggregation and one exchange, which also absorbs hot keys
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import date_lit
from churnkit.functions.text import like_any


def count_events(id_col: str) -> Column:
    """Number of non-null event ids."""
    return F.count(F.col(id_col))


def count_matching(id_col: str, cond: Column) -> Column:
    """Number of non-null event ids on rows meeting ``cond``."""
    return F.count(F.when(cond, F.col(id_col)))


def count_recent(id_col: str, date_col: str, as_of, days: int = config.RECENT_DAYS) -> Column:
    """Events dated on or after ``as_of - days`` (boundary in, no upper bound)."""
    return count_matching(id_col, F.col(date_col) >= F.date_sub(date_lit(as_of), days))


def last_event_date(date_col: str) -> Column:
    return F.max(F.col(date_col))


def matching_ratio(id_col: str, cond: Column) -> Column:
    """Share of events meeting ``cond``; NULL when there are none."""
    return F.try_divide(count_matching(id_col, cond), count_events(id_col))


def sum_measure(col: str) -> Column:
    return F.sum(F.col(col))


def avg_measure(col: str) -> Column:
    return F.avg(F.col(col))


def count_distinct_values(col: str) -> Column:
    return F.count_distinct(F.col(col))


def any_match_flag(col: str, patterns: Iterable[str]) -> Column:
    """1 when any row's text matches a LIKE pattern, else 0."""
    return F.max(F.when(like_any(col, patterns), 1).otherwise(0)).cast("long")


def critical_condition(type_col: str = "ticket_type", priority_col: str = "priority") -> Column:
    """A ticket is critical when its cleaned type is a bug with top priority."""
    return ((F.col(type_col) == F.lit(config.CRITICAL_TYPE))
            & (F.col(priority_col) == F.lit(config.CRITICAL_PRIORITY)))


def ticket_features(tickets: DataFrame, as_of, key: str = "customer_id",
                    recent_days: int = config.RECENT_DAYS) -> DataFrame:
    """Per-customer ticket aggregates from staged tickets, in one pass.

    Columns: total_tickets, total_critical_tickets, tickets_last_30d,
    last_ticket_date and critical_ticket_ratio.  A NULL customer id is one
    more group.
    """
    critical = critical_condition()
    return tickets.groupBy(key).agg(
        count_events("ticket_id").alias("total_tickets"),
        count_matching("ticket_id", critical).alias("total_critical_tickets"),
        count_recent("ticket_id", "opened_at", as_of, recent_days).alias("tickets_last_30d"),
        last_event_date("opened_at").alias("last_ticket_date"),
        matching_ratio("ticket_id", critical).alias("critical_ticket_ratio"),
    )


def usage_features(usage: DataFrame, key: str = "customer_id",
                   financial_patterns: Iterable[str] = config.FINANCIAL_FEATURE_PATTERNS,
                   ) -> DataFrame:
    """Per-customer usage aggregates from staged usage, in one pass.

    Columns: total_logins (usage rows, repeats included), total_minutes,
    avg_session_minutes, distinct_features_used, last_login_date and
    used_financial_features_flag.
    """
    return usage.groupBy(key).agg(
        count_events("usage_log_id").alias("total_logins"),
        sum_measure("minutes_on_feature").alias("total_minutes"),
        avg_measure("minutes_on_feature").alias("avg_session_minutes"),
        count_distinct_values("feature_used").alias("distinct_features_used"),
        last_event_date("log_date").alias("last_login_date"),
        any_match_flag("feature_used", financial_patterns).alias("used_financial_features_flag"),
    )


def usage_pairs(usage: DataFrame, key: str = "customer_id") -> DataFrame:
    """Mergeable partial usage aggregates per (customer, feature).

    Per-customer usage features, distinct feature count included, follow from
    these pairs exactly, and pairs merge by summing, so a streaming
    aggregation can keep them as incremental state.
    """
    return usage.groupBy(key, "feature_used").agg(
        F.count("usage_log_id").alias("rows"),
        F.sum("minutes_on_feature").alias("minutes"),
        F.count("minutes_on_feature").alias("minute_rows"),
        F.max("log_date").alias("last_date"))


def usage_features_from_pairs(pairs: DataFrame, key: str = "customer_id",
                              financial_patterns: Iterable[str] =
                              config.FINANCIAL_FEATURE_PATTERNS) -> DataFrame:
    """The per-customer usage features of :func:`usage_features`, from usage pairs."""
    minutes = F.sum("minutes")
    return pairs.groupBy(key).agg(
        F.sum("rows").cast("long").alias("total_logins"),
        minutes.cast("long").alias("total_minutes"),
        F.try_divide(minutes.cast("double"), F.sum("minute_rows").cast("double"))
        .alias("avg_session_minutes"),
        F.count("feature_used").alias("distinct_features_used"),
        F.max("last_date").alias("last_login_date"),
        any_match_flag("feature_used", financial_patterns).alias("used_financial_features_flag"))
