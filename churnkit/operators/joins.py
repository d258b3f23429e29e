"""Joins of customer-level tables.

All joins are equi-joins on the customer key with no strategy hint: every
side grows with the number of customers, so adaptive execution chooses
between broadcast and sort-merge at run time from the measured sizes.  The
event tables are aggregated to one row per customer *before* they are
joined, which keeps the join inputs small and avoids multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_ticket_features(customers: DataFrame, features: DataFrame,
                         key: str = "customer_id") -> DataFrame:
    """Add ticket aggregates; customers without tickets stay, with NULLs."""
    return customers.join(features, key, "left")


def join_usage_features(customers: DataFrame, features: DataFrame,
                        key: str = "customer_id") -> DataFrame:
    """Add usage aggregates; usage of unknown customers falls away."""
    return customers.join(features, key, "left")


def join_labels(customers: DataFrame, labels: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add the churn label, NULL when absent (a repeated label repeats the row)."""
    return customers.join(labels, key, "left")


def drop_orphans(events: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keep events whose key equals some customer key, byte for byte (semi-join).

    Repeated events stay repeated and no customer column is added.
    """
    return events.join(customers.select(key), key, "left_semi").select(*events.columns)


def orphans(events: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Events whose key matches no customer (anti-join; NULL keys are kept)."""
    return events.join(customers.select(key), key, "left_anti").select(*events.columns)
