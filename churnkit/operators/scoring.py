"""Scoring inputs, risk tiers and recommended actions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config


def scoring_inputs(df: DataFrame, features: Sequence[str] = config.MODEL_FEATURES,
                   keep: Sequence[Column] = (), defaults: Mapping[str, float] | None = None,
                   doubles: Sequence[str] = config.DOUBLE_FEATURES) -> DataFrame:
    """The model features in order, NULL as 0, with a negative-value count and validity.

    ``defaults`` fill features absent from the input (a what-if form's
    starting values); NULL cells are always 0.
    """
    defaults = defaults or {}
    cols = list(keep)
    for f in features:
        dtype = "double" if f in doubles else "long"
        source = F.col(f) if f in df.columns else F.lit(defaults.get(f, 0))
        cols.append(F.coalesce(source.cast(dtype), F.lit(0).cast(dtype)).alias(f))
    prepared = df.select(*cols)
    negatives = sum((F.col(f) < 0).cast("int") for f in features)
    return (prepared.withColumn("negative_features", negatives.cast("int"))
            .withColumn("valid", F.col("negative_features") == 0))


def risk_tier(probability: Column, high: float = config.HIGH_RISK_THRESHOLD,
              medium: float = config.MEDIUM_RISK_THRESHOLD) -> Column:
    """'high' at or above ``high``, 'medium' at or above ``medium``, else 'low'.

    NULL or NaN probabilities get no tier (in Spark NaN compares above every
    number, so it is excluded explicitly).
    """
    usable = probability.isNotNull() & ~F.isnan(probability)
    return (F.when(~usable, F.lit(None).cast("string"))
            .when(probability >= F.lit(high), F.lit("high"))
            .when(probability >= F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def recommended_action(tier: Column, actions: Mapping[str, str] = config.RISK_ACTIONS) -> Column:
    expr = None
    for name, action in actions.items():
        expr = (F.when(tier == F.lit(name), F.lit(action)) if expr is None
                else expr.when(tier == F.lit(name), F.lit(action)))
    return expr


def risk_tiers(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Add risk_tier and recommended_action from a probability column."""
    tier = risk_tier(F.col(probability))
    return df.withColumn("risk_tier", tier).withColumn(
        "recommended_action", recommended_action(F.col("risk_tier")))


def percentage_text(probability: Column) -> Column:
    """Probability as a one-decimal percentage text, for display."""
    return F.format_string("%.1f%%", probability * 100)
