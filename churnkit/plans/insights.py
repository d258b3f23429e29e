"""What the churn model says and how it can be used: importance, effects, campaigns, movements, health."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.operators import model as mdl
from churnkit.operators.ranking import rank_groups, rank_rows
from churnkit.operators.sampling import seeded_hash
from churnkit.plans.kpis import customer_kpis_from_source
from churnkit.plans.scoring import scored_kpis, scoring_inputs
from churnkit.plans.snapshots import kpi_snapshots_frame
from churnkit.plans.training import predict_test_labels, saved_model, split_path, trained_model
from churnkit.session import job_path

LABEL = config.LABEL
FEATURES = list(config.MODEL_FEATURES)


def gains_by_decile(predictions: DataFrame) -> DataFrame:
    """Tenths of the customers from the most to the least likely to churn, and who did.

    ``predictions`` has customer_id, probability and churn_status, and is read several times.
    """
    ranked = rank_rows(predictions, [-F.col("probability"), F.col("customer_id")], "rank")
    decile = F.ceil(10 * F.col("rank") / F.lit(predictions.count())).cast("int")
    churned = F.count_if(F.col(LABEL) == 1)
    tenths = ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("customers"), churned.alias("churned"), F.avg("probability").alias("avg_probability"))
    so_far = F.sum("churned").over(Window.orderBy("decile"))  # ten rows
    return tenths.select(
        "*", (100 * F.col("churned") / F.col("customers")).alias("churn_rate_pct"),
        F.try_divide(100 * so_far.cast("double"), F.sum("churned").over(Window.partitionBy()).cast("double"))
        .alias("captured_pct"))


def holdout_gains_by_decile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of churners reached by contacting the riskiest tenths of the held-out customers."""
    path = job_path(spark, source_dir, "holdout_predictions", f"as_of={as_date(as_of).isoformat()}")
    predict_test_labels(spark, source_dir, as_of).write.mode("overwrite").parquet(path)
    return gains_by_decile(spark.read.parquet(path))


def with_one_feature_dealt_anew(rows: DataFrame, features: list[str], seed: int) -> DataFrame:
    """Every row once per feature, with that feature's value taken from another row.

    Rows stand in a seeded random order and take the value of the next one, the last that of the
    first, so each value is used exactly once and the result depends on rows and seed alone.
    Columns: feature, the features and the label.
    """
    ranked = rank_rows(rows.select("customer_id", *features, LABEL),
                       [seeded_hash(seed, "importance", F.col("customer_id")), F.col("customer_id")])
    after = ranked.select(F.struct(*features).alias("other"), F.col("position").alias("position_after"))
    dealt = ranked.join(after, F.col("position") % F.lit(rows.count()) + 1 == F.col("position_after"))
    variants = [F.struct(F.lit(f).alias("feature"), *[F.col(f"other.{g}" if g == f else g).alias(g) for g in features])
                for f in features]
    return dealt.select(LABEL, F.explode(F.array(*variants)).alias("v")).select("v.*", LABEL)


def feature_importance(model: PipelineModel, test: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Loss of ranking quality on test rows when one feature's values are dealt anew among them."""
    spark = test.sparkSession
    classes = test.agg(F.count_distinct(LABEL)).first()[0]
    results = [(f, None, None, None) for f in FEATURES]
    if classes == 2:
        base = float(mdl.area_under_roc(mdl.score_probability(model, test)))
        scored = mdl.score_probability(model, with_one_feature_dealt_anew(test, FEATURES, seed))
        scored.select("feature", LABEL, "probability").write.mode("overwrite").partitionBy("feature").parquet(path)
        dealt = spark.read.parquet(path)
        permuted = {f: float(mdl.area_under_roc(dealt.where(F.col("feature") == f))) for f in FEATURES}
        # Sums of areas end in different last digits from run to run.
        results = [(f, base, auc, round(base - auc, 12)) for f, auc in permuted.items()]
    frame = spark.createDataFrame(results, "feature string, base_auc double, permuted_auc double, importance double")
    return rank_groups(frame, [F.desc("importance"), F.asc("feature")]).select("position", *frame.columns)


def churn_feature_importance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Which features the churn model relies on, by the held-out customers of its own split."""
    model = trained_model(spark, source_dir, as_of)
    test = spark.read.parquet(split_path(spark, source_dir, as_of)).where("split = 'test'")
    path = job_path(spark, source_dir, "feature_importance", f"as_of={as_date(as_of).isoformat()}")
    return feature_importance(model, test, path, seed)


def _form_row(changed: Column | None = None, value: Column | None = None) -> list[Column]:
    """The form's default customer, with one feature set to a value."""
    columns = []
    for f in FEATURES:
        kind = "double" if f in config.DOUBLE_FEATURES else "long"
        default = F.lit(config.FORM_DEFAULTS[f]).cast(kind)
        columns.append((default if changed is None else F.when(changed == f, value.cast(kind)).otherwise(default)).alias(f))
    return columns


def feature_effects(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """How far each value of valid requests alone moves the default customer's churn probability.

    Every distinct value of a feature is scored once.
    """
    spark = inputs.sparkSession
    base = mdl.score_probability(model, spark.range(1).select(*_form_row())).first()["probability"]
    defaults = F.create_map(*[F.lit(x) for f in FEATURES for x in (f, float(config.FORM_DEFAULTS[f]))])
    entered = inputs.where("valid").select("request_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])).alias("e")) \
        .select("request_id", "e.*")
    distinct = entered.select("feature", "value").distinct()
    scored = mdl.score_probability(model, distinct.select(
        F.col("feature"), F.col("value"), *_form_row(F.col("feature"), F.col("value"))))
    return entered.join(scored.select("feature", "value", "probability"), ["feature", "value"]).select(
        "request_id", "feature", "value", defaults[F.col("feature")].alias("default_value"),
        F.lit(base).alias("base_probability"), "probability", (F.col("probability") - F.lit(base)).alias("effect"))


def whatif_feature_effects(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Effects of every value entered in the what-if requests, under the saved model."""
    return feature_effects(saved_model(spark, source_dir, as_of), scoring_inputs(spark, source_dir))


def tier_moves(scores: DataFrame) -> DataFrame:
    """Scored snapshot rows with each customer's tier in the snapshot before, or 'new'."""
    before = F.lag("risk_tier").over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    return scores.withColumn("previous_tier", F.coalesce(before, F.lit("new")))


def risk_tier_migration(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and revenue that move between risk tiers from one month-end snapshot to the next.

    Writes the scores by snapshot date (``snapshot_scores``), and of every snapshot the customers
    who enter the high tier (``high_risk_entries``), replacing earlier ones.
    """
    scores_path, entries_path = (job_path(spark, source_dir, n) for n in ("snapshot_scores", "high_risk_entries"))
    scored = scored_kpis(saved_model(spark, source_dir, as_of), kpi_snapshots_frame(spark, source_dir))
    (scored.select("snapshot_date", "customer_id", "mrr", "probability", "risk_tier")
     .write.mode("overwrite").partitionBy("snapshot_date").parquet(scores_path))
    moves = tier_moves(spark.read.parquet(scores_path))
    (moves.where("risk_tier = 'high' and previous_tier <> 'high'")
     .select("snapshot_date", "customer_id", "mrr", "probability", "previous_tier")
     .write.mode("overwrite").partitionBy("snapshot_date").parquet(entries_path))
    return moves.groupBy("snapshot_date", "previous_tier", "risk_tier").agg(
        F.count("*").alias("customers"), F.sum("mrr").alias("total_mrr"))


# Weights of the three parts of the health score, and the days without use that halve its recency part.
HEALTH_WEIGHTS = {"usage_score": 40, "recency_score": 30, "support_score": 30}
RECENCY_HALF_LIFE = 30
HEALTHY, AT_RISK = 60, 40


def health_scores(kpis: DataFrame) -> DataFrame:
    """One score from 0 to 100 per customer out of three parts, each between 0 and 1.

    usage_score    x / (x + m), x the minutes per day under contract and m their mean over the
                   customer's plan: half for average use, near 1 for several times that
    recency_score  halves with every 30 days since the last use; 0 without any
    support_score  1 / (1 + t + c), t the tickets of the last 30 days, c the critical share of all

    health_score is 40, 30 and 30 times the parts.  From 60 a customer is 'healthy', below 40 'at_risk',
    between them 'watch'.
    """
    per_day = F.greatest("total_minutes", F.lit(0)) / F.greatest(F.coalesce("customer_tenure_days", F.lit(1)), F.lit(1))
    rows = kpis.withColumn("_per_day", per_day)
    plans = rows.groupBy("plan").agg(F.avg("_per_day").alias("_mean"))
    idle = F.greatest("days_since_last_login", F.lit(0))
    parts = {
        "usage_score": F.coalesce(F.try_divide("_per_day", F.col("_per_day") + F.col("_mean")), F.lit(0.0)),
        "recency_score": F.when(F.col("total_logins") == 0, 0.0).otherwise(F.pow(F.lit(0.5), idle / RECENCY_HALF_LIFE)),
        "support_score": 1 / (1 + F.col("tickets_last_30d") + F.col("critical_ticket_ratio")),
    }
    scored = rows.join(F.broadcast(plans), "plan").withColumns(parts)  # a row per plan
    total = sum(weight * F.col(part) for part, weight in HEALTH_WEIGHTS.items())
    band = F.when(total >= HEALTHY, "healthy").when(total < AT_RISK, "at_risk").otherwise("watch")
    return scored.select("customer_id", "plan", "mrr", *parts, total.alias("health_score"), band.alias("health_band"))


def customer_health_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health score of every customer as of a date."""
    return health_scores(customer_kpis_from_source(spark, source_dir, as_of))
