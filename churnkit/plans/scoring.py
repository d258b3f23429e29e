"""Scoring jobs: customers and what-if requests into risk tiers, and reports on them.

Scoring is a projection through the saved model: no shuffle, one pass.  It never trains; without
a saved model it fails.  Reports over the scores carry the KPI columns through the projection.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.operators import model as mdl
from churnkit.operators.ranking import top_k
from churnkit.operators.scoring import risk_tiers
from churnkit.operators.scoring import scoring_inputs as scoring_inputs_frame
from churnkit.operators.stats import rate_by_group
from churnkit.plans.eda import validate_customer_kpis_frame
from churnkit.plans.kpis import customer_kpis_from_source, write_customer_kpis
from churnkit.plans.staging import STAGED_VIEW_NAMES, staged_tables
from churnkit.plans.training import model_path, saved_model, train_churn_model
from churnkit.schemas import SCORE_REQUESTS
from churnkit.session import job_path
from churnkit.sources.raw import read_raw, scan_source, table_location

LABEL = config.LABEL
SCORE_COLUMNS = ["customer_id", "probability", "risk_tier", "recommended_action"]
REQUEST_SCORE_COLUMNS = ["request_id", "valid", "probability", "risk_tier", "recommended_action"]


def scored_kpis(model: PipelineModel, kpis: DataFrame) -> DataFrame:
    """KPI rows as they are, with probability, tier and action (NULL features count as 0)."""
    inputs = scoring_inputs_frame(kpis, keep=[F.struct("*").alias("kpi")])
    return risk_tiers(mdl.score_probability(model, inputs)).select("kpi.*", *SCORE_COLUMNS[1:])


def score_customers_frame(model: PipelineModel, kpis: DataFrame) -> DataFrame:
    """Probability, tier and action for every KPI row."""
    return scored_kpis(model, kpis).select(*SCORE_COLUMNS)


def write_scores(spark: SparkSession, source_dir: str, scores: DataFrame, as_of) -> DataFrame:
    path = job_path(spark, source_dir, "customer_scores", f"as_of={as_date(as_of).isoformat()}")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SCORE_COLUMNS)


def score_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    model_file: str | None = None) -> DataFrame:
    """Score every KPI row with the saved model and write the scores for ``as_of``.

    The model is the one at ``model_file``, or else the one trained for this source and date;
    it is an error if it does not exist.
    """
    model = mdl.load_model(model_file) if model_file else saved_model(spark, source_dir, as_of)
    scores = score_customers_frame(model, customer_kpis_from_source(spark, source_dir, as_of))
    return write_scores(spark, source_dir, scores, as_of)


def _scores_with_kpis(spark, source_dir, as_of):
    """KPI rows with their scores, scored lazily (the written score table is left alone)."""
    return scored_kpis(saved_model(spark, source_dir, as_of), customer_kpis_from_source(spark, source_dir, as_of))


def at_risk_mrr_by_tier(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, revenue and mean probability per risk tier and plan."""
    joined = _scores_with_kpis(spark, source_dir, as_of)
    return joined.groupBy("risk_tier", "plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("mrr").alias("total_mrr"),
        F.avg("probability").alias("avg_probability"))


def churn_rate_by_risk_tier(spark: SparkSession, source_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Observed churn rate per risk tier among labeled customers."""
    joined = _scores_with_kpis(spark, source_dir, as_of)
    return rate_by_group(joined, ["risk_tier"], LABEL,
                         extra=[F.avg("probability").alias("avg_probability")])


def high_risk_accounts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                       k: int = 500) -> DataFrame:
    """High-risk customers, most revenue first, with the signals behind the risk."""
    joined = _scores_with_kpis(spark, source_dir, as_of).where(F.col("risk_tier") == "high")
    order = [F.desc_nulls_last("mrr"), F.desc("probability"), F.asc("customer_id")]
    cols = ["customer_id", "plan", "mrr", "probability", "days_since_last_login",
            "tickets_last_30d", "recommended_action"]
    return top_k(joined.select(*cols), order, k).select("position", *cols)


def scoring_inputs_of_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (resubmissions are copies), features in model order.

    Features that the table has no column for take the form's default; NULL cells count as 0.
    """
    distinct = requests.dropDuplicates(["request_id"])
    return scoring_inputs_frame(
        distinct, keep=[F.col("request_id"), F.col("solicitado_em").alias("requested_at")],
        defaults=config.FORM_DEFAULTS)


def scoring_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated what-if requests: ten features in order, NULL as 0, negatives flagged."""
    requests = read_raw(spark, source_dir, SCORE_REQUESTS)
    landed = scan_source(spark, table_location(source_dir, SCORE_REQUESTS)).columns
    return scoring_inputs_of_requests(requests.select(*[c for c in requests.columns if c in landed]))


def score_requests_frame(model: PipelineModel, inputs: DataFrame, keep=()) -> DataFrame:
    """Probability, tier and action of valid requests; NULLs for invalid ones."""
    scored = mdl.score_probability(model, inputs)
    valid = F.col("valid")
    tiered = risk_tiers(scored.withColumn(
        "probability", F.when(valid, F.col("probability"))))
    return tiered.select(*REQUEST_SCORE_COLUMNS, *keep)


def score_request_batch(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        model_file: str | None = None) -> DataFrame:
    """Score every distinct what-if request with the saved model."""
    model = mdl.load_model(model_file) if model_file else saved_model(spark, source_dir, as_of)
    return score_requests_frame(model, scoring_inputs(spark, source_dir))


def nightly_churn_refresh(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage, build and validate the KPI table, retrain, score and write every result.

    Each step writes its output for ``as_of``, replacing an earlier run of
    the same date, so a rerun after a stop in any step gives the same
    tables.  Duplicate customer ids in the KPI table stop the run before
    training.
    """
    date_dir = f"as_of={as_date(as_of).isoformat()}"
    written = {}
    for raw_name, staged in staged_tables(spark, source_dir).items():
        path = job_path(spark, source_dir, "staged", STAGED_VIEW_NAMES[raw_name], date_dir)
        staged.write.mode("overwrite").parquet(path)
        written[raw_name] = spark.read.parquet(path)
        written[raw_name].createOrReplaceTempView(STAGED_VIEW_NAMES[raw_name])
    kpis = write_customer_kpis(spark, source_dir, as_of, staged=written)
    report_path = job_path(spark, source_dir, "kpi_validation", date_dir)
    validate_customer_kpis_frame(kpis).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    duplicates = report.where(F.col("check") == "duplicate_customer_id").first()
    if duplicates is not None and duplicates["failing_rows"] > 0:
        raise RuntimeError(f"KPI table has {duplicates['failing_rows']} duplicate customer ids; "
                           "training stopped")
    train_churn_model(spark, source_dir, as_of, kpis=kpis)
    model = mdl.load_model(model_path(spark, source_dir, as_of))
    return write_scores(spark, source_dir, score_customers_frame(model, kpis), as_of)
