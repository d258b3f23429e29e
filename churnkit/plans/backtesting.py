"""Training rows without hindsight, and the churn model tested on later decisions than it learned from.

A label refers to the day on which a customer gave notice or renewed.  Features taken today
describe the customer after that day; these jobs take them from the last monthly snapshot before
it, as they would have been known then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.operators import model as mdl
from churnkit.operators.cleaning import drop_unlabeled, prepare_features
from churnkit.operators.sampling import balanced_weights
from churnkit.plans.snapshots import FIRST_SNAPSHOT, LAST_SNAPSHOT, kpi_snapshots_frame, month_ends
from churnkit.plans.staging import STAGED_CTES_SQL
from churnkit.plans.training import write_training_rows
from churnkit.schemas import RAW_CHURN_DATES
from churnkit.session import job_path
from churnkit.sources.raw import read_raw

LABEL = config.LABEL
POINT_IN_TIME_KEYS = ["customer_id", "snapshot_date", "reference_date"]
TEST_QUARTERS = (dt.date(2025, 1, 1), dt.date(2025, 4, 1))


def latest_before(day: Column, snapshots: list[dt.date]) -> Column:
    """The latest of some dates strictly before a day; NULL if there is none."""
    return F.greatest(F.lit(None), *[F.when(F.lit(snapshot) < day, F.lit(snapshot)) for snapshot in snapshots])


def point_in_time_frame(snapshot_rows: DataFrame, decisions: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Features of each decision (customer_id, reference_date) from the last snapshot before it.

    As the snapshot dates are known, the as-of join is an equality join on customer and date.
    Customers without a label, a date, or a row in that snapshot are left out.
    """
    dated = decisions.withColumn("snapshot_date", latest_before(F.col("reference_date"), snapshots))
    return prepare_features(drop_unlabeled(snapshot_rows.join(dated, ["customer_id", "snapshot_date"])),
                            keep=POINT_IN_TIME_KEYS)


def point_in_time_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labeled customers with their features from the last month end before their decision."""
    decisions = read_raw(spark, source_dir, RAW_CHURN_DATES).select(
        F.col("id_cliente").alias("customer_id"), F.col("data_referencia").alias("reference_date"))
    snapshots = month_ends(FIRST_SNAPSHOT, LAST_SNAPSHOT)
    return point_in_time_frame(kpi_snapshots_frame(spark, source_dir, snapshots), decisions, snapshots)


def _both_classes(rows: DataFrame) -> bool:
    return rows.agg(F.count_distinct(LABEL)).first()[0] == 2


def backtest_quarter(rows: DataFrame, quarter: dt.date, path: str) -> tuple[int, int, int, float | None]:
    """Train on decisions before a quarter, write predictions for the quarter's, and rate them.

    Returns training rows, test rows, churned test rows and the area under the ROC curve, which
    is None if either side lacks a class; the probabilities written are then NULL if nothing
    could be trained.
    """
    end = F.add_months(F.lit(quarter), 3)
    train = rows.where(F.col("reference_date") < F.lit(quarter))
    test = rows.where((F.col("reference_date") >= F.lit(quarter)) & (F.col("reference_date") < end))
    trained = _both_classes(train)
    if trained:
        weights = F.broadcast(balanced_weights(train, LABEL).select(LABEL, "weight"))  # a row per class
        weighted = write_training_rows(train.join(weights, LABEL), f"{path}/training")
        scored = mdl.score_probability(mdl.train_classifier(weighted), test)
    else:
        scored = test.withColumn("probability", F.lit(None).cast("double"))
    (scored.select("customer_id", "reference_date", LABEL, "probability")
     .write.mode("overwrite").parquet(f"{path}/predictions"))
    predictions = rows.sparkSession.read.parquet(f"{path}/predictions")
    counts = predictions.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
    auc = float(mdl.area_under_roc(predictions)) if trained and 0 < counts[1] < counts[0] else None
    return train.count(), *counts, auc


def backtest_churn_model(spark: SparkSession, source_dir: str,
                         quarters: tuple[dt.date, ...] = TEST_QUARTERS) -> DataFrame:
    """How well models trained before each quarter rank the quarter's decisions.

    Each quarter's predictions are written below the work folder, replacing an earlier run's.
    """
    root = job_path(spark, source_dir, "backtest")
    rows = write_training_rows(point_in_time_training_set(spark, source_dir), f"{root}/rows")
    results = [(quarter, *backtest_quarter(rows, quarter, f"{root}/quarter={quarter.isoformat()}"))
               for quarter in quarters]
    return spark.createDataFrame(
        results, "test_quarter date, train_rows long, test_rows long, churned_rows long, test_auc double")


# Reference SQL (DuckDB): each customer's events up to its own snapshot date, summed directly.
POINT_IN_TIME_TRAINING_SET_SQL = f"""WITH {STAGED_CTES_SQL},
snapshots AS (SELECT CAST(range + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
              FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
decided AS (SELECT c.customer_id, c.mrr, c.contract_date, r.data_referencia AS reference_date, l.churn_status,
                   (SELECT max(d) FROM snapshots WHERE d < r.data_referencia) AS snapshot_date
            FROM stg_customers c JOIN raw_churn_datas r ON r.id_cliente = c.customer_id
            JOIN stg_labels l ON l.customer_id = c.customer_id WHERE l.churn_status IS NOT NULL),
rows AS (SELECT * FROM decided WHERE contract_date <= snapshot_date),
t AS (SELECT customer_id, count(ticket_id) AS n,
             count(ticket_id) FILTER (ticket_type = 'bug' AND priority = 'Alta') AS critical,
             count(ticket_id) FILTER (opened_at >= snapshot_date - 30) AS recent
      FROM stg_tickets JOIN rows USING (customer_id) WHERE opened_at <= snapshot_date GROUP BY customer_id),
u AS (SELECT customer_id, count(usage_log_id) AS n, sum(minutes_on_feature) AS minutes,
             avg(minutes_on_feature) AS mean, count(DISTINCT feature_used) AS features, max(log_date) AS last
      FROM stg_usage JOIN rows USING (customer_id) WHERE log_date <= snapshot_date GROUP BY customer_id)
SELECT customer_id, snapshot_date, reference_date, coalesce(mrr, 0) AS mrr,
       date_diff('day', contract_date, snapshot_date)::BIGINT AS customer_tenure_days,
       coalesce(t.n, 0) AS total_tickets, coalesce(t.critical, 0) AS total_critical_tickets,
       coalesce(t.recent, 0) AS tickets_last_30d, coalesce(u.n, 0) AS total_logins,
       coalesce(u.minutes, 0)::BIGINT AS total_minutes, coalesce(u.mean, 0) AS avg_session_minutes,
       coalesce(u.features, 0) AS distinct_features_used,
       coalesce(date_diff('day', u.last, snapshot_date), 9999)::BIGINT AS days_since_last_login,
       churn_status::INTEGER AS churn_status
FROM rows LEFT JOIN t USING (customer_id) LEFT JOIN u USING (customer_id)"""
