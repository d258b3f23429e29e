"""How long customers stay: Kaplan-Meier retention curves per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.plans.staging import STAGED_CTES_SQL, stage_customers_frame, stage_labels_frame
from churnkit.schemas import RAW_CHURN_DATES, RAW_CUSTOMERS, RAW_LABELS
from churnkit.sources.raw import read_raw


def retention_curve(durations: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per plan from customers' plan, tenure_days and whether they churned.

    A customer who did not churn is known to have stayed ``tenure_days``, and counts as at risk
    up to then.  Customers are first counted per plan and day, so the windows run over at most
    one row per day of a plan.
    """
    days = durations.groupBy("plan", "tenure_days").agg(
        F.count("*").alias("ended"), F.count_if(F.col("churned")).alias("churned"))
    by_day = Window.partitionBy("plan").orderBy("tenure_days")
    from_here = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("at_risk", F.sum("ended").over(from_here)).where(F.col("churned") > 0)
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("plan", "tenure_days", "at_risk", "churned", stayed.alias("retained_share"))


def retention_curve_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each plan's customers retained after every tenure at which one left."""
    customers = stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))
    labels = stage_labels_frame(read_raw(spark, source_dir, RAW_LABELS)).where("churn_status is not null")
    decided = read_raw(spark, source_dir, RAW_CHURN_DATES).withColumnRenamed("id_cliente", "customer_id")
    tenure = F.datediff("data_referencia", "contract_date").cast("long")
    durations = customers.join(labels, "customer_id").join(decided, "customer_id").select(
        "plan", tenure.alias("tenure_days"), (F.col("churn_status") == 1).alias("churned"))
    return retention_curve(durations.where(F.col("tenure_days") >= 0))


RETENTION_CURVE_BY_PLAN_SQL = f"""WITH {STAGED_CTES_SQL},
d AS (SELECT c.plan, date_diff('day', c.contract_date, r.data_referencia)::BIGINT AS tenure, l.churn_status
      FROM stg_customers c JOIN stg_labels l USING (customer_id)
      JOIN raw_churn_datas r ON r.id_cliente = c.customer_id
      WHERE l.churn_status IS NOT NULL AND r.data_referencia >= c.contract_date),
e AS (SELECT DISTINCT plan, tenure FROM d WHERE churn_status = 1),
n AS (SELECT e.plan, e.tenure AS tenure_days, count(*) AS at_risk,
             count(*) FILTER (d.tenure = e.tenure AND d.churn_status = 1) AS churned
      FROM e JOIN d ON d.plan = e.plan AND d.tenure >= e.tenure GROUP BY ALL)
SELECT *, (SELECT product(1 - m.churned / m.at_risk) FROM n m
           WHERE m.plan = n.plan AND m.tenure_days <= n.tenure_days) AS retained_share FROM n"""
