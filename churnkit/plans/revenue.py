"""Revenue reports over customers' joining and leaving dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start
from churnkit.plans.staging import STAGED_CTES_SQL, stage_customers_frame, stage_labels_frame
from churnkit.schemas import RAW_CHURN_DATES, RAW_CUSTOMERS, RAW_LABELS
from churnkit.sources.raw import read_raw

FIRST_MONTH = dt.date(2024, 7, 1)
LAST_MONTH = dt.date(2025, 6, 1)


def monthly_revenue_movement(spark: SparkSession, source_dir: str, first: dt.date = FIRST_MONTH,
                             last: dt.date = LAST_MONTH) -> DataFrame:
    """Customers and monthly revenue at the start of each month, gained, lost and at its end.

    A customer joins on the contract date and leaves on the label's date if churned; churned
    customers without a usable leaving date are left out.  Customers become one row per joining
    and leaving month, which add up to running totals over a table of months.
    """
    customers = stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))
    labels = stage_labels_frame(read_raw(spark, source_dir, RAW_LABELS)).select("customer_id", "churn_status")
    left_on = read_raw(spark, source_dir, RAW_CHURN_DATES).select(
        F.col("id_cliente").alias("customer_id"), F.col("data_referencia").alias("left_on"))
    churned = F.coalesce(F.col("churn_status") == 1, F.lit(False))
    known = (customers.join(labels, "customer_id", "left").join(left_on, "customer_id", "left")
             .where(F.col("contract_date").isNotNull()
                    & (~churned | F.coalesce(F.col("left_on") >= F.col("contract_date"), F.lit(False)))))
    # Decimals keep the running totals free of rounding; 1e32 and more is no revenue and counts as none.
    mrr = F.coalesce(F.col("mrr").try_cast("decimal(38,6)"), F.lit(0))
    moves = (known.select(mrr.alias("mrr"), F.explode(F.array(
        F.struct(F.lit("new").alias("kind"), month_start("contract_date").alias("month")),
        F.struct(F.lit("lost").alias("kind"), F.when(churned, month_start("left_on")).alias("month")))).alias("e"))
        .where(F.col("e.month") <= F.lit(last)).groupBy("e.month").agg(*[
            f(F.when(F.col("e.kind") == kind, F.col("mrr"))).alias(f"{kind}_{name}")
            for kind in ("new", "lost") for f, name in ((F.count, "customers"), (F.sum, "mrr"))]))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    names = [f"{kind}_{name}" for kind in ("new", "lost") for name in ("customers", "mrr")]
    by_month = moves.join(months, "month", "full").fillna(0, ["new_customers", "lost_customers"]) \
        .withColumns({n: F.coalesce(n, F.lit(0)) for n in names if n.endswith("mrr")})
    until = Window.orderBy("month")  # one row per month
    closing = {n: F.sum(F.col(f"new_{n}") - F.col(f"lost_{n}")).over(until) for n in ("customers", "mrr")}
    totals = by_month.withColumns({f"closing_{n}": c for n, c in closing.items()}).withColumns({
        f"opening_{n}": F.col(f"closing_{n}") - F.col(f"new_{n}") + F.col(f"lost_{n}") for n in closing})
    steps = ("opening", "new", "lost", "closing")
    return totals.where(F.col("month") >= F.lit(first)).select(
        "month", *[F.col(f"{s}_customers").cast("long").alias(f"{s}_customers") for s in steps],
        *[F.col(f"{s}_mrr").cast("double").alias(f"{s}_mrr") for s in steps],
        F.try_divide(100.0 * F.col("lost_customers"), F.col("opening_customers")).alias("churn_rate_pct"),
        F.try_divide(100 * F.col("lost_mrr").cast("double"), F.col("opening_mrr").cast("double"))
        .alias("mrr_churn_rate_pct"))


MONTHLY_REVENUE_MOVEMENT_SQL = f"""WITH {STAGED_CTES_SQL},
c AS (SELECT s.contract_date AS joined, CASE WHEN l.churn_status = 1 THEN d.data_referencia END AS lost,
             coalesce(s.mrr, 0) AS mrr
      FROM stg_customers s LEFT JOIN stg_labels l USING (customer_id)
      LEFT JOIN raw_churn_datas d ON d.id_cliente = s.customer_id
      WHERE s.contract_date IS NOT NULL
        AND (coalesce(l.churn_status, 0) <> 1 OR coalesce(d.data_referencia >= s.contract_date, false))),
m AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH AS DATE) AS next
      FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
f AS (SELECT month, mrr, joined < month AND (lost IS NULL OR lost >= month) AS opening,
             joined >= month AND joined < next AS new, coalesce(lost >= month AND lost < next, false) AS gone,
             joined < next AND (lost IS NULL OR lost >= next) AS closing FROM m CROSS JOIN c),
t AS (SELECT month, count(*) FILTER (opening) AS opening_customers, count(*) FILTER (new) AS new_customers,
             count(*) FILTER (gone) AS lost_customers, count(*) FILTER (closing) AS closing_customers,
             coalesce(sum(mrr) FILTER (opening), 0) AS opening_mrr, coalesce(sum(mrr) FILTER (new), 0) AS new_mrr,
             coalesce(sum(mrr) FILTER (gone), 0) AS lost_mrr, coalesce(sum(mrr) FILTER (closing), 0) AS closing_mrr
      FROM f GROUP BY month)
SELECT *, 100.0 * lost_customers / nullif(opening_customers, 0) AS churn_rate_pct,
       100.0 * lost_mrr / nullif(opening_mrr, 0) AS mrr_churn_rate_pct FROM t"""
