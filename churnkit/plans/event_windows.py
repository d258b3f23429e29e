"""Product use in the weeks around a customer's decision or a critical bug.

Usage is summed per customer and day before any join.  Days are then matched by equality, so no
customer's events are paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.plans.staging import STAGED_CTES_SQL, staged_tables
from churnkit.schemas import RAW_CHURN_DATES, RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw

LABEL = config.LABEL


def daily_usage(usage: DataFrame) -> DataFrame:
    """Minutes of each customer and day with a usage row; 0 if no row of the day has any."""
    return usage.groupBy("customer_id", F.col("log_date").alias("day")).agg(
        F.coalesce(F.sum("minutes_on_feature"), F.lit(0)).cast("long").alias("minutes"))


def activity_by_week(decided: DataFrame, usage: DataFrame, tickets: DataFrame, weeks: int) -> DataFrame:
    """Use and tickets per week before the reference date, by churn status.

    ``decided`` has customer_id, churn_status, contract_date and reference_date.  A customer counts
    in the weeks that lie wholly under contract.
    """
    known = F.least(F.lit(weeks), F.floor(F.date_diff("reference_date", "contract_date") / 7)).cast("int")
    decided = decided.where("contract_date is not null and reference_date is not null") \
        .withColumn("known", known).where("known >= 1")
    customers = decided.groupBy(LABEL, "known").count().select(
        LABEL, "count", F.explode(F.sequence(F.lit(1), "known")).alias("weeks_before")) \
        .groupBy(LABEL, "weeks_before").agg(F.sum("count").alias("customers"))

    def before(events: DataFrame) -> DataFrame:
        week = F.ceil(F.date_diff("reference_date", "day") / 7).cast("int")
        return events.join(decided, "customer_id").withColumn("weeks_before", week) \
            .where((F.col("weeks_before") >= 1) & (F.col("weeks_before") <= F.col("known")))

    used = before(daily_usage(usage)).groupBy("customer_id", LABEL, "weeks_before").agg(F.sum("minutes").alias("minutes")) \
        .groupBy(LABEL, "weeks_before").agg(F.count("*").alias("active"), F.sum("minutes").alias("minutes"))
    opened = before(tickets.groupBy("customer_id", F.col("opened_at").alias("day")).agg(F.count("*").alias("tickets"))) \
        .groupBy(LABEL, "weeks_before").agg(F.sum("tickets").alias("tickets"))

    def mean(total: str):
        return F.coalesce(total, F.lit(0)) / F.col("customers")

    return customers.join(used, [LABEL, "weeks_before"], "left").join(opened, [LABEL, "weeks_before"], "left").select(
        F.col(LABEL).cast("long").alias(LABEL), "weeks_before", "customers", (100 * mean("active")).alias("active_pct"),
        mean("minutes").alias("avg_minutes"), mean("tickets").alias("avg_tickets"))


def activity_before_decision(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """Use and tickets week by week before customers gave notice, next to those before a renewal."""
    staged = staged_tables(spark, source_dir)
    dates = read_raw(spark, source_dir, RAW_CHURN_DATES).select(
        F.col("id_cliente").alias("customer_id"), F.col("data_referencia").alias("reference_date"))
    decided = staged[RAW_CUSTOMERS].select("customer_id", "contract_date").join(
        staged[RAW_LABELS].where(F.col(LABEL).isNotNull()), "customer_id").join(
        dates.where(F.col("reference_date") <= F.lit(as_date(as_of))), "customer_id")
    return activity_by_week(decided, staged[RAW_USAGE], staged[RAW_TICKETS], weeks)


def usage_around(tickets: DataFrame, usage: DataFrame, days: int) -> DataFrame:
    """Minutes and active days in the days before and after each ticket's opening day."""
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    around = tickets.select("customer_id", "opened_at").distinct().select("*", F.explode(offsets).alias("offset")) \
        .withColumn("day", F.date_add("opened_at", F.col("offset")))
    early = F.col("offset") < 0
    sums = around.join(daily_usage(usage), ["customer_id", "day"]).groupBy("customer_id", "opened_at").agg(
        F.sum(F.when(early, F.col("minutes"))).alias("minutes_before"), F.sum(F.when(~early, F.col("minutes"))).alias("minutes_after"),
        F.count_if(early).alias("active_days_before"), F.count_if(~early).alias("active_days_after"))
    measures = [c for c in sums.columns if c not in ("customer_id", "opened_at")]
    change = 100 * (F.col("minutes_after") - F.col("minutes_before")) / F.col("minutes_before")
    return tickets.select("ticket_id", "customer_id", "opened_at").join(sums, ["customer_id", "opened_at"], "left") \
        .fillna(0, measures).select("ticket_id", "customer_id", "opened_at", *measures,
                                    F.when(F.col("minutes_before") > 0, change).alias("change_pct"))


def usage_after_critical_bugs(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """How each critical bug changed its customer's use, from equally long periods before and after.

    Tickets of which a period is not complete, before the contract or after ``as_of``, are left out.
    """
    staged = staged_tables(spark, source_dir)
    critical = (F.col("ticket_type") == config.CRITICAL_TYPE) & (F.col("priority") == config.CRITICAL_PRIORITY)
    complete = F.date_add("opened_at", days) <= F.lit(as_date(as_of))
    tickets = staged[RAW_TICKETS].where(critical & complete).join(
        staged[RAW_CUSTOMERS].select("customer_id", "contract_date"), "customer_id") \
        .where(F.col("contract_date") <= F.date_sub("opened_at", days))
    return usage_around(tickets, staged[RAW_USAGE], days)


# Reference SQL (DuckDB): every event compared with the bounds of its period.
ACTIVITY_BEFORE_DECISION_SQL = f"""WITH {STAGED_CTES_SQL},
w AS (SELECT c.customer_id, l.churn_status, k::INTEGER AS weeks_before, (r.data_referencia - 7 * k::INTEGER) AS day
      FROM stg_customers c JOIN stg_labels l USING (customer_id) JOIN raw_churn_datas r ON r.id_cliente = c.customer_id,
           range(1, 13) AS g(k)
      WHERE r.data_referencia <= DATE '{DEFAULT_AS_OF}' AND c.contract_date <= r.data_referencia - 7 * k::INTEGER),
m AS (SELECT w.*, (SELECT count(*) FROM stg_usage u WHERE u.customer_id = w.customer_id AND log_date BETWEEN day AND day + 6) AS n,
             (SELECT sum(minutes_on_feature) FROM stg_usage u
              WHERE u.customer_id = w.customer_id AND log_date BETWEEN day AND day + 6) AS minutes,
             (SELECT count(*) FROM stg_tickets t WHERE t.customer_id = w.customer_id AND opened_at BETWEEN day AND day + 6) AS tickets
      FROM w)
SELECT churn_status::BIGINT AS churn_status, weeks_before, count(*) AS customers, 100.0 * count(*) FILTER (n > 0) / count(*) AS active_pct,
       (coalesce(sum(minutes), 0) / count(*))::DOUBLE AS avg_minutes, (sum(tickets) / count(*))::DOUBLE AS avg_tickets
FROM m GROUP BY ALL"""

USAGE_AFTER_CRITICAL_BUGS_SQL = f"""WITH {STAGED_CTES_SQL},
t AS (SELECT ticket_id, customer_id, opened_at FROM stg_tickets JOIN stg_customers USING (customer_id)
      WHERE ticket_type = 'bug' AND priority = 'Alta' AND contract_date <= opened_at - 14
        AND opened_at + 14 <= DATE '{DEFAULT_AS_OF}'),
m AS (SELECT t.*, coalesce(sum(minutes_on_feature) FILTER (log_date < opened_at), 0)::BIGINT AS minutes_before,
             coalesce(sum(minutes_on_feature) FILTER (log_date > opened_at), 0)::BIGINT AS minutes_after,
             count(DISTINCT log_date) FILTER (log_date < opened_at) AS active_days_before,
             count(DISTINCT log_date) FILTER (log_date > opened_at) AS active_days_after
      FROM t LEFT JOIN stg_usage u ON u.customer_id = t.customer_id AND log_date BETWEEN opened_at - 14 AND opened_at + 14
      GROUP BY ALL)
SELECT *, CASE WHEN minutes_before > 0 THEN 100.0 * (minutes_after - minutes_before) / minutes_before END AS change_pct FROM m"""
