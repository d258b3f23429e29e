"""Exploratory statistics, rates, work lists and validation over the KPI table.

Every job takes the KPI table for an as-of date (built lazily from the
landed tables, so Catalyst prunes what a report does not read) and returns
a small report.  :func:`churn_eda_reports` persists the KPI table once and
writes every exploratory report from that copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date, month_start
from churnkit.operators.cleaning import numeric_columns
from churnkit.operators.ranking import rank_groups, top_k
from churnkit.operators.stats import (approx_quartiles, box_stats, category_distribution,
                                      histograms, label_distribution, profile_columns,
                                      rate_by_group)
from churnkit.plans.kpis import KPI_CTES_SQL, customer_kpis_from_source, write_customer_kpis
from churnkit.plans.reports import mrr_by_plan_frame
from churnkit.session import job_path

LABEL = config.LABEL
FLAG = "used_financial_features_flag"


def _kpis(spark, source_dir, as_of):
    return customer_kpis_from_source(spark, source_dir, as_of)


def feature_columns(kpis: DataFrame) -> list[str]:
    """The numeric KPI features explored: long and double columns but label and flag."""
    return numeric_columns(kpis, exclude=[LABEL, FLAG])


def kpi_column_profile_frame(kpis: DataFrame) -> DataFrame:
    """Column profile of a KPI table without its company name."""
    return profile_columns(kpis.drop("company_name"))


def kpi_column_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Type, rows, NULLs and min/median/max of every KPI column but the company name."""
    return kpi_column_profile_frame(_kpis(spark, source_dir, as_of))


def churn_label_distribution(spark: SparkSession, source_dir: str,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows and share per churn status among labeled KPI rows."""
    return label_distribution(_kpis(spark, source_dir, as_of), LABEL).select(
        LABEL, "customers", "percentage")


def plan_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows and share per cleaned plan, most frequent first."""
    return category_distribution(_kpis(spark, source_dir, as_of), "plan").select(
        "plan", "customers", "percentage", "position")


def kpi_histograms_frame(kpis: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of every numeric KPI feature of a KPI table."""
    return histograms(kpis, feature_columns(kpis), bins)


def kpi_histograms(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   bins: int = 30) -> DataFrame:
    """Thirty equal-width bins per numeric KPI feature, empty bins included."""
    return kpi_histograms_frame(_kpis(spark, source_dir, as_of), bins)


def kpi_box_stats_frame(kpis: DataFrame) -> DataFrame:
    """Box statistics per numeric KPI feature and churn status of the labeled rows."""
    labeled = kpis.where(F.col(LABEL).isNotNull())
    return box_stats(labeled, feature_columns(kpis), LABEL)


def kpi_box_stats(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quartiles, whiskers and outliers per numeric KPI feature and churn status."""
    return kpi_box_stats_frame(_kpis(spark, source_dir, as_of))


def approx_kpi_quartiles_frame(kpis: DataFrame) -> DataFrame:
    """Approximate quartiles per numeric KPI feature and churn status (bounded memory)."""
    return approx_quartiles(kpis.where(F.col(LABEL).isNotNull()), feature_columns(kpis), LABEL)


def approx_kpi_quartiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles per numeric KPI feature and churn status (bounded memory)."""
    return approx_kpi_quartiles_frame(_kpis(spark, source_dir, as_of))


def churn_rate_by_plan_frame(kpis: DataFrame) -> DataFrame:
    """Churn percentage per plan of a KPI table, numbered from the highest."""
    rates = rate_by_group(kpis, ["plan"], LABEL)
    return rank_groups(rates, [F.desc("churn_rate_pct"), F.asc("plan")])


def churn_rate_by_plan(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn percentage per cleaned plan, highest first."""
    return churn_rate_by_plan_frame(_kpis(spark, source_dir, as_of))


def churn_rate_by_segment_frame(kpis: DataFrame) -> DataFrame:
    """Churn percentage per plan and use of the invoicing features, with mean revenue."""
    return rate_by_group(kpis, ["plan", FLAG], LABEL,
                         extra=[F.avg("mrr").alias("avg_mrr")])


def churn_rate_by_segment(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn percentage per plan and use of the invoicing features, with mean revenue."""
    return churn_rate_by_segment_frame(_kpis(spark, source_dir, as_of))


def churn_rate_by_contract_month_frame(kpis: DataFrame) -> DataFrame:
    """Cohorts by contract start month: churn percentage and mean tenure."""
    kpis = kpis.where(F.col("contract_date").isNotNull())
    return rate_by_group(kpis.withColumn("contract_month", month_start("contract_date")),
                         ["contract_month"], LABEL,
                         extra=[F.avg("customer_tenure_days").alias("avg_tenure_days")])


def churn_rate_by_contract_month(spark: SparkSession, source_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohorts by contract start month: churn percentage and mean tenure."""
    return churn_rate_by_contract_month_frame(_kpis(spark, source_dir, as_of))


TENURE_BANDS = ((0, 90, "0-90"), (91, 180, "91-180"), (181, 270, "181-270"))
TENURE_BAND_LAST = "271+"


def tenure_band(col: str = "customer_tenure_days"):
    """Tenure band label of a day count (NULL stays NULL)."""
    c = F.col(col)
    expr = None
    for lo, hi, name in TENURE_BANDS:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(c > TENURE_BANDS[-1][1], F.lit(TENURE_BAND_LAST))


def churn_rate_by_tenure_band(spark: SparkSession, source_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn percentage and mean revenue per tenure band of labeled customers.

    Bands are 0-90, 91-180, 181-270 and 271+ days since the contract start;
    rows without a label or a tenure (or with a negative one) are left out.
    """
    kpis = _kpis(spark, source_dir, as_of).withColumn("tenure_band", tenure_band())
    return rate_by_group(kpis.where(F.col("tenure_band").isNotNull()), ["tenure_band"], LABEL,
                         extra=[F.avg("mrr").alias("avg_mrr")])


def top_customers_by_minutes_frame(kpis: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the most minutes of product use."""
    kpis = kpis.select("customer_id", "plan", "total_minutes", "total_logins")
    return top_k(kpis, [F.desc("total_minutes"), F.asc("customer_id")], k).select(
        "position", "customer_id", "plan", "total_minutes", "total_logins")


def top_customers_by_minutes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             k: int = 100) -> DataFrame:
    """The k customers with the most minutes of product use."""
    return top_customers_by_minutes_frame(_kpis(spark, source_dir, as_of), k)


def top_recent_ticket_customers_frame(kpis: DataFrame, k: int = 50) -> DataFrame:
    """The k customers with the most tickets in the recent window, for triage."""
    kpis = (kpis.where(F.col("tickets_last_30d") > 0)
            .select("customer_id", "plan", "tickets_last_30d", "total_critical_tickets",
                    "total_tickets"))
    order = [F.desc("tickets_last_30d"), F.desc("total_critical_tickets"), F.asc("customer_id")]
    return top_k(kpis, order, k).select("position", "customer_id", "plan", "tickets_last_30d",
                                        "total_critical_tickets", "total_tickets")


def top_recent_ticket_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                k: int = 50) -> DataFrame:
    """The k customers with the most tickets in the recent window, for triage."""
    return top_recent_ticket_customers_frame(_kpis(spark, source_dir, as_of), k)


def dormant_customers_frame(kpis: DataFrame, min_days: int = 30) -> DataFrame:
    """Customers without product use for at least ``min_days`` (never-users included)."""
    return (kpis.where(F.col("days_since_last_login") >= F.lit(min_days))
            .select("customer_id", "plan", "mrr", "days_since_last_login",
                    "days_since_last_ticket", "total_logins",
                    (F.col("total_logins") == 0).alias("never_used")))


def dormant_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      min_days: int = 30) -> DataFrame:
    """Customers without product use for at least ``min_days`` (never-users included)."""
    return dormant_customers_frame(_kpis(spark, source_dir, as_of), min_days)


def kpi_checks() -> list:
    """(name, failing-row condition) of each KPI check; duplicates are counted apart."""
    return [
        ("duplicate_customer_id", None),
        ("mrr_null", F.col("mrr").isNull()),
        ("plan_undefined", F.col("plan") == F.lit(config.PLAN_DEFAULT)),
        ("tenure_null", F.col("customer_tenure_days").isNull()),
        ("label_null", F.col(LABEL).isNull()),
        ("tickets_per_login_null", F.col("tickets_per_login").isNull()),
        ("negative_days_since_last_login", F.col("days_since_last_login") < 0),
        ("negative_days_since_last_ticket", F.col("days_since_last_ticket") < 0),
        ("no_activity", (F.col("total_tickets") == 0) & (F.col("total_logins") == 0)),
        ("critical_exceeds_total", (F.col("total_critical_tickets") > F.col("total_tickets"))
         | (F.col("tickets_last_30d") > F.col("total_tickets"))),
    ]


def validate_customer_kpis_frame(kpis: DataFrame) -> DataFrame:
    """One row per check with failing and total rows, computed in one pass."""
    checks = kpi_checks()
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, (name, cond) in enumerate(checks):
        expr = (F.count(F.lit(1)) - F.count_distinct("customer_id") if cond is None
                else F.count(F.when(cond, F.lit(1))))
        aggs.append(expr.alias(f"c{i}"))
    counts = kpis.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("check"),
                              F.col(f"c{i}").cast("long").alias("failing_rows"))
                     for i, (name, _) in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r"), "total_rows").select(
        "r.check", "r.failing_rows", "total_rows")


def validate_customer_kpis(spark: SparkSession, source_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count KPI rows breaking each expected property, before training and scoring."""
    return validate_customer_kpis_frame(_kpis(spark, source_dir, as_of))


def eda_report_frames(kpis: DataFrame) -> dict[str, DataFrame]:
    """Every exploratory report of one KPI table, keyed by report name."""
    return {
        "kpi_column_profile": kpi_column_profile_frame(kpis),
        "churn_label_distribution": label_distribution(kpis, LABEL),
        "plan_distribution": category_distribution(kpis, "plan"),
        "kpi_histograms": kpi_histograms_frame(kpis),
        "kpi_box_stats": kpi_box_stats_frame(kpis),
        "churn_rate_by_plan": churn_rate_by_plan_frame(kpis),
    }


def write_reports(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each report below a folder, replacing an earlier one, and return them read back."""
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(f"{root}/{name}")
    return {name: frame.sparkSession.read.schema(frame.schema).parquet(f"{root}/{name}") for name, frame in frames.items()}


def churn_eda_reports(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every exploratory report of the KPI table; return report names and row counts.

    The KPI table is written once and all reports read that copy, instead of
    each recomputing the staging and the joins.
    """
    kpis = write_customer_kpis(spark, source_dir, as_of)
    root = job_path(spark, source_dir, "eda_reports", f"as_of={as_date(as_of).isoformat()}")
    reports = write_reports(eda_report_frames(kpis), root)
    counts = [report.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), F.lit(f"{root}/{name}").alias("path"), "rows")
              for name, report in reports.items()]
    return reduce(DataFrame.union, counts)


def customer_report_frames(kpis: DataFrame) -> dict[str, DataFrame]:
    """The reports that account managers work with, from one KPI table, keyed by report name."""
    return {
        "churn_rate_by_segment": churn_rate_by_segment_frame(kpis),
        "churn_rate_by_contract_month": churn_rate_by_contract_month_frame(kpis),
        "mrr_by_plan": mrr_by_plan_frame(kpis),
        "dormant_customers": dormant_customers_frame(kpis),
        "top_customers_by_minutes": top_customers_by_minutes_frame(kpis),
        "top_recent_ticket_customers": top_recent_ticket_customers_frame(kpis),
        "approx_kpi_quartiles": approx_kpi_quartiles_frame(kpis),
    }


def refresh_customer_reports(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             kpis: DataFrame | None = None) -> DataFrame:
    """Write the customer reports for a date from one KPI table; return report names and row counts.

    With ``kpis``, a KPI table saved before, no landed table is read.  The reports lie below the
    work folder in ``customer_reports/as_of=<date>/<report>`` and replace those of an earlier run.
    """
    if kpis is None:
        kpis = write_customer_kpis(spark, source_dir, as_of)
    root = job_path(spark, source_dir, "customer_reports", f"as_of={as_date(as_of).isoformat()}")
    return reduce(DataFrame.union, [
        report.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, report in write_reports(customer_report_frames(kpis), root).items()])


# Reference SQL (DuckDB) of the KPI reports for the default as-of date.
_FEATURES = ["mrr", "customer_tenure_days", "total_tickets", "total_critical_tickets",
             "tickets_last_30d", "critical_ticket_ratio", "total_logins", "total_minutes",
             "avg_session_minutes", "distinct_features_used", "days_since_last_login",
             "days_since_last_ticket", "days_since_last_interaction", "tickets_per_login"]
_CASTS = ", ".join(f"{c}::DOUBLE AS {c}" for c in _FEATURES)
_LONG_VALUES_SQL = f"""long_values AS (
    SELECT churn_status, column_name, value FROM (
        UNPIVOT (SELECT churn_status, {_CASTS} FROM customer_kpis)
        ON {", ".join(_FEATURES)} INTO NAME column_name VALUE value)
    WHERE value IS NOT NULL
)"""

CHURN_LABEL_DISTRIBUTION_SQL = f"""WITH {KPI_CTES_SQL}
SELECT churn_status, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM customer_kpis WHERE churn_status IS NOT NULL GROUP BY churn_status"""

PLAN_DISTRIBUTION_SQL = f"""WITH {KPI_CTES_SQL}
SELECT plan, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS percentage,
       row_number() OVER (ORDER BY count(*) DESC, plan ASC)::INTEGER AS position
FROM customer_kpis GROUP BY plan"""

CHURN_RATE_BY_PLAN_SQL = f"""WITH {KPI_CTES_SQL}
SELECT plan, count(*) AS labeled, count(CASE WHEN churn_status = 1 THEN 1 END) AS churned,
       100.0 * count(CASE WHEN churn_status = 1 THEN 1 END) / count(*) AS churn_rate_pct,
       row_number() OVER (ORDER BY 100.0 * count(CASE WHEN churn_status = 1 THEN 1 END) / count(*)
                          DESC, plan ASC)::INTEGER AS position
FROM customer_kpis WHERE churn_status IS NOT NULL GROUP BY plan"""

CHURN_RATE_BY_SEGMENT_SQL = f"""WITH {KPI_CTES_SQL}
SELECT plan, used_financial_features_flag, count(*) AS labeled,
       count(CASE WHEN churn_status = 1 THEN 1 END) AS churned,
       100.0 * count(CASE WHEN churn_status = 1 THEN 1 END) / count(*) AS churn_rate_pct,
       avg(mrr) AS avg_mrr
FROM customer_kpis WHERE churn_status IS NOT NULL GROUP BY 1, 2"""

CHURN_RATE_BY_CONTRACT_MONTH_SQL = f"""WITH {KPI_CTES_SQL}
SELECT date_trunc('month', contract_date)::DATE AS contract_month, count(*) AS labeled,
       count(CASE WHEN churn_status = 1 THEN 1 END) AS churned,
       100.0 * count(CASE WHEN churn_status = 1 THEN 1 END) / count(*) AS churn_rate_pct,
       avg(customer_tenure_days) AS avg_tenure_days
FROM customer_kpis WHERE churn_status IS NOT NULL AND contract_date IS NOT NULL GROUP BY 1"""

TOP_CUSTOMERS_BY_MINUTES_SQL = f"""WITH {KPI_CTES_SQL}
SELECT row_number() OVER (ORDER BY total_minutes DESC, customer_id ASC)::INTEGER AS position,
       customer_id, plan, total_minutes, total_logins
FROM customer_kpis ORDER BY total_minutes DESC, customer_id ASC LIMIT 100"""

TOP_RECENT_TICKET_CUSTOMERS_SQL = f"""WITH {KPI_CTES_SQL}
SELECT row_number() OVER (ORDER BY tickets_last_30d DESC, total_critical_tickets DESC,
                          customer_id ASC)::INTEGER AS position,
       customer_id, plan, tickets_last_30d, total_critical_tickets, total_tickets
FROM customer_kpis WHERE tickets_last_30d > 0
ORDER BY tickets_last_30d DESC, total_critical_tickets DESC, customer_id ASC LIMIT 50"""

DORMANT_CUSTOMERS_SQL = f"""WITH {KPI_CTES_SQL}
SELECT customer_id, plan, mrr, days_since_last_login, days_since_last_ticket, total_logins,
       total_logins = 0 AS never_used
FROM customer_kpis WHERE days_since_last_login >= 30"""

VALIDATE_CUSTOMER_KPIS_SQL = f"""WITH {KPI_CTES_SQL}
SELECT c.check, c.failing_rows, (SELECT count(*) FROM customer_kpis) AS total_rows FROM (
    SELECT 'duplicate_customer_id' AS check,
           count(*) - count(DISTINCT customer_id) AS failing_rows FROM customer_kpis
    UNION ALL SELECT 'mrr_null', count(*) FILTER (WHERE mrr IS NULL) FROM customer_kpis
    UNION ALL SELECT 'plan_undefined', count(*) FILTER (WHERE plan = 'undefined') FROM customer_kpis
    UNION ALL SELECT 'tenure_null', count(*) FILTER (WHERE customer_tenure_days IS NULL)
        FROM customer_kpis
    UNION ALL SELECT 'label_null', count(*) FILTER (WHERE churn_status IS NULL) FROM customer_kpis
    UNION ALL SELECT 'tickets_per_login_null', count(*) FILTER (WHERE tickets_per_login IS NULL)
        FROM customer_kpis
    UNION ALL SELECT 'negative_days_since_last_login',
        count(*) FILTER (WHERE days_since_last_login < 0) FROM customer_kpis
    UNION ALL SELECT 'negative_days_since_last_ticket',
        count(*) FILTER (WHERE days_since_last_ticket < 0) FROM customer_kpis
    UNION ALL SELECT 'no_activity',
        count(*) FILTER (WHERE total_tickets = 0 AND total_logins = 0) FROM customer_kpis
    UNION ALL SELECT 'critical_exceeds_total',
        count(*) FILTER (WHERE total_critical_tickets > total_tickets
                         OR tickets_last_30d > total_tickets) FROM customer_kpis
) c"""

KPI_HISTOGRAMS_SQL = f"""WITH {KPI_CTES_SQL}, {_LONG_VALUES_SQL},
ranges AS (
    SELECT column_name,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM long_values GROUP BY column_name
),
widths AS (SELECT column_name, lo, (hi - lo) / 30.0 AS w FROM ranges),
binned AS (
    SELECT v.column_name, least(floor((v.value - w.lo) / w.w), 29)::INTEGER AS bin,
           count(*) AS n
    FROM long_values v JOIN widths w USING (column_name) GROUP BY 1, 2
)
SELECT w.column_name, b.bin::INTEGER AS bin, w.lo + b.bin * w.w AS lower,
       w.lo + (b.bin + 1) * w.w AS upper, coalesce(n.n, 0) AS count
FROM widths w CROSS JOIN range(30) AS b(bin)
LEFT JOIN binned n ON n.column_name = w.column_name AND n.bin = b.bin"""

KPI_BOX_STATS_SQL = f"""WITH {KPI_CTES_SQL}, {_LONG_VALUES_SQL},
q AS (
    SELECT column_name, churn_status, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long_values WHERE churn_status IS NOT NULL GROUP BY 1, 2
)
SELECT q.column_name, q.churn_status, q.n, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long_values v ON v.column_name = q.column_name AND v.churn_status = q.churn_status
GROUP BY q.column_name, q.churn_status, q.n, q.q1, q.median, q.q3"""

_PROFILE_COLUMNS = [
    ("customer_id", "string"), ("plan", "string"), ("mrr", "double"), ("contract_date", "date"),
    ("customer_tenure_days", "long"), ("total_tickets", "long"),
    ("total_critical_tickets", "long"), ("tickets_last_30d", "long"),
    ("critical_ticket_ratio", "double"), ("total_logins", "long"), ("total_minutes", "long"),
    ("avg_session_minutes", "double"), ("distinct_features_used", "long"),
    ("used_financial_features_flag", "long"), ("days_since_last_login", "long"),
    ("days_since_last_ticket", "long"), ("days_since_last_interaction", "long"),
    ("tickets_per_login", "double"), ("churn_status", "long"),
]
KPI_COLUMN_PROFILE_SQL = f"""WITH {KPI_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, "
    + (f"min({c})::DOUBLE AS min_value, quantile_cont({c}::DOUBLE, 0.5) AS median_value, "
       f"max({c})::DOUBLE AS max_value" if t in ("long", "double")
       else "NULL::DOUBLE AS min_value, NULL::DOUBLE AS median_value, NULL::DOUBLE AS max_value")
    + " FROM customer_kpis"
    for c, t in _PROFILE_COLUMNS)

CHURN_RATE_BY_TENURE_BAND_SQL = f"""WITH {KPI_CTES_SQL},
banded AS (
    SELECT *, CASE WHEN customer_tenure_days BETWEEN 0 AND 90 THEN '0-90'
                   WHEN customer_tenure_days BETWEEN 91 AND 180 THEN '91-180'
                   WHEN customer_tenure_days BETWEEN 181 AND 270 THEN '181-270'
                   WHEN customer_tenure_days > 270 THEN '271+' END AS tenure_band
    FROM customer_kpis
)
SELECT tenure_band, count(*) AS labeled, count(CASE WHEN churn_status = 1 THEN 1 END) AS churned,
       100.0 * count(CASE WHEN churn_status = 1 THEN 1 END) / count(*) AS churn_rate_pct,
       avg(mrr) AS avg_mrr
FROM banded WHERE churn_status IS NOT NULL AND tenure_band IS NOT NULL GROUP BY tenure_band"""
