"""The per-customer KPI table and the jobs built directly on it.

The KPI table has one row per staged customer (times matching label rows)
with ticket, usage and recency features as of a date.  Event tables are
aggregated per customer before the joins (one partial aggregation and one
exchange each), then three left equi-joins on ``customer_id`` attach them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import as_date
from churnkit.operators.aggregates import ticket_features as ticket_features_frame
from churnkit.operators.aggregates import usage_features as usage_features_frame
from churnkit.operators.cleaning import drop_unlabeled, prepare_features
from churnkit.operators.features import (combined_recency, recency, safe_ratio, tenure_days,
                                         zero_filled)
from churnkit.operators.joins import join_labels, join_ticket_features, join_usage_features
from churnkit.plans.staging import STAGED_CTES_SQL, STAGED_VIEW_NAMES, staged_tables
from churnkit.schemas import KPI_COLUMNS, RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.session import job_path
from churnkit.sources.raw import publish_views


def kpi_columns(as_of) -> list:
    """Final projection of the KPI table over the joined customer rows."""
    login_recency = recency("last_login_date", as_of)
    ticket_recency = recency("last_ticket_date", as_of)
    total_tickets = zero_filled("total_tickets")
    total_logins = zero_filled("total_logins")
    return [
        F.col("customer_id"),
        F.col("company_name"),
        F.col("plan"),
        F.col("mrr"),
        F.col("contract_date"),
        tenure_days("contract_date", as_of).alias("customer_tenure_days"),
        total_tickets.alias("total_tickets"),
        zero_filled("total_critical_tickets").alias("total_critical_tickets"),
        zero_filled("tickets_last_30d").alias("tickets_last_30d"),
        zero_filled("critical_ticket_ratio", "double").alias("critical_ticket_ratio"),
        total_logins.alias("total_logins"),
        zero_filled("total_minutes").alias("total_minutes"),
        zero_filled("avg_session_minutes", "double").alias("avg_session_minutes"),
        zero_filled("distinct_features_used").alias("distinct_features_used"),
        zero_filled("used_financial_features_flag").alias("used_financial_features_flag"),
        login_recency.alias("days_since_last_login"),
        ticket_recency.alias("days_since_last_ticket"),
        combined_recency([login_recency, ticket_recency]).alias("days_since_last_interaction"),
        safe_ratio(total_tickets, total_logins).alias("tickets_per_login"),
        F.col("churn_status").cast("long").alias("churn_status"),
    ]


def customer_kpis(customers: DataFrame, tickets: DataFrame, usage: DataFrame,
                  labels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the KPI table from the four staged relations."""
    tf = ticket_features_frame(tickets, as_of)
    uf = usage_features_frame(usage)
    joined = join_labels(join_usage_features(join_ticket_features(customers, tf), uf), labels)
    return joined.select(*kpi_columns(as_of))


def customer_kpis_from_source(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              publish: bool = False) -> DataFrame:
    """KPI table of a folder of landed raw tables, lazily (nothing written)."""
    staged = staged_tables(spark, source_dir)
    if publish:
        publish_views({STAGED_VIEW_NAMES[k]: v for k, v in staged.items()})
    return customer_kpis(staged[RAW_CUSTOMERS], staged[RAW_TICKETS], staged[RAW_USAGE],
                         staged[RAW_LABELS], as_of)


def kpi_table_path(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> str:
    return job_path(spark, source_dir, "customer_kpis", f"as_of={as_date(as_of).isoformat()}")


def write_customer_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        path: str | None = None,
                        staged: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the KPI table and write it for ``as_of``, replacing an earlier run.

    ``staged`` gives the four staged relations (keyed by raw table name) when
    they are already materialized; otherwise they are staged from the source.
    The write replaces only that date's folder; the table read back from it
    is returned, so later consumers reuse it instead of recomputing it.
    """
    path = path or kpi_table_path(spark, source_dir, as_of)
    if staged is None:
        kpis = customer_kpis_from_source(spark, source_dir, as_of, publish=True)
    else:
        kpis = customer_kpis(staged[RAW_CUSTOMERS], staged[RAW_TICKETS], staged[RAW_USAGE],
                             staged[RAW_LABELS], as_of)
    kpis.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path).select(*KPI_COLUMNS)
    publish_views({"customer_kpis": result})
    return result


def build_customer_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagship job: stage the raw tables, build and write the KPI table for ``as_of``."""
    return write_customer_kpis(spark, source_dir, as_of)


def ticket_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-customer ticket aggregates of the staged tickets."""
    return ticket_features_frame(staged_tables(spark, source_dir)[RAW_TICKETS], as_of)


def usage_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer usage aggregates of the staged usage."""
    return usage_features_frame(staged_tables(spark, source_dir)[RAW_USAGE])


TRAINING_COLUMNS = ["customer_id", *config.MODEL_FEATURES, config.LABEL]


def training_features_frame(kpis: DataFrame) -> DataFrame:
    """Labeled rows, the ten model features in order, NULL as 0, integer label."""
    return prepare_features(drop_unlabeled(kpis, config.LABEL))


def training_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write and return the labeled feature matrix for ``as_of``."""
    path = job_path(spark, source_dir, "training_features",
                    f"as_of={as_date(as_of).isoformat()}")
    features = training_features_frame(customer_kpis_from_source(spark, source_dir, as_of))
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TRAINING_COLUMNS)


# Reference SQL (DuckDB) of the KPI table for the default as-of date.
_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
TICKET_FEATURES_CTE_SQL = f"""
tf AS (
    SELECT customer_id, count(ticket_id) AS total_tickets,
           count(CASE WHEN ticket_type = 'bug' AND priority = 'Alta' THEN ticket_id END)
               AS total_critical_tickets,
           count(CASE WHEN opened_at >= {_AS_OF_SQL} - 30 THEN ticket_id END) AS tickets_last_30d,
           max(opened_at) AS last_ticket_date,
           count(CASE WHEN ticket_type = 'bug' AND priority = 'Alta' THEN ticket_id END)::DOUBLE
               / nullif(count(ticket_id), 0) AS critical_ticket_ratio
    FROM stg_tickets GROUP BY customer_id
)"""
USAGE_FEATURES_CTE_SQL = """
uf AS (
    SELECT customer_id, count(usage_log_id) AS total_logins,
           sum(minutes_on_feature)::BIGINT AS total_minutes,
           avg(minutes_on_feature) AS avg_session_minutes,
           count(DISTINCT feature_used) AS distinct_features_used,
           max(log_date) AS last_login_date,
           max(CASE WHEN feature_used LIKE '%financeiro%' OR feature_used LIKE '%nfe%'
                    THEN 1 ELSE 0 END)::BIGINT AS used_financial_features_flag
    FROM stg_usage GROUP BY customer_id
)"""
KPI_CTES_SQL = f"""{STAGED_CTES_SQL},
{TICKET_FEATURES_CTE_SQL},
{USAGE_FEATURES_CTE_SQL},
customer_kpis AS (
    SELECT c.customer_id, c.company_name, c.plan, c.mrr, c.contract_date,
           date_diff('day', c.contract_date, {_AS_OF_SQL})::BIGINT AS customer_tenure_days,
           coalesce(tf.total_tickets, 0) AS total_tickets,
           coalesce(tf.total_critical_tickets, 0) AS total_critical_tickets,
           coalesce(tf.tickets_last_30d, 0) AS tickets_last_30d,
           coalesce(tf.critical_ticket_ratio, 0) AS critical_ticket_ratio,
           coalesce(uf.total_logins, 0) AS total_logins,
           coalesce(uf.total_minutes, 0) AS total_minutes,
           coalesce(uf.avg_session_minutes, 0) AS avg_session_minutes,
           coalesce(uf.distinct_features_used, 0) AS distinct_features_used,
           coalesce(uf.used_financial_features_flag, 0) AS used_financial_features_flag,
           coalesce(date_diff('day', uf.last_login_date, {_AS_OF_SQL}), 9999)::BIGINT
               AS days_since_last_login,
           coalesce(date_diff('day', tf.last_ticket_date, {_AS_OF_SQL}), 9999)::BIGINT
               AS days_since_last_ticket,
           least(coalesce(date_diff('day', uf.last_login_date, {_AS_OF_SQL}), 9999),
                 coalesce(date_diff('day', tf.last_ticket_date, {_AS_OF_SQL}), 9999))::BIGINT
               AS days_since_last_interaction,
           coalesce(tf.total_tickets, 0)::DOUBLE / nullif(coalesce(uf.total_logins, 0), 0)
               AS tickets_per_login,
           l.churn_status
    FROM stg_customers c
    LEFT JOIN tf ON c.customer_id = tf.customer_id
    LEFT JOIN uf ON c.customer_id = uf.customer_id
    LEFT JOIN stg_labels l ON c.customer_id = l.customer_id
)"""

BUILD_CUSTOMER_KPIS_SQL = f"WITH {KPI_CTES_SQL} SELECT * FROM customer_kpis"
TICKET_FEATURES_SQL = f"""WITH {STAGED_CTES_SQL}, {TICKET_FEATURES_CTE_SQL}
SELECT customer_id, total_tickets, total_critical_tickets, tickets_last_30d, last_ticket_date,
       critical_ticket_ratio FROM tf"""
USAGE_FEATURES_SQL = f"""WITH {STAGED_CTES_SQL}, {USAGE_FEATURES_CTE_SQL}
SELECT * FROM uf"""
TRAINING_FEATURES_SQL = f"""WITH {KPI_CTES_SQL}
SELECT customer_id, coalesce(mrr, 0) AS mrr, coalesce(customer_tenure_days, 0)
       AS customer_tenure_days, total_tickets, total_critical_tickets, tickets_last_30d,
       total_logins, total_minutes, avg_session_minutes, distinct_features_used,
       days_since_last_login, churn_status::INTEGER AS churn_status
FROM customer_kpis WHERE churn_status IS NOT NULL"""
