"""Operational reports over the staged tables: usage, tickets, revenue and mappings.

Each job reads a folder of landed raw tables, stages what it needs and returns
a report DataFrame.  Event tables are aggregated to customer level (with
map-side partial aggregation, which absorbs hot customers) before any join
with customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import date_lit, month_start, utc_date
from churnkit.operators.aggregates import critical_condition
from churnkit.operators.joins import drop_orphans, orphans
from churnkit.plans.staging import (MRR_SQL, PLAN_SQL, STAGED_CTES_SQL, TICKET_TYPE_SQL, mrr_of,
                                    plan_of, stage_customers_frame, stage_labels_frame,
                                    stage_tickets_frame, stage_usage_frame, ticket_type_of)
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw

_AS_OF_SQL = f"DATE '{config.DEFAULT_AS_OF.isoformat()}'"


def _usage(spark, source_dir):
    return stage_usage_frame(read_raw(spark, source_dir, RAW_USAGE))


def _tickets(spark, source_dir):
    return stage_tickets_frame(read_raw(spark, source_dir, RAW_TICKETS))


def _customers(spark, source_dir):
    return stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))


def _minutes_total():
    return F.coalesce(F.sum("minutes_on_feature"), F.lit(0).cast("long"))


# ---------------------------------------------------------------- usage


def daily_usage_activity_frame(usage: DataFrame) -> DataFrame:
    """Per log date: usage rows, distinct active customers and minutes."""
    return (usage.where(F.col("log_date").isNotNull()).groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.count_distinct("customer_id").alias("active_customers"),
                 _minutes_total().alias("total_minutes")))


def daily_usage_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily product activity of the staged usage, repeated rows counted each time."""
    return daily_usage_activity_frame(_usage(spark, source_dir))


DAILY_USAGE_ACTIVITY_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT log_date, count(*) AS usage_rows, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(minutes_on_feature), 0)::BIGINT AS total_minutes
FROM stg_usage WHERE log_date IS NOT NULL GROUP BY log_date"""


def approx_daily_active_customers(spark: SparkSession, source_dir: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """Daily rows and a HyperLogLog++ estimate of distinct active customers.

    The sketch has fixed size per day and merges across partitions, so the
    estimate needs no shuffle of customer ids; at a relative standard error
    of 1% it stays well inside 5% of the exact count.
    """
    usage = _usage(spark, source_dir)
    return (usage.where(F.col("log_date").isNotNull()).groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.greatest(F.approx_count_distinct("customer_id", relative_error),
                            F.lit(1)).cast("long").alias("active_customers_approx")))


def monthly_usage_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly usage history of known customers: rows, active days, minutes, features."""
    usage = drop_orphans(_usage(spark, source_dir), _customers(spark, source_dir))
    return (usage.where(F.col("log_date").isNotNull())
            .groupBy("customer_id", month_start("log_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("usage_rows"),
                 F.count_distinct("log_date").alias("active_days"),
                 _minutes_total().alias("total_minutes"),
                 F.count_distinct("feature_used").alias("distinct_features")))


MONTHLY_USAGE_BY_CUSTOMER_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT customer_id, date_trunc('month', log_date)::DATE AS month, count(*) AS usage_rows,
       count(DISTINCT log_date) AS active_days,
       coalesce(sum(minutes_on_feature), 0)::BIGINT AS total_minutes,
       count(DISTINCT feature_used) AS distinct_features
FROM stg_usage
WHERE log_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM stg_customers)
GROUP BY 1, 2"""


def usage_trend_by_customer(spark: SparkSession, source_dir: str,
                            drop_share: float = 0.5) -> DataFrame:
    """Month-over-month change in each known customer's usage, flagging sharp drops.

    From the monthly usage history: the previous calendar month's usage rows
    and minutes (0 when the customer had none that month), the change in
    rows as a percentage (NULL without a previous month), and ``sharp_drop``
    when rows fell by at least ``drop_share``.  The window is partitioned by
    customer and holds one row per active month, so no customer is hot.
    """
    monthly = monthly_usage_by_customer(spark, source_dir)
    w = Window.partitionBy("customer_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    is_prev = prev_month == F.add_months(F.col("month"), -1)
    prev_rows = F.when(is_prev, F.lag("usage_rows").over(w)).otherwise(F.lit(0)).cast("long")
    prev_minutes = F.when(is_prev, F.lag("total_minutes").over(w)).otherwise(F.lit(0)).cast("long")
    trend = (monthly.withColumn("prev_usage_rows", prev_rows)
             .withColumn("prev_total_minutes", prev_minutes)
             .withColumn("rows_change_pct", F.when(
                 F.col("prev_usage_rows") > 0,
                 F.lit(100.0) * (F.col("usage_rows") - F.col("prev_usage_rows"))
                 / F.col("prev_usage_rows"))))
    return trend.select(
        "customer_id", "month", "usage_rows", "prev_usage_rows", "total_minutes",
        "prev_total_minutes", "rows_change_pct",
        F.coalesce(F.col("rows_change_pct") <= F.lit(-100.0 * drop_share), F.lit(False))
        .alias("sharp_drop"))


USAGE_TREND_BY_CUSTOMER_SQL = f"""WITH {STAGED_CTES_SQL},
m0 AS (
    SELECT customer_id, date_trunc('month', log_date)::DATE AS month, count(*) AS usage_rows,
           coalesce(sum(minutes_on_feature), 0)::BIGINT AS total_minutes
    FROM stg_usage
    WHERE log_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM stg_customers)
    GROUP BY 1, 2
),
m AS (
    SELECT *, lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS pm,
           lag(usage_rows) OVER (PARTITION BY customer_id ORDER BY month) AS pr,
           lag(total_minutes) OVER (PARTITION BY customer_id ORDER BY month) AS pmin
    FROM m0
),
t AS (
    SELECT customer_id, month, usage_rows,
           CASE WHEN pm = month - INTERVAL 1 MONTH THEN pr ELSE 0 END AS prev_usage_rows,
           total_minutes,
           CASE WHEN pm = month - INTERVAL 1 MONTH THEN pmin ELSE 0 END AS prev_total_minutes
    FROM m
)
SELECT *, CASE WHEN prev_usage_rows > 0
               THEN 100.0 * (usage_rows - prev_usage_rows) / prev_usage_rows END
              AS rows_change_pct,
       coalesce(CASE WHEN prev_usage_rows > 0
                     THEN 100.0 * (usage_rows - prev_usage_rows) / prev_usage_rows END <= -50.0,
                false) AS sharp_drop
FROM t"""


def feature_adoption_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each plan's customers using each feature, with usage volume.

    Usage is first reduced to one row per (customer, feature), so the join
    with customers sees at most customers x features rows.
    """
    customers = _customers(spark, source_dir)
    per_customer = (_usage(spark, source_dir).where(F.col("feature_used").isNotNull())
                    .groupBy("customer_id", "feature_used")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.sum("minutes_on_feature").alias("minutes")))
    plan_sizes = customers.groupBy("plan").agg(F.count(F.lit(1)).alias("plan_customers"))
    matched = per_customer.join(customers.select("customer_id", "plan"), "customer_id")
    per_plan = matched.groupBy("plan", "feature_used").agg(
        F.count(F.lit(1)).alias("customers_using"),
        F.sum("rows").alias("usage_rows"),
        F.coalesce(F.sum("minutes"), F.lit(0).cast("long")).alias("total_minutes"))
    return (per_plan.join(plan_sizes, "plan")
            .select("plan", "feature_used", "plan_customers", "customers_using",
                    (F.lit(100.0) * F.col("customers_using") / F.col("plan_customers"))
                    .alias("adoption_pct"),
                    F.col("usage_rows").cast("long").alias("usage_rows"), "total_minutes"))


FEATURE_ADOPTION_BY_PLAN_SQL = f"""WITH {STAGED_CTES_SQL},
plan_sizes AS (SELECT plan, count(*) AS plan_customers FROM stg_customers GROUP BY plan),
matched AS (
    SELECT c.plan, u.customer_id, u.feature_used, u.minutes_on_feature
    FROM stg_usage u JOIN stg_customers c ON u.customer_id = c.customer_id
    WHERE u.feature_used IS NOT NULL
)
SELECT m.plan, m.feature_used, p.plan_customers,
       count(DISTINCT m.customer_id) AS customers_using,
       100.0 * count(DISTINCT m.customer_id) / p.plan_customers AS adoption_pct,
       count(*) AS usage_rows, coalesce(sum(m.minutes_on_feature), 0)::BIGINT AS total_minutes
FROM matched m JOIN plan_sizes p ON m.plan = p.plan
GROUP BY m.plan, m.feature_used, p.plan_customers"""


def usage_minutes_outliers(spark: SparkSession, source_dir: str,
                           max_minutes: int = 600) -> DataFrame:
    """Staged usage rows whose minutes exceed ``max_minutes`` (NULL never does)."""
    return _usage(spark, source_dir).where(F.col("minutes_on_feature") > F.lit(max_minutes))


USAGE_MINUTES_OUTLIERS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT * FROM stg_usage WHERE minutes_on_feature > 600"""


def drop_orphan_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged usage rows whose customer id equals some staged customer id."""
    return drop_orphans(_usage(spark, source_dir), _customers(spark, source_dir))


DROP_ORPHAN_USAGE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT * FROM stg_usage WHERE customer_id IN (SELECT customer_id FROM stg_customers)"""


def orphan_usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage customer ids that are not staged customers, with volume and date range.

    Usage is aggregated per id first (partial aggregation), then anti-joined
    with the customer ids, so the join sees one row per id.
    """
    per_id = _usage(spark, source_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        _minutes_total().alias("total_minutes"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"))
    return orphans(per_id, _customers(spark, source_dir))


ORPHAN_USAGE_SUMMARY_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT customer_id, count(*) AS usage_rows,
       coalesce(sum(minutes_on_feature), 0)::BIGINT AS total_minutes,
       min(log_date) AS first_log_date, max(log_date) AS last_log_date
FROM stg_usage WHERE customer_id NOT IN (SELECT customer_id FROM stg_customers)
GROUP BY customer_id"""


# ---------------------------------------------------------------- tickets


def ticket_type_mix_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ticket types per plan: tickets, customers, critical and share of the plan."""
    critical = critical_condition()
    per_customer = (_tickets(spark, source_dir).groupBy("customer_id", "ticket_type")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count(F.when(critical, F.lit(1))).alias("n_critical")))
    matched = per_customer.join(_customers(spark, source_dir).select("customer_id", "plan"),
                                "customer_id")
    mix = matched.groupBy("plan", "ticket_type").agg(
        F.sum("n").cast("long").alias("tickets"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("n_critical").cast("long").alias("critical"))
    plan_total = F.sum("tickets").over(Window.partitionBy("plan"))
    return mix.withColumn("share_pct", F.lit(100.0) * F.col("tickets") / plan_total)


TICKET_TYPE_MIX_BY_PLAN_SQL = f"""WITH {STAGED_CTES_SQL},
mix AS (
    SELECT c.plan, t.ticket_type, count(*) AS tickets, count(DISTINCT t.customer_id) AS customers,
           count(CASE WHEN t.ticket_type = 'bug' AND t.priority = 'Alta' THEN 1 END) AS critical
    FROM stg_tickets t JOIN stg_customers c ON t.customer_id = c.customer_id
    GROUP BY 1, 2
)
SELECT plan, ticket_type, tickets, customers, critical,
       100.0 * tickets / sum(tickets) OVER (PARTITION BY plan) AS share_pct
FROM mix"""


def monthly_ticket_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tickets per month and cleaned type: tickets, critical and customers."""
    tickets = _tickets(spark, source_dir).where(F.col("opened_at").isNotNull())
    return (tickets.groupBy(month_start("opened_at").alias("month"), "ticket_type")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count(F.when(critical_condition(), F.lit(1))).alias("critical"),
                 F.count_distinct("customer_id").alias("customers")))


MONTHLY_TICKET_VOLUME_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT date_trunc('month', opened_at)::DATE AS month, ticket_type, count(*) AS tickets,
       count(CASE WHEN ticket_type = 'bug' AND priority = 'Alta' THEN 1 END) AS critical,
       count(DISTINCT customer_id) AS customers
FROM stg_tickets WHERE opened_at IS NOT NULL GROUP BY 1, 2"""


def ticket_type_value_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw ticket type text with its cleaned type and raw row count."""
    raw = read_raw(spark, source_dir, RAW_TICKETS)
    return (raw.groupBy("tipo_chamado").agg(F.count(F.lit(1)).alias("rows"))
            .select("tipo_chamado", ticket_type_of("tipo_chamado").alias("ticket_type"), "rows"))


def plan_value_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw plan text with its cleaned plan and customer row count."""
    raw = read_raw(spark, source_dir, RAW_CUSTOMERS)
    return (raw.groupBy("plano").agg(F.count(F.lit(1)).alias("customers"))
            .select("plano", plan_of("plano").alias("plan"), "customers"))


def duplicate_ticket_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket ids sent more than once: copies, distinct versions, date range, kept type.

    One aggregation per id: the kept version is the minimum of the row as a
    struct in the staging tie-break order (NULLs first), so no second pass or
    join with the staged tickets is needed.
    """
    raw = read_raw(spark, source_dir, RAW_TICKETS)
    cols = raw.columns
    kept = F.min(F.struct("data_abertura", "id_cliente", "tipo_chamado", "prioridade",
                          "carregado_em"))
    report = (raw.groupBy("id_chamado")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_distinct(F.struct(*cols)).alias("distinct_versions"),
                   F.min("data_abertura").alias("first_opened"),
                   F.max("data_abertura").alias("last_opened"),
                   kept.alias("kept"))
              .where(F.col("copies") > 1))
    return report.select("id_chamado", "copies", "distinct_versions",
                         (F.col("distinct_versions") == 1).alias("exact_copies_only"),
                         "first_opened", "last_opened",
                         ticket_type_of(F.col("kept.tipo_chamado")).alias("kept_type"))


# ---------------------------------------------------------------- customers and revenue


def mrr_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers kept by staging whose revenue text does not parse."""
    raw = read_raw(spark, source_dir, RAW_CUSTOMERS)
    return (raw.where((F.col("mrr_raw") != F.lit(config.MRR_SENTINEL)) & mrr_of("mrr_raw").isNull())
            .select("id_cliente", "mrr_raw"))


def mrr_by_plan_frame(customers: DataFrame) -> DataFrame:
    """Per plan: customers, customers with revenue, total, mean and share of revenue."""
    per_plan = customers.groupBy("plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("mrr").alias("with_mrr"),
        F.sum("mrr").alias("total_mrr"),
        F.avg("mrr").alias("avg_mrr"))
    grand = F.sum("total_mrr").over(Window.partitionBy())
    return per_plan.withColumn("share_of_mrr", F.lit(100.0) * F.col("total_mrr") / grand)


def mrr_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue summary per cleaned plan of the staged customers."""
    return mrr_by_plan_frame(_customers(spark, source_dir))


MRR_BY_PLAN_SQL = f"""WITH {STAGED_CTES_SQL},
p AS (SELECT plan, count(*) AS customers, count(mrr) AS with_mrr, sum(mrr) AS total_mrr,
             avg(mrr) AS avg_mrr FROM stg_customers GROUP BY plan)
SELECT *, 100.0 * total_mrr / sum(total_mrr) OVER () AS share_of_mrr FROM p"""


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labeled, unlabeled and churned customers, and labels without a customer.

    Both sides are reduced to one row per id before a single full outer join,
    then one aggregation counts every category.
    """
    customers = _customers(spark, source_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_customer_rows"))
    labels = stage_labels_frame(read_raw(spark, source_dir, RAW_LABELS)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_label_rows"),
        F.max(F.when(F.col("churn_status") == 1, F.lit(1)).otherwise(F.lit(0))).alias("churned"))
    both = customers.join(labels, "customer_id", "full")
    counts = both.agg(
        F.sum(F.when(F.col("n_label_rows").isNotNull(), F.col("n_customer_rows"))).alias("a"),
        F.sum(F.when(F.col("n_label_rows").isNull(), F.col("n_customer_rows"))).alias("b"),
        F.sum(F.when(F.col("n_customer_rows").isNull(), F.col("n_label_rows"))).alias("c"),
        F.sum(F.when(F.col("churned") == 1, F.col("n_customer_rows"))).alias("d"))
    return counts.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("category"),
                   F.coalesce(F.col(c), F.lit(0)).cast("long").alias("customers"))
          for name, c in [("labeled_customers", "a"), ("unlabeled_customers", "b"),
                          ("labels_without_customer", "c"), ("churned_customers", "d")]]))
        .alias("r")).select("r.category", "r.customers")


LABEL_COVERAGE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT 'labeled_customers' AS category,
       (SELECT count(*) FROM stg_customers c
        WHERE EXISTS (SELECT 1 FROM stg_labels l WHERE l.customer_id = c.customer_id)) AS customers
UNION ALL
SELECT 'unlabeled_customers',
       (SELECT count(*) FROM stg_customers c
        WHERE NOT EXISTS (SELECT 1 FROM stg_labels l WHERE l.customer_id = c.customer_id))
UNION ALL
SELECT 'labels_without_customer',
       (SELECT count(*) FROM stg_labels l
        WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE l.customer_id = c.customer_id))
UNION ALL
SELECT 'churned_customers',
       (SELECT count(*) FROM stg_customers c
        WHERE EXISTS (SELECT 1 FROM stg_labels l
                      WHERE l.customer_id = c.customer_id AND l.churn_status = 1))"""


# ---------------------------------------------------------------- raw-table timing


def _raw_events(spark, source_dir):
    usage = read_raw(spark, source_dir, RAW_USAGE).select(
        F.lit(RAW_USAGE).alias("table_name"), F.col("data_log").alias("event_date"),
        "id_cliente", "carregado_em")
    tickets = read_raw(spark, source_dir, RAW_TICKETS).select(
        F.lit(RAW_TICKETS).alias("table_name"), F.col("data_abertura").alias("event_date"),
        "id_cliente", "carregado_em")
    return usage.unionByName(tickets)


def future_dated_events(spark: SparkSession, source_dir: str,
                        as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Raw usage and ticket rows dated after ``as_of``, per table and date."""
    events = _raw_events(spark, source_dir).where(F.col("event_date") > date_lit(as_of))
    return events.groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_cliente").alias("customers"))


FUTURE_DATED_EVENTS_SQL = f"""
SELECT 'raw_uso_produto' AS table_name, data_log AS event_date, count(*) AS rows,
       count(DISTINCT id_cliente) AS customers
FROM raw_uso_produto WHERE data_log > {_AS_OF_SQL} GROUP BY 1, 2
UNION ALL
SELECT 'raw_chamados_suporte', data_abertura, count(*), count(DISTINCT id_cliente)
FROM raw_chamados_suporte WHERE data_abertura > {_AS_OF_SQL} GROUP BY 1, 2"""


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows landed per table and UTC load day, how many late (delay > 1 day), longest delay."""
    events = _raw_events(spark, source_dir).withColumn("load_date", utc_date("carregado_em"))
    delay = F.datediff(F.col("load_date"), F.col("event_date"))
    return events.groupBy("table_name", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 1, F.lit(1))).alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_days"))


LATE_ARRIVING_ROWS_SQL = """
SELECT 'raw_uso_produto' AS table_name, (carregado_em AT TIME ZONE 'UTC')::DATE AS load_date,
       count(*) AS rows,
       count(CASE WHEN date_diff('day', data_log, (carregado_em AT TIME ZONE 'UTC')::DATE) > 1
                  THEN 1 END) AS late_rows,
       max(date_diff('day', data_log, (carregado_em AT TIME ZONE 'UTC')::DATE))::BIGINT
           AS max_delay_days
FROM raw_uso_produto GROUP BY 1, 2
UNION ALL
SELECT 'raw_chamados_suporte', (carregado_em AT TIME ZONE 'UTC')::DATE, count(*),
       count(CASE WHEN date_diff('day', data_abertura, (carregado_em AT TIME ZONE 'UTC')::DATE) > 1
                  THEN 1 END),
       max(date_diff('day', data_abertura, (carregado_em AT TIME ZONE 'UTC')::DATE))::BIGINT
FROM raw_chamados_suporte GROUP BY 1, 2"""

TICKET_TYPE_VALUE_MAP_SQL = f"""
SELECT tipo_chamado, any_value(ticket_type) AS ticket_type, count(*) AS rows
FROM (SELECT tipo_chamado, {TICKET_TYPE_SQL} AS ticket_type FROM raw_chamados_suporte)
GROUP BY tipo_chamado"""

PLAN_VALUE_MAP_SQL = f"""
SELECT plano, any_value(plan) AS plan, count(*) AS customers
FROM (SELECT plano, {PLAN_SQL} AS plan FROM raw_clientes)
GROUP BY plano"""

MRR_PARSE_FAILURES_SQL = f"""
SELECT id_cliente, mrr_raw FROM raw_clientes
WHERE mrr_raw <> 'Inválido' AND ({MRR_SQL}) IS NULL"""

DUPLICATE_TICKET_REPORT_SQL = f"""
WITH kept AS (
    SELECT id_chamado, tipo_chamado FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id_chamado
            ORDER BY data_abertura ASC NULLS FIRST, id_cliente ASC NULLS FIRST,
                     tipo_chamado ASC NULLS FIRST, prioridade ASC NULLS FIRST,
                     carregado_em ASC NULLS FIRST) AS rn
        FROM raw_chamados_suporte) WHERE rn = 1
),
groups AS (
    SELECT id_chamado, count(*) AS copies,
           count(DISTINCT (id_chamado, id_cliente, data_abertura, tipo_chamado, prioridade,
                           carregado_em)) AS distinct_versions,
           min(data_abertura) AS first_opened, max(data_abertura) AS last_opened
    FROM raw_chamados_suporte GROUP BY id_chamado HAVING count(*) > 1
)
SELECT g.id_chamado, g.copies, g.distinct_versions, g.distinct_versions = 1 AS exact_copies_only,
       g.first_opened, g.last_opened,
       (SELECT {TICKET_TYPE_SQL} FROM kept k WHERE k.id_chamado IS NOT DISTINCT FROM g.id_chamado)
           AS kept_type
FROM groups g"""
