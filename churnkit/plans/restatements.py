"""How far rows that landed late have changed past KPI snapshots since they were first known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.dates import utc_date
from churnkit.operators.cleaning import filter_id_pattern
from churnkit.plans.snapshots import FIRST_SNAPSHOT, LAST_SNAPSHOT, month_ends
from churnkit.plans.staging import STAGED_CTES_SQL, TICKET_TIE_BREAK, stage_customers_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw

# A snapshot counts as first known once the night's load after its day has landed.
LOAD_DAYS = 1
MEASURES = ("logins", "minutes", "tickets")


def _first_holding(day: Column, snapshots: list[dt.date]) -> Column:
    """Number of the first snapshot on or after a day; the number of snapshots if there is none."""
    before = F.size(F.filter(F.array(*map(F.lit, snapshots)), lambda s: s < day))
    return F.when(day.isNull(), len(snapshots)).otherwise(before)


def _changes(customer: Column, since: Column, sign: int, **measures: Column) -> Column:
    """What a row adds to (or, of what was known then, takes from) its customer from a snapshot on."""
    return F.struct(customer.alias("customer_id"), since.cast("int").alias("since"),
                    *[(sign * measures.get(m, F.lit(0))).cast("long").alias(m) for m in MEASURES])


def usage_changes(usage: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Changes by raw usage rows that the snapshots missed at first; rows in time are dropped in the scan."""
    known = F.date_sub(utc_date("carregado_em"), LOAD_DAYS)
    rows = (filter_id_pattern(usage, "id_cliente", config.CUSTOMER_ID_PATTERN).where("data_log is not null")
            .withColumn("now", _first_holding(F.col("data_log"), snapshots))
            .withColumn("then", _first_holding(F.greatest("data_log", known), snapshots))
            .where("now < then"))
    added = {"logins": F.col("id_log").isNotNull().cast("long"),
             "minutes": F.coalesce("minutos_na_feature", F.lit(0))}
    return rows.select(F.inline(F.array(_changes(F.col("id_cliente"), F.col("now"), 1, **added),
                                        _changes(F.col("id_cliente"), F.col("then"), -1, **added))))


def ticket_changes(tickets: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Changes by tickets, of which the earliest row counts: of all rows now, of those landed then.

    The row that counts for a ticket can change each time rows of it land.
    """
    landed = tickets.groupBy("id_chamado", F.date_sub(utc_date("carregado_em"), LOAD_DAYS).alias("known")).agg(
        F.min(F.struct(*TICKET_TIE_BREAK)).alias("kept"))
    in_order = Window.partitionBy("id_chamado").orderBy("known")
    versions = (landed.withColumn("kept", F.min("kept").over(in_order))
                .withColumn("next", F.lead("known").over(in_order))
                .withColumn("until", _first_holding(F.col("next"), snapshots))
                .withColumn("now", _first_holding(F.col("kept.data_abertura"), snapshots))
                .withColumn("then", F.greatest("now", _first_holding(F.col("known"), snapshots))))
    one, customer = F.lit(1), F.col("kept.id_cliente")
    gone = F.when(F.col("then") < F.col("until"), F.array(
        _changes(customer, F.col("then"), -1, tickets=one), _changes(customer, F.col("until"), 1, tickets=one)))
    stays = F.when(F.col("next").isNull(), F.array(_changes(customer, F.col("now"), 1, tickets=one)))
    return versions.select(F.explode(F.concat(F.coalesce(gone, F.array()), F.coalesce(stays, F.array()))).alias("c")) \
        .select("c.*")


def restatements(customers: DataFrame, tickets: DataFrame, usage: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Per snapshot: its customers, those restated since, and usage and tickets added since.

    ``customers`` is staged, the other two are raw tables with their landing time.  Instead of
    building each snapshot twice, changes are summed per customer and carried forward from the
    snapshot at which they begin; only customers with late rows have any.
    """
    last = len(snapshots) - 1
    forward = F.explode(F.sequence(F.col("since"), F.lit(last))).alias("number")
    present = customers.select("customer_id", _first_holding(F.col("contract_date"), snapshots).alias("joined"))
    counts = (present.groupBy(F.col("joined").alias("since")).count().where(F.col("since") <= last)
              .select("count", forward).groupBy("number").agg(F.sum("count").alias("customers")))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    changed = F.greatest(*[F.abs(m) for m in MEASURES]) > 0
    by_customer = (usage_changes(usage, snapshots).union(ticket_changes(tickets, snapshots))
                   .where(F.col("since") <= last).groupBy("customer_id", "since").agg(*sums).where(changed)
                   .select("customer_id", *MEASURES, forward).groupBy("customer_id", "number").agg(*sums)
                   .where(changed).join(present, "customer_id").where(F.col("joined") <= F.col("number")))
    late = by_customer.groupBy("number").agg(F.count("*").alias("restated"), *sums)
    dates = customers.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, snapshots))).alias("number", "snapshot_date"))
    return dates.join(counts, "number", "left").join(late, "number", "left").select(
        "snapshot_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(name) for c, name in (
            ("customers", "customers"), ("restated", "restated_customers"),
            *((m, f"late_{m}") for m in MEASURES))])


def kpi_restatements_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes to every month-end KPI snapshot since the load that followed it."""
    return restatements(stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS)),
                        read_raw(spark, source_dir, RAW_TICKETS), read_raw(spark, source_dir, RAW_USAGE),
                        month_ends(FIRST_SNAPSHOT, LAST_SNAPSHOT))


# Reference SQL (DuckDB): both versions of every snapshot, built in full and compared.
KPI_RESTATEMENTS_MONTHLY_SQL = f"""WITH {STAGED_CTES_SQL},
s AS (SELECT CAST(range + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
      FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)),
v AS (SELECT d, late FROM s, (VALUES (true), (false)) t(late)),
c AS (SELECT d, customer_id FROM s JOIN stg_customers ON contract_date <= d),
u AS (SELECT d, late, id_cliente AS customer_id, count(id_log) AS logins, coalesce(sum(minutos_na_feature), 0) AS minutes
      FROM v JOIN raw_uso_produto ON data_log <= d AND (late OR CAST(carregado_em AS DATE) <= d + 1)
      WHERE id_cliente LIKE 'cli_%' GROUP BY ALL),
k AS (SELECT d, late, id_cliente, data_abertura, row_number() OVER (
          PARTITION BY d, late, id_chamado ORDER BY data_abertura ASC NULLS FIRST, id_cliente ASC NULLS FIRST,
          tipo_chamado ASC NULLS FIRST, prioridade ASC NULLS FIRST, carregado_em ASC NULLS FIRST) AS rn
      FROM v JOIN raw_chamados_suporte ON late OR CAST(carregado_em AS DATE) <= d + 1),
t AS (SELECT d, late, id_cliente AS customer_id, count(*) AS tickets FROM k
      WHERE rn = 1 AND data_abertura <= d GROUP BY ALL),
b AS (SELECT c.d, c.customer_id,
             coalesce(u1.logins, 0) - coalesce(u0.logins, 0) AS logins,
             coalesce(u1.minutes, 0) - coalesce(u0.minutes, 0) AS minutes,
             coalesce(t1.tickets, 0) - coalesce(t0.tickets, 0) AS tickets
      FROM c LEFT JOIN u u1 ON u1.d = c.d AND u1.customer_id = c.customer_id AND u1.late
      LEFT JOIN u u0 ON u0.d = c.d AND u0.customer_id = c.customer_id AND NOT u0.late
      LEFT JOIN t t1 ON t1.d = c.d AND t1.customer_id = c.customer_id AND t1.late
      LEFT JOIN t t0 ON t0.d = c.d AND t0.customer_id = c.customer_id AND NOT t0.late)
SELECT s.d AS snapshot_date, count(customer_id) AS customers,
       count(*) FILTER (logins <> 0 OR minutes <> 0 OR tickets <> 0) AS restated_customers,
       coalesce(sum(logins), 0)::BIGINT AS late_logins, coalesce(sum(minutes), 0)::BIGINT AS late_minutes,
       coalesce(sum(tickets), 0)::BIGINT AS late_tickets
FROM s LEFT JOIN b ON b.d = s.d GROUP BY s.d"""
