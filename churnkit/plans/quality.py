"""Data-quality checks of the raw tables and the quarantine of rows staging rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.config import DEFAULT_AS_OF
from churnkit.functions.dates import date_lit
from churnkit.plans.staging import (MRR_SQL, PLAN_SQL, TICKET_TIE_BREAK, TICKET_TYPE_SQL, mrr_of,
                                    plan_of, ticket_type_of)
from churnkit.schemas import RAW_CUSTOMERS, RAW_SCHEMAS, RAW_TICKETS, RAW_USAGE
from churnkit.session import job_path, work_dir
from churnkit.sources.raw import read_raw

_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"


def _rows(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Reshape one row of per-check counts into one row per check."""
    items = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check"),
                               F.col(c).cast("long").alias("failing_rows"))
                      for c in checks])
    return counts.select(F.explode(items).alias("r"), "total_rows").select(
        "r.table_name", "r.check", "r.failing_rows", F.col("total_rows").cast("long"))


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once with its number of copies ``_n`` (partial aggregation).

    Every check is a property of a row's values, so it is counted as a sum
    of ``_n`` over distinct rows; exact copies are ``_n - 1`` per row.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))


def customer_checks(raw: DataFrame) -> DataFrame:
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("plano").isNull(), 1)).alias("plan_null"),
        F.count(F.when(F.col("plano").isNotNull() & (plan_of("plano") == config.PLAN_DEFAULT),
                       1)).alias("plan_unknown"),
        F.count(F.when(F.col("mrr_raw").isNull(), 1)).alias("mrr_null"),
        F.count(F.when(F.col("mrr_raw") == config.MRR_SENTINEL, 1)).alias("mrr_sentinel"),
        F.count(F.when((F.col("mrr_raw") != config.MRR_SENTINEL) & mrr_of("mrr_raw").isNull(),
                       1)).alias("mrr_unparseable"),
        F.count(F.when(F.col("data_contrato").isNull(), 1)).alias("contract_date_null"))
    return _rows(RAW_CUSTOMERS, counts, ["plan_null", "plan_unknown", "mrr_null", "mrr_sentinel",
                                         "mrr_unparseable", "contract_date_null"])


def ticket_checks(raw: DataFrame, as_of) -> DataFrame:
    counts = _distinct_rows(raw).agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.col("_n") - 1).alias("exact_copy"),
        (F.sum("_n") - F.count_distinct("id_chamado")).alias("repeated_id"),
        _count_if(F.col("prioridade").isNull()).alias("priority_null"),
        _count_if(ticket_type_of("tipo_chamado") == config.TICKET_TYPE_DEFAULT).alias("type_other"),
        _count_if(F.col("data_abertura").isNull()).alias("date_null"),
        _count_if(F.col("data_abertura") > date_lit(as_of)).alias("date_future"))
    return _rows(RAW_TICKETS, counts, ["exact_copy", "repeated_id", "priority_null",
                                       "type_other", "date_null", "date_future"])


def usage_checks(raw: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Usage checks; per-id partial counts are joined to the customer ids, not raw rows."""
    kept = F.col("id_cliente").like(config.CUSTOMER_ID_PATTERN)
    per_id = _distinct_rows(raw).groupBy("id_cliente").agg(
        F.sum("_n").alias("n"),
        F.sum(F.col("_n") - 1).alias("copies"),
        _count_if(F.col("minutos_na_feature").isNull()).alias("minutes_null"),
        _count_if(F.col("data_log").isNull()).alias("date_null"),
        _count_if(F.col("data_log") > date_lit(as_of)).alias("date_future"))
    known = customers.select("id_cliente").distinct().withColumn("_known", F.lit(True))
    matched = per_id.join(known, "id_cliente", "left")
    counts = matched.agg(
        F.sum("n").alias("total_rows"),
        F.sum("copies").alias("exact_copy"),
        F.coalesce(F.sum(F.when(~kept | F.col("id_cliente").isNull(), F.col("n"))), F.lit(0))
        .alias("id_pattern"),
        F.coalesce(F.sum(F.when(kept & F.col("_known").isNull(), F.col("n"))), F.lit(0))
        .alias("unknown_customer"),
        F.sum("minutes_null").alias("minutes_null"),
        F.sum("date_null").alias("date_null"),
        F.sum("date_future").alias("date_future"))
    return _rows(RAW_USAGE, counts, ["exact_copy", "id_pattern", "unknown_customer",
                                     "minutes_null", "date_null", "date_future"])


def raw_quality_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows failing each known data-quality check of the raw tables (18 checks)."""
    customers = read_raw(spark, source_dir, RAW_CUSTOMERS)
    return (customer_checks(customers)
            .unionByName(ticket_checks(read_raw(spark, source_dir, RAW_TICKETS), as_of))
            .unionByName(usage_checks(read_raw(spark, source_dir, RAW_USAGE), customers, as_of)))


RAW_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT * FROM raw_clientes), t AS (SELECT * FROM raw_chamados_suporte),
u AS (SELECT * FROM raw_uso_produto),
cn AS (SELECT count(*) AS n FROM c), tn AS (SELECT count(*) AS n FROM t),
un AS (SELECT count(*) AS n FROM u)
SELECT 'raw_clientes' AS table_name, 'plan_null' AS check,
       (SELECT count(*) FROM c WHERE plano IS NULL) AS failing_rows,
       (SELECT n FROM cn) AS total_rows
UNION ALL SELECT 'raw_clientes', 'plan_unknown',
       (SELECT count(*) FROM c WHERE plano IS NOT NULL AND ({PLAN_SQL}) = 'undefined'),
       (SELECT n FROM cn)
UNION ALL SELECT 'raw_clientes', 'mrr_null', (SELECT count(*) FROM c WHERE mrr_raw IS NULL),
       (SELECT n FROM cn)
UNION ALL SELECT 'raw_clientes', 'mrr_sentinel',
       (SELECT count(*) FROM c WHERE mrr_raw = 'Inválido'), (SELECT n FROM cn)
UNION ALL SELECT 'raw_clientes', 'mrr_unparseable',
       (SELECT count(*) FROM c WHERE mrr_raw <> 'Inválido' AND ({MRR_SQL}) IS NULL),
       (SELECT n FROM cn)
UNION ALL SELECT 'raw_clientes', 'contract_date_null',
       (SELECT count(*) FROM c WHERE data_contrato IS NULL), (SELECT n FROM cn)
UNION ALL SELECT 'raw_chamados_suporte', 'exact_copy',
       (SELECT n FROM tn) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)), (SELECT n FROM tn)
UNION ALL SELECT 'raw_chamados_suporte', 'repeated_id',
       (SELECT n FROM tn) - (SELECT count(DISTINCT id_chamado) FROM t), (SELECT n FROM tn)
UNION ALL SELECT 'raw_chamados_suporte', 'priority_null',
       (SELECT count(*) FROM t WHERE prioridade IS NULL), (SELECT n FROM tn)
UNION ALL SELECT 'raw_chamados_suporte', 'type_other',
       (SELECT count(*) FROM t WHERE ({TICKET_TYPE_SQL}) = 'other'), (SELECT n FROM tn)
UNION ALL SELECT 'raw_chamados_suporte', 'date_null',
       (SELECT count(*) FROM t WHERE data_abertura IS NULL), (SELECT n FROM tn)
UNION ALL SELECT 'raw_chamados_suporte', 'date_future',
       (SELECT count(*) FROM t WHERE data_abertura > {_AS_OF_SQL}), (SELECT n FROM tn)
UNION ALL SELECT 'raw_uso_produto', 'exact_copy',
       (SELECT n FROM un) - (SELECT count(*) FROM (SELECT DISTINCT * FROM u)), (SELECT n FROM un)
UNION ALL SELECT 'raw_uso_produto', 'id_pattern',
       (SELECT count(*) FROM u WHERE id_cliente IS NULL OR NOT id_cliente LIKE 'cli_%'),
       (SELECT n FROM un)
UNION ALL SELECT 'raw_uso_produto', 'unknown_customer',
       (SELECT count(*) FROM u WHERE id_cliente LIKE 'cli_%'
            AND id_cliente NOT IN (SELECT id_cliente FROM c WHERE id_cliente IS NOT NULL)),
       (SELECT n FROM un)
UNION ALL SELECT 'raw_uso_produto', 'minutes_null',
       (SELECT count(*) FROM u WHERE minutos_na_feature IS NULL), (SELECT n FROM un)
UNION ALL SELECT 'raw_uso_produto', 'date_null',
       (SELECT count(*) FROM u WHERE data_log IS NULL), (SELECT n FROM un)
UNION ALL SELECT 'raw_uso_produto', 'date_future',
       (SELECT count(*) FROM u WHERE data_log > {_AS_OF_SQL}), (SELECT n FROM un)"""


def rejected_customers(raw: DataFrame) -> DataFrame:
    reason = (F.when(F.col("mrr_raw").isNull(), F.lit("mrr_missing"))
              .when(F.col("mrr_raw") == config.MRR_SENTINEL, F.lit("mrr_invalid")))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rejected_usage(raw: DataFrame) -> DataFrame:
    kept = F.coalesce(F.col("id_cliente").like(config.CUSTOMER_ID_PATTERN), F.lit(False))
    return raw.where(~kept).withColumn("reason", F.lit("customer_id_pattern"))


def rejected_tickets(raw: DataFrame) -> DataFrame:
    """Every raw ticket row except the one staging keeps for its id.

    Rows get a row id; the kept row of each ticket id is the minimum of
    (staging order, row id), found by a partial aggregation, so a ticket id
    repeated millions of times is reduced per map task instead of ranked in
    one task.  Exact copies of the kept row differ only in row id, so which
    copy stays does not change the rejected rows as a bag.  The tagged table
    is checkpointed so both passes see the same row ids.
    """
    work_dir(raw.sparkSession)
    tagged = raw.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    kept = (tagged.groupBy("id_chamado")
            .agg(F.min(F.struct(*TICKET_TIE_BREAK, "_row")).alias("_k"))
            .select(F.col("_k._row").alias("_row")))
    return (tagged.join(kept, "_row", "left_anti").drop("_row")
            .withColumn("reason", F.lit("duplicate_ticket")))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rows staging rejects, whole and with their reason; count them per reason."""
    rejected = {
        RAW_CUSTOMERS: rejected_customers(read_raw(spark, source_dir, RAW_CUSTOMERS)),
        RAW_USAGE: rejected_usage(read_raw(spark, source_dir, RAW_USAGE)),
        RAW_TICKETS: rejected_tickets(read_raw(spark, source_dir, RAW_TICKETS)),
    }
    counts = None
    for table, rows in rejected.items():
        path = job_path(spark, source_dir, "quarantine", table)
        (rows.select(*RAW_SCHEMAS[table].fieldNames(), "reason")
         .write.mode("overwrite").parquet(path))
        per_reason = (spark.read.parquet(path).groupBy("reason")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("source_table"), "reason", "rows"))
        counts = per_reason if counts is None else counts.unionByName(per_reason)
    return counts


QUARANTINE_REJECTED_ROWS_SQL = """
SELECT 'raw_clientes' AS source_table,
       CASE WHEN mrr_raw IS NULL THEN 'mrr_missing' ELSE 'mrr_invalid' END AS reason,
       count(*) AS rows
FROM raw_clientes WHERE mrr_raw IS NULL OR mrr_raw = 'Inválido' GROUP BY 1, 2
UNION ALL
SELECT 'raw_uso_produto', 'customer_id_pattern', count(*) FROM raw_uso_produto
WHERE id_cliente IS NULL OR NOT id_cliente LIKE 'cli_%' HAVING count(*) > 0
UNION ALL
SELECT 'raw_chamados_suporte', 'duplicate_ticket',
       count(*) - count(DISTINCT id_chamado) - max(CASE WHEN id_chamado IS NULL THEN 1 ELSE 0 END)
FROM raw_chamados_suporte
HAVING count(*) - count(DISTINCT id_chamado)
       - max(CASE WHEN id_chamado IS NULL THEN 1 ELSE 0 END) > 0"""
