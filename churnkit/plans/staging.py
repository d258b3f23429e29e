"""Staging: clean and rename the four raw tables.

``stage_*_frame`` functions take raw DataFrames; ``stage_*`` jobs read a
folder of landed tables and publish the staged relation under its name so
SQL can query it.  Staging is narrow except for ticket deduplication, which
shuffles once on the ticket id after a map-side group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config
from churnkit.functions.text import map_synonyms, parse_decimal_text
from churnkit.operators.cleaning import drop_sentinel, filter_id_pattern, rename_columns
from churnkit.operators.dedup import dedup_keep_first
from churnkit.schemas import (RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE, STAGED_NAMES,
                              STAGED_USAGE_COLUMNS)
from churnkit.sources.raw import publish_views, read_raw


def plan_of(col: str = "plano"):
    """Cleaned plan of raw plan text."""
    return map_synonyms(col, config.PLAN_SYNONYMS, config.PLAN_DEFAULT)


def mrr_of(col: str = "mrr_raw"):
    """Parsed monthly revenue of raw revenue text (NULL when unparseable)."""
    return parse_decimal_text(col, symbol=config.CURRENCY_SYMBOL)


def ticket_type_of(col: str = "tipo_chamado"):
    """Cleaned ticket type of raw type text."""
    return map_synonyms(col, config.TICKET_TYPE_SYNONYMS, config.TICKET_TYPE_DEFAULT)


def stage_customers_frame(raw: DataFrame) -> DataFrame:
    """Drop rows without usable revenue text, clean plan and revenue, rename.

    Rows whose ``mrr_raw`` is NULL or exactly the invalid marker are dropped;
    other unparseable revenue text is kept with a NULL ``mrr``.
    """
    return (drop_sentinel(raw, "mrr_raw", config.MRR_SENTINEL)
            .select(F.col("id_cliente").alias("customer_id"),
                    F.col("nome_empresa").alias("company_name"),
                    plan_of("plano").alias("plan"),
                    mrr_of("mrr_raw").alias("mrr"),
                    F.col("data_contrato").alias("contract_date")))


TICKET_TIE_BREAK = ["data_abertura", "id_cliente", "tipo_chamado", "prioridade", "carregado_em"]


def stage_tickets_frame(raw: DataFrame) -> DataFrame:
    """Keep the earliest row per ticket id, then clean type and priority.

    Earliest by opening date (NULL first), ties broken on the remaining
    columns in code-point order, so the kept row never depends on load order.
    """
    return staged_ticket_columns(dedup_keep_first(raw, ["id_chamado"], TICKET_TIE_BREAK))


def staged_ticket_columns(kept: DataFrame) -> DataFrame:
    """Staged columns of kept raw ticket rows: renamed, type mapped, priority filled."""
    return kept.select(
        F.col("id_chamado").alias("ticket_id"),
        F.col("id_cliente").alias("customer_id"),
        F.col("data_abertura").alias("opened_at"),
        ticket_type_of("tipo_chamado").alias("ticket_type"),
        F.coalesce(F.col("prioridade"), F.lit(config.PRIORITY_DEFAULT)).alias("priority"),
    )


def stage_usage_frame(raw: DataFrame) -> DataFrame:
    """Keep rows whose customer id matches the real-id pattern, renamed."""
    kept = filter_id_pattern(raw, "id_cliente", config.CUSTOMER_ID_PATTERN)
    return rename_columns(kept, STAGED_NAMES[RAW_USAGE]).select(*STAGED_USAGE_COLUMNS)


def stage_labels_frame(raw: DataFrame) -> DataFrame:
    """Rename the label table; nothing is dropped or deduplicated."""
    return rename_columns(raw, STAGED_NAMES[RAW_LABELS])


STAGED_VIEW_NAMES = {
    RAW_CUSTOMERS: "stg_customers",
    RAW_TICKETS: "stg_tickets",
    RAW_USAGE: "stg_usage",
    RAW_LABELS: "stg_labels",
}


def staged_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All four staged relations, lazily, keyed by raw table name."""
    return {
        RAW_CUSTOMERS: stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS)),
        RAW_TICKETS: stage_tickets_frame(read_raw(spark, source_dir, RAW_TICKETS)),
        RAW_USAGE: stage_usage_frame(read_raw(spark, source_dir, RAW_USAGE)),
        RAW_LABELS: stage_labels_frame(read_raw(spark, source_dir, RAW_LABELS)),
    }


def _stage_and_publish(spark: SparkSession, source_dir: str, raw_name: str, fn) -> DataFrame:
    staged = fn(read_raw(spark, source_dir, raw_name))
    publish_views({STAGED_VIEW_NAMES[raw_name]: staged})
    return staged


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers of a landed folder, published as ``stg_customers``."""
    return _stage_and_publish(spark, source_dir, RAW_CUSTOMERS, stage_customers_frame)


def stage_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tickets of a landed folder, published as ``stg_tickets``."""
    return _stage_and_publish(spark, source_dir, RAW_TICKETS, stage_tickets_frame)


def stage_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged usage of a landed folder, published as ``stg_usage``."""
    return _stage_and_publish(spark, source_dir, RAW_USAGE, stage_usage_frame)


def stage_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged labels of a landed folder, published as ``stg_labels``."""
    return _stage_and_publish(spark, source_dir, RAW_LABELS, stage_labels_frame)


# Reference SQL (DuckDB) of the staging rules, over views named like the raw
# tables.  Tests compare the Spark jobs with it; queries built on staging
# start from this prelude.  Edge white space is the Unicode White_Space set.
_EDGE = r"'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'"
_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
PLAN_SQL = (f"CASE WHEN lower(regexp_replace(plano, {_EDGE}, '', 'g')) IN ('basic', 'básico') "
            f"THEN 'basic' WHEN lower(regexp_replace(plano, {_EDGE}, '', 'g')) IN ('pro', 'proo') "
            f"THEN 'pro' WHEN lower(regexp_replace(plano, {_EDGE}, '', 'g')) = 'enterprise' "
            f"THEN 'enterprise' ELSE 'undefined' END")
MRR_TEXT_SQL = "replace(replace(mrr_raw, 'R$ ', ''), ',', '.')"
MRR_SQL = (f"CASE WHEN regexp_full_match({MRR_TEXT_SQL}, {_NUMBER}) "
           f"THEN TRY_CAST({MRR_TEXT_SQL} AS DOUBLE) END")
TICKET_TYPE_SQL = (
    f"CASE WHEN lower(regexp_replace(tipo_chamado, {_EDGE}, '', 'g')) IN "
    f"('bug crítico', 'bug critico', 'bug') THEN 'bug' "
    f"WHEN lower(regexp_replace(tipo_chamado, {_EDGE}, '', 'g')) = 'dúvida' "
    f"THEN 'question' WHEN lower(regexp_replace(tipo_chamado, {_EDGE}, '', 'g')) IN "
    f"('solicitação feature', 'solicitação') THEN 'feature_request' ELSE 'other' END")

STAGED_CTES_SQL = f"""
stg_customers AS (
    SELECT id_cliente AS customer_id, nome_empresa AS company_name, {PLAN_SQL} AS plan,
           {MRR_SQL} AS mrr, data_contrato AS contract_date
    FROM raw_clientes WHERE mrr_raw <> 'Inválido'
),
stg_tickets AS (
    SELECT id_chamado AS ticket_id, id_cliente AS customer_id, data_abertura AS opened_at,
           {TICKET_TYPE_SQL} AS ticket_type, coalesce(prioridade, 'Não Definida') AS priority
    FROM (SELECT *, row_number() OVER (
              PARTITION BY id_chamado
              ORDER BY data_abertura ASC NULLS FIRST, id_cliente ASC NULLS FIRST,
                       tipo_chamado ASC NULLS FIRST, prioridade ASC NULLS FIRST,
                       carregado_em ASC NULLS FIRST) AS rn
          FROM raw_chamados_suporte)
    WHERE rn = 1
),
stg_usage AS (
    SELECT id_log AS usage_log_id, id_cliente AS customer_id, data_log AS log_date,
           feature_usada AS feature_used, minutos_na_feature AS minutes_on_feature
    FROM raw_uso_produto WHERE id_cliente LIKE 'cli_%'
),
stg_labels AS (
    SELECT id_cliente AS customer_id, churn_status FROM raw_churn_target
)"""

STAGE_CUSTOMERS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_customers"
STAGE_TICKETS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_tickets"
STAGE_USAGE_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_usage"
STAGE_LABELS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_labels"
