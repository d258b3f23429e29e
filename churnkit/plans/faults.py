"""Fault-injection and sampling jobs over the landed raw tables.

Chained fault steps checkpoint their output (to the cluster's checkpoint
folder) so each step's draw reads a fixed table instead of recomputing the
whole chain before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnkit import config
from churnkit.operators import faults
from churnkit.operators.sampling import sample_exact
from churnkit.plans.staging import stage_customers_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_SCHEMAS, RAW_TICKETS, RAW_USAGE
from churnkit.session import work_dir
from churnkit.sources.raw import read_raw

CUSTOMER_KEY = ["id_cliente"]


def _stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate step with a reliable checkpoint."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sample_customers_exact(spark: SparkSession, source_dir: str, fraction=0.1,
                           seed=42) -> DataFrame:
    """Exactly round(fraction * n) raw customers, fixed by seed and customer id."""
    raw = read_raw(spark, source_dir, RAW_CUSTOMERS)
    return sample_exact(raw, fraction, seed, CUSTOMER_KEY, tag="sample_customers")


def inject_plan_nulls(spark: SparkSession, source_dir: str, fraction=0.05, seed=42) -> DataFrame:
    """Raw customers with the plan blanked on an exact share of rows."""
    return faults.inject_nulls(read_raw(spark, source_dir, RAW_CUSTOMERS), "plano", fraction,
                               seed, CUSTOMER_KEY)


def inject_priority_nulls(spark: SparkSession, source_dir: str, fraction=0.10,
                          seed=42) -> DataFrame:
    """Raw tickets with the priority blanked on an exact share of rows (copies counted)."""
    return faults.inject_nulls(read_raw(spark, source_dir, RAW_TICKETS), "prioridade", fraction,
                               seed)


def inject_plan_variants(spark: SparkSession, source_dir: str, fraction=0.10, seed=42,
                         variants: Sequence[str] = faults.PLAN_VARIANTS) -> DataFrame:
    """Raw customers with an exact share of plans overwritten by a misspelled variant."""
    return faults.inject_variants(read_raw(spark, source_dir, RAW_CUSTOMERS), "plano", variants,
                                  fraction, seed, CUSTOMER_KEY)


def inject_ticket_type_variants(spark: SparkSession, source_dir: str, fraction=0.10, seed=42,
                                variants: Sequence[str] = faults.TICKET_TYPE_VARIANTS) -> DataFrame:
    """Raw tickets with an exact share of types overwritten by a misspelled variant."""
    return faults.inject_variants(read_raw(spark, source_dir, RAW_TICKETS), "tipo_chamado",
                                  variants, fraction, seed)


def inject_currency_format(spark: SparkSession, source_dir: str, fraction=0.30,
                           seed=42) -> DataFrame:
    """Staged customers' revenue as text, an exact share in local currency form."""
    staged = stage_customers_frame(read_raw(spark, source_dir, RAW_CUSTOMERS))
    out = faults.inject_currency_format(staged, "mrr", "mrr_text", fraction, seed,
                                        ["customer_id"])
    return out.select("customer_id", "mrr_text")


def inject_mrr_sentinel(spark: SparkSession, source_dir: str, fraction=0.02, seed=42,
                        value: str = config.MRR_SENTINEL) -> DataFrame:
    """Raw customers with an exact share of revenue texts set to the invalid marker."""
    return faults.inject_sentinel(read_raw(spark, source_dir, RAW_CUSTOMERS), "mrr_raw", value,
                                  fraction, seed, CUSTOMER_KEY)


def inject_ticket_duplicates(spark: SparkSession, source_dir: str, fraction=0.01,
                             seed=42) -> DataFrame:
    """Raw tickets plus one exact copy of each of max(1, floor(fraction * n)) rows."""
    return faults.inject_duplicates(read_raw(spark, source_dir, RAW_TICKETS), fraction, seed)


def inject_orphan_usage(spark: SparkSession, source_dir: str, n: int = 200,
                        orphan_id: str = "cli_99999", as_of=config.DEFAULT_AS_OF,
                        seed=42) -> DataFrame:
    """All raw usage rows plus ``n`` rows of a customer id that must not exist."""
    return faults.inject_orphans(read_raw(spark, source_dir, RAW_USAGE),
                                 read_raw(spark, source_dir, RAW_CUSTOMERS), n, orphan_id, as_of,
                                 seed)


def corrupt_customers_frame(clean: DataFrame, seed=42) -> DataFrame:
    """Standard customer fault chain on a clean customer table.

    Input columns: id_cliente, nome_empresa, plano, mrr (numeric),
    data_contrato.  Steps: plan NULLs (5%), plan variants (10%), revenue as
    text with 30% in local currency form, invalid marker (2%); a later step
    wins on a row picked twice.
    """
    step = _stable(faults.inject_nulls(clean, "plano", 0.05, seed, CUSTOMER_KEY))
    step = _stable(faults.inject_variants(step, "plano", faults.PLAN_VARIANTS, 0.10, seed,
                                          CUSTOMER_KEY))
    step = _stable(faults.inject_currency_format(step, "mrr", "mrr_raw", 0.30, seed,
                                                 CUSTOMER_KEY))
    step = faults.inject_sentinel(step, "mrr_raw", config.MRR_SENTINEL, 0.02, seed,
                                  CUSTOMER_KEY)
    return step.select(*RAW_SCHEMAS[RAW_CUSTOMERS].fieldNames())


def corrupt_tickets_frame(tickets: DataFrame, seed=42) -> DataFrame:
    """Standard ticket fault chain: priority NULLs (10%), type variants (10%), copies (1%)."""
    step = _stable(faults.inject_nulls(tickets, "prioridade", 0.10, seed))
    step = _stable(faults.inject_variants(step, "tipo_chamado", faults.TICKET_TYPE_VARIANTS,
                                          0.10, seed))
    return faults.inject_duplicates(step, 0.01, seed)


def corrupt_tickets(spark: SparkSession, source_dir: str, seed=42) -> DataFrame:
    """The standard ticket fault chain applied to the raw tickets."""
    return corrupt_tickets_frame(read_raw(spark, source_dir, RAW_TICKETS), seed)
