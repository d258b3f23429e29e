"""Correctness on skewed input: one customer with about half of all usage rows and one
ticket id copied hundreds of times.  The skewed rows are made up for the test by
copying rows of the landed tables under new log ids."""

import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.operators.sampling import mark_smallest, row_key, seeded_hash
from churnkit.plans import kpis, quality, reports, staging
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def skewed(spark, sf_dir):
    dest = tempfile.mkdtemp(prefix="skewed-")
    for name in (RAW_CUSTOMERS, RAW_LABELS):
        read_raw(spark, sf_dir, name).write.parquet(f"{dest}/{name}.parquet")
    usage = read_raw(spark, sf_dir, RAW_USAGE)
    hot = usage.where(F.col("id_cliente") == "cli_1001")
    copies = (hot.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(299))))
              .withColumn("id_log", F.concat(F.col("id_log"), F.lit("_"), F.col("_copy")))
              .drop("_copy"))
    usage.unionByName(copies).write.parquet(f"{dest}/{RAW_USAGE}.parquet")
    tickets = read_raw(spark, sf_dir, RAW_TICKETS)
    one = tickets.where(F.col("id_chamado") == "tic_1").limit(1)
    repeated = one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_copy")
    tickets.unionByName(repeated).write.parquet(f"{dest}/{RAW_TICKETS}.parquet")
    return dest


def test_hot_customer_share(spark, skewed):
    usage = read_raw(spark, skewed, RAW_USAGE)
    share = usage.where(F.col("id_cliente") == "cli_1001").count() / usage.count()
    assert share > 0.3


@pytest.mark.parametrize("job,sql", [
    (kpis.build_customer_kpis, kpis.BUILD_CUSTOMER_KPIS_SQL),
    (staging.stage_tickets, staging.STAGE_TICKETS_SQL),
    (reports.monthly_usage_by_customer, reports.MONTHLY_USAGE_BY_CUSTOMER_SQL),
    (reports.daily_usage_activity, reports.DAILY_USAGE_ACTIVITY_SQL),
    (reports.duplicate_ticket_report, reports.DUPLICATE_TICKET_REPORT_SQL),
    (quality.raw_quality_report, quality.RAW_QUALITY_REPORT_SQL),
    (quality.quarantine_rejected_rows, quality.QUARANTINE_REJECTED_ROWS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql_under_skew(spark, skewed, job, sql):
    assert_matches_sql(job(spark, skewed), skewed, sql)


def test_exact_draw_inside_the_hot_ticket(spark, skewed):
    tickets = read_raw(spark, skewed, RAW_TICKETS)
    n = tickets.count()
    for k in (1, n // 3, n - 1):
        marked = mark_smallest(tickets, k, seeded_hash(5, "t", row_key(tickets.columns)))
        assert marked.where("_picked").count() == k
        assert marked.count() == n
