"""Use around decisions and critical bugs, and the customer reports written from one KPI table."""

import datetime as dt
import os

import pytest

from churnkit.plans import eda, event_windows, kpis, reports
from churnkit.session import job_path
from tests.compare import assert_matches_sql

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (event_windows.activity_before_decision, event_windows.ACTIVITY_BEFORE_DECISION_SQL),
    (event_windows.usage_after_critical_bugs, event_windows.USAGE_AFTER_CRITICAL_BUGS_SQL)],
    ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    source = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, source), source, sql)


def test_the_opening_day_is_in_neither_period(spark):
    tickets = spark.createDataFrame([("t", "c", D(2025, 3, 10)), ("u", "d", D(2025, 3, 10))],
                                    "ticket_id string, customer_id string, opened_at date")
    usage = spark.createDataFrame(
        [("c", D(2025, 3, 8), 5), ("c", D(2025, 3, 8), 5), ("c", D(2025, 3, 9), None), ("c", D(2025, 3, 10), 70),
         ("c", D(2025, 3, 12), 4), ("c", D(2025, 3, 13), 90), ("c", D(2025, 3, 7), 90)],
        "customer_id string, log_date date, minutes_on_feature int")
    rows = {r.ticket_id: tuple(r)[3:] for r in event_windows.usage_around(tickets, usage, 2).collect()}
    assert rows == {"t": (10, 4, 2, 1, -60.0), "u": (0, 0, 0, 0, None)}


def test_customer_reports_come_from_a_saved_kpi_table_alone(spark, sf_dir, tmp_path):
    saved = kpis.write_customer_kpis(spark, sf_dir, path=f"{tmp_path}/kpis")
    nowhere = f"{tmp_path}/no-tables"
    counts = {r.report: r.row_count for r in eda.refresh_customer_reports(spark, nowhere, kpis=saved).collect()}
    root = job_path(spark, nowhere, "customer_reports", "as_of=2025-06-30")
    jobs = {name: getattr(eda, name, None) or getattr(reports, name) for name in counts}
    assert len(jobs) == 7
    for name in set(jobs) - {"approx_kpi_quartiles", "mrr_by_plan"}:
        written, expected = spark.read.parquet(f"{root}/{name}"), jobs[name](spark, sf_dir)
        assert written.columns == expected.columns and written.count() == counts[name]
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty(), name
    assert_matches_sql(spark.read.parquet(f"{root}/mrr_by_plan"), sf_dir, reports.MRR_BY_PLAN_SQL)
    again = eda.refresh_customer_reports(spark, nowhere, kpis=saved.limit(0))
    assert {r.row_count for r in again.collect()} == {0}
