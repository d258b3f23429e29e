"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, filters at the scan."""

import contextlib
import io

import pytest

from churnkit.plans import eda, kpis, quality, reports, snapshots, staging

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    staging.stage_tickets, staging.stage_usage, kpis.build_customer_kpis, kpis.usage_features,
    reports.daily_usage_activity, reports.feature_adoption_by_plan,
    reports.monthly_usage_by_customer, reports.ticket_type_mix_by_plan,
    reports.orphan_usage_summary, reports.duplicate_ticket_report, reports.label_coverage,
    eda.kpi_histograms, eda.kpi_box_stats, eda.kpi_column_profile, eda.churn_rate_by_plan,
    eda.top_customers_by_minutes, eda.validate_customer_kpis, quality.raw_quality_report,
    snapshots.kpi_snapshots_frame,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_operators(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for op in FORBIDDEN:
        assert op not in text, op


def test_usage_filter_reaches_the_scan(spark, sf_dir):
    text = plan_text(staging.stage_usage(spark, sf_dir))
    assert "StringStartsWith(id_cliente,cli)" in text


def test_ticket_dedup_limits_before_the_shuffle(spark, sf_dir):
    text = plan_text(staging.stage_tickets(spark, sf_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_reports_prune_unused_event_tables(spark, sf_dir):
    text = plan_text(eda.churn_rate_by_plan(spark, sf_dir))
    assert "raw_uso_produto" not in text and "raw_chamados_suporte" not in text
