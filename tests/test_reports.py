"""Reports and exploratory statistics against their reference SQL, on two folders."""

import os

import pytest

from churnkit.plans import eda, reports
from churnkit.plans.revenue import MONTHLY_REVENUE_MOVEMENT_SQL, monthly_revenue_movement
from tests.compare import assert_matches_sql

CASES = [
    (reports.daily_usage_activity, reports.DAILY_USAGE_ACTIVITY_SQL),
    (reports.monthly_usage_by_customer, reports.MONTHLY_USAGE_BY_CUSTOMER_SQL),
    (reports.feature_adoption_by_plan, reports.FEATURE_ADOPTION_BY_PLAN_SQL),
    (reports.usage_minutes_outliers, reports.USAGE_MINUTES_OUTLIERS_SQL),
    (reports.drop_orphan_usage, reports.DROP_ORPHAN_USAGE_SQL),
    (reports.orphan_usage_summary, reports.ORPHAN_USAGE_SUMMARY_SQL),
    (reports.ticket_type_mix_by_plan, reports.TICKET_TYPE_MIX_BY_PLAN_SQL),
    (reports.monthly_ticket_volume, reports.MONTHLY_TICKET_VOLUME_SQL),
    (reports.ticket_type_value_map, reports.TICKET_TYPE_VALUE_MAP_SQL),
    (reports.plan_value_map, reports.PLAN_VALUE_MAP_SQL),
    (reports.duplicate_ticket_report, reports.DUPLICATE_TICKET_REPORT_SQL),
    (reports.mrr_parse_failures, reports.MRR_PARSE_FAILURES_SQL),
    (reports.mrr_by_plan, reports.MRR_BY_PLAN_SQL),
    (reports.label_coverage, reports.LABEL_COVERAGE_SQL),
    (reports.future_dated_events, reports.FUTURE_DATED_EVENTS_SQL),
    (reports.late_arriving_rows, reports.LATE_ARRIVING_ROWS_SQL),
    (eda.churn_label_distribution, eda.CHURN_LABEL_DISTRIBUTION_SQL),
    (eda.plan_distribution, eda.PLAN_DISTRIBUTION_SQL),
    (eda.churn_rate_by_plan, eda.CHURN_RATE_BY_PLAN_SQL),
    (eda.churn_rate_by_segment, eda.CHURN_RATE_BY_SEGMENT_SQL),
    (eda.churn_rate_by_contract_month, eda.CHURN_RATE_BY_CONTRACT_MONTH_SQL),
    (eda.top_customers_by_minutes, eda.TOP_CUSTOMERS_BY_MINUTES_SQL),
    (eda.top_recent_ticket_customers, eda.TOP_RECENT_TICKET_CUSTOMERS_SQL),
    (eda.dormant_customers, eda.DORMANT_CUSTOMERS_SQL),
    (eda.validate_customer_kpis, eda.VALIDATE_CUSTOMER_KPIS_SQL),
    (eda.kpi_histograms, eda.KPI_HISTOGRAMS_SQL),
    (eda.kpi_box_stats, eda.KPI_BOX_STATS_SQL),
    (eda.kpi_column_profile, eda.KPI_COLUMN_PROFILE_SQL),
    (eda.churn_rate_by_tenure_band, eda.CHURN_RATE_BY_TENURE_BAND_SQL),
    (reports.usage_trend_by_customer, reports.USAGE_TREND_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    source = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, source), source, sql)


def test_approx_daily_active_customers_within_five_percent(spark, sf_dir):
    exact = {r["log_date"]: r["active_customers"]
             for r in reports.daily_usage_activity(spark, sf_dir).collect()}
    approx = reports.approx_daily_active_customers(spark, sf_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert r["active_customers_approx"] >= 1
        assert abs(r["active_customers_approx"] - exact[r["log_date"]]) <= 0.05 * exact[r["log_date"]]


def test_approx_quartiles_rank_within_one_percent(spark, sf_dir):
    from churnkit.plans.kpis import customer_kpis_from_source
    kpis = customer_kpis_from_source(spark, sf_dir).where("churn_status IS NOT NULL").toPandas()
    for r in eda.approx_kpi_quartiles(spark, sf_dir).collect():
        values = kpis.loc[kpis.churn_status == r["churn_status"], r["column_name"]].dropna()
        values = values.astype(float).sort_values().tolist()
        n = len(values)
        assert r["n"] == n
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            import math
            target = math.ceil(p * n)
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_histogram_small_cases(spark):
    from churnkit.operators.stats import box_stats, histograms
    df = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    rows = {r["bin"]: r["count"] for r in histograms(df, ["x"]).collect()}
    assert len(rows) == 30 and rows[0] == 1 and rows[29] == 1 and sum(rows.values()) == 2
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    rows = {r["bin"]: r["count"] for r in histograms(const, ["x"]).collect()}
    assert rows[15] == 2
    box = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 4.0), (0, 100.0)], "g int, x double")
    r = box_stats(box, ["x"], "g").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 3.0, 28.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np

    from churnkit.operators.stats import exact_quantiles
    rng = random.Random(1)
    # Made-up values: heavy ties plus a continuous tail, groups of very different sizes.
    rows = [(g, float(rng.choice([1, 1, 1, 2, 3, 5, 8, 13, 100, rng.random() * 1000])))
            for g in range(5) for _ in range(rng.randint(1, 3000))] + [(9, 7.0)]
    df = spark.createDataFrame(rows, "g int, value double")
    probs = [0.25, 0.5, 0.75]
    for accuracy, band, limit in [(10000, 0.002, 0), (100, 0.0005, 0), (10000, 0.002, 10**6)]:
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], probs, accuracy=accuracy,
                                                  band=band, in_memory_limit=limit).collect()}
        for g in {r[0] for r in rows}:
            vals = np.array(sorted(v for gg, v in rows if gg == g))
            assert got[g]["n"] == len(vals)
            for i, p in enumerate(probs):
                assert got[g][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)))


def test_churn_eda_reports_writes_every_report(spark, sf_dir):
    summary = {r["report"]: r for r in eda.churn_eda_reports(spark, sf_dir).collect()}
    assert set(summary) == {"kpi_column_profile", "churn_label_distribution", "plan_distribution",
                            "kpi_histograms", "kpi_box_stats", "churn_rate_by_plan"}
    assert summary["kpi_column_profile"]["rows"] == 19
    assert summary["kpi_histograms"]["rows"] == 14 * 30
    written = spark.read.parquet(summary["churn_rate_by_plan"]["path"])
    assert written.count() == eda.churn_rate_by_plan(spark, sf_dir).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_revenue_movement(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    months = monthly_revenue_movement(spark, source)
    assert_matches_sql(months, source, MONTHLY_REVENUE_MOVEMENT_SQL)
    rows = months.orderBy("month").collect()
    assert len(rows) == 12
    assert all(a.closing_customers == b.opening_customers for a, b in zip(rows, rows[1:], strict=False))
