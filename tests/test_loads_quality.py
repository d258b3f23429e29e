"""Landing, incremental loads, snapshots and raw-quality checks."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.plans import loads, quality, snapshots, staging
from churnkit.plans.kpis import customer_kpis
from churnkit.schemas import RAW_CUSTOMERS, RAW_LABELS, RAW_TICKETS, RAW_USAGE
from churnkit.sources.raw import read_raw
from tests.compare import assert_matches_sql, normalized_rows


def rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def copy_folder(spark, src):
    dest = tempfile.mkdtemp(prefix="landed-")
    for name in (RAW_CUSTOMERS, RAW_LABELS, RAW_USAGE, RAW_TICKETS):
        read_raw(spark, src, name).write.parquet(f"{dest}/{name}.parquet")
    return dest


def test_load_raw_tables_twice_keeps_one_copy(spark, sf_dir):
    first = {r["table_name"]: r["rows_loaded"] for r in loads.load_raw_tables(spark, sf_dir).collect()}
    second = {r["table_name"]: r["rows_loaded"] for r in loads.load_raw_tables(spark, sf_dir).collect()}
    expected = {n: read_raw(spark, sf_dir, n).count()
                for n in (RAW_CUSTOMERS, RAW_LABELS, RAW_USAGE, RAW_TICKETS)}
    assert first == second == expected
    assert Counter(tuple(r) for r in spark.table(RAW_TICKETS).collect()) == \
        Counter(tuple(r) for r in read_raw(spark, sf_dir, RAW_TICKETS).collect())


def test_append_usage_batches_resumes_without_gaps(spark, sf_dir):
    src = copy_folder(spark, sf_dir)
    target = tempfile.mkdtemp(prefix="usage-target-")
    part = loads.append_usage_batches(spark, src, target=target, max_days=20)
    assert part.count() == 20
    full = loads.append_usage_batches(spark, src, target=target)
    again = loads.append_usage_batches(spark, src, target=target)
    n = read_raw(spark, src, RAW_USAGE).count()
    assert full.agg(F.max("rows_total")).first()[0] == n
    assert rows(full) == rows(again)
    data = spark.read.parquet(f"{target}/data").drop("load_date")
    assert Counter(tuple(r) for r in data.collect()) == \
        Counter(tuple(r) for r in read_raw(spark, src, RAW_USAGE).collect())


def test_merge_ticket_batches_equals_restage(spark, sf_dir):
    src = copy_folder(spark, sf_dir)
    target = tempfile.mkdtemp(prefix="ticket-merge-")
    loads.merge_ticket_batches(spark, src, target=target, max_days=30)
    merged = loads.merge_ticket_batches(spark, src, target=target)
    assert rows(merged) == rows(staging.stage_tickets(spark, src))
    again = loads.merge_ticket_batches(spark, src, target=target)
    assert rows(again) == rows(merged)


def test_merge_is_order_free(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    empty = spark.createDataFrame([], raw.schema)
    a, b = raw.where("data_abertura < '2025-01-01'"), raw.where("NOT data_abertura < '2025-01-01' OR data_abertura IS NULL")
    one = loads.merge_batch(loads.merge_batch(empty, a), b)
    other = loads.merge_batch(loads.merge_batch(empty, b), a)
    assert rows(one) == rows(other) == rows(loads.merge_batch(empty, raw))
    assert rows(loads.merge_batch(one, b)) == rows(one)


def test_snapshots_equal_rebuilds_from_truncated_events(spark, data_root):
    src = os.path.join(data_root, "odd")
    staged = staging.staged_tables(spark, src)
    dates = snapshots.month_ends(snapshots.FIRST_SNAPSHOT, snapshots.LAST_SNAPSHOT)
    assert len(dates) == 12
    got = snapshots.kpi_snapshots_frame(spark, src, dates).collect()
    for d in dates:
        c = staged[RAW_CUSTOMERS].where(F.col("contract_date") <= F.lit(d))
        t = staged[RAW_TICKETS].where(F.col("opened_at") <= F.lit(d))
        u = staged[RAW_USAGE].where(F.col("log_date") <= F.lit(d))
        expected = customer_kpis(c, t, u, staged[RAW_LABELS], d).drop("company_name",
                                                                        "contract_date")
        assert normalized_rows([tuple(r)[1:] for r in got if r["snapshot_date"] == d]) == \
            rows(expected), d


def test_snapshot_rerun_replaces_one_date(spark, sf_dir):
    full = snapshots.kpi_snapshots_monthly(spark, sf_dir)
    before = rows(full)
    again = snapshots.kpi_snapshots_monthly(spark, sf_dir, snapshot_dates=["2025-03-31"])
    assert rows(again) == before


def test_raw_quality_report(spark, data_root):
    for folder in ("sf0.01", "odd"):
        src = os.path.join(data_root, folder)
        report = quality.raw_quality_report(spark, src)
        assert report.count() == 18
        assert_matches_sql(report, src, quality.RAW_QUALITY_REPORT_SQL)


def test_quarantine_accounts_for_every_rejected_row(spark, data_root):
    src = os.path.join(data_root, "odd")
    counts = quality.quarantine_rejected_rows(spark, src)
    assert_matches_sql(counts, src, quality.QUARANTINE_REJECTED_ROWS_SQL)
    per_table = {}
    for r in counts.collect():
        per_table[r["source_table"]] = per_table.get(r["source_table"], 0) + r["rows"]
    staged = staging.staged_tables(spark, src)
    for name in (RAW_CUSTOMERS, RAW_USAGE, RAW_TICKETS):
        assert per_table.get(name, 0) == read_raw(spark, src, name).count() - staged[name].count()


def test_merge_accepts_a_day_landing_after_later_days(spark, sf_dir):
    src = tempfile.mkdtemp(prefix="landed-late-")
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    late = F.to_date("carregado_em") == F.lit("2024-12-02")
    for name in (RAW_CUSTOMERS, RAW_LABELS, RAW_USAGE):
        read_raw(spark, sf_dir, name).write.parquet(f"{src}/{name}.parquet")
    raw.where(~late).write.parquet(f"{src}/{RAW_TICKETS}.parquet")
    target = tempfile.mkdtemp(prefix="ticket-merge-late-")
    loads.merge_ticket_batches(spark, src, target=target)
    raw.where(late).write.mode("append").parquet(f"{src}/{RAW_TICKETS}.parquet")
    merged = loads.merge_ticket_batches(spark, src, target=target)
    assert rows(merged) == rows(staging.stage_tickets(spark, src))


def test_feature_drift_matches_a_direct_computation(spark, sf_dir):
    import numpy as np

    from churnkit import config
    snap = snapshots.kpi_snapshots_frame(spark, sf_dir).toPandas()
    got = snapshots.kpi_feature_drift(spark, sf_dir).toPandas()
    dates = sorted(snap.snapshot_date.unique())
    assert len(got) == (len(dates) - 1) * len(config.MODEL_FEATURES)
    for prev, cur in zip(dates, dates[1:]):
        for f in config.MODEL_FEATURES:
            pv = snap.loc[snap.snapshot_date == prev, f].fillna(0).astype(float).values
            cv = snap.loc[snap.snapshot_date == cur, f].fillna(0).astype(float).values
            cuts = [np.quantile(pv, i / 10) for i in range(1, 10)]

            def share(v):
                b = np.array([sum(c < x for c in cuts) for x in v])
                return np.array([max((b == i).sum() / len(v), 1e-4) for i in range(10)])

            p, c = share(pv), share(cv)
            row = got[(got.snapshot_date == cur) & (got.feature == f)]
            assert float(row.psi.iloc[0]) == pytest.approx(float(((c - p) * np.log(c / p)).sum()))
            assert bool(row.drifted.iloc[0]) == (float(row.psi.iloc[0]) >= 0.2)
