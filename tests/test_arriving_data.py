"""Jobs keep up with data that keeps arriving: grown load days, late and early-dated rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnkit.functions.text import parse_decimal_text
from churnkit.operators.faults import inject_currency_format, inject_nulls, inject_variants, money_text
from churnkit.operators.sampling import row_key
from churnkit.plans.loads import append_usage_batches, load_raw_tables, merge_ticket_batches
from churnkit.plans.modeling_data import stratified_split
from churnkit.plans.snapshots import kpi_snapshots_frame
from churnkit.plans.staging import stage_tickets
from churnkit.plans.training import model_path, predict_test_labels, trained_model
from churnkit.session import dataset_tag, path_exists
from churnkit.sources.raw import read_raw
from churnkit.streaming.requests import stream_score_requests


def land(rows, folder, name, mode="append"):
    rows.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_rows_landing_later_on_an_applied_day_are_loaded(spark, sf_dir, tmp_path):
    usage, tickets = (read_raw(spark, sf_dir, n) for n in ("raw_uso_produto", "raw_chamados_suporte"))
    early = F.pmod(F.xxhash64("id_cliente"), F.lit(4)) > 0
    for table, name in ((usage, "raw_uso_produto"), (tickets, "raw_chamados_suporte")):
        land(table.where(early | early.isNull()), tmp_path, name)
    append_usage_batches(spark, str(tmp_path))
    merge_ticket_batches(spark, str(tmp_path))
    for table, name in ((usage, "raw_uso_produto"), (tickets, "raw_chamados_suporte")):
        land(table.where(~early), tmp_path, name)
    loaded = append_usage_batches(spark, str(tmp_path)).agg(F.sum("rows_appended")).first()[0]
    assert loaded == usage.count()
    merged, restaged = merge_ticket_batches(spark, str(tmp_path)), stage_tickets(spark, str(tmp_path))
    assert merged.exceptAll(restaged).isEmpty() and restaged.exceptAll(merged).isEmpty()


def test_a_request_dated_far_ahead_delays_no_other(spark, sf_dir, tmp_path):
    trained_model(spark, sf_dir)
    requests = read_raw(spark, sf_dir, "score_requests").limit(40)
    ahead = requests.limit(1).withColumns({
        "request_id": F.lit(-1).cast("long"), "solicitado_em": F.lit(dt.datetime(2030, 1, 1))})
    land(ahead, tmp_path, "score_requests")
    land(requests, tmp_path, "score_requests")
    scored = stream_score_requests(spark, str(tmp_path), model_file=model_path(spark, sf_dir), max_files_per_trigger=1)
    assert scored.count() == requests.select("request_id").distinct().count() + 1


def test_holdout_follows_labels_that_land_later(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("raw_clientes", "raw_uso_produto", "raw_chamados_suporte", "raw_churn_target"):
        table = read_raw(spark, source, name)
        land(table.where("id_cliente like '%1'") if name == "raw_churn_target" else table, tmp_path, name)
    before = predict_test_labels(spark, str(tmp_path)).count()
    land(read_raw(spark, source, "raw_churn_target").where("id_cliente not like '%1'"), tmp_path, "raw_churn_target")
    held_out = stratified_split(spark, str(tmp_path)).where("split = 'test'").select("customer_id")
    after = predict_test_labels(spark, str(tmp_path)).select("customer_id")
    assert after.count() > before and after.exceptAll(held_out).isEmpty() and held_out.exceptAll(after).isEmpty()


def test_snapshots_may_leave_months_out(spark, sf_dir):
    days = [dt.date(2024, 9, 30), dt.date(2024, 12, 31), dt.date(2025, 3, 31), dt.date(2025, 6, 30)]
    months = [dt.date(2024 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(7, 19)]
    few, all_months = (kpi_snapshots_frame(spark, sf_dir, snapshots=s, recent_days=90) for s in (days, months))
    same = all_months.where(F.col("snapshot_date").isin(days))
    assert few.exceptAll(same).isEmpty() and same.exceptAll(few).isEmpty()


def test_folder_names_with_spaces_load(spark, sf_dir, tmp_path):
    folder = tmp_path / "landed 2025 ü"
    land(read_raw(spark, sf_dir, "raw_churn_target"), folder, "raw_churn_target")
    assert load_raw_tables(spark, str(folder), names=["raw_churn_target"]).first()["rows_loaded"] > 0


def test_tag_of_a_location_with_a_scheme_ignores_the_working_directory(tmp_path, monkeypatch):
    tag = dataset_tag("hdfs://nn/data/landed")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("hdfs://nn/data/landed/") == tag != dataset_tag("hdfs://other/data/landed")


def test_missing_paths_are_told_from_errors(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, f"{tmp_path}/none")
    with pytest.raises(Exception, match="nofs"):
        path_exists(spark, "nofs://x/y")


def test_money_text(spark):
    rows = [("10\n",), ("R$ 10,50",), ("1e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_decimal_text("t")).collect()]
    assert got == [None, 10.5, 1000.0]
    amounts = spark.createDataFrame([(1.005,), (1e30,), (-0.5,), (None,)], "x double")
    texts = [r[0] for r in amounts.select(money_text(F.col("x"), ",", "R$ ")).collect()]
    assert texts == ["R$ 1,01", "R$ 1000000000000000000000000000000,00", "R$ -0,50", None]


def test_faults_change_exactly_the_asked_share(spark):
    rows = spark.range(200).select("id", F.lit("plain").alias("c"), F.lit(2.5).alias("m"))
    assert inject_nulls(rows, "c", 0.1, 1).where("c is null").count() == 20
    assert inject_variants(rows, "c", ["odd", "even"], 0.05, 1).where("c <> 'plain'").count() == 10
    assert inject_currency_format(rows, "m", "t", 0.3, 1).where("t = 'R$ 2,50'").count() == 60


def test_row_keys_ignore_the_time_zone_and_keep_microseconds(spark):
    rows = spark.sql("select timestamp_micros(id) t from range(1700000000000000, 1700000000000003)")
    keys = []
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append({r[0] for r in rows.select(row_key(["t"])).collect()})
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1] and len(keys[0]) == 3
