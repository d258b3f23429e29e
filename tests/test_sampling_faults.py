"""Exact seeded sampling and fault injection: sizes, determinism, bags and skew."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.operators import faults
from churnkit.operators.sampling import mark_smallest, row_key, sample_exact, seeded_hash
from churnkit.plans import faults as fault_jobs
from churnkit.plans import modeling_data
from churnkit.plans.staging import stage_customers_frame, stage_tickets_frame
from churnkit.schemas import RAW_CUSTOMERS, RAW_TICKETS
from churnkit.sources.raw import read_raw


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_size_and_repeatability(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_CUSTOMERS)
    n = raw.count()
    a = sample_exact(raw, 0.1, 42, ["id_cliente"], tag="t")
    b = sample_exact(raw.repartition(7).orderBy(F.rand(3)), 0.1, 42, ["id_cliente"], tag="t")
    c = sample_exact(raw, 0.1, 43, ["id_cliente"], tag="t")
    assert a.count() == round(0.1 * n)
    assert bag(a) == bag(b)
    assert bag(a) != bag(c)
    assert a.select("id_cliente").distinct().count() == a.count()


def test_boundary_inside_a_group_of_copies(spark):
    # Made-up rows: one row copied 5,000 times among 100 unique rows.
    hot = spark.range(5000).select(F.lit("hot").alias("k"))
    other = spark.range(100).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    df = hot.unionByName(other)
    for k in (1, 57, 2550, 5099):
        marked = mark_smallest(df, k, seeded_hash(1, "t", row_key(["k"])))
        assert marked.where("_picked").count() == k
        assert marked.count() == 5100


def test_multi_level_bucket_search(spark, monkeypatch):
    from churnkit.operators import sampling
    monkeypatch.setattr(sampling, "FINAL_RANK_LIMIT", 50)
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    picked = sampling.mark_smallest(df, 1234, seeded_hash(7, "t", row_key(["k"])))
    assert picked.where("_picked").count() == 1234
    monkeypatch.setattr(sampling, "FINAL_RANK_LIMIT", 200_000)
    again = sampling.mark_smallest(df, 1234, seeded_hash(7, "t", row_key(["k"])))
    assert bag(picked.where("_picked")) == bag(again.where("_picked"))


def test_plan_nulls_exact_and_only_plan_changes(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_CUSTOMERS)
    out = fault_jobs.inject_plan_nulls(spark, sf_dir)
    joined = raw.alias("a").join(out.alias("b"), "id_cliente")
    changed = joined.where(~F.col("a.plano").eqNullSafe(F.col("b.plano")))
    assert out.count() == raw.count()
    nulls_added = joined.where(F.col("b.plano").isNull() & F.col("a.plano").isNotNull()).count()
    assert changed.count() == nulls_added
    picked = round(0.05 * raw.count())
    assert nulls_added <= picked
    for c in ["nome_empresa", "mrr_raw", "data_contrato"]:
        assert joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0


def test_separate_draws_per_step(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_CUSTOMERS)
    k = round(0.1 * raw.count())
    a = mark_smallest(raw, k, seeded_hash(42, "nulls:plano", row_key(["id_cliente"])))
    b = mark_smallest(raw, k, seeded_hash(42, "variants:plano", row_key(["id_cliente"])))
    ids_a = {r[0] for r in a.where("_picked").select("id_cliente").collect()}
    ids_b = {r[0] for r in b.where("_picked").select("id_cliente").collect()}
    assert ids_a != ids_b


def test_priority_nulls_bag_fixed(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    a = faults.inject_nulls(raw, "prioridade", 0.10, 42)
    b = faults.inject_nulls(raw.repartition(5), "prioridade", 0.10, 42)
    assert bag(a) == bag(b)
    assert a.count() == raw.count()
    before = raw.where(F.col("prioridade").isNull()).count()
    after = a.where(F.col("prioridade").isNull()).count()
    assert after - before <= round(0.1 * raw.count())


def test_variants_come_from_the_list(spark, sf_dir):
    out = fault_jobs.inject_ticket_type_variants(spark, sf_dir)
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    diff = Counter(bag(out)) - Counter(bag(raw))
    assert all(row[3] in faults.TICKET_TYPE_VARIANTS for row in diff.elements())


def test_duplicates_counts(spark):
    from churnkit.schemas import RAW_SCHEMAS
    schema = RAW_SCHEMAS[RAW_TICKETS]
    for n, d in [(0, 0), (50, 1), (250, 2)]:
        rows = [(f"tic_{i}", "cli_1", None, "Bug", "Alta", None) for i in range(n)]
        df = spark.createDataFrame(rows, schema)
        assert faults.inject_duplicates(df, 0.01, 42).count() == n + d


def test_duplicates_leave_staging_unchanged(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    out = fault_jobs.inject_ticket_duplicates(spark, sf_dir)
    assert out.count() == raw.count() + max(1, int(0.01 * raw.count()))
    assert bag(stage_tickets_frame(out)) == bag(stage_tickets_frame(raw))


def test_corrupt_tickets_size_and_values(spark, sf_dir):
    raw = read_raw(spark, sf_dir, RAW_TICKETS)
    out = fault_jobs.corrupt_tickets(spark, sf_dir)
    n = raw.count()
    assert out.count() == n + max(1, int(0.01 * n))
    for c in ["id_chamado", "id_cliente", "data_abertura", "carregado_em"]:
        assert set(bag(out.select(c))) <= set(bag(raw.select(c)))


def test_currency_text_round_trip(spark, sf_dir):
    staged = stage_customers_frame(read_raw(spark, sf_dir, RAW_CUSTOMERS))
    text = fault_jobs.inject_currency_format(spark, sf_dir)
    n = staged.count()
    local = text.where(F.col("mrr_text").startswith("R$ ")).count()
    with_mrr = staged.where(F.col("mrr").isNotNull()).count()
    assert local <= round(0.3 * n) and text.count() == n
    back = stage_customers_frame(text.select(
        F.col("customer_id").alias("id_cliente"), F.lit(None).cast("string").alias("nome_empresa"),
        F.lit(None).cast("string").alias("plano"), F.col("mrr_text").alias("mrr_raw"),
        F.lit(None).cast("date").alias("data_contrato")))
    joined = back.alias("b").join(staged.alias("s"), "customer_id")
    assert joined.count() == with_mrr
    assert joined.where(F.abs(F.col("b.mrr") - F.round("s.mrr", 2)) > 1e-9).count() == 0


def test_money_text_builds_from_cents(spark):
    df = spark.createDataFrame([(1234.5,), (0.125,), (-3.0,), (None,)], "x double")
    out = [r[0] for r in df.select(faults.money_text(F.col("x"), ",", "R$ ")).collect()]
    assert out == ["R$ 1234,50", "R$ 0,13", "R$ -3,00", None]


def test_orphans_do_not_change_the_kpis(spark, sf_dir):
    from churnkit.plans.kpis import customer_kpis
    from churnkit.plans.staging import stage_labels_frame, stage_usage_frame
    from churnkit.schemas import RAW_LABELS
    usage = fault_jobs.inject_orphan_usage(spark, sf_dir)
    raw_usage = read_raw(spark, sf_dir, "raw_uso_produto")
    assert usage.count() == raw_usage.count() + 200
    new = usage.where(F.col("id_log").startswith("log_orfao_") & (F.col("id_cliente") == "cli_99999"))
    stats = new.agg(F.min("data_log"), F.max("data_log"), F.min("minutos_na_feature"),
                    F.max("minutos_na_feature")).first()
    assert str(stats[0]) >= "2025-06-01" and str(stats[1]) <= "2025-06-30"
    assert stats[2] >= 5 and stats[3] <= 15
    customers = stage_customers_frame(read_raw(spark, sf_dir, RAW_CUSTOMERS))
    tickets = stage_tickets_frame(read_raw(spark, sf_dir, RAW_TICKETS))
    labels = stage_labels_frame(read_raw(spark, sf_dir, RAW_LABELS))
    a = customer_kpis(customers, tickets, stage_usage_frame(usage), labels)
    b = customer_kpis(customers, tickets, stage_usage_frame(raw_usage), labels)
    assert bag(a) == bag(b)


def test_orphan_id_that_exists_is_rejected(spark, sf_dir):
    with pytest.raises(ValueError):
        fault_jobs.inject_orphan_usage(spark, sf_dir, orphan_id="cli_1000")


def test_stratified_split_quota_and_stability(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    split = modeling_data.stratified_split(spark, src)
    counts = {(r["churn_status"], r["split"]): r["count"]
              for r in split.groupBy("churn_status", "split").count().collect()}
    n = sum(counts.values())
    test = sum(v for (c, s), v in counts.items() if s == "test")
    assert test == -(-n * 2 // 10)
    from churnkit.plans.kpis import customer_kpis_from_source, training_features_frame
    features = training_features_frame(customer_kpis_from_source(spark, src))
    again = modeling_data.split_frame(features.repartition(11).orderBy(F.rand(5)))
    assert bag(split) == bag(again.select("customer_id", "churn_status", "split"))
    weights = modeling_data.class_weights(spark, src).collect()
    train_rows = sum(r["train_rows"] for r in weights)
    for r in weights:
        assert r["weight"] * r["train_rows"] == pytest.approx(train_rows / len(weights))
