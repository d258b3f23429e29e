"""Property checks on generated input (values made up by hypothesis)."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from churnkit.functions.text import parse_decimal_text
from churnkit.operators.dedup import dedup_keep_first
from churnkit.operators.sampling import mark_smallest, row_key, seeded_hash
from churnkit.operators.stats import histograms

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

money_texts = st.lists(st.one_of(
    st.decimals(min_value=0, max_value=100000, places=2).map(lambda d: f"R$ {d}".replace(".", ",")),
    st.decimals(min_value=0, max_value=100000, places=2).map(str),
    st.text(alphabet="R$ 0123456789.,-eE+nd/O", max_size=12),
    st.none()), min_size=1, max_size=40)


def expected_money(text):
    if text is None:
        return None
    s = text.replace("R$ ", "").replace(",", ".")
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) else None


@SETTINGS
@given(texts=money_texts)
def test_money_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_decimal_text("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = expected_money(t)
        assert (got[i] is None and want is None) or got[i] == want, (t, got[i], want)


@SETTINGS
@given(keys=st.lists(st.sampled_from(list("abcdefg")), min_size=1, max_size=60),
       frac=st.floats(min_value=0, max_value=1), seed=st.integers(0, 5))
def test_exact_draw_size_with_copies(spark, keys, frac, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    k = int(frac * len(keys))
    marked = mark_smallest(df, k, seeded_hash(seed, "p", row_key(["k"])))
    picked = Counter(r["k"] for r in marked.where("_picked").collect())
    assert sum(picked.values()) == k
    assert marked.count() == len(keys)
    again = mark_smallest(df.repartition(3), k, seeded_hash(seed, "p", row_key(["k"])))
    assert Counter(r["k"] for r in again.where("_picked").collect()) == picked


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["t1", "t2", None]),
                               st.one_of(st.none(), st.integers(0, 3)),
                               st.sampled_from(["x", "y", None])), min_size=1, max_size=30))
def test_dedup_is_idempotent_and_keeps_the_minimum(spark, rows):
    df = spark.createDataFrame(rows, "id string, d int, v string")
    once = dedup_keep_first(df, ["id"], ["d", "v"])
    twice = dedup_keep_first(once, ["id"], ["d", "v"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())

    def order(r):
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")

    expected = {}
    for r in rows:
        if r[0] not in expected or order(r) < order(expected[r[0]]):
            expected[r[0]] = r
    assert Counter(tuple(r) for r in once.collect()) == Counter(expected.values())


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6)), min_size=1, max_size=50))
def test_histogram_counts_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = histograms(df, ["x"]).collect()
    non_null = sum(v is not None for v in values)
    assert sum(r["count"] for r in out) == non_null
    assert len(out) == (30 if non_null else 0)
    assert all(r["lower"] < r["upper"] for r in out)
