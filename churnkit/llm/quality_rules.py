"""Quality rules for documents, applied as a short-circuit cascade.

Every document gets the counts the rules rest on.  A document is rejected when any rule
rejects it, so the order of the rules changes only the cost.  That order comes from a
bounded sample: each rule's run time and rejection share are measured there, and rules run
by rejections per second, the best first; a document leaves the cascade at its first
rejection.  Everything runs in Spark's own functions.

Defined results: a null or blank text has no words and is rejected by the base rule; null
ids, repeated rows and extra columns pass through untouched; an empty table gives an empty
result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.expressions import NOT_BLANK, let, words

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Rows on which the cost and the selectivity of each rule are measured; the verdicts do not
# depend on them.
SAMPLE_ROWS = 500

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition over the text and its counts that rejects a document when true."""

    name: str
    rejects: Column


def default_rules(text: str = "text", metrics: str = "metrics") -> list[Rule]:
    """Rules for prose: word length, symbols, shouting, exclamation marks, repeated lines and words."""
    body = F.coalesce(F.col(text), F.lit(""))

    def m(name: str) -> Column:
        return F.col(f"{metrics}.{name}")

    def count_of(char: str) -> Column:
        return F.octet_length(body) - F.octet_length(F.replace(body, F.lit(char), F.lit("")))

    upper = F.length(F.regexp_replace(body, r"[^\p{Lu}]+", ""))
    lines = F.size(F.split(body, "\n"))
    stutters = let(words(F.col(text)), lambda ws: F.size(
        F.filter(ws, lambda w, i: F.coalesce(F.get(ws, i - 1) == w, F.lit(False)))))
    return [
        Rule("word_length", ~F.when(m("n_words") > 0, m("word_chars") / m("n_words"))
             .otherwise(F.lit(0.0)).between(3, 10)),
        Rule("symbols", m("n_symbols") * 10 > m("n_words")),
        Rule("exclamations", count_of("!") * 5 > m("n_words")),
        Rule("shouting", upper * 2 > m("word_chars")),
        Rule("repeated_lines", m("n_dup_lines") * 2 > lines),
        Rule("stuttering", stutters * 5 > m("n_words")),
    ]


def _repeat_words(ws: Column) -> Column:
    """Words covered by windows of five words that occur at least twice in the same text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) pairs brings equal windows
    together; each then covers the words since the previous repeated window, five at most.
    """
    starts = F.sequence(F.lit(1), F.size(ws) - (WINDOW_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(ws, i, WINDOW_WORDS)))

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            return F.filter(s, lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                            | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)))

        positions = F.sort_array(F.transform(let(pairs, repeated), lambda e: e["i"]))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            positions, start,
            lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(
                i - acc["last"], F.lit(WINDOW_WORDS))).alias("total")),
            lambda acc: acc["total"])

    return F.when(F.size(ws) <= WINDOW_WORDS, F.lit(0)).otherwise(let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
        .otherwise(covered(h))))


def text_metrics(text: Column) -> Column:
    """Struct of the counts named in METRICS, for one text column."""
    body = F.coalesce(text, F.lit(""))
    plain = body
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_BLANK))
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        (F.octet_length(body) - F.octet_length(plain)).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long")
        .alias("n_dup_lines"),
        _repeat_words(ws).cast("long").alias("n_repeat_words")))


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules ordered by rejections per second on the first documents.

    One task reads the partitions in turn and stops at the last row of the sample.
    """
    sample = docs.coalesce(1).limit(sample_rows) \
        .withColumn("metrics", text_metrics(F.col(text))).cache()

    def run(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    try:
        run(F.lit(False))
        idle = run(F.lit(False))[0]
        rate = {}
        for rule in rules:
            seconds, hits = run(rule.rejects)
            rate[rule.name] = hits / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -rate[r.name])


def apply_quality_rules(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text",
                        sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``metrics`` (counts), ``base_failed`` and ``kept`` to documents.

    The base rule rejects texts of fewer than ten words and texts in which more than a fifth
    of the words lie in repeated five-word windows.  Input columns of these three names are
    replaced.
    """
    measured = docs.withColumn("metrics", text_metrics(F.col(text)))
    ordered = order_rules(docs, rules or default_rules(text), text, sample_rows)
    base = ((F.col("metrics.n_words") < MIN_WORDS)
            | (F.col("metrics.n_repeat_words") * 100 > F.col("metrics.n_words") * MAX_REPEAT_PERCENT))
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for rule in ordered:
        verdict = verdict.when(rule.rejects, F.lit(False))
    return measured.withColumn("base_failed", base).withColumn("kept", verdict.otherwise(F.lit(True)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs).select("doc_id", *[f"metrics.{m}" for m in METRICS],
                                            "base_failed", "kept")
