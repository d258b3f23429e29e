"""Log-probabilities of texts under a hashed maximum-entropy language model.

Every word of the vocabulary is a leaf of a binary tree, and a token's probability is that of
the decisions on the path to its word.  The most frequent words form a Huffman tree by their
counts.  One of its leaves stands for all others, which go on by the bits of their hash, one
level for each doubling of their number; words that still share an end follow their smoothed
frequency there.  A decision rests on its frequency and on weights of hashed features of the
context: the three words before, each by its distance (skip features), and the last two
together.  Frequent or not, all words count as context.

Training.  Each round gives the weights to all tasks, which improve them by Newton steps on
their own share of the round's documents.  A weight is kept as a sum of steps and a sum of
curvatures, whose quotient it is; so what the tasks learn is added up, however many they are.
Every training document is used in exactly one round.

Counts and paths of frequent words travel to the tasks in a table of at most KNOWN_WORDS
entries; rarer words are joined with the full table of counts.  Words are told apart by 64-bit
hashes.

Defined results: a null text is an empty one, whose only token is its end; a null id counts
as empty text when documents are divided; repeated rows are scored one by one; without
training documents the model knows no word and stays uniform over hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.word_hashes import hash_words, mix, slices
from churnkit.session import work_dir

KNOWN_WORDS = 1 << 17
ROUNDS = 2
# The table of weights has about two slots per word of the vocabulary, within these powers of two.
SLOT_BITS = 16, 20
BLOCK_SLOTS = 1 << 12
STEP_TOKENS = 1 << 12
RATE = 0.3

_U = np.uint64
_END = mix(np.array([0xE0D], _U))[0]
_FEATURES = mix(np.arange(1, 6, dtype=_U))


@dataclass(frozen=True)
class Model:
    """Known words by ascending hash, the paths of the tree's leaves, and the table of weights.

    The path of leaf i is ``first[i]`` up to ``first[i + 1]``: a salt, the side taken (1 or -1) and the
    log-odds of that side by frequency.  The last leaf stands for all other words, with ``levels`` more decisions.
    ``sums`` holds steps as real and curvatures as imaginary parts.
    """

    hashes: np.ndarray
    counts: np.ndarray
    leaves: np.ndarray
    first: np.ndarray
    salts: np.ndarray
    sides: np.ndarray
    odds: np.ndarray
    levels: int
    sums: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a slice of texts, each text closed by its end, and where texts begin."""
    words = hash_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _lookup(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (0 if unknown) and leaf of each token."""
    other = len(model.first) - 2
    if not len(model.hashes):
        return np.zeros(len(tokens), np.int64), np.full(len(tokens), other)
    at = np.minimum(np.searchsorted(model.hashes, tokens), len(model.hashes) - 1)
    known = model.hashes[at] == tokens
    return np.where(known, model.counts[at], 0), np.where(known, model.leaves[at], other)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _U(32)).astype(np.uint32)


def _contexts(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the four context features of every token, and of a fifth that is always the same."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    before = [np.where(place >= d, np.roll(tokens, d), _U(d)) for d in (1, 2, 3)]
    features = [*before, before[0] * _U(3) + before[1], np.zeros(len(tokens), _U)]
    return np.stack([_short(mix(x + salt)) for x, salt in zip(features, _FEATURES, strict=True)])


def _decisions(model: Model, tokens: np.ndarray, leaves: np.ndarray,
               contexts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Decisions in the tree of known words, then those on hashes: slots of the features, side, log-odds, token."""
    shift = np.uint32(33 - len(model.sums).bit_length())
    start = model.first[leaves]
    steps = model.first[leaves + 1] - start
    token = np.repeat(np.arange(len(leaves)), steps)
    path = np.arange(len(token)) + np.repeat(start - np.cumsum(steps) + steps, steps)
    slots = np.repeat(contexts[:4], steps, axis=1)
    slots += model.salts[path]
    slots >>= shift
    yield slots.astype(np.intp), model.sides[path], model.odds[path], token

    others = np.flatnonzero(leaves == len(model.first) - 2)
    level = _U(63) - np.arange(model.levels, dtype=_U)
    bits = tokens[others, None] >> level
    # The bits taken so far, behind a one that marks their number, name the place in the tree.
    salts = _short(mix(bits >> _U(1) | _U(1) << _U(63) - level)).ravel()
    token = np.repeat(others, model.levels)
    slots = (np.repeat(contexts[:, others], model.levels, axis=1) + salts) >> shift
    sides = (bits & _U(1)).astype(np.float32).ravel() * 2 - 1
    yield slots.astype(np.intp), sides, np.zeros(len(sides), np.float32), token


def log_probabilities(model: Model, tokens: np.ndarray, leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each token's path."""
    contexts, total = _contexts(tokens, first), np.zeros(len(tokens))
    weights = model.sums.real / model.sums.imag
    for at in range(0, len(tokens), STEP_TOKENS):
        part = slice(at, at + STEP_TOKENS)
        for slots, sides, odds, token in _decisions(model, tokens[part], leaves[part], contexts[:, part]):
            margin = sides * weights[slots].sum(0) + odds
            total[part] -= np.bincount(token, np.log1p(np.exp(-np.maximum(margin, -80))), len(total[part]))
    return total / np.log(10)


def train_on(model: Model, batches: Iterator[pa.Array]) -> Model:
    """The model after Newton steps on some texts."""
    sums = model.sums.copy()
    for batch in batches:
        for (texts,) in slices(batch):
            tokens, first = _tokens(texts)
            leaves = _lookup(model, tokens)[1]
            contexts = _contexts(tokens, first)
            for at in range(0, len(tokens), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                for slots, sides, odds, _ in _decisions(model, tokens[part], leaves[part], contexts[:, part]):
                    old = sums[slots]
                    weights = old.real / old.imag
                    wrong = 1 / (1 + np.exp(np.minimum(sides * weights.sum(0) + odds, 80)))
                    change = np.empty_like(old)
                    change.imag = wrong * (1 - wrong)
                    # With the curvature, the old weight is added as often, so that only the step moves it.
                    change.real = weights * change.imag + np.float32(RATE) * sides * wrong
                    np.add.at(sums, slots.ravel(), change.ravel())
    return replace(model, sums=sums)


def count_words(texts: DataFrame) -> DataFrame:
    """Columns hash and n: how often each token occurs in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(t)[0] for (t,) in slices(batch.column(0))]
            hashes, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, _U),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))],
                                             ["hash", "n"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(run, "hash long, n long") \
        .groupBy("hash").agg(F.sum("n").alias("n"))


def _huffman_paths(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the path of each leaf begins, and decision, side and log-odds of all steps; weights ascend."""
    leaves, total = len(weights), weights.tolist()
    up, side, odds = np.zeros(2 * leaves - 1, np.int64), np.ones(2 * leaves - 1, np.float32), np.zeros(2 * leaves - 1)
    leaf, inner = 0, leaves
    for node in range(leaves, 2 * leaves - 1):
        pair = []
        for _ in range(2):
            if leaf < leaves and (inner == node or total[leaf] <= total[inner]):
                pair.append(leaf)
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        one, two = pair
        total.append(total[one] + total[two])
        up[one] = up[two] = node
        side[one] = -1
        odds[two] = np.log(total[two] / total[one])
        odds[one] = -odds[two]
    owner, at, steps = np.arange(leaves), np.arange(leaves), []
    while len(below := np.flatnonzero(at < 2 * leaves - 2)):
        owner, at = owner[below], at[below]
        steps.append((owner, at))
        at = up[at]
    owner, at = (np.concatenate(x) for x in zip(*steps, strict=True)) if steps else (np.zeros(0, np.int64),) * 2
    order = np.argsort(owner, kind="stable")
    at = at[order]
    return np.searchsorted(owner[order], np.arange(leaves + 1)), up[at], side[at], odds[at].astype(np.float32)


def initial_model(counts: DataFrame) -> tuple[Model, DataFrame]:
    """A model that predicts by frequency alone, and the counts of the words that are not in its table."""
    top = counts.orderBy(F.col("n").desc(), "hash").limit(KNOWN_WORDS).toArrow()
    hashes, n = top["hash"].to_numpy(), top["n"].to_numpy()
    others = counts
    if len(n):
        last, least = int(hashes[-1]), int(n[-1])
        others = counts.where((F.col("n") < least) | ((F.col("n") == least) & (F.col("hash") > last)))
    total, distinct = others.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Leaves are numbered as the words are ordered, the other words last.
    weights = np.append(n + 0.5, total + 0.5 * (distinct + 1))
    ascending = np.argsort(weights, kind="stable")
    first, decisions, sides, odds = _huffman_paths(weights[ascending])
    place = np.argsort(ascending)
    lengths = np.diff(first)[place]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    path = np.arange(ends[-1]) + np.repeat(first[place] - ends[:-1], lengths)
    order = np.argsort(hashes.view(_U))
    bits = min(max((len(n) + distinct).bit_length() + 1, SLOT_BITS[0]), SLOT_BITS[1])
    return Model(hashes.view(_U)[order], n[order], order, ends, _short(mix(decisions[path].astype(_U))), sides[path],
                 odds[path], max(distinct.bit_length(), 1), np.full(1 << bits, 1j, np.complex64)), others


def _add_blocks(blocks: pa.Table) -> pa.Table:
    """The sum of all changes to one block of the table of weights."""
    total = sum(np.frombuffer(x.as_py(), np.complex64).astype(complex) for x in blocks["sums"])
    return pa.table({"block": blocks["block"][:1], "sums": [total.astype(np.complex64).tobytes()]})


def train(model: Model, texts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Rounds of distributed updates; ``texts`` has columns text and round."""
    spark = texts.sparkSession
    # Each share may send back the whole table, so it reads about half as many tokens as that has slots, or more,
    # however many small files the texts come from.
    shares = int(2 * model.counts.sum() // (rounds * len(model.sums))) + 1
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start = shared.value
            change = (train_on(start, (b.column(0) for b in batches)).sums - start.sums).reshape(-1, BLOCK_SLOTS)
            used = np.flatnonzero(change.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)),
                                              pa.array([change[i].tobytes() for i in used], pa.binary())], ["block", "sums"])

        changes = texts.where(F.col("round") == number).select(F.col("text").cast("binary")).coalesce(shares) \
            .mapInArrow(run, "block int, sums binary").groupBy("block").applyInArrow(_add_blocks, "block int, sums binary")
        sums = model.sums.copy()
        for block, change in zip(*(c.to_pylist() for c in changes.toArrow().columns), strict=True):
            sums[block * BLOCK_SLOTS:(block + 1) * BLOCK_SLOTS] += np.frombuffer(change, np.complex64)
        model = replace(model, sums=sums)
        shared.unpersist()
    return model


_SCORES = ("n_tokens long, n_known long, log_counts double, model_score double, "
           "rest array<struct<hash: long, n: long>>")


def _scored(shared):
    """Score texts; words whose count is not known here come back in ``rest``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            parts = []
            for (texts,) in slices(batch):
                tokens, first = _tokens(texts)
                counts, leaves = _lookup(model, tokens)
                known = counts > 0
                logs = np.where(known, np.log10(counts + 0.5), 0)
                columns = [np.diff(first)] + [np.add.reduceat(x, first[:-1]) for x in (
                    known.astype(np.int64), logs, log_probabilities(model, tokens, leaves, first))]
                unknown = np.flatnonzero(~known)
                row = np.searchsorted(first, unknown, "right") - 1
                order = np.lexsort((tokens[unknown], row))
                row, word = row[order], tokens[unknown][order]
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1]))[:len(row)])
                ends = np.searchsorted(row[new], np.arange(len(texts) + 1)).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(word[new].view(np.int64)), pa.array(np.diff(np.append(new, len(row))))], ["hash", "n"]))
                parts.append(pa.StructArray.from_arrays(
                    [*map(pa.array, columns), rest], [f.split()[0] for f in _SCORES.split(", ")[:4]] + ["rest"]))
            yield pa.concat_arrays(parts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    ``base_score`` is the smoothed unigram log10 probability of a text, ``score`` the model's.
    """
    spark = docs.sparkSession
    work_dir(spark)
    source = docs.select(F.col(key).alias("id"), held_out.alias("held_out"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    training = source.where(~F.col("held_out")).select("text", F.pmod(F.xxhash64("id"), F.lit(rounds)).alias("round"))
    counts = count_words(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    start, others = initial_model(counts)
    model = train(start, training, rounds)
    norm = np.log10(total + 0.5 * (distinct + 1))

    score = F.arrow_udf(_scored(spark.sparkContext.broadcast(model)), _SCORES)(F.col("text").cast("binary"))
    scored = source.select("id", "held_out", score.alias("s")).select(
        F.monotonically_increasing_id().alias("row"), "id", "held_out", "s.*").checkpoint()
    end = F.shiftrightunsigned("hash", 64 - model.levels)
    ends = others.groupBy(end.alias("end")).agg(
        F.map_from_entries(F.collect_list(F.struct("hash", "n"))).alias("words"),
        F.log10(F.sum("n") + 0.5 * (F.count("*") + 1)).alias("norm"))
    logs = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rest = (scored.select("row", F.explode("rest").alias("w")).select("row", "w.hash", F.col("w.n").alias("times"))
            .withColumn("end", end).join(ends, "end", "left")
            .select("row", "times", F.try_element_at("words", "hash").alias("n"),
                    F.coalesce("norm", F.lit(float(np.log10(0.5)))).alias("norm"))
            .groupBy("row").agg(F.sum(F.col("times") * logs).alias("rest_logs"),
                                F.sum(F.col("times") * (logs - F.col("norm"))).alias("rest_score"),
                                F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rest_known")))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(key), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rest_logs", F.lit(0.0)) - F.col("n_tokens") * float(norm)).alias("base_score"),
        (F.col("model_score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every row of ``documents``; a fifth of them is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return score_texts(docs, part == 1)
