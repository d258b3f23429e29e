"""Passages of fifty words or more that near-duplicate a passage of an earlier document.

Compact windows.  Under a hash function every passage has a smallest five-word shingle.  The
shingles that are smallest in some passage of the minimum length form a Cartesian tree, and
each owns a window: all passages inside it that contain the shingle have it as their minimum.
A text of n words has about 2n/46 windows per hash function, instead of a signature for each
of its passages.  Two near-duplicate passages of similarity 0.8 share their smallest shingle
under at least two of five hash functions with probability 0.993, and equal passages under all.

Candidates.  Documents that hold the same two smallest shingles in one stretch of fifty words
are paired with the first of them only, so a passage in very many documents costs one pair each.
A document that holds no more than a frequent line of the passage has only one of the two, or
both from that line, and does not stand in for the whole passage.  Every run of fifty words whose
smallest shingles are all shared is also looked up as a whole, and its document is paired with
the first that holds the same run: exact repeats are always found.  Equal texts are compared
once, and the passages of the first are those of its copies too.
The windows that a pair shares are joined as intervals: passages lie where those of at least
two hash functions overlap.

Verification.  There the two texts are aligned shingle by shingle.  Runs of
equal shingles are chained over small gaps while the Jaccard similarity of the chained
stretches stays at 0.8 or more; chains of at least fifty words are the result.

Defined results: null and short texts have no passages; rows of a null id take no part;
rows that share an id count as one document (a cut that lies beyond a row's text changes
nothing), and a passage repeated within one document only
is not reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.batches import small_batches
from churnkit.llm.components import BROADCAST_KEYS, texts_of
from churnkit.llm.expressions import NOT_BLANK
from churnkit.llm.word_hashes import SHINGLE_WORDS, hash_shingles, hash_words, mix, slices
from churnkit.session import work_dir

PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASH_FUNCTIONS = 5
# Hash functions under which two passages must share their smallest shingle.
SHARED_FUNCTIONS = 2
# Longest stretch of differing shingles that a passage may contain.
MAX_GAP = 12
# Most bits of the table that tells shared hashes; a fuller table only lets more others through.
MOST_MARKS = 1 << 28
# Bits of a window's hash that are counted; equal ones of different windows only let more others through.
WINDOW_BITS = 48

_U = np.uint64
_SPAN = PASSAGE_WORDS - SHINGLE_WORDS + 1  # shingles of the shortest passage
_PLACE_BITS = 26
_PLACE = _U((1 << _PLACE_BITS) - 1)


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Index of the nearest smaller value on one side; the ends must hold the smallest values.

    All positions follow the pointers of those they pass, which builds the Cartesian tree.
    """
    to = np.arange(len(values)) + step
    to[0 if step < 0 else -1] = 0 if step < 0 else len(values) - 1
    inner = np.arange(1, len(values) - 1)
    while len(inner := inner[values[to[inner]] > values[inner]]):
        to[inner] = to[to[inner]]
    return to


def _over_runs(values: np.ndarray, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Join the values of every run of as many shingles as the shortest passage has."""
    width = 1
    while 2 * width <= _SPAN:
        values, width = join(values[:-width], values[width:]), 2 * width
    rest = _SPAN - width
    return join(values[:len(values) - rest], values[rest:]) if rest else values


def _run_hashes(shingles: np.ndarray) -> np.ndarray:
    """Hash of every run of as many shingles as the shortest passage has."""
    return _over_runs(shingles, lambda x, y: mix(mix(x) + y)) if len(shingles) >= _SPAN else np.zeros(0, _U)


def _run_starts(first: np.ndarray) -> np.ndarray:
    """Where the shortest passages begin that lie within one text."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= _SPAN)


def _smallest(shingles: np.ndarray, first: np.ndarray, function: int) -> tuple[np.ndarray, ...]:
    """Hashes under one function, their order, and the place of the smallest in each shortest passage."""
    hashes = mix(shingles ^ mix(np.array([function + 1], _U)))
    order = (hashes & ~_PLACE) | np.arange(len(shingles), dtype=_U)
    return hashes, order, (_over_runs(order, np.minimum)[_run_starts(first)] & _PLACE).astype(np.int64)


def compact_windows(shingles: np.ndarray, first: np.ndarray, function: int) -> tuple[np.ndarray, ...]:
    """Row, hash, left and right end of the compact windows of some texts under one function."""
    if len(shingles) < _SPAN:
        return (np.zeros(0, np.int64),) * 4
    hashes, order, places = _smallest(shingles, first, function)
    places = places[np.diff(places, prepend=-1) != 0]
    row = np.searchsorted(first, places, "right") - 1
    # A wall of the smallest value stands before every text and after the last one.
    new = np.flatnonzero(np.diff(row, prepend=-1))
    walled = np.append(np.insert(order[places], new, 0), _U(0))
    at = np.arange(len(places)) + np.searchsorted(new, np.arange(len(places)), "right")
    bounds = np.append(np.insert(places, new, -1), -1)
    before, after = (bounds[_nearest_smaller(walled, step)[at]] for step in (-1, 1))
    start = np.where(before < 0, first[row], before + 1)
    end = np.where(after < 0, first[row + 1], after)
    return row, hashes[places], start - first[row], end - first[row]


def _may_be_shared(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; it is for all shared hashes and a few others."""
    place = hashes.astype(_U) & _U(64 * len(marks) - 1)
    return (marks[(place >> _U(6)).astype(np.int64)] >> (place & _U(63)) & _U(1)).astype(bool)


def _shared_marks(hashes: DataFrame) -> np.ndarray:
    """A table of bits, in words of 64, in which those of the given hashes are set."""
    size = min(MOST_MARKS, max(64, 1 << (8 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    words = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(size // 64, _U)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(_U)
    return marks


def _rows_of(find: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
    """Rows (id, hash) of what ``find`` returns, as row and hash, for the shingles of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            done = 0
            for (texts,) in slices(batch.column(1)):
                row, hashes = find(*hash_shingles(hash_words(texts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[done + row]), pa.array(hashes.astype(_U).view(np.int64))], ["id", "hash"])
                done += len(texts)

    return run


def _changes(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether row or key differ from those before."""
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return new


def _once(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key of a row once."""
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = _changes(row, key)
    return row[new], key[new]


def _windows(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [compact_windows(shingles, first, f)[:2] for f in range(HASH_FUNCTIONS)]
    row, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return _once(row, hashes.astype(_U) & _U((1 << WINDOW_BITS) - 1))


def _passage_keys(shingles: np.ndarray, first: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the shortest passages that may be shared.

    Each has a key for every two of its smallest shingles that may be shared, and one of all its
    words if all smallest shingles may be.  A text gives each key once.
    """
    starts = _run_starts(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, _U)
    row = np.searchsorted(first, starts, "right") - 1
    smallest = []
    for f in range(HASH_FUNCTIONS):
        hashes, _, places = _smallest(shingles, first, f)
        smallest.append(hashes[places])
    shared = [_may_be_shared(hashes, marks) for hashes in smallest]
    whole = np.logical_and.reduce(shared)
    rows, keys = [row[whole]], [_run_hashes(shingles)[starts[whole]]]
    for f, g in combinations(range(HASH_FUNCTIONS), SHARED_FUNCTIONS):
        both = shared[f] & shared[g]
        key, of = mix(mix(smallest[f][both]) + smallest[g][both]), row[both]
        new = _changes(of, key)
        rows.append(of[new])
        keys.append(key[new])
    return _once(np.concatenate(rows), np.concatenate(keys))


def shared_intervals(x: np.ndarray, at_x: np.ndarray, y: np.ndarray, at_y: np.ndarray) -> np.ndarray:
    """Which shingles of x lie in windows shared with the same row of y under enough functions."""
    functions = np.zeros(len(x) + 1, np.int64)
    for f in range(HASH_FUNCTIONS):
        row, hashes, start, end = compact_windows(x, at_x, f)
        row_y, hashes_y, _, _ = compact_windows(y, at_y, f)
        salt = [h.astype(_U) ^ mix(r.astype(_U)) for h, r in ((hashes, row), (hashes_y, row_y))]
        both = np.isin(*salt)
        steps = np.zeros(len(x) + 1, np.int64)
        np.add.at(steps, at_x[row[both]] + start[both], 1)
        np.add.at(steps, at_x[row[both]] + end[both], -1)
        functions += np.cumsum(steps) > 0
    return functions[:-1] >= SHARED_FUNCTIONS


def _follow(partner: np.ndarray, part: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
    """Prefer, where a shingle is repeated in y, the one that goes on from its neighbour's."""
    partner = partner.copy()
    inner = np.arange(1, len(part)) if step > 0 else np.arange(len(part) - 2, -1, -1)
    for i in inner[(partner[inner] >= 0) & (partner[inner] != partner[inner - step] + step)]:
        follow = partner[i - step] + step
        while 0 <= i < len(part) and partner[i - step] >= 0 and 0 <= follow < len(y) \
                and partner[i] != follow and y[follow] == part[i]:
            partner[i] = follow
            i, follow = i + step, follow + step
    return partner


def _runs(partner: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and place in the source of the runs that go on in both texts."""
    breaks = np.flatnonzero(np.diff(partner, prepend=-9) != 1)
    stops = np.append(breaks[1:], len(partner))
    return [(i, j, at) for i, j, at in zip(breaks.tolist(), stops.tolist(), partner[breaks].tolist(), strict=True)
            if at >= 0]


def _chained(runs: list[tuple[int, int, int]]) -> list[list[int]]:
    """Join runs over small gaps: start, end, start and end in the source, equal shingles."""
    chains: list[list[int]] = []
    for i, j, at in runs:
        if chains:
            a, b, c, d, equal = chains[-1]
            shared = equal + j - i
            if i - b <= MAX_GAP and 0 <= at - d <= MAX_GAP \
                    and shared >= SIMILARITY * (j - a + at + j - i - c - shared):
                chains[-1] = [a, j, c, at + j - i, shared]
                continue
            if b - a < _SPAN:
                chains.pop()
        chains.append([i, j, at, at + j - i, j - i])
    return [c for c in chains if c[1] - c[0] >= _SPAN]


def _first_places(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, bool]:
    """Where each value of x stands first in y, -2 for nowhere, and whether y repeats a value."""
    by_hash = np.argsort(y, kind="stable")
    ranked = y[by_hash]
    found = np.minimum(np.searchsorted(ranked, x), len(y) - 1)
    return np.where(ranked[found] == x, by_hash[found], -2), bool((ranked[1:] == ranked[:-1]).any())


def _aligned(x: np.ndarray, y: np.ndarray, start: int, end: int) -> list[tuple[int, int, int, float]]:
    """Passages (word, words, word in the source, similarity) of x[start:end] that y holds too.

    Where y repeats a shingle, the passage may go on from the shingle before or after it, so
    both are tried, and exact passages are looked up as a whole.
    """
    part = x[start:end]
    partner, repeats = _first_places(part, y)
    chains = _chained(_runs(_follow(partner, part, y, 1)))
    if repeats:
        chains += _chained(_runs(_follow(partner, part, y, -1)))
        if min(len(part), len(y)) >= _SPAN:
            whole = _runs(_first_places(_run_hashes(part), _run_hashes(y))[0])
            chains += [[i, j + _SPAN - 1, at, at + j - i + _SPAN - 1, j - i + _SPAN - 1] for i, j, at in whole]
        # Of passages within each other the longest stays.
        longest, chains = sorted(chains, key=lambda c: (c[0], -c[1])), []
        for chain in longest:
            if not chains or chain[1] > chains[-1][1]:
                chains.append(chain)
    return [(start + a, b - a + SHINGLE_WORDS - 1, c, equal / (b - a + d - c - equal))
            for a, b, c, d, equal in chains]


_PASSAGES = "array<struct<first_word int, n_words int, source_word int, similarity double>>"


def _verified(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()),
                               ("source_word", pa.int32()), ("similarity", pa.float64())]))
    for texts, sources in batches:
        found = []
        for pair in slices(texts, sources):
            (x, at_x), (y, at_y) = (hash_shingles(hash_words(t)) for t in pair)
            shared = np.flatnonzero(shared_intervals(x, at_x, y, at_y))
            begins = np.searchsorted(shared, at_x)
            for i in range(len(pair[0])):
                inside = shared[begins[i]:begins[i + 1]] - at_x[i]
                spans = _aligned(x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]], int(inside[0]), int(inside[-1]) + 1) \
                    if len(inside) else []
                found.append([dict(zip(("first_word", "n_words", "source_word", "similarity"), s, strict=True))
                              for s in spans])
        yield pa.array(found, kind)


def _word_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        counts = [np.diff(hash_words(texts).first) for (texts,) in slices(batch)]
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int32))


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, cuts in batches:
        out, done = [], 0
        for (part,) in slices(texts):
            words = hash_words(part)
            for i, text in enumerate(part.to_pylist()):
                spans = cuts[done + i].as_py()
                if text is not None and spans:
                    starts = words.starts[words.first[i]:words.first[i + 1]]
                    ends = words.ends[words.first[i]:words.first[i + 1]]
                    kept, at = [], 0
                    for word, n in sorted((s["first_word"], s["n_words"]) for s in spans):
                        if word + n > len(ends):
                            continue
                        kept.append(text[at:max(at, int(starts[word]))])
                        at = max(at, int(ends[word + n - 1]))
                    text = b"".join([*kept, text[at:]])
                out.append(text)
            done += len(part)
        yield pa.array(out, pa.binary())


def _copies(source: DataFrame) -> DataFrame:
    """Rows whose text an earlier id has as well: id, digest of the text, and the first id."""
    digests = source.select("id", "digest")
    first = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")) \
        .where("first_id < last_id").drop("last_id")
    return digests.join(first, "digest").where("id > first_id").distinct().checkpoint()


def _candidates(source: DataFrame) -> DataFrame:
    """Pairs of documents (id, source_id) that may share a passage."""
    columns = "id long, hash long"
    # A text gives each hash once, so a count tells whether another has it, and no id is shuffled.
    shared = source.mapInArrow(_rows_of(_windows), columns).groupBy("hash").count() \
        .where("count > 1").select("hash").checkpoint()
    marks = source.sparkSession.sparkContext.broadcast(_shared_marks(shared))
    # The join has an exchange of its own, so that a key of very many documents can be split.
    keys = source.mapInArrow(_rows_of(lambda x, first: _passage_keys(x, first, marks.value)), columns)
    firsts = keys.groupBy("hash").agg(F.min("id").alias("source_id"), F.count("*").alias("texts")) \
        .where("texts > 1").drop("texts")
    return keys.join(firsts, "hash").where("id > source_id").select("id", "source_id").distinct().checkpoint()


def _compared(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """The passages that the documents of each pair share."""
    texts = texts_of(source, pairs.select(F.explode(F.array("id", "source_id")).alias("id")).distinct(), "id")
    sources = texts.select(F.col("id").alias("source_id"), F.col("text").alias("source_text"))
    verify = F.arrow_udf(_verified, _PASSAGES)
    return (pairs.join(texts, "id").join(sources, "source_id")
            .select("id", "source_id", F.explode(verify("text", "source_text")).alias("p"))
            .select("id", "p.first_word", "p.n_words", "source_id", "p.source_word", "p.similarity")).checkpoint()


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that repeat one of a document with a smaller id.

    One row per passage and source: the document's id, ``first_word`` and ``n_words`` of the
    passage, ``source_id`` and ``source_word`` of the one it repeats, and their similarity.
    """
    work_dir(docs.sparkSession)
    every = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")) \
        .where("id is not null and text is not null").withColumn("digest", F.md5("text"))
    copies = _copies(every)
    few = copies.count() <= BROADCAST_KEYS
    source = every.join(F.broadcast(copies) if few else copies, ["id", "digest"], "left_anti").select("id", "text")
    lengths = every.join(F.broadcast(copies) if few else copies, ["id", "digest"]).select(
        "id", "first_id", F.arrow_udf(_word_counts, "int")("text").alias("n_words"))
    with small_batches(docs.sparkSession):
        found = _compared(source, _candidates(source))
        # Filtered once stored: Spark would count the words a second time for a filter before.
        lengths = lengths.distinct().checkpoint().where(F.col("n_words") >= PASSAGE_WORDS)
    of_first = found.withColumnRenamed("id", "first_id").join(copies.select("id", "first_id"), "first_id") \
        .select(*found.columns)
    whole = lengths.select("id", F.lit(0).alias("first_word"), "n_words", F.col("first_id").alias("source_id"),
                           F.lit(0).alias("source_word"), F.lit(1.0).alias("similarity"))
    return found.union(of_first).union(whole).withColumnRenamed("id", key)


def remove_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the given passages out of the texts; documents of which no word is left go."""
    cuts = passages.groupBy(F.col(key).alias("id")).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("cuts"))
    # The other columns travel together, so they may have any names.
    rows = docs.select(F.struct("*").dropFields(text).alias("row"), F.col(key).alias("row_id"), F.col(text).alias("whole"))
    # Called nondeterministic, as Spark would else cut all texts twice, in two Python workers at once: for the
    # filter below and for the result.
    cut = F.arrow_udf(_without, "binary").asNondeterministic()(F.col("whole").cast("binary"), F.col("cuts")).cast("string")
    joined = rows.join(cuts, F.col("row_id") == F.col("id"), "left").withColumn(
        "left", F.when(F.col("cuts").isNotNull(), cut).otherwise(F.col("whole")))
    return joined.where(F.col("cuts").isNull() | F.col("left").rlike(NOT_BLANK)).select(
        *[(F.col("left") if name == text else F.col("row")[name]).alias(name) for name in docs.columns])


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of every row of ``documents``."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
