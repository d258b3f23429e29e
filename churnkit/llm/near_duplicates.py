"""Near-duplicate documents by weighted minwise hashing of word-shingle multisets (BagMinHash).

A text is the multiset of its five-word shingles; two texts are linked when their weighted
Jaccard similarity is at least 0.8.

Signatures.  Every shingle runs Poisson processes over discretised weights: one process for
the weight interval (0, 1], one for (1, 2], one for (2, 4], and so on, each as fast as its
interval is wide.  A point carries a time, a signature register and a weight level within its
interval, and counts if the shingle's weight reaches that level.  Each register keeps its
earliest point, so two registers agree with a probability equal to the weighted Jaccard
similarity.  Only points before a time bound at which all registers are likely full are drawn;
texts with empty registers are done again with twice the bound.

Candidates.  26 bands of 5 registers miss a pair of similarity 0.8 with probability 4e-5.
Exact copies are first merged into one representative.  In each bucket, members are compared
with the pivot, the member with the most bucket mates, rather than all with all.

A second pass takes up buckets that hold members outside the pivot's class.  If these are few,
they are compared with the others, unless their distances from the pivot (a metric) or their
sizes rule a link out.  The members of other buckets meet as follows.  Two texts of a and b shingles reach similarity t only with m = t / (1 + t) * (a + b) of them in common.  With all
shingles in one order, rarest first, the first a - m + 1 of one text and the first b - m + 1 of the
other then hold a common one.  Texts meet on these alone.  Shingles that only texts of one class hold
come before all others and are left out, as no other class can meet on them.  A copy with too many edits
of its own begins with such shingles, so it meets nobody, however large its group is.  As m
depends on both sizes, a text is sent once per range of partner sizes, and only for sizes that its
bucket mates of other classes have.  So every pair that shares a bucket is decided, without
comparing the members of a large group with each other.

Classes are connected components of the links.  Defined results: texts without words are
alone in their class; rows of a null id get a null class; repeated rows share a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.batches import TEXT_ROWS, small_batches
from churnkit.llm.components import connected_components, joined_components, texts_of
from churnkit.llm.word_hashes import hash_shingles, hash_words, mix, slices
from churnkit.session import work_dir

SIMILARITY = 0.8
BANDS = 26
BAND_ROWS = 5
REGISTERS = BANDS * BAND_ROWS

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
# A bucket with at most so many members outside the pivot's class has its open pairs listed.
LISTED = 16
# Counters by which shingles are put in order of rarity: two for each, in tables of this size.
COUNTERS = 1 << 22
# Each range of text sizes ends at this multiple of its start.
SIZE_STEP = 1.05
_HASH_BITS = _U(48)
_LOW = _U((1 << 48) - 1)


def _multisets(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, as row number above a 48-bit hash, with their counts."""
    rows = np.repeat(np.arange(len(first) - 1, dtype=_U), np.diff(first))
    return np.unique(rows << _HASH_BITS | keys >> _U(16), return_counts=True)


def _weight_intervals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split each weight into the intervals (0, 1], (1, 2], (2, 4], ...: item, width, lower end."""
    items, widths, lows = [np.arange(len(keys))], [np.ones(len(keys))], [np.zeros(len(keys))]
    low = 1
    while len(more := np.flatnonzero(weights > low)):
        items.append(more)
        widths.append(np.full(len(more), float(low)))
        lows.append(np.full(len(more), float(low)))
        low *= 2
    return tuple(np.concatenate(x) for x in (items, widths, lows))


def bag_signatures(keys: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """Signatures (rows x REGISTERS) of multisets given as row << 48 | hash, and weights."""
    item, width, low = _weight_intervals(keys, weights)
    row = (keys[item] >> _HASH_BITS).astype(np.int64)
    seed = mix((keys[item] & _LOW) + mix(low.astype(_U)))
    weight = weights[item]
    total = np.bincount((keys >> _HASH_BITS).astype(np.int64), weights, rows)
    earliest = np.full(rows * REGISTERS, np.inf)
    codes = np.zeros(rows * REGISTERS, _U)
    until = (np.log(REGISTERS) + 3) / np.maximum(total, 1)
    live = np.arange(len(seed))
    while len(live):
        at, active, drawn, batch = np.zeros(len(live)), live, 0, 2
        while len(active):
            point = mix(seed[active, None] + _STEP * np.arange(drawn + 1, drawn + 1 + batch, dtype=_U))
            gaps = -np.log(((point >> _U(11)).astype(float) + 1) / (1 << 53))
            times = at[:, None] + np.cumsum(gaps, 1) / (REGISTERS * width[active, None])
            inside = times <= until[row[active], None]
            which, _ = np.nonzero(inside)
            code, time, source = mix(point[inside] + _STEP), times[inside], active[which]
            level = low[source] + np.ceil(((code >> _U(40)) + _U(1)).astype(float) / (1 << 24) * width[source])
            reached = level <= weight[source]
            code, time, source = code[reached], time[reached], source[reached]
            cell = row[source] * REGISTERS + ((code & _U(0xFFFFFFFF)) * _U(REGISTERS) >> _U(32)).astype(np.int64)
            np.minimum.at(earliest, cell, time)
            won = earliest[cell] == time
            codes[cell[won]] = code[won]
            going = inside[:, -1]
            at, active = times[going, -1], active[going]
            drawn, batch = drawn + batch, batch * 2
        open_rows = np.isinf(earliest.reshape(rows, REGISTERS)).any(1) & (total > 0)
        until = until * 2
        live = live[open_rows[row[live]]]
    return codes.reshape(rows, REGISTERS)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=_U)) | _U(1)
    bands = (signatures.reshape(-1, BANDS, BAND_ROWS) * factors).sum(2, dtype=_U)
    return mix(bands + mix(np.arange(BANDS, dtype=_U))).view(np.int64)


def _content_keys(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit keys of each row's sequence of words; equal keys mean equal sequences."""
    place = np.arange(len(hashes), dtype=_U) - np.repeat(first[:-1], np.diff(first)).astype(_U)
    keys = []
    for salt in (_U(1), _U(2)):
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(hashes ^ mix(place * _STEP + salt)), dtype=_U)])
        keys.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return keys


_SIGNATURE = "weight long, key_a long, key_b long, bands array<long>"


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = []
        # Each text takes about a thousand points however short it is, so rows are bounded as well as bytes.
        for texts in (t for at in range(0, len(batch), TEXT_ROWS) for (t,) in slices(batch.slice(at, TEXT_ROWS))):
            words = hash_words(texts)
            shingles, first = hash_shingles(words)
            keys, weights = _multisets(shingles, first)
            counts = np.diff(first)
            bands = _band_keys(bag_signatures(keys, weights, len(texts)))[counts > 0]
            ends = np.concatenate([[0], np.cumsum(counts > 0)]).astype(np.int32) * BANDS
            parts.append(pa.StructArray.from_arrays(
                [pa.array(counts), *map(pa.array, _content_keys(words.hashes, words.first)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                ["weight", "key_a", "key_b", "bands"]))
        yield pa.concat_arrays(parts)


def _similarities(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in batches:
        parts = []
        for pair in slices(left, right):
            bags = [_multisets(*hash_shingles(hash_words(texts))) for texts in pair]
            rows = len(pair[0])
            totals = sum(np.bincount((k >> _HASH_BITS).astype(np.int64), w, rows) for k, w in bags)
            both, a, b = np.intersect1d(bags[0][0], bags[1][0], assume_unique=True, return_indices=True)
            shared = np.bincount((both >> _HASH_BITS).astype(np.int64),
                                 np.minimum(bags[0][1][a], bags[1][1][b]), rows)
            parts.append(shared / np.maximum(totals - shared, 1))
        yield pa.array(np.concatenate(parts))


def text_signature(text: Column) -> Column:
    """Struct of shingle count, content keys and band keys of a text column."""
    return F.arrow_udf(_signatures, _SIGNATURE)(text.cast("binary"))


def multiset_similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of the five-word shingles of two text columns."""
    return F.arrow_udf(_similarities, "double")(left.cast("binary"), right.cast("binary"))


def _compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Similarity of distinct pairs (a, b) of representatives, checkpointed; ``docs`` has node and text.

    Where one text is in many pairs it should be b: its partners are then spread over all tasks.
    """
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select(
        "a", "b", multiset_similarity(F.col("text_a"), F.col("text_b")).alias("similarity")).checkpoint()


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near-duplicates."""
    work_dir(docs.sparkSession)
    with small_batches(docs.sparkSession):
        return _classes(docs, key, text, similarity)


def _classes(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    signed = docs.select(F.col(key).alias("id"), text_signature(F.col(text)).alias("s")) \
        .select("id", "s.*").checkpoint()
    content = ["key_a", "key_b"]
    firsts = signed.where("weight > 0").groupBy(*content).agg(F.min("id").alias("node"))
    members = signed.join(firsts, content).select("id", "node", "weight", "bands")

    banded = members.where("id = node").select("node", "weight", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("mates")).where("mates > 1")
    buckets = banded.join(shared, "band").distinct().checkpoint()
    degrees = buckets.groupBy("node").agg(F.sum("mates").alias("degree"))
    pivots = buckets.join(degrees, "node").groupBy("band").agg(
        F.max_by("node", F.struct("degree", -F.col("node"))).alias("pivot"))
    placed = buckets.join(pivots, "band").select("band", "node", "weight", "pivot")
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    to_pivot = _compare(placed.where("node <> pivot").select(
        F.col("node").alias("a"), F.col("pivot").alias("b")).distinct().checkpoint(), texts)
    roots = connected_components(to_pivot.where(F.col("similarity") >= similarity))

    # The first round joins what is similar to one member of its kind, the second decides the rest.
    for by_pivot in (True, False):
        mixed = _mixed_buckets(placed, roots).checkpoint()
        open_nodes = mixed.where(F.col("outside") > LISTED).groupBy("node", "root").agg(
            F.min("least").alias("least"), F.max("most").alias("most"))
        open_nodes = open_nodes.join(open_nodes.groupBy("root").agg(F.count("*").alias("members")), "root")
        pairs = _possible_pairs(texts_of(texts, open_nodes, "node"), similarity, by_pivot)
        if by_pivot:
            pairs = pairs.union(_listed_pairs(mixed.where(F.col("outside") <= LISTED), to_pivot, similarity)).distinct()
        pairs = pairs.checkpoint()
        if not pairs.isEmpty():
            roots = joined_components(roots, _compare(pairs, texts).where(F.col("similarity") >= similarity))

    classed = members.select("id", "node").join(roots, "node", "left") \
        .select("id", F.coalesce("root", "node").alias("class_id"))
    alone = signed.where("weight = 0").select("id", F.col("id").alias("class_id"))
    return classed.union(alone).select(F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.col("class_id"))
                                       .alias("class_id"))


def _mixed_buckets(placed: DataFrame, roots: DataFrame) -> DataFrame:
    """Members, with their and their pivot's class, of buckets with members outside the pivot's class.

    ``least`` and ``most`` bound the sizes of the mates that a member may still have to be compared with.
    """
    pivot_root = roots.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
    state = placed.join(roots, "node", "left").join(pivot_root, "pivot", "left").select(
        "band", "node", "pivot", "weight", F.coalesce("root", "node").alias("root"),
        F.coalesce("pivot_root", "pivot").alias("pivot_root"))
    beyond = F.col("root") != F.col("pivot_root")
    sizes = state.groupBy("band").agg(
        F.count_if(beyond).alias("outside"), F.min("weight").alias("low"), F.max("weight").alias("high"),
        F.min(F.when(beyond, F.col("weight"))).alias("low_outside"),
        F.max(F.when(beyond, F.col("weight"))).alias("high_outside")).where("outside > 0")
    return state.join(sizes, "band").select(
        *state.columns, "outside", F.when(beyond, F.col("low")).otherwise(F.col("low_outside")).alias("least"),
        F.when(beyond, F.col("high")).otherwise(F.col("high_outside")).alias("most"))


def _listed_pairs(state: DataFrame, to_pivot: DataFrame, similarity: float) -> DataFrame:
    """Pairs of one bucket in different classes that may still be linked, pivots aside."""
    known = to_pivot.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "similarity")
    state = state.join(known, ["node", "pivot"])
    outside = state.where("root <> pivot_root").select(
        "band", *[F.col(c).alias(f"{c}_x") for c in ("node", "weight", "similarity", "root")])
    smaller, larger = F.least("weight", "weight_x"), F.greatest("weight", "weight_x")
    return (outside.join(state, "band")
            .where((F.col("root_x") != F.col("root"))
                   & ((F.col("root") == F.col("pivot_root")) | (F.col("node_x") < F.col("node")))
                   & (F.abs(F.col("similarity_x") - F.col("similarity")) <= 1 - similarity + 1e-9)
                   & (smaller >= similarity * larger))
            .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct())


def _numbered_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each row, the repeats of one told apart by their number, and the row of each."""
    keys, counts = _multisets(*hash_shingles(hash_words(texts)))
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = np.repeat(keys, counts)
    return mix((keys & _LOW) + _STEP * number.astype(_U)), (keys >> _HASH_BITS).astype(np.int64)


def _slots(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each shingle; the smaller one is at least its number of occurrences."""
    mask = _U(COUNTERS - 1)
    return (shingles & mask).astype(np.int64), (shingles >> _U(32) & mask).astype(np.int64) + COUNTERS


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences in each counter, with the least and greatest class that they are from.

    The input has a number for the class, and text.
    """
    for batch in batches:
        done = 0
        for (texts,) in slices(batch.column(1)):
            shingles, row = _numbered_shingles(texts)
            slots = np.concatenate(_slots(shingles))
            classes = np.tile(batch.column(0).slice(done, len(texts)).to_numpy()[row], 2)
            done += len(texts)
            order = np.lexsort((classes, slots))
            slots, classes = slots[order], classes[order]
            first = np.flatnonzero(np.diff(slots, prepend=-1))
            last = np.append(first[1:], len(slots))[:len(first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots[first].astype(np.int32)), pa.array(last - first), pa.array(classes[first]),
                 pa.array(classes[last - 1])], ["slot", "n", "low", "high"])


def _rarity(n: np.ndarray) -> np.ndarray:
    """Counts as single bytes that keep their order: 1 stays, others are in steps of an eighth of a doubling."""
    return np.minimum(1 + 8 * np.log2(n), 255).astype(np.uint8)


def _rarities(texts: DataFrame) -> np.ndarray:
    """Rarity of the shingles in each counter, 1 where all are from one class; ``texts`` has root and text."""
    slots = texts.select(F.xxhash64("root"), F.col("text").cast("binary")) \
        .mapInArrow(_count_slots, "slot int, n long, low long, high long") \
        .groupBy("slot").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")) \
        .where("low <> high").select("slot", "n").toArrow()
    counts = np.ones(2 * COUNTERS, np.uint8)
    counts[slots["slot"].to_numpy()] = _rarity(slots["n"].to_numpy())
    return counts


def _size_ranges() -> np.ndarray:
    """Where each range of text sizes begins."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * SIZE_STEP)))
    return np.array(starts)


def _prefixes(counts: Broadcast, similarity: float):
    """Rows of node, root, its members, text size, and a leading shingle with its place, per range of partner sizes.

    The input has node, root, members, the least and greatest partner size, and text.
    """
    starts = _size_ranges()

    def of_text(shingles: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        size = len(shingles)
        least, most = max(least, np.ceil(similarity * size - 1e-6)), min(most, size / similarity + 1e-6)
        seen = np.minimum(*(counts.value[slots] for slots in _slots(shingles)))
        order = np.lexsort((shingles, seen))
        alone = int((seen == 1).sum())  # these come first, and no other class has them
        own, first, last = np.searchsorted(starts, [size, least, most], "right") - 1
        keys, places = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        for other in range(first, last + 1 if least <= most else first):
            common = int(np.ceil(similarity / (1 + similarity) * (size + max(starts[other], least)) - 1e-6))
            lead = order[alone:max(alone, size - common + 1)]
            pair = np.array([min(own, other) << 16 | max(own, other)], _U)
            keys.append(mix(shingles[lead] + mix(pair)))
            places.append(np.arange(alone, alone + len(lead)))
        return np.concatenate(keys), np.concatenate(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for (texts,) in slices(batch.column(5)):
                shingles, row = _numbered_shingles(texts)
                ends = np.searchsorted(row, np.arange(len(texts) + 1))
                spans = (c.slice(done, len(texts)).to_pylist() for c in batch.columns[3:5])
                parts = [of_text(shingles[i:j], *span) for i, j, *span in zip(ends[:-1], ends[1:], *spans, strict=True)]
                rows = np.repeat(np.arange(done, done + len(texts)), [len(keys) for keys, _ in parts])
                sizes = np.diff(ends)[rows - done]
                done += len(texts)
                own = batch.select([0, 1, 2]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(sizes), pa.array(np.concatenate([k for k, _ in parts]).view(np.int64)),
                     pa.array(np.concatenate([p for _, p in parts]))], ["node", "root", "members", "size", "key", "place"])

    return run


def _possible_pairs(texts: DataFrame, similarity: float, by_pivot: bool) -> DataFrame:
    """Pairs (a, b) of different classes whose sizes and first common shingle allow a link.

    ``texts`` has node, root, the number of members of its class, the least and greatest partner size, and text.
    Of all texts that meet on a shingle, those outside its largest class are paired with two (``by_pivot``), one of
    that class and one of their own number, or with all others.  The two are those with the fewest rarer shingles,
    which are the least edited ones of their kind.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_rarities(texts))
    node = texts.schema["node"].dataType.simpleString()
    met = texts.select("node", "root", "members", "least", "most", F.col("text").cast("binary")).mapInArrow(
        _prefixes(shared, similarity),
        f"node {node}, root {node}, members long, size long, key long, place long").checkpoint()
    shared.destroy()  # every executor keeps a copy on disk until then
    keys = met.groupBy("key").agg(
        F.max_by("root", F.struct("members", "root")).alias("main"), F.min("root").alias("low"),
        F.max("root").alias("high")).where("low <> high").select("key", "main")
    met = met.join(keys, "key").select("key", "node", "root", "size", "place", "main")
    others = met.where("root <> main")
    if by_pivot:
        partner = met.groupBy("key", F.col("root") == F.col("main")).agg(
            F.min(F.struct("place", "node", "root", "size")).alias("p")).select("key", "p.*")
    else:
        partner = met
    partner = partner.select("key", *[F.col(c).alias(f"{c}_x") for c in ("node", "root", "size", "place")])
    # The common shingle and all behind it, at most, are shared.
    most = F.least(F.col("size") - F.col("place"), F.col("size_x") - F.col("place_x"))
    once = F.lit(by_pivot) | (F.col("root_x") == F.col("main")) | (F.col("node_x") < F.col("node"))
    return (others.join(partner, "key")
            .where((F.col("root") != F.col("root_x")) & once
                   & (most >= similarity / (1 + similarity) * (F.col("size") + F.col("size_x")) - 1e-6))
            .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct())


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs)
