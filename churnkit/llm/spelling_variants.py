"""Groups of words that are spelling variants of each other, over a corpus-wide vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the other.  A
word's form is its most frequent near word, if that one is at least ``FACTOR`` times as
frequent; following forms to the last one gives the word's root.

Method.  Instead of comparing words, every word's neighbourhood is generated: each deletion of a
character and each replacement by a character of the vocabulary's alphabet (an insertion is the
other word's deletion).  Nearly all of these strings are no words.  Bloom filters of the
vocabulary, one per word length and blocked so that a lookup reads a single 64-bit number, are
broadcast and sort them out where they are generated; hashes of edited words follow from the
word's own hash without building the string.  Only the positives are shuffled, to a join with
the vocabulary itself, which removes the false ones.

The filters never exceed ``FILTER_BLOCKS`` numbers.  A vocabulary beyond that makes them let
more false positives through, which costs shuffled rows but no results.

Defined results: null words do not count, and repeated rows are occurrences.  Ties between near
words go to the first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.word_hashes import mix
from churnkit.session import work_dir

LEAST_LENGTH = 6
LEAST_COUNT = 5
FACTOR = 5
# Bits set per word, 64-bit blocks in all filters (64 MB), and words a block is meant for.
BITS = 5
FILTER_BLOCKS = 1 << 23
BLOCK_WORDS = 2
# Words of this length and beyond share a filter.
LONGEST = 64
# Characters of words whose edits are looked up at a time.
EDITED = 1 << 16

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = _U(pow(_BASE, -1, 1 << 64))


def letter_runs(text: Column, least: int = LEAST_LENGTH) -> Column:
    """Maximal runs of at least ``least`` letters of Western European languages, A to Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit("([A-Za-z\\u00C0-\\u00FF]{%d,})" % least), F.lit(1))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _powers(length: int) -> np.ndarray:
    powers = np.full(length + 1, _BASE, _U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and characters (rows x length) of words of equal length, a bounded part at a time."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, EDITED // max(1, length))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            joined = "".join(texts[r] for r in part).encode("utf-32-le")
            yield part, np.frombuffer(joined, np.uint32).reshape(len(part), length)


def _terms(chars: np.ndarray) -> np.ndarray:
    """What each character adds to its word's hash; the sum over a row is the hash."""
    return mix(chars.astype(_U) + _U(1)) * _powers(chars.shape[1] - 1)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that belongs to each hash, and the bits set in it."""
    mixed = mix(hashes)
    bits = np.zeros(hashes.shape, _U)
    for k in range(BITS):
        bits |= _U(1) << (mixed >> _U(6 * k) & _U(63))
    return ((mixed >> _U(32)) * _U(blocks) >> _U(32)).astype(np.int64), bits


def _filter_rows(blocks: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chars in _by_length(batch.column(0)):
                size = min(chars.shape[1], LONGEST)
                block, bits = _places(_terms(chars).sum(1, dtype=_U), blocks[size])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), size, np.int32)), pa.array(block), pa.array(bits.view(np.int64))],
                    ["size", "block", "bits"])

    return run


def length_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """Blocked Bloom filters of the column ``word`` by word length, of bounded total size."""
    size = F.least(F.length("word"), F.lit(LONGEST))
    counts = {r["size"]: r["count"] for r in vocabulary.groupBy(size.alias("size")).count().collect()}
    total = sum(counts.values())
    blocks = {s: 1 + min(n // BLOCK_WORDS, n * FILTER_BLOCKS // total) for s, n in counts.items()}
    rows = vocabulary.select("word").mapInArrow(_filter_rows(blocks), "size int, block long, bits long")
    filled = rows.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    sizes, places, bits = (filled[c].to_numpy() for c in ("size", "block", "bits"))
    filters = {s: np.zeros(n, _U) for s, n in blocks.items()}
    for s, values in filters.items():
        values[places[sizes == s]] = bits[sizes == s].view(_U)
    return filters


def _neighbours(filters: Broadcast, alphabet: str):
    """Rows of word, n and an edited word that the filters take for a word."""

    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        values = filters.value.get(min(length, LONGEST))
        if values is None:
            return np.zeros(hashes.shape, bool)
        block, bits = _places(hashes, len(values))
        return values[block] & bits == bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chars in _by_length(batch.column(0)):
                length = chars.shape[1]
                terms, powers = _terms(chars), _powers(length - 1)
                hashes = terms.sum(1, dtype=_U)[:, None]
                found: list[tuple[np.ndarray, np.ndarray, str]] = []
                # Replacing by a later character finds every pair from one side.
                for char in alphabet:
                    new = mix(np.array([ord(char) + 1], _U)) * powers
                    row, at = np.nonzero((chars < ord(char)) & known(hashes - terms + new, length))
                    found.append((row, at, char))
                # Deleting any character of a run of equal ones gives the same word: take the first.
                before = np.cumsum(terms, 1, dtype=_U) - terms
                shorter = before + (hashes - before - terms) * _INVERSE
                first = np.ones(chars.shape, bool)
                first[:, 1:] = chars[:, 1:] != chars[:, :-1]
                found.append((*np.nonzero(first & known(shorter, length - 1)), ""))
                source = np.concatenate([row for row, _, _ in found])
                if not len(source):
                    continue
                words = batch.column(0).take(pa.array(rows)).to_pylist()
                edited = [words[r][:i] + char + words[r][i + 1:] for row, at, char in found
                          for r, i in zip(row.tolist(), at.tolist(), strict=True)]
                own = batch.take(pa.array(rows[source]))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(edited, pa.string())],
                                                 ["word", "n", "edited"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of near words of a vocabulary (word, n), once: word, n, near, near_n."""
    letters = vocabulary.select(F.explode(F.array_distinct(
        F.regexp_extract_all("word", F.lit("(?s)(.)"), F.lit(1)))).alias("letter")).distinct()
    # Bounded by the characters of the script: every distinct one is tried as a replacement.
    alphabet = "".join(sorted(r.letter for r in letters.collect() if r.letter))
    filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(vocabulary))
    edited = vocabulary.select("word", "n").mapInArrow(_neighbours(filters, alphabet), "word string, n long, edited string")
    near = vocabulary.select(F.col("word").alias("edited"), F.col("n").alias("near_n"))
    return edited.join(near, "edited").select("word", "n", F.col("edited").alias("near"), "near_n")


def _roots(forms: DataFrame, factor: int) -> DataFrame:
    """Follow forms (word, form, form_n) to the last one: word, root.

    A form is ``factor`` times as frequent as its word, so the greatest count bounds the steps,
    and each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    most, steps = forms.agg(F.max("form_n")).first()[0] or 0, 1
    while factor ** steps < most:
        up = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(up, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        steps *= 2
    return roots


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      factor: int = FACTOR) -> DataFrame:
    """Group the words of a table with one occurrence per row in the column ``word``.

    Takes words of at least ``least_length`` characters and ``least_count`` occurrences.  Result:
    word, form (null if none), root (the word itself if it has no form), its occurrences n, the
    number n_near of near words, and the form's occurrences form_n.  ``factor`` is 2 or more.
    """
    work_dir(words.sparkSession)
    vocabulary = (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count).checkpoint())
    pairs = near_words(vocabulary)
    both = pairs.select(F.inline(F.array(
        F.struct("word", (-F.col("near_n")).alias("rank"), "near"),
        F.struct(F.col("near").alias("word"), (-F.col("n")).alias("rank"), F.col("word").alias("near")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "near")).alias("best"))
    is_form = -F.col("best.rank") >= factor * F.col("n")
    formed = vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = _roots(formed.where("form is not null"), factor)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
