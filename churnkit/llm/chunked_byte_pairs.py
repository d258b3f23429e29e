"""Byte-level byte-pair tokens of texts whose long members are worked on in overlapping chunks.

A tokenizer file lists byte strings with their ranks, which are the token ids.  A text is cut
into pieces by a pattern, and within a piece the neighbours whose joined bytes have the lowest
rank merge first.

Long texts.  A text beyond ``CHUNK`` characters becomes rows of overlapping chunks, which any
number of tasks cut into pieces side by side.  A chunk may begin inside a piece, so its first
cuts can be wrong; but once two neighbours cut at the same place in their overlap, they agree
from there on, as a cut depends only on what follows it.  The first such place is the seam.
Every chunk contributes its pieces from its own seam up to the next one's, so each piece is
encoded once into the result.  A text with a piece longer than the overlap may have a chunk
without a seam; that text is cut as a whole, with the same result.

Decoding joins the raw bytes of the tokens; no text rules apply.

Defined results: null and empty texts have no tokens; no tokens, or null, decode to no bytes.
Repeated rows stay, other columns pass through, and a column ``token_ids`` is replaced.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.expressions import unused_name
from churnkit.llm.word_hashes import slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How these tokenizers cut a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and how many of the next chunk it also holds.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# A cut this close to a chunk's end may depend on characters that the chunk does not hold.
_UNSURE = 3
# Pieces whose tokens a Python worker remembers before it starts afresh.
CACHED_PIECES = 200_000
# Pieces of up to so many bytes merge together, in tables of these widths; longer ones merge alone.
WIDTHS = (8, 16, 32)
_NEVER = 2 ** 31 - 1
# Tokens decoded at a time, which bounds the memory of decoding.
DECODED_TOKENS = 1 << 18


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the lowest-ranked pair of neighbours merges first, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after = list(range(1, size + 1))  # where the part that begins here ends; 0: no part begins here
    before = list(range(-1, size))  # where the part to the left begins

    def pair(i: int) -> int | None:
        return ranks.get(piece[i:after[after[i]]]) if after[i] < size else None

    waiting = [(rank, i) for i in range(size) if (rank := pair(i)) is not None]
    heapify(waiting)
    while waiting:
        rank, i = heappop(waiting)
        if not after[i] or pair(i) != rank:
            continue  # one of the two has merged otherwise since
        gone = after[i]
        after[i], after[gone] = after[gone], 0
        before[after[i]] = i
        for j in (before[i], i):
            if j >= 0 and (new := pair(j)) is not None:
                heappush(waiting, (new, j))
    tokens, i = [], 0
    while i < size:
        tokens.append(ranks[piece[i:after[i]]])
        i = after[i]
    return tokens


class RankedBytes:
    """A tokenizer given as lines of a base64 byte string and its rank."""

    def __init__(self, definition: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
        self.pieces = regex.compile(PATTERN).findall
        tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        # Every way to make a token of two tokens, by the pair of their ids.
        pairs = {self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[p] for p in self.pairs.tolist()] + [_NEVER], np.int32)
        self.pairs = np.append(self.pairs, -1)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}  # token ids of pieces met so far, as bytes of 32-bit numbers

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, which is also its rank."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.made[at], _NEVER)

    def merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """What ``merge_bytes`` gives for many pieces of at most ``width`` bytes, all advancing together.

        Row by row, the first of the lowest-ranked pairs merges and the rest of the row moves up.
        """
        rows = np.arange(len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[:, :-1] = self.byte_ids[np.array(pieces, f"S{width}").view(np.uint8).reshape(-1, width)]
        ids[np.arange(width + 1) >= sizes[:, None]] = -1
        rank = np.full(ids.shape, _NEVER, np.int32)
        row, at = np.nonzero(ids[:, 1:] >= 0)
        rank[row, at] = self._made_of(ids[row, at], ids[row, at + 1])
        done = ids.copy()
        while len(rows):
            first = rank.argmin(1)
            lowest = rank[np.arange(len(rows)), first]
            over = lowest == _NEVER
            done[rows[over], :ids.shape[1]] = ids[over]
            done[rows[over], ids.shape[1]:] = -1
            rows, ids, rank, first, lowest = (x[~over] for x in (rows, ids, rank, first, lowest))
            here, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[here, first] = lowest
            moved = columns + (columns > first[:, None])
            ids, rank = np.take_along_axis(ids, moved, 1), np.take_along_axis(rank, moved, 1)
            if ids.shape[1] == 1:
                done[rows, 0], done[rows, 1:] = ids[:, 0], -1
                break
            last = first == ids.shape[1] - 1
            rank[here, first] = np.where(last, _NEVER, self._made_of(lowest, ids[here, np.where(last, 0, first + 1)]))
            inner = np.flatnonzero(first)
            rank[inner, first[inner] - 1] = self._made_of(ids[inner, first[inner] - 1], lowest[inner])
        data = done[done >= 0].tobytes()
        ends = 4 * np.cumsum((done >= 0).sum(1))
        return [data[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def learn(self, pieces: set[str]) -> None:
        """Work out the tokens of pieces not met before."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        widths: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            data = piece.encode("utf-8", "replace")
            token = self.ranks.get(data)
            if token is not None:
                self.known[piece] = token.to_bytes(4, sys.byteorder)
            elif len(data) > WIDTHS[-1]:
                self.known[piece] = np.array(merge_bytes(data, self.ranks), np.int32).tobytes()
            else:
                widths.setdefault(next(w for w in WIDTHS if len(data) <= w), []).append(piece)
        for width, members in widths.items():
            self.known.update(zip(members, self.merge_short(
                [piece.encode("utf-8", "replace") for piece in members], width), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [self.pieces(text) for text in texts]
        self.learn(set(chain.from_iterable(parts)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in parts]

    def encode_chunk(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, and for every cut its place in the chunk and the number of tokens before it."""
        parts = self.pieces(text)
        self.learn(set(parts))
        ids = [self.known[part] for part in parts]
        places = np.cumsum([0, *map(len, parts)])[:-1]
        before = np.cumsum([0, *map(len, ids)])[:-1] // 4
        return np.frombuffer(b"".join(ids), np.int32), places, before


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> RankedBytes:
    """One tokenizer for all tasks of a Python worker, so that its memory of pieces stays warm."""
    return RankedBytes(definition)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)]), kind))


def encode_whole(text: Column, definition: bytes) -> Column:
    """Token ids (array of int) of a text column, each text cut from its start to its end."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _tokenizer(definition).encode
        for batch in batches:
            for (texts,) in slices(batch):  # results go out slice by slice, to hold little memory
                yield _lists(encode([t.decode("utf-8", "replace") if t else "" for t in texts.to_pylist()]), pa.int32())
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(text.cast("binary"))


def _cut_chunks(chunk: int, overlap: int):
    """Rows of overlapping chunks from rows of a digest and a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                for number, start in enumerate(range(0, len(text) - overlap, chunk)):
                    yield pa.RecordBatch.from_pydict({
                        "digest": [digest.as_py()], "number": pa.array([number], pa.int32()),
                        "part": [text[start:start + chunk + overlap]]})

    return run


_ENCODED_CHUNK = ("digest string, number int, token_ids array<int>, "
                  "head map<int,int>, tail map<int,int>")


def _encode_chunks(definition: bytes, chunk: int, overlap: int):
    """Tokens of each chunk, with its cuts in the overlaps before (head) and after it (tail)."""

    def maps(keys: np.ndarray, values: np.ndarray) -> pa.MapArray:
        return pa.MapArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.array(keys, pa.int32()),
                                       pa.array(values, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition).encode_chunk
        for batch in batches:
            for digest, number, part in zip(*batch.columns, strict=True):
                text = part.as_py()
                ids, places, before = encode(text)
                head = places < overlap
                tail = (places >= chunk) & (places <= len(text) - _UNSURE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest.as_py()]), pa.array([number.as_py()], pa.int32()), _lists([ids], pa.int32()),
                     maps(places[head], before[head]), maps(places[tail] - chunk, before[tail])],
                    ["digest", "number", "token_ids", "head", "tail"])

    return run


def encode_in_chunks(texts: DataFrame, definition: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of distinct texts (columns digest, text) longer than a chunk and its overlap.

    Result: digest and token_ids, which are null for a text with a chunk that has no seam.
    """
    chunks = texts.mapInArrow(_cut_chunks(chunk, overlap), "digest string, number int, part string")
    encoded = chunks.repartition("digest", "number").mapInArrow(
        _encode_chunks(definition, chunk, overlap), _ENCODED_CHUNK)
    in_order = Window.partitionBy("digest").orderBy("number")
    seams = encoded.withColumn("seam", F.array_min(F.array_intersect(
        F.map_keys(F.lag("tail").over(in_order)), F.map_keys("head"))))
    # The seam counts from the start of the later chunk, which is where the tail begins.
    own = (seams.withColumn("next_seam", F.lead("seam").over(in_order))
           .withColumn("last", F.lead("number").over(in_order).isNull())
           .withColumn("first_token", F.when(F.col("number") == 0, 0).otherwise(F.element_at("head", F.col("seam"))))
           .withColumn("end_token", F.when(F.col("last"), F.size("token_ids"))
                       .otherwise(F.element_at("tail", F.col("next_seam")))))
    kept = F.slice("token_ids", F.col("first_token") + 1, F.col("end_token") - F.col("first_token"))
    joined = own.groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("number", kept.alias("ids")))).alias("parts"))
    return joined.select("digest", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("token_ids"))


def encode(docs: DataFrame, definition: bytes, text: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """Documents with their ``token_ids``.  Copies of a long text are encoded once."""
    docs = docs.drop("token_ids")
    is_long = F.coalesce(F.length(text), F.lit(0)) > chunk + overlap
    short = docs.where(~is_long).withColumn("token_ids", encode_whole(F.col(text), definition))
    key = unused_name(docs, "digest")
    long = docs.where(is_long).withColumn(key, F.sha2(text, 256))
    distinct = long.select(F.col(key).alias("digest"), F.col(text).alias("text")).dropDuplicates(["digest"])
    encoded = encode_in_chunks(distinct, definition, chunk, overlap).withColumnRenamed("digest", key)
    long = long.join(encoded, key, "left").select(*docs.columns, "token_ids")
    whole = encode_whole(F.when(F.col("token_ids").isNull(), F.col(text)), definition)
    return short.union(long.withColumn("token_ids", F.coalesce("token_ids", whole)))


def decode(ids: Column, definition: bytes) -> Column:
    """The bytes (binary) that a column of token ids stands for."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokenizer(definition).tokens
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy())
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + DECODED_TOKENS, "right")))
                # The bytes of the tokens taken stand end to end in one buffer: only row ends are new.
                taken = tokens.take(batch.slice(start, stop - start).flatten())
                places = np.frombuffer(taken.buffers()[1] or bytes(8), np.int64)
                at = places[np.concatenate([[0], ends[start:stop] - done])].astype(np.int32)
                yield pa.Array.from_buffers(pa.binary(), stop - start,
                                            [None, pa.py_buffer(at), taken.buffers()[2] or pa.py_buffer(b"")])
                start = stop
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(ids)


def document_byte_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text of ``documents``, decode the ids, and return the digests of both."""
    definition = read_ranks(tokenizer_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, definition)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), definition), 256).alias("decoded_sha256"))
