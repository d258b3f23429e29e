"""Byte-pair encoding and decoding of texts, token for token as a trained tokenizer file says.

Encoding is a streaming transducer with bounded lookahead.  How far unseen text can still
change tokens already formed follows from the merge list alone: a change at the right edge
moves left only through merges of ever later rank, each of whose right part begins with the
left part of the merge before.  The longest such chain, in bytes, is the sufficient lookahead.
The transducer merges a window of a piece, emits the tokens that end at least that far before
the window's edge, and goes on behind them, so a piece of any length needs constant memory.
Decoding feeds the tokens' bytes to an incremental byte-to-text state machine, which carries
characters that are split between tokens and replaces malformed bytes.

Defined results: null and empty texts encode to no tokens, no tokens decode to the empty
text, and a null token list decodes to it as well.  Other columns pass through.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.expressions import unused_name
from churnkit.llm.word_hashes import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text into pieces before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Pieces whose tokens a Python worker remembers before it starts afresh.
CACHED_PIECES = 100_000
# Tokens decoded at a time, which bounds the memory of decoding.
DECODED_TOKENS = 1 << 18
_NEVER = 1 << 40


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from code point 256 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or (161 <= b <= 255 and b != 173)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Merge list, token bytes and special tokens of one tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = byte_symbols()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max(*vocabulary.values(), *self.special.values()))
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(symbols[c] for c in token)
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.pairs = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(self.pairs)
        self.sorted_pairs = np.append(self.pairs[self.ranks], -1)
        self.ranks = np.append(self.ranks, _NEVER)
        self.lookahead = self._sufficient_lookahead()
        self.window = 2 * self.lookahead + max(map(len, self.bytes_of))

    def _sufficient_lookahead(self) -> int:
        """Bytes to the right of a token that decide it, whatever follows them."""
        furthest: dict[bytes, int] = {}
        for pair in self.pairs.tolist():  # in rank order
            left, right = self.bytes_of[pair >> 20], self.bytes_of[pair & 0xFFFFF]
            before = max(furthest.get(right[:n], 0) for n in range(1, len(right) + 1))
            furthest[left] = max(furthest.get(left, 0), len(left) + before)
        return max(furthest.values(), default=0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 20 | right
        at = np.searchsorted(self.sorted_pairs[:-1], pair)
        return np.where(self.sorted_pairs[at] == pair, self.ranks[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many pieces, end to end, and the number of tokens of each.

        All pieces advance together: each round merges, in every piece, the pairs of its lowest
        rank, leftmost first, and sets finished pieces aside.
        """
        owner = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(ids), _NEVER)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = lowest == _NEVER
            if over.any():
                done.append((owner[over], ids[over]))
                going = ~over
                owner, ids, rank, lowest = owner[going], ids[going], rank[going], lowest[going]
                if not len(ids):
                    break
            match = rank == lowest
            match[1:] &= ~match[:-1]
            at = np.flatnonzero(match)
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            owner, ids, rank = owner[keep], ids[keep], rank[keep]
            for near in (at, at[at > 0] - 1):
                rank[near] = _NEVER
                near = near[near < len(ids) - 1]
                near = near[owner[near] == owner[near + 1]]
                rank[near] = self._rank(ids[near], ids[near + 1])
        if not done:
            return ids, np.zeros(len(pieces), np.int64)
        owner, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def stream(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece of any length, emitted as soon as no later byte can change them."""
        start, size = 0, len(piece)
        while start < size:
            end = min(size, start + self.window)
            ids = self.merge([piece[start:end]])[0].tolist()
            stable = end if end == size else end - self.lookahead
            for token in ids:
                if start + len(self.bytes_of[token]) > stable:
                    break
                start += len(self.bytes_of[token])
                yield token


class _Pieces(dict):
    """Number of each piece in order of first use."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Text to token ids.  Special tokens written out in a text become their own id."""

    def __init__(self, model: BytePairs):
        self.model = model
        longest_first = sorted(model.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") \
            if longest_first else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Pieces()
        self.tokens, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for text, token in self.model.special.items():
            self._learn([(text, [token])])

    def _learn(self, known: list[tuple[str, list[int]]]) -> None:
        for piece, tokens in known:
            self.numbers[piece]
            self.tokens = np.append(self.tokens, np.array(tokens, np.int32))
            self.counts = np.append(self.counts, len(tokens))

    def _pieces(self, text: str) -> list[str]:
        if self.split is None or not self.split.search(text):
            return PIECES.findall(text)
        return [piece for part in self.split.split(text)
                for piece in ([part] if part in self.model.special else PIECES.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of some texts, end to end, and the number of tokens of each."""
        if len(self.numbers) > CACHED_PIECES:
            self._forget()
        before = len(self.numbers)
        pieces = [self._pieces(text) for text in texts]
        used = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64)
        fresh = [p.encode() for p in islice(self.numbers, before, None)]
        long = {i: list(self.model.stream(p)) for i, p in enumerate(fresh) if len(p) > self.model.window}
        tokens, counts = self.model.merge([b"" if i in long else p for i, p in enumerate(fresh)])
        if long:
            ends = np.cumsum(counts)
            tokens = np.insert(tokens, np.repeat([ends[i] for i in long], list(map(len, long.values()))),
                               list(chain.from_iterable(long.values())))
            counts[list(long)] = list(map(len, long.values()))
        self.tokens = np.append(self.tokens, tokens.astype(np.int32))
        self.counts = np.append(self.counts, counts)
        sizes = self.counts[used]
        ends = np.cumsum(sizes)
        begins = (np.cumsum(self.counts) - self.counts)[used]
        ids = self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]
        of_text = np.concatenate([[0], ends])[np.cumsum([0, *map(len, pieces)])]
        return ids, np.diff(of_text)


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> Encoder:
    """The encoder that all tasks of one Python worker use, so that its cache stays warm."""
    return Encoder(BytePairs(definition))


def decode_bytes(data: memoryview, step: int = 1 << 16) -> str:
    """Text of tokens' bytes, decoded step by step with the state carried over."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [machine.decode(data[i:i + step]) for i in range(0, len(data), step)]
    return "".join([*parts, machine.decode(b"", True)])


def read_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _encoded(batch: pa.Array, definition: str) -> Iterator[pa.ListArray]:
    """Token ids of binary texts; they go out slice by slice, to hold little memory."""
    encoder = shared_encoder(definition)
    for (texts,) in slices(batch):
        ids, counts = encoder.encode([t.decode("utf-8", "replace") if t else "" for t in texts.to_pylist()])
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def _vocabulary(definition: str) -> pa.Array:
    """The bytes of every token."""
    return pa.array(shared_encoder(definition).model.bytes_of, pa.large_binary())


def _decoded(batch: pa.ListArray, vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Texts of lists of token ids, a bounded number of tokens at a time."""
    sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy()
    ends, start = np.cumsum(sizes), 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + DECODED_TOKENS, "right")))
        # The bytes of all tokens stand end to end in the buffer of the array taken.
        tokens = vocabulary.take(batch.slice(start, stop - start).flatten())
        places = np.frombuffer(tokens.buffers()[1] or bytes(8), np.int64)
        data = memoryview(tokens.buffers()[2] or b"")
        at = places[np.concatenate([[0], ends[start:stop] - before])]
        yield pa.array([decode_bytes(data[i:j]) for i, j in zip(at, at[1:], strict=False)], pa.string())
        start = stop


def encode(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text column."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _encoded(batch, definition)
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(text.cast("binary"))


def decode(ids: Column, definition: str) -> Column:
    """Text of a column of token ids."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            yield from _decoded(batch, vocabulary)
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Documents with their ``token_ids`` and the text decoded from them, ``decoded``.

    One function does both, so a task needs one Python worker with one copy of the vocabulary.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(definition)
        for batch in batches:
            for ids in _encoded(batch, definition):
                yield pa.StructArray.from_arrays([ids, pa.concat_arrays(_decoded(ids, vocabulary))], ["token_ids", "decoded"])
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    both = unused_name(docs, "both")
    return docs.withColumn(both, F.arrow_udf(run, "token_ids array<int>, decoded string")(F.col(text).cast("binary"))) \
        .withColumns({name: F.col(both)[name] for name in ("token_ids", "decoded")}).drop(both)


def token_digests(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, per document."""
    both = encode_and_decode(docs.select("doc_id", text), definition, text)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text of ``documents``, decode it again, and return the digests of both."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_digests(docs, read_definition(tokenizer_dir))
