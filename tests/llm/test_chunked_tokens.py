"""Tokens of texts worked on in overlapping chunks, against the tokenizer library."""

import base64
import os
import random

import pytest
from pyspark.sql import functions as F

from churnkit.llm import chunked_byte_pairs as tokens


@pytest.fixture(scope="module")
def library():
    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokens.read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts around the lengths at which chunks begin, with pieces longer than an overlap."""
    rng = random.Random(3)
    parts = ["th", "ing", " ", "  ", "é", "9", "'s", "'re", "'", "\n", "ß", "!!", "中", "🙂", " ", "é"]
    texts = [None, "", "a", "<|endoftext|>", " \x1c\x85\xa0　 ", "a" * 3000, " " * 900 + "z", "\x00"]
    texts += ["".join(rng.choices(parts, k=rng.choice([5, 40, 90, 300]))) for _ in range(300)]
    texts += ["ab " * 40 + "x" * 70 + " cd" * 40, "'s" * 200, "x'" * 100 + "re" * 50]
    return texts + texts[-5:]


@pytest.mark.parametrize("chunk, overlap", [(tokens.CHUNK, tokens.OVERLAP), (60, 20), (40, 12)])
def test_tokens_equal_the_library(spark, library, texts, chunk, overlap):
    rows = [(i, t, "clash", -1) for i, t in enumerate(texts)] + [(None, texts[20], "clash", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, token_ids int")
    definition = tokens.read_ranks()
    encoded = tokens.encode(docs, definition, chunk=chunk, overlap=overlap)
    got = encoded.withColumn("decoded", tokens.decode(F.col("token_ids"), definition)).collect()
    assert len(got) == len(rows) and encoded.columns == ["doc_id", "text", "digest", "token_ids"]
    for r in got:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_chunks_meet_at_seams(spark):
    rng = random.Random(5)
    texts = [(str(i), " ".join(rng.choices(["it's", "the", "weather", "9", "été", "(so)", "on"], k=60))) for i in range(60)]
    joined = tokens.encode_in_chunks(spark.createDataFrame(texts, "digest string, text string"), tokens.read_ranks(), 60, 20)
    assert joined.count() == joined.where("token_ids is not null").count() == len(texts)


def test_long_pieces_merge_like_the_library(library):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokens.read_ranks().splitlines())}
    rng = random.Random(4)
    for letters in ("etaoinshr", "ab", "é中a"):
        piece = "".join(rng.choices(letters, k=2000))
        assert tokens.merge_bytes(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_short_pieces_merge_like_long_ones():
    model, rng = tokens.RankedBytes(tokens.read_ranks()), random.Random(5)
    for width in tokens.WIDTHS:
        pieces = [bytes(rng.choices(b"aeiou etnsrh\0\xc3\xa9", k=rng.randint(1, width))) for _ in range(500)]
        merged = [list(memoryview(ids).cast("i")) for ids in model.merge_short(pieces, width)]
        assert merged == [tokens.merge_bytes(piece, model.ranks) for piece in pieces]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.encode(none, tokens.read_ranks()).count() == 0
