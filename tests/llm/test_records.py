"""Tokens, web archives, vector search and language model on small rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import byte_pairs, language_model, top_k_search, warc

ODD_TEXTS = [None, "", "a", "<|endoftext|>", "x<|endoftext|>y", " \x1c\x85\xa0　 ", "it's we'll", "é中🙂̀",
             "a" * 3000, "guaranteeing" * 300, " " * 900 + "z", "1234 +-*/ \r\n\t", "\x00"]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE))
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices(["th", "ing", " ", "é", "9", "'s", "\n", "ß", "!!"], k=40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_pairs.encode_and_decode(docs, byte_pairs.read_definition()).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_texts_are_encoded_and_decoded_in_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, both int")
    both = byte_pairs.encode_and_decode(docs, byte_pairs.read_definition())
    assert both.columns == ["doc_id", "text", "both", "token_ids", "decoded"]
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_malformed_bytes_decode_like_the_library():
    assert byte_pairs.decode_bytes(memoryview(b"a\xe4\xb8b\xff\xe4\xb8\xad"), step=2) == "a�b�中"


def test_long_pieces_stream_like_short_ones():
    model = byte_pairs.BytePairs(byte_pairs.read_definition())
    piece = "".join(random.Random(1).choices("etaoinshr", k=4 * model.window)).encode()
    assert list(model.stream(piece)) == model.merge([piece])[0].tolist()


@pytest.fixture(scope="module")
def captures(spark, tmp_path_factory):
    # Made-up pages; one holds what looks like the next record of an archive.
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    rows = [(1, "http://a.org/x", "x" * 120 + fake), (2, None, None), (3, "u\r\nv", ""), (5, "h", "é" * 80),
            (6, "h", "é" * 80), (7, "h", "short"), (8, "h", "short"), (9, "k", "\r\n\r\n"), (9, "k", "\r\n\r\n"),
            (None, "n", "null id")]
    folder = tmp_path_factory.mktemp("pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return rows, warc.archive_pages(spark, str(folder)).collect()


def test_archive_round_trip(captures):
    rows, got = captures
    expected = Counter()
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page == 6
        expected[page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                 5 if revisit else None] += 1
    assert Counter(map(tuple, got)) == expected


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1) * rng.choice([0.1, 1, 3])]) for i in range(700)]
    vectors += [(700, None), (720, [1.0, None]), (740, [float("nan")] * 6), (760, [1.0]), (780, []), (781, [1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = top_k_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, block_rows=64).collect()
    whole = {i: np.floor(np.array(v + [0.0] * (6 - len(v)), np.float32).astype(float) * 64)
             for i, v in vectors if v is not None and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
    assert top_k_search.top_inner_products(frame.where("false"), F.lit(True)).count() == 0


def test_language_model_scores(spark):
    rng = random.Random(8)
    # Two made-up languages whose words never meet, so the context tells much about the next word.
    languages = [[f"{c}{i}" for i in range(30)] for c in "PQ"]
    texts = [" ".join(rng.choices(rng.choice(languages), k=rng.randint(5, 60))) for _ in range(600)]
    texts += [None, "", "unseen unseen words", " \t "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for r in rows:
        ws = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("known_words", [language_model.KNOWN_WORDS, 500])
def test_rare_words_are_predicted_by_the_rare_words_before_them(spark, monkeypatch, known_words):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    rng = random.Random(5)
    # Made-up pairs of words, all equally frequent: the second always follows the first.
    texts = []
    for _ in range(14):
        pairs = rng.sample(range(2000), 2000)
        texts += [" ".join(f"a{i} b{i}" for i in pairs[at:at + 40]) for at in range(0, 2000, 40)]
    whole = [" ".join(f"a{i} b{i}" for i in range(at, at + 40)) for at in range(0, 2000, 40)]
    mixed = [" ".join(f"a{i} b{(i + 999) % 2000}" for i in range(at, at + 40)) for at in range(0, 2000, 40)]
    docs = spark.createDataFrame(list(enumerate(texts + whole + mixed)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") >= len(texts)).collect()}
    whole, mixed = ([rows[len(texts) + k * 50 + i] for i in range(50)] for k in range(2))
    assert all(r.n_known == r.n_tokens == 81 for r in whole + mixed)
    assert sum(r.base_score for r in whole) == pytest.approx(sum(r.base_score for r in mixed))
    # On average the right second word is at least three times as likely as a wrong one.
    assert sum(r.score for r in whole) - sum(r.score for r in mixed) > math.log10(3) * 2000


def test_language_model_without_training_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(docs, F.lit(True)).count() == 2
    assert language_model.score_texts(docs.where("false"), F.lit(True)).count() == 0
