"""Spelling variants against a comparison of all words with all.  The words are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.llm import spelling_variants as spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, factor=5):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 6).items() if n >= 5}
    forms, rows = {}, {}
    for w, n in counts.items():
        close = [x for x in counts if near(w, x)]
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= factor * n else None
        rows[w] = [n, len(close), counts.get(forms[w])]
    for w in rows:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (forms[w], root, *rows[w])
    return rows


@pytest.fixture(scope="module")
def words():
    rng = random.Random(6)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("aabcdeéÿ×", k=rng.randint(5, 12)))
        n = 2000
        while n:
            words += [word] * n
            n //= rng.choice([4, 5, 7])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at] * 2]) + word[at + 1:]
    words += ["w" * 5000] * 5 + ["w" * 5001] * 30 + ["w" * 70] * 9 + ["中" * 7] * 6 + ["🙂" * 6] * 5 + [None] * 7
    return words


@pytest.mark.parametrize("blocks", [spelling.FILTER_BLOCKS, 1])
def test_variants_equal_all_pairs(spark, words, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)  # with one block nearly everything is a false positive
    frame = spark.createDataFrame([(w, "clash") for w in words], "word string, form string").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(frame).collect()}
    want = expected(words)
    assert got == want and len(want) > 100
    assert any(root != form for form, root, *_ in want.values() if form)


def test_runs_of_letters(spark):
    text = "Straßen-Übung, ABCdef1ghijklm naïveté_été ×××××× short\nŒuvres"
    frame = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    runs = [r.runs for r in frame.select(spelling.letter_runs(F.col("text")).alias("runs")).collect()]
    assert runs == [["straßen", "abcdef", "ghijklm", "naïveté", "××××××"], None, []]


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(none).count() == 0
