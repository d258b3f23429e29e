"""Text operators against plain Python versions, on small rows made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnkit.llm import (components, license_scan, near_duplicates, quality_rules, repeated_passages,
                          source_mixing, token_counts)
from churnkit.llm.batches import small_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, weight double, bands string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, repeated lines, symbols, blanks and nulls."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 8))) for _ in range(3000)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    shared, base = prose(70), prose(200)
    near = list(base)
    near[50] = "changed"
    texts = [" ".join(prose(rng.randint(12, 300))) for _ in range(20)]
    texts += [" ".join(base), " ".join(base), "\n".join(near), " ".join(near[:190])]
    texts += [" ".join(prose(80) + shared + prose(60)) for _ in range(3)]
    texts += [None, "", " \n\t ", "one", "a a a a a a a a a a a a", "x\ny\nx\nx " * 9, "# $ % & | < > * #",
              "w" * 5000 + " é ß 中 🙂", "\x0ba\x0cb\rc\td e", "Released under the MIT License. " + texts[0]]
    return texts


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text, lowest=1):
    ws = words_of(text)
    return Counter([tuple(ws[i:i + 5]) for i in range(len(ws) - 4)] or ([tuple(ws)] if len(ws) >= lowest else []))


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        ws = words_of(text)
        seen = Counter(tuple(ws[k:k + 5]) for k in range(len(ws) - 4))
        covered = {k + j for k in range(len(ws) - 4) if seen[tuple(ws[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert tuple(got[i].metrics) == (len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text or ""),
                                         len(lines) - len(set(lines)), len(covered))
        failed = len(ws) < 10 or 100 * len(covered) > 20 * len(ws)
        assert got[i].base_failed == failed and not (failed and got[i].kept)
    assert got[0].kept


def test_rule_order_does_not_change_verdicts(docs):
    rules = quality_rules.default_rules()
    one, other = (quality_rules.apply_quality_rules(docs, r).select("doc_id", "kept") for r in (rules, rules[::-1]))
    assert sorted(one.collect()) == sorted(other.collect())


def test_near_duplicates_match_all_pairs(docs, texts):
    bags = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert got == dict(enumerate(root))
    assert len({got[i] for i in (20, 21, 22, 23)}) == 1


def test_a_large_group_of_edited_copies_equals_all_pairs(spark):
    """Copies of two texts and copies of copies, with so many edits that about half the pairs are no links."""
    rng = random.Random(12)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
    far = [w if rng.random() > 0.06 else "far" + w for w in base]
    texts = []
    for _ in range(450):
        copy = list(rng.choice([base, base, far, rng.choice(texts) if texts else base]))
        for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(10 ** 6)}"
        texts.append(copy[:rng.choice([200, 200, 200, 185])])
    bags = [Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    root, links = list(range(len(texts))), 0
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            common = sum((a & b).values())
            if common >= 0.8 * (a.total() + b.total() - common):
                links += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root] if low != high else root
    assert len(set(root)) > 20 and links > 5000
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(frame).collect()) == dict(enumerate(root))


def test_texts_are_sent_only_for_the_sizes_of_their_mates():
    text = " ".join(f"w{n}" for n in range(204))  # 200 shingles
    counts = SimpleNamespace(value=np.full(2 * near_duplicates.COUNTERS, 9, np.uint8))

    def sent(least, most):
        columns = [[1], [1], [2], [least], [most], [text.encode()]]
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "root", "members", "least", "most", "text"])
        return sum(b.num_rows for b in near_duplicates._prefixes(counts, 0.8)(iter([batch])))

    # Of two texts of 200 shingles with 178 in common, the first 23 of each hold a common one.
    assert sent(200, 200) == 23
    assert sent(1, 100) == sent(300, 900) == 0
    assert sent(1, 900) > 4 * sent(200, 200)


def test_shingles_of_one_class_only_are_not_sent(spark):
    """Made-up texts: 40 of one class share all their words, and two of other classes share theirs."""
    own, common = (" ".join(f"{c}{n}" for n in range(204)) for c in "oc")
    rows = [(n, 0, 40, 200, 200, own) for n in range(40)] + [(n, n, 1, 200, 200, common) for n in (40, 41)]
    names = ["node", "root", "members", "least", "most", "text"]
    counts = near_duplicates._rarities(spark.createDataFrame(rows, names).repartition(3))

    def sent(row):
        batch = pa.RecordBatch.from_arrays([pa.array([c.encode() if isinstance(c, str) else c]) for c in row], names)
        return sum(b.num_rows for b in near_duplicates._prefixes(SimpleNamespace(value=counts), 0.8)(iter([batch])))

    assert sent(rows[0]) == 0
    assert sent(rows[40]) == sent(rows[41]) == 23


def test_links_added_to_components_give_the_components_of_all(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(n, n + 1) for n in range(400, 440)]
    rng.shuffle(links)
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for a, b in links:
        if a != b:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}

    def frame(part):
        return spark.createDataFrame(part, "a long, b long")

    assert dict(components.connected_components(frame(links)).collect()) == root
    for cut in (0, 150, len(links)):
        first = components.connected_components(frame(links[:cut]))
        rows = components.joined_components(first, frame(links[cut:])).collect()
        assert len(rows) == len(root) and dict(rows) == root


def test_signatures_of_many_short_texts_take_little_memory():
    texts = pa.array([f"one short line of text number {n}".encode() for n in range(8000)])
    tracemalloc.start()
    try:
        assert sum(map(len, near_duplicates._signatures(iter([texts])))) == 8000
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def test_near_duplicates_of_null_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (4, text), (4, text), (9, text), (5, None)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(None, None), (4, 4), (4, 4), (9, 4), (5, 5)])


def test_repeated_passages_are_found_and_cut(docs, texts):
    found = repeated_passages.repeated_passages(docs)
    rows = found.collect()
    covered = {}
    for r in rows:
        assert r.source_id < r.doc_id and r.n_words >= 50 and r.similarity >= 0.8
        covered.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert set(range(80, 150)) <= covered[25] and set(range(80, 150)) <= covered[26]
    assert set(covered) == {21, 22, 23, 25, 26} | ({len(texts) - 1} if len(words_of(texts[0])) >= 50 else set())
    left = {r.doc_id: r.text for r in repeated_passages.remove_passages(docs, found).collect()}
    for i, text in enumerate(texts):
        kept = [w for k, w in enumerate(words_of(text)) if k not in covered.get(i, ())]
        assert words_of(left.get(i)) == kept
    assert 21 not in left and left[0] == texts[0]


def test_passages_are_cut_from_tables_with_any_columns(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(1, text, "a", 5), (2, text + " end", "b", 6)], "doc_id long, text string, _id string, cuts int")
    left = repeated_passages.remove_passages(frame, repeated_passages.repeated_passages(frame))
    assert sorted(map(tuple, left.collect())) == [(1, text, "a", 5), (2, " end", "b", 6)]


def test_texts_are_cut_in_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    passages = spark.createDataFrame([(1, 0, 1)], "doc_id long, first_word int, n_words int")
    left = repeated_passages.remove_passages(docs, passages)
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in left.collect()] == [(1, " b")]


def passages_of(spark, texts):
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    covered = {}
    for r in found.collect():
        covered.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    return covered


def test_passages_of_frequent_lines_are_found(spark):
    """Earlier documents hold single lines of a passage; two later ones share all of it."""
    rng = random.Random(8)

    def prose(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    texts, repeats = [], []
    for _ in range(20):
        lines = [prose(25) for _ in range(3)]
        texts += [prose(60) + lines[k % 3] + prose(60) for k in range(30)]
        repeats.append(len(texts) + 1)
        texts += [prose(70) + sum(lines, []) + prose(70) for _ in range(2)]
    covered = passages_of(spark, texts)
    assert set(covered) == set(repeats)
    assert all(set(range(70, 145)) <= covered[i] for i in repeats)


def test_batches_are_small_only_inside_the_block(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    with pytest.raises(ValueError), small_batches(spark, 7):
        sizes = spark.range(0, 40, 1, 1).mapInArrow(
            lambda batches: (b.slice(0, 1) for b in batches), "id long").collect()
        raise ValueError
    assert [r.id for r in sizes] == list(range(0, 40, 7))
    assert spark.conf.get(setting) == before


def test_edited_passages_of_frequent_lines_are_found(spark):
    # Made-up words: two documents share three lines with one word changed, earlier ones hold single lines.
    draw = random.Random(5)
    def words(n):
        return [f"w{draw.randrange(10**9)}" for _ in range(n)]
    rows, expected = [], set()
    for case in range(60):
        lines = [words(25) for _ in range(3)]
        first = case * 10
        rows += [(first + i, " ".join(words(60) + lines[i % 3] + words(60))) for i in range(6)]
        passage = sum(lines, [])
        edited = passage.copy()
        edited[draw.randrange(30, 45)] = "changed"
        rows += [(first + 6, " ".join(words(40) + passage + words(40))), (first + 7, " ".join(words(40) + edited + words(40)))]
        expected.add((first + 7, first + 6))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    pairs = {(r.doc_id, r.source_id) for r in found.collect()}
    assert pairs <= expected and len(pairs) >= 0.9 * len(expected)


def test_copies_repeat_what_their_first_text_repeats(spark):
    # Made-up words; the third and fourth document are equal and hold a passage of the first.
    passage, rest = (" ".join(f"{c}{i}" for i in range(60)) for c in "pr")
    rows = [(1, passage + " end"), (2, None), (3, f"{rest} {passage}"), (4, f"{rest} {passage}"), (4, f"{rest} {passage}"),
            (5, "few words"), (6, "few words"), (None, passage)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (3, 60, 60, 1, 0, 1.0), (4, 0, 120, 3, 0, 1.0), (4, 60, 60, 1, 0, 1.0)]


def test_passages_beginning_with_a_repeated_line_are_found(spark):
    rng = random.Random(9)
    before, line, after, other = ([f"w{rng.randrange(10 ** 6)}" for _ in range(30)] for _ in range(4))
    edited = after[:15] + ["changed"] + after[16:]
    assert passages_of(spark, [line + other + line + after, line + after]) == {1: set(range(60))}
    assert passages_of(spark, [line + other + line + after, line + edited]) == {1: set(range(60))}
    assert passages_of(spark, [before + line + other + line + after, before + line + after]) == {1: set(range(90))}


def test_mix_meets_targets(docs, texts):
    sized = docs.select("doc_id", "source", F.lit(0).alias("x"), "text").withColumn(
        "size", F.lit(0).cast("long") + F.size(F.split(F.coalesce("text", F.lit("")), "a")))
    rows = source_mixing.mix_sizes(sized).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        target, taken = by_source.get(r.source, (r.target, 0))
        by_source[r.source] = target, taken + r.taken
    assert abs(sum(t for t, _ in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken - target) <= 0.02 * target + 3 for target, taken in by_source.values())
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sizes(sized.repartition(5)).collect()))


def test_mixed_documents_are_whole(docs, texts):
    """Texts are never cut, and only the document at which a source's quota ends differs from the words taken."""
    clashing = docs.withColumns({n: F.lit("clash") for n in ("target", "block", "size", "at", "row", "passes")})
    mixed = source_mixing.mix_documents(clashing)
    assert mixed.columns == clashing.columns
    taken = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id] and r.target == r.size == "clash"
        taken[r.doc_id] += len(words_of(r.text))
    sized = docs.select("doc_id", "source", F.size(source_mixing.words(F.col("text"))).cast("long").alias("size"))
    differing = Counter(r.source for r in source_mixing.mix_sizes(sized).collect() if r.taken != taken[r.doc_id])
    assert all(n == 1 for n in differing.values())


def test_mixed_documents_are_interleaved(spark):
    rows = [(i, f"word{i} " * 20, "abc"[i % 3]) for i in range(900)]
    mixed = source_mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    shares = Counter(r.source for r in mixed)
    for at in range(0, len(mixed) - 150, 50):
        part = Counter(r.source for r in mixed[at:at + 150])
        assert all(abs(part[s] / 150 - n / len(mixed)) < 0.06 for s, n in shares.items())
    assert all(x.doc_id != y.doc_id for x, y in zip(mixed, mixed[1:]))


def test_token_counts_match_greedy_matching(docs, texts):
    tokens = ["▁", "▁a", "an", "nt", "o", "▁the", "st", "str", "tri", "é", "re", "ress"]

    def greedy(word):
        n = i = 0
        while i < len(word):
            size = next((k for k in range(5, 0, -1) if word[i:i + k] in tokens), 0)
            n += 1 if size else len(word[i].encode())
            i += size or 1
        return n

    for r in token_counts.count_tokens(docs, tokens).collect():
        ws = words_of(texts[r.doc_id])
        assert (r.n_words, r.n_tokens) == (len(ws), sum(greedy("▁" + w) for w in ws))


def test_license_templates_are_found(spark, texts):
    notices = [t.upper() for t in license_scan.TEMPLATES.values()]
    rows = [(i, f"some words before it {t} and some after") for i, t in enumerate(notices)] + [(99, None), (98, texts[0])]
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(enumerate(license_scan.TEMPLATES)) <= found
    assert not {i for i, _ in found} & {98, 99}


def test_empty_tables(docs):
    none = docs.where("false")
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert source_mixing.mix_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
