"""Conversation repair against a search over all edits.  All conversations are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest

from churnkit.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def faults_of(turns):
    """Turns in order (nulls as a space) with their first fault."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                  key=lambda row: (row[0] is not None, row))
    seen, out = set(), []
    for number, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        out.append((number, role, text, fault))
    return out


def cheapest(rows):
    """Least cost and the least string of edits, by trying every edit from every sound prefix."""

    @cache
    def best(i, before):
        options = [(0, "")] if i == len(rows) and SOUND.fullmatch(before) else []
        nexts = [c for c in "ua" if SOUND.fullmatch(before + c) or SOUND.fullmatch(before + c + "a")]
        if len(before) < i + 6:  # a cheapest repair never runs this far ahead of its turns
            options += [(3 + cost, "I" + rest) for c in nexts for cost, rest in [best(i, before + c)]]
        if i < len(rows):
            _, role, _, fault = rows[i]
            cost, rest = best(i + 1, before)
            options.append((4 + cost, "D" + rest))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                c = role[:1]
                if c and any(SOUND.fullmatch(before + c + end) for end in ("", "a", "ua")):
                    cost, rest = best(i + 1, before + c)
                    options.append((extra + cost, "K" + rest))
                for c in nexts:
                    cost, rest = best(i + 1, before + c)
                    options.append((3 + extra + cost, "R" + rest))
        return min(options, default=(10 ** 6, ""))

    return best(0, "")


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    texts = ["Hello.", "Why?", "no end", "", " \n", "Yes! ", "a", None, "ok.\n", "Fine."]
    made = {}
    for i in range(250):
        turns = []
        for number in range(rng.randint(1, 7)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            turns.append((rng.choice([number, number, number + 2, None]), role, rng.choice(texts) if rng.random() < 0.6
                          else f"text {rng.random()}."))
        made[i] = turns + turns[:rng.choice([0, 0, 1])]
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    return made


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(c, t, r, x, "clash") for c, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, at string")
    repaired = repair.repair_conversations(frame)
    got = {r.conv_id: r for r in repair.conversation_digests(repaired).collect()}
    edits = {}
    for r in repaired.collect():
        edits.setdefault(r.conv_id, []).append(r)
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        marked, r = faults_of(turns), got[conv]
        assert (r.cost, r.audit) == cheapest(tuple(marked)), marked
        for fault in ("blank", "duplicate", "truncated"):
            assert r[fault] == sum(m[3] == fault for m in marked)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(marked, marked[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = {m[0] for m in marked if m[0] is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        left = [e for e in sorted(edits[conv], key=lambda e: e.place)[1:] if e.edit != "D"]
        assert SOUND.fullmatch("".join(e.role[:1] for e in left))
        joined = "\n".join(f"{e.role}:{e.text}" for e in left)
        assert r.repaired_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        kept = [(m[1], m[2]) for m, e in zip(marked, re.findall("[DKR]", r.audit)) if e == "K"]
        assert [(e.role, e.text) for e in left if e.edit == "K"] == kept


def test_long_conversations_equal_single_steps():
    """The lookup of whole blocks gives the cost of passing turn by turn."""
    rng, tables = random.Random(2), repair.block_tables()
    for size in (0, 1, 3, 4, 5, 1003):
        kinds = bytes(rng.choices(range(9), [1, 8, 8, 1, 1, 2, 2, 1, 3], k=size))
        vector = cost = 0
        for kind in reversed(kinds):
            cost, vector = cost + tables.cost[vector][kind], tables.to[vector][kind]
        total, edits = tables.repair(kinds)
        spent = 0
        for (letters, _), kind in zip(edits, [*kinds, None]):
            spent += sum({"D": 4, "I": 3, "R": 3, "K": 0}[x] for x in letters)
            spent += 3 * (kind is not None and 4 <= kind < 8 and letters[-1] != "D")
        assert total == cost + tables.vectors[vector][0] == spent


def test_conversations_without_turns(spark):
    rows = [(1, 0, "user", "x", True), (1, 1, "user", "x", True), (2, 0, "user", "x", False)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, dropped boolean")
    got = {r.conv_id: tuple(r)[1:] for r in repair.conversation_digests(repair.repair_conversations(frame)).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[2][-2] == "D"
    assert repair.conversation_digests(repair.repair_conversations(frame.where("false"))).count() == 0
