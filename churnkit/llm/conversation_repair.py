"""Repair of conversations to the form that training needs, with the fewest weighted edits.

A sound conversation is empty, or one optional system turn and then user and assistant turns
in alternation, beginning with a user and ending with an assistant.  A turn is kept for nothing,
given the other role for 3, deleted for 4, and an empty turn is inserted for 3.  A blank turn
and a repeated one (role and text seen earlier) must go; keeping a truncated turn, whose text
does not end in ``.``, ``!`` or ``?``, costs 3 more.  Of equally cheap repairs the one whose
edits, written as letters D, I, K and R, come first in ASCII order is taken.

Method (Four Russians).  What is still to pay behind a turn depends on the role before it: a
vector of four costs.  Less its smallest entry, that vector takes only a few dozen values, so
the step over every block of ``BLOCK`` turns, of every kind and from every vector, is worked
out once.  A conversation is then passed from its end to its start, one lookup a block, and
only the vectors between blocks are remembered.  Going forward again, a block is expanded
backward from the vector at its end, which gives the cost behind every turn in it, so that the
choice between equally cheap edits is made from the first turn on and is exact.

Spark partitions the turns by conversation and sorts them; a task streams them.  It holds one
byte per turn of the conversation at hand, never the texts.

Defined results: nulls in role and text count as one space.  Turns without a number come
first; turns of the same number follow by role, then text.  Repeated rows are repeated turns.
Rows of a null id form one conversation.  Other columns are not returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.expressions import NOT_BLANK

BLOCK = 4
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# States by the role before: none, system, user, assistant.  Only a user may follow the first
# two and the last, only an assistant may follow a user; a system turn may only come first.
_NEXT = (2, 2, 3, 2)
_SOUND_END = (True, False, False, True)
_ROLES = ("", "system", "user", "assistant")
# A turn's kind: 0 to 3 for a role that begins with s, u, a or anything else, plus 4 if it is
# truncated; 8 if it must be deleted.
_KINDS = 9
_MUST_GO = 8
# Marks a row that belongs to a conversation but is no turn of it.
NO_TURN = -1


def _after(state: int, role: int) -> int | None:
    """The state after keeping a turn, or None if its role may not stand there."""
    if role == 0:
        return 1 if state == 0 else None
    return role + 1 if role < 3 and _NEXT[state] == role + 1 else None


class BlockTables:
    """Cost vectors, and the steps between them over single turns and over blocks of turns."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[int, ...], int] = {}
        self.tails = [self._tail(state) for state in range(4)]
        self._number(tuple(INSERT * len(t) for t in self.tails))
        steps: list[list[tuple[int, int]]] = []
        # For every vector, kind and state: the edits up to and with this turn's, and the next state.
        self.edits: list[list[list[tuple[str, int]]]] = []
        while len(steps) < len(self.numbers):
            behind = list(self.numbers)[len(steps)]
            moves = [self._step(behind, kind) for kind in range(_KINDS)]
            steps.append([(self._number(costs), min(costs)) for costs, _ in moves])
            self.edits.append([edits for _, edits in moves])
        self.vectors = list(self.numbers)
        self.to = [[to for to, _ in row] for row in steps]
        self.cost = [[cost for _, cost in row] for row in steps]
        # A block's code has its first turn as the highest digit; its last turn is stepped over first.
        to, cost = one_to, one_cost = np.array(self.to), np.array(self.cost)
        for _ in range(BLOCK - 1):
            cost = (cost[:, :, None] + one_cost[to]).transpose(0, 2, 1).reshape(len(to), -1)
            to = one_to[to].transpose(0, 2, 1).reshape(len(to), -1)
        self.block_to, self.block_cost = to.tolist(), cost.tolist()

    @staticmethod
    def _tail(state: int) -> str:
        edits = ""
        while not _SOUND_END[state]:
            edits, state = edits + "I", _NEXT[state]
        return edits

    def _number(self, costs: tuple[int, ...]) -> int:
        least = min(costs)
        return self.numbers.setdefault(tuple(c - least for c in costs), len(self.numbers))

    @staticmethod
    def _step(behind: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
        """Costs before a turn from those behind it, and the edits that reach them."""
        extra = TRUNCATED if 4 <= kind < _MUST_GO else 0
        own = []
        for state in range(4):
            options = [(DELETE + behind[state], "D", state)]
            if kind != _MUST_GO:
                kept = _after(state, kind % 4)
                if kept is not None:
                    options.append((extra + behind[kept], "K", kept))
                options.append((REROLE + extra + behind[_NEXT[state]], "R", _NEXT[state]))
            own.append(min(options))
        best = []
        for state in range(4):
            options, at = [], state
            for inserted in range(4):  # more would come round to a state already seen
                cost, letter, to = own[at]
                options.append((INSERT * inserted + cost, "I" * inserted + letter, to))
                at = _NEXT[at]
            best.append(min(options))
        return tuple(cost for cost, _, _ in best), [(edits, to) for _, edits, to in best]

    def repair(self, kinds: bytes) -> tuple[int, Iterator[tuple[str, int]]]:
        """Cost of the cheapest repair, and for every turn its edits and the state before them.

        After the last turn comes one more pair with the turns inserted at the end.
        """
        odd = len(kinds) % BLOCK
        digits = np.frombuffer(kinds, np.uint8)[odd:].reshape(-1, BLOCK).astype(np.int64)
        codes = digits @ (_KINDS ** np.arange(BLOCK - 1, -1, -1))
        vector, cost = 0, 0
        behind = bytearray(len(codes))  # vector behind each block
        for i in range(len(codes) - 1, -1, -1):
            behind[i] = vector
            code = codes[i]
            cost += self.block_cost[vector][code]
            vector = self.block_to[vector][code]
        first = vector  # behind the turns that do not fill a block
        for kind in reversed(kinds[:odd]):
            cost += self.cost[vector][kind]
            vector = self.to[vector][kind]
        return cost + self.vectors[vector][0], self._trace(kinds, odd, first, behind)

    def _trace(self, kinds: bytes, odd: int, first: int, behind: bytearray) -> Iterator[tuple[str, int]]:
        state = 0
        blocks = [(0, odd, first)] if odd else []
        for start, end, vector in (*blocks, *((odd + i * BLOCK, odd + (i + 1) * BLOCK, v) for i, v in enumerate(behind))):
            choices = []
            for kind in reversed(kinds[start:end]):
                choices.append(self.edits[vector][kind])
                vector = self.to[vector][kind]
            for choice in reversed(choices):
                edits, to = choice[state]
                yield edits, state
                state = to
        yield self.tails[state], state


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """The tables, built once per Python worker."""
    return BlockTables()


def mark_faults(turns: DataFrame) -> DataFrame:
    """Turns in order within their conversation, with their first fault and their kind.

    ``turns`` has conv_id, turn, role and text, and may have a boolean ``dropped`` for rows that
    only show that the conversation exists.
    """
    dropped = F.coalesce("dropped", F.lit(False)) if "dropped" in turns.columns else F.lit(False)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), dropped.alias("dropped"))
    # One exchange serves both windows, the sort below and the tasks that repair.
    rows = rows.repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "dropped", "role", "text").orderBy("at")
    rows = rows.withColumn("at", F.row_number().over(in_order)).withColumn("copy", F.row_number().over(same))
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("fault", fault)
    kind = (F.when(F.col("dropped"), NO_TURN).when(F.col("fault").isin("blank", "duplicate"), _MUST_GO)
            .otherwise(role + F.when(F.col("fault") == "truncated", 4).otherwise(0)))
    return rows.withColumn("kind", kind.cast("tinyint")).withColumn("initial", role.cast("tinyint"))


_SUMMARY = pa.struct([(name, pa.int64()) for name in
                      ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")])
_REPAIRED = "place long, edit string, role string, text string, " \
    "summary struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long>"
# Initials that may stand next to each other, as codes: su, ua, au.
_LEGAL = {(0, 1), (1, 2), (2, 1)}


class _Conversation:
    """What a task knows of the conversation it reads: first all kinds, then the texts."""

    def __init__(self) -> None:
        self.kinds = bytearray()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.last_initial = self.first_turn = self.last_turn = None
        self.edits: Iterator[tuple[str, int]] | None = None
        self.place = 0

    def add(self, kind: int, initial: int, fault: str | None, turn: int | None) -> None:
        if kind == NO_TURN:
            return
        self.kinds.append(kind)
        if fault:
            self.faults[fault] += 1
        if self.last_initial is not None and (self.last_initial, initial) not in _LEGAL:
            self.illegal += 1
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct += 1

    def summary(self) -> dict[str, int]:
        cost, self.edits = block_tables().repair(bytes(self.kinds))
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.distinct
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost}

    def edited(self, role: str | None, text: str | None) -> Iterator[tuple[int, str, str | None, str | None]]:
        """Rows for the next turn's edits; without a role, for the turns inserted at the end."""
        edits, state = next(self.edits)
        for edit in edits:
            self.place += 1
            if edit in "IR":
                state = _NEXT[state]
            yield self.place, edit, _ROLES[state] if edit in "IR" else role, "" if edit == "I" else text


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string(), _SUMMARY]
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["conv_id", "place", "edit", "role", "text", "summary"])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    talk, current, id_type = None, None, pa.null()
    for batch in batches:
        id_type = batch.schema.field(0).type
        rows: list[tuple] = []
        for conv, reads_text, kind, initial, fault, turn, role, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True):
            if talk is None or conv != current:
                if talk is not None:
                    rows += [(current, *row, None) for row in talk.edited(None, None)]
                talk, current = _Conversation(), conv
            if not reads_text:
                talk.add(kind, initial, fault, turn)
                continue
            if talk.edits is None:
                rows.append((conv, 0, None, None, None, talk.summary()))
            if kind != NO_TURN:
                rows += [(conv, *row, None) for row in talk.edited(role, text)]
        yield _rows(rows, id_type)
    if talk is not None:
        yield _rows([(current, *row, None) for row in talk.edited(None, None)], id_type)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edited turns of every conversation, in order within their partition.

    A conversation opens with a row of place 0 that has its ``summary``: missing turn numbers,
    turns by first fault, neighbours whose roles may not follow each other, and the repair's
    cost.  Then comes a row per edit, numbered from 1: K a kept turn, R one with its new role,
    I an inserted one, D the turn deleted.  Without the D rows this is the repaired conversation.
    """
    # Each turn is read twice, first without its text, so that no texts wait for the repair.
    twice = mark_faults(turns).withColumn("reads_text", F.explode(F.array(F.lit(False), F.lit(True))))
    streamed = twice.sortWithinPartitions("conv_id", "reads_text", "at").select(
        "conv_id", "reads_text", "kind", "initial", "fault", "turn",
        *[F.when(F.col("reads_text"), F.col(c)).alias(c) for c in ("role", "text")])
    return streamed.mapInArrow(_repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_REPAIRED}")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, summary, edits, digest, separator = None, None, [], None, b""
    for batch in batches:
        names = ["conv_id", *(field.name for field in _SUMMARY), "audit", "repaired_sha256"]
        types = [batch.schema.field(0).type, *[pa.int64()] * len(_SUMMARY), pa.string(), pa.string()]
        done = []
        for conv, place, edit, role, text, new in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                if summary is not None:
                    done.append((current, *summary.values(), "".join(edits), digest.hexdigest()))
                current, summary, edits, digest, separator = conv, new, [], hashlib.sha256(), b""
                continue
            edits.append(edit)
            if edit != "D":
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if summary is not None:
        done = [(current, *summary.values(), "".join(edits), digest.hexdigest())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its summary, the letters of its edits, and a digest of its turns.

    ``repaired`` is what ``repair_conversations`` returns, as it stands: its order is relied on.
    The digest is the SHA-256 of the repaired turns, written ``role:text`` and joined by line feeds.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digest, f"conv_id {id_type}, " + ", ".join(f"{f.name} long" for f in _SUMMARY)
                               + ", audit string, repaired_sha256 string")
