"""Repair of conversations whose turns are missing, repeated, blank, cut off or under the wrong role.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn. The cheapest edits that make one sound are
found by dynamic programming over its turns. Spark partitions the turns by
conversation and sorts them, and a task reads the sorted stream with a state of
four costs, so a conversation of any length needs the same memory:

1. backwards through each conversation, the costs of repairing the rest are
   carried along and each turn gets one byte with the best edit from every state;
2. Spark's sorter turns the rows round, spilling them with these bytes if need be;
3. forwards, the bytes are followed from the start.

The initials of the edits are D (delete), I (insert), K (keep) and R (change the role).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.session import ship_library

WHITE = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
EDITS = "DIKR"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
FAULTS = (None, "truncated", "blank", "duplicate")

# What the repaired conversation ends with so far; it may end at START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added, which of the two being settled by the state before.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
LAST_TURN = 1 << 8

EDIT_SCHEMA = "conv_id {id}, turn {turn}, role string, text string, fault string, edit string, new_role string, last boolean"
REPORT_SCHEMA = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn keeps its role, or None where the role may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial in ("u", "a") and ROLES[NEXT[state]][0] == initial else None


@lru_cache(maxsize=None)
def price(rest: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs of repairing from a turn on, given those from the next turn on, and the edits to begin with.

    Costs hold a value for each state, less the smallest one. The edits take two
    bits for each state; among equally cheap ones the first letter of the alphabet wins.
    """
    options = []
    for state in range(4):
        found = {"D": DELETE_COST + rest[state]}
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            found["R"] = REROLE_COST + extra + rest[NEXT[state]]
            kept = _kept(state, initial)
            if kept is not None:
                found["K"] = extra + rest[kept]
        options.append(found)
    without = [min(found.values()) for found in options]
    costs, moves = [], 0
    for state, found in enumerate(options):
        one, two = NEXT[state], NEXT[NEXT[state]]
        found["I"] = INSERT_COST + min(without[one], INSERT_COST + without[two])
        costs.append(min(found.values()))
        best = min(edit for edit, cost in found.items() if cost == costs[state])
        moves |= EDITS.index(best) << 2 * state
    least = min(costs)
    return tuple(cost - least for cost in costs), moves


def _changes(column: pa.Array, before: pa.Scalar | None) -> list[bool]:
    """Whether each value differs from the one before it; nulls equal each other."""
    codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    first = before is None or before.as_py() != column[0].as_py()
    return [first, *(codes[1:] != codes[:-1]).tolist()]


def _price_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the edits to begin with at every turn; turns arrive from the last to the first."""
    rest, before = AT_END, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        moves = []
        for new, initial, fault in zip(
            _changes(ids, before), batch.column("initial").to_pylist(), batch.column("fault").to_pylist()
        ):
            rest, move = price(AT_END if new else rest, initial, fault)
            moves.append(move | LAST_TURN if new else move)
        before = ids[-1]
        yield batch.append_column("moves", pa.array(moves, pa.int16()))


def _apply_forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the edits; turns arrive from the first to the last."""
    state = START
    for batch in batches:
        rows, edits, roles, last = [], [], [], []

        def insert(row: int, state: int) -> int:
            rows.append(row), edits.append("I"), roles.append(ROLES[NEXT[state]]), last.append(False)
            return NEXT[state]

        for row, (moves, initial, role) in enumerate(
            zip(*(batch.column(name).to_pylist() for name in ("moves", "initial", "role")))
        ):
            while (edit := EDITS[moves >> 2 * state & 3]) == "I":
                state = insert(row, state)
            new_role = None
            if edit == "K":
                state, new_role = _kept(state, initial), role
            elif edit == "R":
                state = NEXT[state]
                new_role = ROLES[state]
            rows.append(row), edits.append(edit), roles.append(new_role), last.append(False)
            if moves & LAST_TURN:
                while state in (SYSTEM, USER):
                    state = insert(row, state)
                last[-1] = True
                state = START
        source = pa.array(rows, pa.int64())
        inserted = np.array(edits) == "I"
        original = pa.array(rows, pa.int64(), mask=inserted)
        texts = batch.column("text").take(original)
        faults = pa.array(FAULTS, pa.string()).take(batch.column("fault").take(original))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(source), batch.column("turn").take(original),
                batch.column("role").take(original), pa.compute.if_else(pa.array(inserted), "", texts), faults,
                pa.array(edits, pa.string()), pa.array(roles, pa.string()), pa.array(last, pa.bool_()),
            ],
            names=["conv_id", "turn", "role", "text", "fault", "edit", "new_role", "last"],
        )


def _fault(text: Column, copy: Column) -> Column:
    end = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    return F.when(end == "", BLANK).when(copy > 1, DUPLICATE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Turns are taken by number, those without one first and equal ones by role
    and text. A null role or text reads as one space; turns without a conv_id
    form a conversation of their own. Blank turns and copies of an earlier turn
    have to go; a turn that ends without a full stop, question or exclamation
    mark is cut off and costs more to keep.

    Returns a row for every edit: conv_id; turn, role, text and fault (blank,
    duplicate, truncated or null) of the turn, where an inserted turn has an
    empty text and no number; edit; new_role, null for deleted turns; and last,
    true on a conversation's last edit. The rows of a conversation follow each
    other in one partition. The repaired conversation is the rows that have a
    new_role. Of equally cheap repairs the first in alphabetical order of the
    edits is taken. A table without rows gives none.
    """
    ship_library(turns.sparkSession)
    fields = {field.name: field.dataType.simpleString() for field in turns.schema}
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text")).repartition("conv_id")
    alike = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64("text", "role")).orderBy("turn")
    judged = rows.withColumn("copy", F.row_number().over(alike)).select(
        "conv_id", "turn", "role", "text", "copy",
        F.substring("role", 1, 1).alias("initial"), _fault(F.col("text"), F.col("copy")).alias("fault"),
    )
    # Equal turns differ in their number of copy, so both sorts have one and the same order.
    order = ["turn", "role", "text", "copy"]
    priced = judged.sortWithinPartitions("conv_id", *[F.desc(name) for name in order]).mapInArrow(
        _price_backwards,
        f"conv_id {fields['conv_id']}, turn {fields['turn']}, role string, text string, copy int, "
        "initial string, fault int, moves short",
    )
    return priced.sortWithinPartitions("conv_id", *order).mapInArrow(
        _apply_forwards, EDIT_SCHEMA.format(id=fields["conv_id"], turn=fields["turn"])
    )


class _Report:
    """What is counted while the edits of one conversation go by."""

    def __init__(self):
        self.turns, self.low, self.high, self.illegal, self.cost = 0, None, None, 0, 0
        self.initial, self.faults, self.audit = None, {"blank": 0, "duplicate": 0, "truncated": 0}, []
        self.digest, self.written = hashlib.sha256(), False

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
        if edit != "I":
            if turn is not None and turn != self.high:
                self.turns, self.low, self.high = self.turns + 1, turn if self.low is None else self.low, turn
            if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = role[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.written else ''}{new_role}:{text}".encode())
            self.written = True

    def row(self, conv_id) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row for each conversation in ``edits``, which come straight from :func:`repair_conversations`.

    gaps counts the missing turn numbers; blank, duplicate and truncated the
    turns by fault; illegal the neighbouring roles that may not follow each
    other. cost and audit (the initials of the edits) describe the repair, and
    repaired_sha256 is a digest of the repaired ``role:text`` lines.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = [part.split()[0] for part in REPORT_SCHEMA.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _Report()
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in ("turn", "role", "text", "fault", "edit", "new_role")]
            for conv_id, last, *edit in zip(batch.column("conv_id").to_pylist(), batch.column("last").to_pylist(), *columns):
                current.add(*edit)
                if last:
                    done.append(current.row(conv_id))
                    current = _Report()
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            values = list(zip(*done)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

    return edits.mapInArrow(report, REPORT_SCHEMA.format(id=kind))
