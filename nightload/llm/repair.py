"""The cheapest edits that give a conversation its regular order of turns.

A regular conversation is empty, or an optional system turn and then user and assistant in turn,
the assistant last. Blank and repeated turns have to go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Turns whose cost change is looked up at once.
BLOCK = 4
#: Where a repaired conversation can stand: before its first turn, or behind a turn of that role.
BEGINNING, SYSTEM, USER, ASSISTANT = range(4)
#: A turn's code: 0 if it has to be deleted, else 1 + 2 * its role (these or OTHER) + 1 if its text is cut off.
ROLES, OTHER, CODES = "sua", 3, 9
WHITE = " \t\n\v\f\r"


def _due(place: int) -> tuple[int, str]:
    """The place behind the next regular turn, and that turn's role."""
    return (ASSISTANT, "assistant") if place == USER else (USER, "user")


def _kept(place: int, code: int) -> int | None:
    """The place behind a turn that stays as it is; None if it may not stand there."""
    role = (code - 1) // 2 if code else OTHER
    if role == SYSTEM - 1:
        return SYSTEM if place == BEGINNING else None
    return _due(place)[0] if role == _due(place)[0] - 1 else None


def _before(code: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each place to the end, before a turn, from the costs behind it."""
    costs = []
    for place, cost in enumerate(behind):
        options = [DELETE + cost]
        if code:
            cut_off = CUT_OFF * ((code - 1) % 2)
            options.append(REROLE + cut_off + behind[_due(place)[0]])
            if (kept := _kept(place, code)) is not None:
                options.append(cut_off + behind[kept])
        costs.append(min(options))
    for _ in range(2):  # after two inserted turns a third one only leads back
        costs = [min(c, INSERT + costs[_due(p)[0]]) for p, c in enumerate(costs)]
    return tuple(costs)


def _edits(code: int, behind: tuple[int, ...], place: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The cheapest edits from a place up to a turn and its own, and the place behind it.

    Of equally cheap ones the alphabetically first: every edit leads to one place only, so the
    first letter that keeps the cost least is right.
    """
    costs, edits = _before(code, behind), []
    while costs[place] != DELETE + behind[place]:
        due, role = _due(place)
        if costs[place] == INSERT + costs[due]:
            edits.append(("I", role))
            place = due
            continue
        kept, cut_off = _kept(place, code), CUT_OFF * ((code - 1) % 2)
        if kept is not None and costs[place] == cut_off + behind[kept]:
            return (*edits, ("K", None)), kept
        return (*edits, ("R", role)), due
    return (*edits, ("D", None)), place


class Tables(NamedTuple):
    """Cost changes by number: costs are kept relative to the least, so there are only a few different ones."""
    step: np.ndarray    # [costs behind a turn, its code] -> costs before it
    block: np.ndarray   # [costs behind BLOCK turns, their codes as one number] -> costs before them
    edits: list         # [costs behind a turn][its code][place] -> (edits, place behind)


@cache
def tables() -> Tables:
    """The tables for every block of turns; number 0 is the cost behind the last turn."""
    known, steps = {(0, 2 * INSERT, INSERT, 0): 0}, []
    for costs in (todo := list(known)):
        row = []
        for code in range(CODES):
            before = _before(code, costs)
            before = tuple(c - min(before) for c in before)
            if before not in known:
                known[before] = len(known)
                todo.append(before)
            row.append(known[before])
        steps.append(row)
    step = np.array(steps, np.int16)
    block = step
    for _ in range(BLOCK - 1):  # one turn more in front
        block = step[block].transpose(0, 2, 1).reshape(len(step), -1)
    edits = [[[_edits(code, costs, place) for place in range(4)] for code in range(CODES)] for costs in todo]
    return Tables(step, block, edits)


def cheapest_edits(codes: bytes) -> Iterator[tuple[tuple[str, str | None], ...]]:
    """For each turn, by its code, the edits before it and its own; then those behind the last turn.

    Costs are first followed from the end, a block at a time, and kept at the blocks' borders. Then
    each block is opened again from its right border, and the edits are read off from the left. So
    ties are settled as if the costs at every turn had been kept.
    """
    step, block, edits = tables()
    first = len(codes) % BLOCK
    borders, costs = [0], 0
    for end in range(len(codes), first, -BLOCK):
        number = 0
        for code in codes[end - BLOCK:end]:
            number = number * CODES + code
        costs = int(block[costs, number])
        borders.append(costs)
    place, start = BEGINNING, 0
    for end, costs in zip(range(first, len(codes) + 1, BLOCK), reversed(borders)):
        behind = [costs]
        for code in reversed(codes[start + 1:end]):
            behind.append(int(step[behind[-1], code]))
        for code, costs in zip(codes[start:end], reversed(behind)):
            found, place = edits[costs][code][place]
            yield found
        start = end
    missing = []
    while place not in (BEGINNING, ASSISTANT):
        place, role = _due(place)
        missing.append(("I", role))
    yield tuple(missing)


def _coded(role: Column, text: Column) -> Column:
    """A turn's code, from what it says alone."""
    last = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    initial = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    number = F.when((role == "") | (initial == 0), OTHER).otherwise(initial - 1)
    return F.when(last == "", 0).otherwise(1 + 2 * number + F.when(last.isin(".", "!", "?"), 0).otherwise(1))


EDITS = ("conv_id {kind}, step long, edit string, role string, text string, turn long, turn_role string, fault string, cost long")


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit of the cheapest repair of every conversation.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (an empty turn put in). ``role`` and
    ``text`` are the repaired turn's, null where it is deleted; rows in the order of ``step`` make up the
    repaired conversation. ``turn``, ``turn_role`` and ``fault`` (blank, duplicate, truncated or null)
    belong to the original turn and are null for an inserted one. Roles go by their first letter.

    Turns are ordered by number, nulls first, then role and text. Null roles and texts count as empty;
    rows without a conversation id form one conversation. An empty table gives no rows. Other columns
    of ``turns`` are not looked at. A conversation passes through its task turn by turn: beside one
    byte for each of its turns, a long one takes no more memory than others.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = (turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
              .repartition("conv").withColumn("place", F.row_number().over(order)).withColumn("code", _coded(F.col("role"), F.col("text"))))
    # Every turn comes twice: first in short, with equal ones side by side, then in order with its text.
    same = F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text").cast("binary"), 256)
    short = F.struct(same.alias("same"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    whole = F.struct(F.lit(None).cast("string").alias("same"), "role", "text")
    twice = (placed.select("conv", "place", "turn", "code", F.posexplode(F.array(short, whole)).alias("pass", "said"))
             .select("conv", "pass", "said.same", "place", "turn", "code", "said.role", "said.text")
             .sortWithinPartitions("conv", "pass", "same", "place"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, edits, step, last = bytearray(), None, 0, None
        for batch in batches:
            rows = []
            for conv, again, same, place, turn, code, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not again:
                    if edits is not None:
                        codes, edits, step, last = bytearray(), None, 0, None
                    codes.extend(bytes(max(0, place - len(codes))))
                    codes[place - 1], last = 0 if same == last else code, same
                    continue
                edits = edits or cheapest_edits(bytes(codes))
                known = codes[place - 1]
                fault = "blank" if not code else "duplicate" if not known else None if known % 2 else "truncated"
                *put_in, (edit, new_role) = next(edits)
                behind = next(edits) if place == len(codes) else ()
                for letter, new in put_in:
                    rows.append((conv, step := step + 1, letter, new, "", None, None, None, INSERT))
                if edit == "D":
                    rows.append((conv, step := step + 1, edit, None, None, turn, role, fault, DELETE))
                else:
                    cost = REROLE * (edit == "R") + CUT_OFF * (fault == "truncated")
                    rows.append((conv, step := step + 1, edit, new_role or role, text, turn, role, fault, cost))
                for letter, new in behind:
                    rows.append((conv, step := step + 1, letter, new, "", None, None, None, INSERT))
            yield _batch(rows, fields)

    kind = turns.schema[conv_col].dataType
    fields = [("conv_id", kind.simpleString()), *[tuple(f.split()) for f in EDITS.split(", ")[1:]]]
    return twice.mapInArrow(repaired, EDITS.format(kind=kind.simpleString())).withColumnRenamed("conv_id", conv_col)


def _batch(rows: list[tuple], fields: list[tuple[str, str]]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


REPORT = [("conv_id", "string"), ("gaps", "long"), ("blank", "long"), ("duplicate", "long"), ("truncated", "long"),
          ("illegal", "long"), ("cost", "long"), ("audit", "string"), ("repaired_sha256", "string")]


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation in ``conversations`` (a column conv_id, repeats allowed), from ``repair_turns``.

    gaps (turn numbers missing between the first and the last), turns by their fault, illegal (neighbours
    that may not follow each other), the cost of the repair, its edits as letters (audit), and a SHA-256
    digest of the repaired conversation, ``role:text`` per line. A conversation without turns has zeros,
    no edits and the digest of an empty text.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            rows = []
            for conv, step, edit, role, text, turn, turn_role, fault, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 1:
                    if now is not None:
                        rows.append(now.row())
                    now = _Summary(conv)
                now.add(edit, role, text, turn, turn_role, fault, cost)
            yield _batch(rows, REPORT)
        if now is not None:
            yield _batch([now.row()], REPORT)

    names = [f.split()[0] for f in EDITS.split(", ")]
    kind = edits.schema["conv_id"].dataType
    found = (edits.select(F.col("conv_id").cast("string"), *names[1:]).repartition("conv_id").sortWithinPartitions("conv_id", "step")
             .mapInArrow(digests, ", ".join(" ".join(f) for f in REPORT)))
    all_ids = conversations.select("conv_id").distinct()
    found = found.select(F.col("conv_id").cast(kind).alias("found_id"), *[n for n, _ in REPORT[1:]])
    empty = {n: F.lit(0) for n, k in REPORT if k == "long"} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return (all_ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
            .select("conv_id", *[F.coalesce(n, empty[n]).alias(n) for n, _ in REPORT[1:]]))


class _Summary:
    """What ``repair_report`` says of one conversation, edit by edit."""

    def __init__(self, conv: str | None):
        self.conv, self.turns, self.distinct, self.initial = conv, [], 0, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.said, self.any_said = 0, 0, [], hashlib.sha256(), False

    def add(self, edit, role, text, turn, turn_role, fault, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn not in self.turns[-1:]:
                self.turns, self.distinct = [*self.turns[:1], turn], self.distinct + 1
            if fault:
                self.faults[fault] += 1
            if self.initial is not None:
                self.illegal += self.initial + turn_role[:1] not in ("su", "ua", "au")
            self.initial = turn_role[:1]
        if edit != "D":
            self.said.update((("\n" if self.any_said else "") + f"{role}:{text}").encode())
            self.any_said = True

    def row(self) -> tuple:
        gaps = self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.said.hexdigest())
