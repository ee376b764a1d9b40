"""Conversation repair against an exhaustive search and on odd turns. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from nightload.llm.repair import cheapest_edits, repair_report, repair_turns

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least (cost, letters) over all edits of turns given as (role's initial, must go, is cut off)."""
    @cache
    def best(at: int, last: str, put_in: int) -> tuple[int, str]:
        options = []

        def add(cost: int, letter: str, rest: tuple[int, str]) -> None:
            options.append((cost + rest[0], letter + rest[1]))
        if at == len(turns) and last in ("", "a"):
            options.append((0, ""))
        if put_in < 3:
            add(3, "I", best(at, AFTER[last], put_in + 1))
        if at < len(turns):
            role, must_go, cut_off = turns[at]
            add(4, "D", best(at + 1, last, 0))
            if not must_go:
                add(3 + 3 * cut_off, "R", best(at + 1, AFTER[last], 0))
                if role == AFTER[last] or (role == "s" and last == ""):
                    add(3 * cut_off, "K", best(at + 1, role, 0))
        return min(options, default=(10**9, ""))
    return best(0, "", 0)


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(3000):
        turns = [(rng.choice("suuaax"), rng.random() < 0.1, rng.random() < 0.2) for _ in range(rng.randint(0, 14))]
        codes = bytes(0 if gone else 1 + 2 * "suax".index(role) + cut_off for role, gone, cut_off in turns)
        assert "".join(letter for edits in cheapest_edits(codes) for letter, _ in edits) == cheapest(turns)[1]


def test_reports_of_odd_conversations(spark):
    long_text = "word " * 50_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 4, "assistant", "It was"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (3, 3, "assistant", long_text),
        (None, 0, "user", "One."), (None, 1, "assistant", "Two."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, step int")
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id long")
    edits = repair_turns(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(edits, ids).collect()}

    def said(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", said("system:Be brief.", "user:Hello?", "assistant:Hello!")),
        2: (3, 1, 1, 1, 2, 11, "KDKD", said("user:Hello?", "assistant:It was")),
        3: (0, 1, 0, 0, 1, 7, "DIK", said("user:", "assistant:" + long_text)),
        4: (0, 0, 0, 0, 0, 0, "", said()),
        None: (0, 0, 0, 0, 0, 0, "KK", said("user:One.", "assistant:Two.")),
    }
    kept = [(r.role, r.text) for r in edits.where("conv_id = 2 and edit != 'D'").orderBy("step").collect()]
    assert kept == [("user", "Hello?"), ("assistant", "It was")]
    assert repair_report(repair_turns(turns.limit(0)), ids.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_order(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(30_000) if k != 11_111]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = repair_report(repair_turns(turns), turns).first()
    audit = "".join(edit for edit in report.audit)
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 3)
    assert audit == "K" * 11_111 + "I" + "K" * 18_888
