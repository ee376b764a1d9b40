"""Screening by compression, and periodic runs, against plain counts and an exhaustive search."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from nightload.llm.compression import screen_texts
from nightload.llm.periodic import find_runs, periodic_runs, run_digests

EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def prose(seed: int, n: int) -> str:
    """Made-up sentences that don't repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))


def repeated_in_windows(words: list[str]) -> int:
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    return len({k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)})


def test_counts_and_verdicts_of_odd_texts(spark):
    noise = "".join(random.Random(1).choices([chr(c) for c in range(33, 127)], k=30_000))
    rows = {
        1: None, 2: "", 3: " \n\t", 4: prose(1, 300), 5: "ñandú # | é\n" * 2 + "\n\nx", 6: prose(2, 40) + " " + prose(2, 40),
        7: " ".join(noise[k:k + 9] for k in range(0, 30_000, 9)), 8: prose(3, 12_000) + " a b c d e" * 900 + prose(4, 12_000), 9: prose(5, 30_000),
    }
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows.items()], "doc_id long, text string, ratio int")
    found = {r.doc_id: r for r in screen_texts(docs).collect()}
    assert len(found) == len(rows)
    for k in (1, 2, 3, 4, 5, 6):
        text, r = rows[k] or "", found[k]
        lines = [line for line in text.split("\n") if line.split()]
        assert (r.n_words, r.word_chars) == (len(text.split()), sum(map(len, text.split())))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert r.n_repeat_words == repeated_in_windows(text.split())
    assert [k for k in rows if found[k].base_failed] == [1, 2, 3, 5, 6]
    # Random characters hardly compress; a long text that hides a repetitive passage fails by its chunks alone.
    assert [k for k in rows if found[k].kept] == [4, 9]
    assert not found[8].base_failed and found[8].ratio < 4 < found[8].highest_ratio


def test_good_documents_pass_the_bands(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = screen_texts(docs).where(~F.col("base_failed")).join(labels.where("quality = 1"), "doc_id")
    kept, n = judged.agg(F.sum(F.col("kept").cast("int")), F.count("*")).first()
    assert n > 100 and kept >= 0.99 * n


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every lag at every place."""
    runs: dict = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at - start + lag >= max(24, 3 * lag):
                runs.setdefault((start, at - start + lag), lag)
            at += at == start
    return sorted((s, n, q) for (s, n), q in runs.items())


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_an_exhaustive_search(seed):
    rng = random.Random(seed)
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 6)):
            letters = rng.choice(["ab", "abc", "abcdefgh"])
            period = rng.choices(letters, k=rng.randint(1, 14))
            words += rng.choice([(period * 60)[:rng.randint(5, 90)], rng.choices(letters, k=30)])
        words = [w.encode() for w in words]
        assert find_runs(words) == all_runs(words)


def test_run_digests_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a " * 23), (4, "x " + "a b " * 12 + "y"), (4, "x " + "a b " * 12 + "y"), (None, "a " * 100_000)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, runs int")
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert found == {(1, ""): [], (2, ""): [], (3, " ".join("a" * 23)): [], (4, "x a b y"): [(1, 24, 2)], (None, "a"): [(0, 100_000, 1)]}
    digests = {r[0]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert tuple(digests[1]) == (1, 0, None, None, None, None, EMPTY, EMPTY)
    assert tuple(digests[4])[:6] == (4, 1, 1, 24, 2, 12_000)
    assert run_digests(periodic_runs(docs.limit(0))).count() == 0
