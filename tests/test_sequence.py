"""Numbering and running sums agree with a brute-force computation, hot groups included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nightload.functions.sequence import consecutive_ids, rank_within, running_max, running_sum


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows; the ordering value repeats.
        g = 0 if rnd.random() < 0.34 else rnd.randint(1, 40)
        v = rnd.choice([None, *range(50)])
        rows.append((g, v, i))
    return rows


def test_consecutive_ids_are_gap_free_and_follow_the_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, v int, i int")
    out = consecutive_ids(df, [F.col("v").asc_nulls_last(), F.col("g").asc()], "id", start=1001,
                          partitions=7).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1001, 1001 + len(rows)))
    ordered = sorted(out, key=lambda r: r.id)
    keys = [(r.v is None, r.v if r.v is not None else 0, r.g) for r in ordered]
    assert keys == sorted(keys)


def test_running_sum_matches_brute_force(spark):
    rows = [(g, v, w) for g, v, w in _rows()]
    df = spark.createDataFrame(rows, "g int, v int, w int").where("v is not null")
    df = df.groupBy("g", "v").agg(F.sum("w").alias("w"))
    got = {(r.g, r.v): r.cum for r in running_sum(df, ["g"], [F.col("v").asc()], "w", "cum",
                                                    partitions=5).collect()}
    agg = {}
    for g, v, w in rows:
        if v is not None:
            agg[(g, v)] = agg.get((g, v), 0) + w
    for (g, v) in agg:
        assert got[(g, v)] == sum(w for (g2, v2), w in agg.items() if g2 == g and v2 <= v)


def test_rank_within_matches_brute_force(spark):
    rows = [(g, i if i % 17 else None) for g, _, i in _rows()]
    rows = [(g, s) for g, s in rows if s is not None or g % 3 == 0]
    df = spark.createDataFrame(rows, "g int, s int")
    got = rank_within(df, ["g"], "s", "rank", "next", partitions=6).collect()
    by_group = {}
    for g, s in rows:
        by_group.setdefault(g, []).append(s)
    for g, values in by_group.items():
        values.sort(key=lambda x: (x is not None, x if x is not None else 0))
        mine = sorted((r.rank, r.s, r.next) for r in got if r.g == g)
        assert [m[0] for m in mine] == list(range(1, len(values) + 1))
        # ranks follow the order; "next" is the following value (none for the last)
        assert [m[1] for m in mine if m[1] is not None] == [v for v in values if v is not None]
        assert mine[-1][2] is None
        for (r1, s1, n1), (r2, s2, n2) in zip(mine, mine[1:]):
            assert n1 == s2


def test_running_max_matches_brute_force(spark):
    rows = [(i, v) for _, v, i in _rows()]
    df = spark.createDataFrame(rows, "i int, v int")
    got = {r.i: r.m for r in running_max(df, [F.col("i").asc()], "v", "m", partitions=6).collect()}
    best = None
    for i, v in sorted(rows):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)
