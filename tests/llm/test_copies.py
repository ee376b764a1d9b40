"""Exact and near copies against brute force, on rows built here and on the documents table."""

from __future__ import annotations

import hashlib
import math
import random

import duckdb
import pytest
import xxhash
from pyspark.sql import functions as F

from nightload.llm import exact_dedup, jobs, simhash
from nightload.llm.components import connected_components

SCHEMA = "doc_id long, text string, key string, fp long"
# Made-up rows: nulls, empty and repeated rows, a text in two cases, and columns named like inner ones.
ODD = [(5, "Same Text", "x", 1), (9, "same text", "y", 2), (9, "same text", "z", 3), (None, "SAME TEXT", None, None),
       (1, None, None, None), (2, "", None, None), (None, None, None, None), (3, "ÉCOLE É", None, None),
       (4, "École é", None, None), (7, "long " * 60_000, None, None)]


def test_exact_copies_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    rows = sorted(exact_dedup.exact_copies(docs).collect(), key=str)
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (5, 9, 4, False), (9, 9, 4, True), (None, 9, 4, False), (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False),
        (3, 3, 1, True), (4, 4, 1, True), (7, 7, 1, True)}
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 7, 9]


def test_exact_copies_match_sql(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    duck = duckdb.connect()
    duck.sql(f"create view documents as from '{path}/documents.parquet'")
    want = duck.sql(jobs.EXACT_COPY_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_copy_groups(spark, path).collect())) == sorted(want)


def test_index_chains_colliding_keys_and_splits_full_buckets(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 500).alias("text"))
    index = exact_dedup.index_texts(docs, "doc_id", "text", capacity=20, key=F.xxhash64(F.length("norm"))).collect()
    assert len(index) == 500 and {r.group_size for r in index} == {4}
    by_key = {}
    for r in index:
        by_key.setdefault(r.key, []).append(r.chain)
    assert sorted(len(c) for c in by_key.values()) == [10, 90, 400]
    assert all(sorted(c) == list(range(len(c))) for c in by_key.values())
    split = exact_dedup.index_texts(docs, "doc_id", "text", capacity=20)
    sizes = [r["count"] for r in split.groupBy("bucket").count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 20


def test_copies_with_colliding_keys_and_small_buckets(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    want = sorted(exact_dedup.exact_copies(docs).collect(), key=str)
    for capacity in (1, 3, None):
        for key in (F.lit(7).cast("long"), F.length("norm").cast("long")):
            assert sorted(exact_dedup.exact_copies(docs, capacity=capacity, key=key).collect(), key=str) == want


def test_small_tables_fill_several_buckets(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert exact_dedup.index_texts(docs, "doc_id", "text").select("bucket").distinct().count() >= 8


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (3, 2)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}, 2: 2, 3: 2}
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def slow_fingerprint(text, words=4):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
    w = [x for x in w if x]
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + words]), 42) for i in range(max(1, len(w) - words + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "A b\x1cc d e", "École ÉTÉ  a\x0bb c d e f", "x y " * 300])
def test_fingerprint_definition(text):
    got = simhash.text_fingerprint(text.encode() if text is not None else None, 4) % 2**64
    assert got == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("limit", [2, 1000])
def test_close_pairs_give_the_components_of_all_pairs(spark, distance, limit):
    rng = random.Random(distance)
    centre = [rng.getrandbits(64) for _ in range(30)]
    values = {0, 2**64 - 1, *centre}
    for c in centre[:8]:
        for _ in range(25):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, distance + 1)))
            values.add(c)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    want = components(signed, lambda a, b: bin((a ^ b) % 2**64).count("1") <= distance)
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), distance, limit)
    assert all(bin((r.a ^ r.b) % 2**64).count("1") <= distance for r in pairs.collect())
    got = {r.node: r.component for r in connected_components(pairs, "a", "b").collect()}
    assert {v: got.get(v, v) for v in signed} == want


@pytest.mark.parametrize("distance", range(7))
def test_segments_find_all_close_fingerprints_with_few_masks(distance):
    rng = random.Random(distance)
    for n in (1, 10**5, 2**30, 2**30 + 1, 10**11):
        plan = simhash.segment_plan(n, distance)
        masks = sum(math.comb(width, r) for _, width, radius in plan for r in range(radius + 1))
        assert masks <= (6100 if distance > 4 else 600)
        for _ in range(300):
            differ = sum(1 << b for b in rng.sample(range(64), distance))
            assert any((differ >> start & (1 << width) - 1).bit_count() <= radius for start, width, radius in plan)


def test_near_copies_match_brute_force(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = jobs.near_copy_groups(spark, path).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(got) == len(docs)


def test_near_copies_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    rows = simhash.near_copies(docs).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.component_id) for r in rows} == {
        (5, 5), (9, 5), (None, 5), (1, 1), (2, 1), (None, 1), (3, 3), (4, 4), (7, 7)}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 7]
    for empty in (exact_dedup.exact_copies, exact_dedup.drop_exact_copies, simhash.near_copies, simhash.drop_near_copies):
        assert empty(docs.limit(0)).count() == 0


def test_different_texts_with_null_or_repeated_ids_stay(spark):
    # Made-up texts, each twice.
    words = {None: ["apples", "rivers", "engines", "poems"], 7: ["winter", "copper", "violins"]}
    rows = [(i, f"{w} text about {w} alone") for i in words for w in words[i]]
    left = simhash.drop_near_copies(spark.createDataFrame(rows * 2, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted(rows, key=str)


def test_hashes_are_of_the_normalised_text(spark):
    row = exact_dedup.exact_copies(spark.createDataFrame([(1, "ABC É")], "doc_id long, text string")).first()
    assert row.text_sha256 == hashlib.sha256("abc É".encode()).hexdigest()
