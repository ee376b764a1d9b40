"""Near copies: SimHash fingerprints linked through multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.common import MISSING_ID, keep_documents
from nightload.llm.components import connected_components
from nightload.session import checkpointed

BITS = 64


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words split at ASCII white space, and a text of fewer words than a
    shingle is one shingle. A bit is set if more than half of the shingles' hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    first_end = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], 42) for a, b in zip(ends, ends[first_end:])], dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of a string column."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def segment_plan(n: int, max_distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, ball radius) of the segments for ``n`` fingerprints.

    Segments are about two bits wider than log2(n), so that a table entry is rarely met by
    chance, however many fingerprints there are. With max_distance = m * q + a over m segments,
    two fingerprints that close differ by at most q bits in one of the first a + 1 segments or
    by at most q - 1 in one of the others. There are always two segments at least, as the ball of a
    whole fingerprint has hundreds of thousands of values; beyond 2**30 fingerprints chance meetings
    grow instead.
    """
    count = max(2, min(max_distance + 1, BITS // (math.ceil(math.log2(max(2, n))) + 2)))
    edges = [BITS * k // count for k in range(count + 1)]
    q, a = divmod(max_distance, count)
    plan = [(edges[k], edges[k + 1] - edges[k], q if k <= a else q - 1) for k in range(count)]
    return [x for x in plan if x[2] >= 0]


def segment(fp: str, start: int, width: int) -> Column:
    """``width`` bits of a number, from bit ``start`` on."""
    return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1).cast("long"))


def ball(value: Column, width: int, radius: int) -> Column:
    """All values within ``radius`` bits of ``value`` that need to be asked for.

    Two values that differ find each other twice. So only the one in which the highest
    differing bit is set asks.
    """
    masks = [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(width), r)]
    if not masks:
        return F.array(value)
    around = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(1 << (m.bit_length() - 1)).cast("long").alias("top"))
                     for m in masks])
    asked = F.filter(around, lambda m: value.bitwiseAND(m["top"]) != 0)
    return F.concat(F.array(value), F.transform(asked, lambda m: value.bitwiseXOR(m["mask"])))


def close_pairs(fingerprints: DataFrame, max_distance: int, bucket_limit: int = 1000) -> DataFrame:
    """Links (a, b) between the distinct numbers ``fp`` that connect all those within ``max_distance`` bits.

    Every segment of a fingerprint has a table. Each fingerprint asks the table for the values
    in a small Hamming ball around its own, and whole distances are checked for what it finds.
    A table entry with over ``bucket_limit`` fingerprints isn't paired out: those that meet
    there are linked through the points half-way between them (see ``_linked_halfway``), which
    gives the same components with a number of rows in proportion to the fingerprints.
    """
    plan = segment_plan(fingerprints.count(), max_distance)
    table = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("seg"), segment("fp", s, w).alias("value")) for k, (s, w, _) in enumerate(plan)])).alias("t"),
        F.col("fp").alias("b")).select("t.seg", "t.value", "b")
    # The position in the outer array is the segment's number.
    asks = (fingerprints.select(F.col("fp").alias("a"), F.posexplode(F.array(*[
        ball(segment("fp", s, w), w, r) for s, w, r in plan])).alias("seg", "values"))
        .select("a", "seg", F.explode("values").alias("value")))
    full = checkpointed(table.groupBy("seg", "value").count().where(F.col("count") > bucket_limit).drop("count"))
    crowd = None
    if not full.isEmpty():
        crowd = (asks.join(full, ["seg", "value"], "left_semi").select(F.col("a").alias("fp"))
                 .unionByName(table.join(full, ["seg", "value"], "left_semi").select(F.col("b").alias("fp"))).distinct())
        table = table.join(full, ["seg", "value"], "left_anti")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    pairs = asks.join(table, ["seg", "value"]).where(near).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs if crowd is None else pairs.unionByName(_linked_halfway(crowd, max_distance))


def _linked_halfway(crowd: DataFrame, max_distance: int) -> DataFrame:
    """Links of a dense crowd of ``fp``, without its pairs.

    Two numbers are within 2r bits exactly if some point lies within r bits of both. Every
    fingerprint names the points around it, and those that name a point are linked to the
    smallest of them. With an odd ``max_distance`` the smaller ball is asked first by one side.
    """
    half, rest = max_distance // 2, max_distance - max_distance // 2
    masks = [sum(1 << b for b in bits) for r in range(rest + 1) for bits in combinations(range(BITS), r)]
    signed = F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]).cast("array<bigint>")
    points = (crowd.select("fp", F.explode(signed).alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"), F.bit_count("mask").alias("far")))
    inner = points.where(F.col("far") <= half).groupBy("point").agg(F.min("fp").alias("b"))
    return (points.join(inner, "point").where("fp != b")
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_distance)
            .select(F.greatest("fp", "b").alias("a"), F.least("fp", "b").alias("b")).distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``near_copies`` with the component's root, its smallest fingerprint: ids can be null or repeat, roots can't."""
    prints = checkpointed(docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("_id").alias("_id")))
    groups = connected_components(close_pairs(distinct.select("fp"), max_distance), "a", "b")
    rooted = (distinct.join(groups, distinct.fp == groups.node, "left")
              .select("fp", "_id", F.coalesce("component", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("_id").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id", "root")
    return prints.join(named, "fp").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", F.col("root").alias("_root"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    component_id is the smallest id reachable over links, the row's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. Null ids are linked too but
    name a component only where it has no other id (then it is null). An empty table gives
    no rows. Other columns of ``docs`` are not looked at.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).drop("_root")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document left of each component (the one that names it), all columns kept."""
    groups = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    kept = (groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
            .groupBy("_root", "component_id").agg(F.min("fingerprint").alias("_mark"))
            .select(F.coalesce("component_id", F.lit(MISSING_ID)).alias("_id"), "_mark"))
    mark = F.lower(F.lpad(F.hex(fingerprint(F.col(text_col), shingle_words)), 16, "0"))
    return keep_documents(docs, kept, id_col, mark)
