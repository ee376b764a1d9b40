"""Near-duplicate embeddings: binary codes by iterative quantisation, looked up in Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import acos, comb, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.components import connected_components
from nightload.llm.simhash import BITS, ball, segment, segment_plan
from nightload.session import checkpointed

CROWD_SCHEMA = "key long, links long, partner long"


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 40, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs are balanced binary codes for vectors like those in ``sample``.

    The directions of largest variance are rotated so that the signs lie as close as possible to
    the projected vectors: codes and rotation are fitted in turn.
    """
    mean = sample.mean(0)
    main = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][:, ::-1][:, :bits]
    projected = (sample - mean) @ main
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return mean, main @ turn


def unit_vector(embedding: Column) -> Column:
    """The vector at length 1 as bytes (64-bit floats); null for one without a direction."""
    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            out = []
            for v in vectors:
                x = np.asarray(v if v is not None else [], float)
                size = np.linalg.norm(x / (peak or 1.0)) * peak if (peak := np.abs(x).max(initial=0.0)) < np.inf else np.nan
                out.append((x / size).tobytes() if size > 0 and np.isfinite(size) else None)
            yield pd.Series(out, dtype=object)
    return of(embedding.cast("array<double>"))


def matrix(units: pd.Series, size: int) -> np.ndarray:
    """One row for each unit vector; shorter ones are filled up with zeros."""
    if all(len(u) == 8 * size for u in units):
        return np.frombuffer(b"".join(units), float).reshape(-1, size)
    return np.array([np.pad(np.frombuffer(u, float), (0, size - len(u) // 8)) for u in units]).reshape(-1, size)


def _recall(plan: list[tuple[int, int, int]], bits: int, cosine: float) -> float:
    """Chance that two vectors at ``cosine`` meet in some table, if bits differ at random."""
    p, missed = acos(cosine) / pi, 1.0
    for start, width, radius in plan:
        used = max(0, min(width, bits - start))
        missed *= 1 - sum(comb(used, k) * p ** k * (1 - p) ** (used - k) for k in range(radius + 1))
    return 1 - missed


def table_plan(n: int, bits: int, cosine: float, recall: float) -> list[tuple[int, int, int]]:
    """Segments and radii for ``n`` codes that reach ``recall`` at ``cosine``.

    Segments are as wide as ``n`` codes need, with the smallest balls that do. Where no ball is
    wide enough there are more and shorter segments; their fuller entries are compared in blocks.
    """
    for count in range(len(segment_plan(n, 3)), BITS + 1):
        edges = [BITS * k // count for k in range(count + 1)]
        for radius in range(4):
            plan = [(a, b - a, radius) for a, b in pairwise(edges)]
            if _recall(plan, bits, cosine) >= recall:
                return plan
    raise ValueError(f"no tables find pairs at cosine {cosine} with a chance of {recall}")


def _first_meeting(number: int, plan: list[tuple[int, int, int]], differ: Column) -> Column:
    """True if no table before ``number`` brings the two codes together, so that each pair counts once."""
    once = F.lit(True)
    for start, width, radius in plan[:number]:
        once &= F.bit_count(F.shiftrightunsigned(differ, start).bitwiseAND(F.lit((1 << width) - 1).cast("long"))) > radius
    return once


def _crowd_links(plan: list[tuple[int, int, int]], size: int, cosine: float):
    """Function for a block of a crowded table entry: links by vector, not by pair.

    For every vector it returns its number of links in the block, and one partner that keeps the
    block's linked vectors connected.
    """
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(a) or not len(b):
            return pd.DataFrame({"key": [], "links": [], "partner": []}, dtype="int64")
        number, value = int(rows["seg"].iloc[0]), int(rows["value"].iloc[0])
        start, width, _ = plan[number]
        codes_a, codes_b = (x["code"].to_numpy(np.int64).view(np.uint64) for x in (a, b))
        keys_a, keys_b = (x["key"].to_numpy(np.int64) for x in (a, b))
        linked = matrix(a["unit"], size) @ matrix(b["unit"], size).T >= cosine
        own = (codes_a >> np.uint64(start) & np.uint64((1 << width) - 1)) == value
        linked &= np.where(own[:, None], keys_a[:, None] < keys_b, keys_a[:, None] != keys_b)
        for s, w, radius in plan[:number]:
            differ = codes_a[:, None] ^ codes_b
            linked &= np.bitwise_count(differ >> np.uint64(s) & np.uint64((1 << w) - 1)) > radius
        # Smallest key that each vector reaches within the block.
        root_a, root_b, last = keys_a, keys_b, None
        most = np.iinfo(np.int64).max
        while last is None or (last != root_a).any():
            last = root_a
            root_b = np.minimum(root_b, np.where(linked, root_a[:, None], most).min(0))
            root_a = np.minimum(root_a, np.where(linked, root_b, most).min(1))
        weights_a, weights_b = (x["n"].to_numpy(np.int64) for x in (a, b))
        out = pd.DataFrame({"key": np.concatenate([keys_a, keys_b]),
                            "links": np.concatenate([linked @ weights_b, weights_a @ linked]),
                            "partner": np.concatenate([root_a, root_b])})
        return out[out["links"] > 0]
    return of


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                    recall: float = 0.9, sample_rows: int = 10_000, block: int = 1000) -> DataFrame:
    """One row per row of ``table``: its id, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is at least ``cosine``. Candidates
    share a table entry of their binary codes; pairs at exactly ``cosine`` are found with a chance of
    ``recall`` or more, closer ones with a higher one. Only the rotation behind the codes is fitted to
    a sample (about ``sample_rows``); every vector is coded and looked up. n_links counts the other
    rows linked directly, component_id is the smallest id reachable, and kept marks the row that has it.

    Equal vectors are looked up once. Table entries with over ``block`` vectors aren't paired out: their
    blocks return counts by vector. Vectors that are null or zero, or hold nulls or numbers that aren't
    finite, link with nothing; shorter vectors count as filled up with zeros. An empty table gives no rows.
    """
    rows = checkpointed(table.select(F.col(id_col).alias("id"), unit_vector(F.col(vector_col)).alias("unit"))
                        .withColumn("key", F.xxhash64("unit")))
    known = rows.where(F.col("unit").isNotNull()).groupBy("key", "unit").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    count, length = known.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = length // 8
    share = min(1.0, sample_rows / count)
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000 + 1).select("unit").toPandas()["unit"]
    mean, projection = learn_rotation(matrix(sample, size), min(BITS, size)) if len(sample) else (np.zeros(size), np.eye(size)[:, :BITS])
    bits = projection.shape[1]

    @F.pandas_udf("long")
    def code(units: pd.Series) -> pd.Series:
        signs = np.zeros((len(units), BITS), np.uint8)
        signs[:, BITS - bits:] = (matrix(units, size) - mean) @ projection >= 0
        return pd.Series(np.packbits(signs, axis=1).view(">i8")[:, 0].astype(np.int64))

    coded = checkpointed(known.withColumn("code", code("unit")))
    plan = table_plan(count, bits, cosine, recall)
    entries = coded.select("key", "code", F.posexplode(F.array(*[segment("code", s, w) for s, w, _ in plan])).alias("seg", "value"))
    asks = (coded.select("key", "code", F.posexplode(F.array(*[ball(segment("code", s, w), w, r) for s, w, r in plan])).alias("seg", "values"))
            .select("key", "code", "seg", F.explode("values").alias("value")))
    crowded = checkpointed(entries.groupBy("seg", "value").agg(F.count("*").alias("size")).where(F.col("size") > block))
    parts = None
    if not crowded.isEmpty():
        parts = _in_blocks(coded, entries, asks, crowded, block).groupBy("seg", "value", "i", "j").applyInPandas(
            _crowd_links(plan, size, cosine), CROWD_SCHEMA)
        entries = entries.join(crowded, ["seg", "value"], "left_anti")

    b = entries.select("seg", "value", F.col("key").alias("b"), F.col("code").alias("code_b"))
    a = asks.select("seg", "value", F.col("key").alias("a"), F.col("code").alias("code_a"))
    differ, own, once = F.col("code_a").bitwiseXOR(F.col("code_b")), F.lit(None), F.lit(None)
    for k, (s, w, _) in enumerate(plan):
        own = F.when(F.col("seg") == k, segment("code_a", s, w)).otherwise(own)
        once = F.when(F.col("seg") == k, _first_meeting(k, plan, differ)).otherwise(once)
    # Codes of linked vectors differ in a tenth of the bits at 0.95; twice the expected share and more is far.
    far = bits * min(1.0, 3 * acos(cosine) / pi) + 2
    pairs = (a.join(b, ["seg", "value"]).where(F.bit_count(differ) <= far)
             .where(once & F.when(own == F.col("value"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))))

    @F.pandas_udf("double")
    def cosines(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", matrix(x, size), matrix(y, size)))
    vectors = coded.select(F.col("key").alias("a"), F.col("unit").alias("unit_a"), F.col("n").alias("n_a"))
    others = vectors.toDF("b", "unit_b", "n_b")
    near = checkpointed(pairs.select("a", "b").join(vectors, "a").join(others, "b")
                        .where(cosines("unit_a", "unit_b") >= cosine).select("a", "b", "n_a", "n_b"))

    links = near.select(F.explode(F.array(
        F.struct(F.col("a").alias("key"), F.col("n_b").alias("links"), F.col("b").alias("partner")),
        F.struct(F.col("b").alias("key"), F.col("n_a").alias("links"), F.col("a").alias("partner")))).alias("l")).select("l.*")
    if parts is not None:
        links = links.unionByName(checkpointed(parts))
    groups = connected_components(links, "key", "partner").withColumnRenamed("node", "key")
    named = (coded.join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left").join(groups, "key", "left")
             .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "first", F.coalesce("component", "key").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "root").select("key", "n_links", "component_id")
    alone = F.col("unit").isNull()
    return rows.join(found, "key", "left").select(
        F.col("id").alias(id_col), F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, True).otherwise(F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"))


def _in_blocks(coded: DataFrame, entries: DataFrame, asks: DataFrame, crowded: DataFrame, block: int) -> DataFrame:
    """Rows of crowded table entries, dealt to blocks (i, j) of about ``block`` by ``block`` vectors."""
    asking = asks.join(crowded, ["seg", "value"])
    wide = asking.groupBy("seg", "value").agg(F.count("*").alias("askers"))
    across, down = F.ceil(F.col("size") / block), F.ceil(F.col("askers") / block)

    def place(n: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), F.col("key")), n).cast("long")

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = asking.join(wide, ["seg", "value"]).withColumns({"i": place(down), "asks": F.lit(True)}).withColumn("j", every(across))
    right = (entries.join(crowded, ["seg", "value"]).join(wide, ["seg", "value"])
             .withColumns({"j": place(across), "asks": F.lit(False)}).withColumn("i", every(down)))
    names = ["seg", "value", "i", "j", "asks", "key", "code"]
    return left.select(names).unionByName(right.select(names)).join(coded.select("key", "unit", "n"), "key")
