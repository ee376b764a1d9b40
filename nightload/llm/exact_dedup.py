"""Exact copies: an extendible-hash index of the distinct texts, kept on shared files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, functions as F

from nightload.llm.common import MISSING_ID, ascii_lower, keep_documents
from nightload.session import work_dir


def bucket_directory(keys: DataFrame, capacity: int, cell_bits: int) -> DataFrame:
    """Directory of the index: (cell, depth, bucket) for each leading ``cell_bits`` of a key.

    A bucket holds the keys that agree in their first ``depth`` bits, a range of keys. The
    directory doubles, and an overfull bucket splits in two, until a bucket has at most
    ``capacity`` keys or they agree in all ``cell_bits``. The depth at which a bucket
    stops splitting follows from the keys counted under each prefix, so all doublings are
    found in one aggregation. It has at most 2**cell_bits rows.
    """
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - cell_bits).alias("cell")).agg(F.count("*").alias("n"))
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(cell_bits))))
    prefixes = prefixes.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {cell_bits} - depth)"))
    sizes = prefixes.groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    settled = sizes.where((F.col("n") <= capacity) | (F.col("depth") == cell_bits)).drop("n")
    return (prefixes.join(settled, ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("cell", "b.depth", F.xxhash64("b.depth", "b.prefix").alias("bucket")))


def _keyed(docs: DataFrame, id_col: str, text_col: str, key: Column | None) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("norm"))
    return texts.withColumn("key", F.xxhash64("norm") if key is None else key)


def index_texts(docs: DataFrame, id_col: str, text_col: str, capacity: int | None = None,
                key: Column | None = None) -> DataFrame:
    """Writes the index of ``docs`` and returns it: one entry per distinct text.

    First the keys are counted, which gives the directory. Then each text goes to the task that owns
    its bucket. The owner sorts its range of keys and chains the texts of a key by comparing their
    bytes: equal ones share a place in the chain (``chain`` counts from 0), so keys that collide part
    there. A key with over ``capacity`` rows, which no split can part, has its copies combined before
    they are sent. ``capacity`` is the rows per shuffle partition unless given, at most 100,000.
    Columns: bucket, key, chain, keep_id (largest id), group_size, text_sha256. ``key`` replaces the
    64-bit hash of the column ``norm``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "text-index", uuid.uuid4().hex)
    texts = _keyed(docs, id_col, text_col, key)
    texts.groupBy("key").agg(F.count("*").alias("n")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    rows = keys.agg(F.sum("n")).first()[0] or 0
    capacity = capacity or min(100_000, rows // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    cell_bits = min(20, (rows // capacity + 1).bit_length() + 3)
    crowded = F.broadcast(keys.where(F.col("n") > capacity).select("key"))  # rows / capacity keys at most
    combined = texts.join(crowded, "key", "left_semi").groupBy("key", "norm").agg(F.max("id").alias("id"), F.count("*").alias("n"))
    owned = (texts.join(crowded, "key", "left_anti").withColumn("n", F.lit(1)).unionByName(combined)
             .withColumn("cell", F.shiftrightunsigned("key", 64 - cell_bits))
             .join(F.broadcast(bucket_directory(keys, capacity, cell_bits)), "cell").repartition("bucket"))
    chain = F.dense_rank().over(Window.partitionBy("bucket", "key").orderBy("norm")) - 1
    (owned.select("bucket", "key", chain.alias("chain"), "id", "n", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"))
     .groupBy("bucket", "key", "chain", "text_sha256").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
     .write.parquet(f"{folder}/buckets"))
    return spark.read.parquet(f"{folder}/buckets")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int | None = None, key: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the
    row with the largest id stays. If equal texts repeat that id, all its
    rows are marked kept (``drop_exact_copies`` leaves one). Ids that are null never stay
    beside another id; a group of null ids only has a null keep_id and stays. An empty table
    gives no rows. Other columns of ``docs`` are not looked at. See ``index_texts`` for the rest.
    """
    index = index_texts(docs, id_col, text_col, capacity, key)
    rows = _keyed(docs, id_col, text_col, key).select("id", "key", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"))
    return (rows.join(index, ["key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept."""
    kept = index_texts(docs, id_col, text_col).select(
        F.coalesce("keep_id", F.lit(MISSING_ID)).alias("_id"), F.col("text_sha256").alias("_mark"))
    return keep_documents(docs, kept, id_col, F.sha2(ascii_lower(F.col(text_col)).cast("binary"), 256))
