"""Turns raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept. ``run`` writes each result to the shared
folder, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from nightload.llm.common import id_remainder
from nightload.llm.exact_dedup import drop_exact_copies
from nightload.llm.mixing import repeat_by_rate
from nightload.llm.packing import pack, token_pieces
from nightload.llm.quality import learn_quality, score_quality
from nightload.llm.simhash import drop_near_copies
from nightload.session import work_dir
from nightload.sources.tables import read_table


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(spark: SparkSession) -> None:
    """Hands texts to Python in batches of 1000 rows: all stages share a worker's memory, and texts are long.

    The setting has to last until a stage's result is written; ``run`` puts it back at its end.
    """
    spark.conf.set(BATCH_ROWS, "1000")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept (a score of 0.3 or more)."""
    _short_batches(spark)
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where(id_remainder("doc_id", 5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).where("score >= 0.3").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    _short_batches(spark)
    return drop_near_copies(docs, shingle_words=4, max_distance=4)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the smaller languages gain weight; none is lost."""
    _short_batches(spark)
    return repeat_by_rate(docs, docs, "doc_id", "text", "lang")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 4096 tokens.

    The vocabulary is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    _short_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Executors hold the workers of all stages, so this one leaves nothing behind.
    return pack(token_pieces(docs, path, cache_bytes=20_000_000, keep_cache=False), ["doc_id", "piece", "ids"], docs.count())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_similar),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    folder, docs = work_dir(spark, "corpus", uuid.uuid4().hex), read_table(spark, sf_dir, "documents")
    rows = spark.conf.get(BATCH_ROWS)
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(BATCH_ROWS, rows)
    return docs
