"""All stages of the corpus pipeline on a few made-up documents with known results."""

from __future__ import annotations

import os
import random
import struct

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["_id", "_mark", "_quality", "row", "score", "rate", "key"]


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(80)).capitalize() + "."


@pytest.fixture()
def tables(spark, tmp_path):
    """Documents 0 to 39 are good and different, 40 and 41 repeat 0, 42 is nearly 1, 43 to 60 are junk."""
    good = [sentence(k) for k in range(40)]
    texts = [*good, good[0], good[0].upper(), good[1].replace(".", " indeed."), *(f"#{k} || " * 60 for k in range(43, 61))]
    docs = spark.createDataFrame([(k, t, "en", f"src{k % 3}", len(t)) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in CLASHING})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(k, int(k < 43)) for k in range(61)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_the_right_documents_and_all_columns(spark, tables, scratch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, columns, kept = {r.doc_id: r for r in docs.collect()}, docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r == before[r.doc_id] for r in rows)
        kept.append(sorted({r.doc_id for r in rows}))
    good, exact, near, mixed = kept
    assert good == list(range(43))
    assert exact == [*range(1, 40), 41, 42]
    assert len(near) in (40, 41) and set(range(2, 40)) | {41} <= set(near) and mixed == near


def test_a_run_packs_whole_documents_and_restores_the_settings(spark, tables):
    rows = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == rows
    assert {p.doc_id for p in pieces} >= set(range(2, 40)) and all(p.doc_id < 43 for p in pieces)
    assert all(len(struct.unpack(f"<{p.length}I", p.ids)) == p.length for p in pieces)
