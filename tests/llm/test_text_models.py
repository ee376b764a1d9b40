"""Language, quality, mixing and packing: held-out accuracy, round trips and odd rows."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from nightload.llm import jobs, language, mixing, packing, quality

# Made-up rows: null, blank, letterless and very long texts, repeated ids, and clashing column names.
ODD = [(1, None, "en", 1.0), (1, "", None, None), (2, " 12 | 34 ", "en", None), (None, "the cat", None, 2.0),
       (3, "ñandú é ", "es", None), (3, "the " * 400_000, "xx", None), (4, "漢字", None, None)]
SCHEMA = "doc_id long, text string, lang string, score double"


def test_held_out_languages(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, path).join(truth, "doc_id").where("held_out").collect()
    assert len(got) > 150 and sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    labelled = spark.createDataFrame([(i, t, l, None) for i, (t, l) in enumerate(
        [("the cat and the dog", "en"), ("el gato y ñandú", "es"), ("x", None), (None, "en")])], SCHEMA)
    got = language.identify_languages(docs, labelled).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "es", "en", got[-1].lang_pred]
    assert got[-1].lang_pred in ("en", "es") and got[0].score == 0
    assert {r.lang_pred for r in language.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), labelled).count() == 0


def test_long_texts_are_bundled_whole(monkeypatch):
    text = "".join(random.Random(3).choices("abc de.", k=5000))
    whole = language.bundle([text])
    monkeypatch.setattr(language, "SLICE", 97)
    assert abs(language.bundle([text]) - whole).max() < 1e-2 * abs(whole).max()


def test_held_out_quality(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality")
    got = jobs.document_quality(spark, path).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in got) / len(got) > 0.98


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for labels in ([], [(1, 1)], [(3, None), (None, 0)]):
        model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scored = quality.score_quality(docs, model)
        assert scored.select("row.*").columns == docs.columns
        assert all(r.score > 0.99 for r in scored.collect()) and scored.count() == len(ODD)
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_tree_paths_become_rules():
    text = """RandomForestClassificationModel: uid=x, numTrees=1, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    a, b = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert quality.tree_rules(text, ["a", "b"]) == {(a,), (b,), (a, ("b", "<=", 2.0)), (a, ("b", ">", 2.0))}


def test_rates_meet_the_targets(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(3000):
        p = [rng.random() ** 4 for _ in range(3)]
        rows.append((rng.randint(0, 900), [x / sum(p) for x in p]))
    members = spark.createDataFrame(rows, "tokens long, posteriors array<double>").repartition(4)
    total = sum(t for t, _ in rows)
    goal = [0.5 * total, 0.3 * total, 0.4 * total]
    rated = members.withColumn("rate", mixing.fit_rates(members, goal)).collect()
    assert min(r.rate for r in rated) >= 0
    for k in range(3):
        assert sum(r.tokens * r.rate * r.posteriors[k] for r in rated) == pytest.approx(goal[k], rel=1e-3)


def test_mixing_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for labelled in (docs, docs.limit(0), docs.where("lang = 'es'")):
        model = mixing.learn_domains(labelled, "doc_id", "text", "lang")
        members = docs.select(model.read(F.col("text")).alias("m")).select("m.*")
        targets = mixing.target_tokens(members, mixing.evened_weights(members, len(model.domains)))
        rates = members.select(mixing.fit_rates(members, targets).alias("rate")).collect()
        assert len(rates) == len(ODD) and all(r.rate >= 0 for r in rates)


def test_pieces_hold_the_tokenizer_s_ids_and_fit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    texts = [r[1] for r in ODD] + ["a\x1cb\x85c don't I'LL ΣΑΣ İx é <|endoftext|>x", "Straße... 12,5 ''s"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.pack(packing.token_pieces(docs, path, max_tokens=64), ["doc_id", "piece"], 8, capacity=64).collect()
    sequences = {}
    for i, text in enumerate(texts):
        own_pieces = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = [x for p in own_pieces for x in struct.unpack(f"<{p.length}I", p.ids)]
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own_pieces] == [64 * k for k in range(len(own_pieces))]
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_packed_documents_have_the_digests_of_their_ids(spark, data_dir):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    pieces = jobs.packed_sequences(spark, path).collect()
    assert {p.doc_id for p in pieces} == set(texts)
    ids = {i: [*own.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for p in pieces:
        piece = ids[p.doc_id][p.start:p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_a_full_cache_starts_anew(limit):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, own = packing.WordIds(Tokenizer.from_file(path), limit), Tokenizer.from_file(path)
    for text in ("one two", "two three <|endoftext|>", "one", ""):
        assert words.encode([text]) == [struct.pack(f"<{len(c)}I", *c) for c in [own.encode(text, add_special_tokens=False).ids]]
    assert all("<" not in w for w in words.ids)


class Recorder:
    """A tokenizer that notes which texts it encodes as a whole."""

    def __init__(self, own: Tokenizer):
        self.own, self.texts = own, []

    def __getattr__(self, name):
        return getattr(self.own, name)

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.own.encode_batch_fast(texts, **options)


def test_plain_words_skip_the_general_rules():
    own = Recorder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    text = "Don't stop: ÉTÉ, Straße (12,5 %) «мир» x_y... ΣΑΣ e\u0301t 数"
    assert packing.WordIds(own, 1000).encode([text]) == [struct.pack(f"<{len(c)}I", *c) for c in [own.encode(text, add_special_tokens=False).ids]]
    assert own.texts == ["ΣΑΣ", "e\u0301t", "数"]


def test_words_of_any_character_have_the_tokenizer_s_ids():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = packing.WordIds(own, 10**9)
    chars = [chr(c) for c in [*range(0x3100), *range(0xFB00, 0x10000)]]
    texts = [f"{c} A{c}b1{c}'S{c}{c}.{c}'{c}É" for c in chars]
    expected = [c.ids for c in own.encode_batch_fast(texts, add_special_tokens=False)]
    wrong = [c for c, ids, code in zip(chars, expected, words.encode(texts)) if code != struct.pack(f"<{len(ids)}I", *ids)]
    assert wrong == []


def test_another_tokenizer_s_rules_are_kept():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own.normalizer = normalizers.NFC()
    assert packing.WordIds(own, 1000).encode(["Ab aB"]) == [struct.pack(f"<{len(c)}I", *c) for c in [own.encode("Ab aB").ids]]


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_open_bins_take_the_best_fit(limit):
    rng, bins, free = random.Random(limit), packing.OpenBins(50, limit), {}
    for _ in range(2000):
        length = rng.randint(1, 50)
        number, offset = bins.place(length)
        fits = [f for f in free.values() if f >= length]
        if fits:
            assert free[number] == min(fits)
        else:
            assert number not in free
        left = free.pop(number, 50) - length
        assert offset == 50 - left - length
        if left:
            free[number] = left
        if len(free) > limit:
            fullest = [n for n, f in free.items() if f == min(free.values())]
            free.pop(next(n for n in fullest if n not in bins.bins[min(free.values())]))
