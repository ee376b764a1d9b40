"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.common import labelled_sample

DIMENSIONS = 512
CLASSES = 64
SLICE = 1 << 20
SEED = 7
UNKNOWN = "und"


@cache
def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for no letter, 1-26 for a-z, the others share 27-63."""
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = c - 96 if 97 <= c <= 122 else 27 + c % 37
    return table


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One random +-1 vector for each class, and the same shifted by one and two places.

    The shift tells a letter's place in an n-gram.
    """
    vectors = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))
    return vectors, np.roll(vectors, 1, axis=1), np.roll(vectors, 2, axis=1)


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Numbers of a text's letter trigrams, slice by slice so that long texts fit in memory."""
    classes, padded = _letter_classes(), f"  {text} "
    for start in range(0, len(padded) - 2, SLICE):
        points = np.frombuffer(padded[start:start + SLICE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        c = classes[points].astype(np.int32)
        grams = (c[:-2] << 12) + (c[1:-1] << 6) + c[2:]
        yield grams[c[1:-1] > 0]


def bundle(texts: list[str]) -> np.ndarray:
    """The vector of each text: the sum of its trigram vectors, each bound from three letter vectors."""
    third, second, first = _letter_vectors()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)

    def add(rows: list[int], grams: list[np.ndarray]) -> None:
        every = np.concatenate(grams)
        present = np.flatnonzero(np.bincount(every, minlength=CLASSES ** 3))
        place = np.zeros(CLASSES ** 3, np.int64)
        place[present] = np.arange(len(present))
        owner = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        counts = np.bincount(owner * len(present) + place[every], minlength=len(rows) * len(present))
        bound = first[present >> 12] * second[present >> 6 & 63] * third[present & 63]
        np.add.at(out, rows, counts.reshape(len(rows), -1).astype(np.float32) @ bound)

    rows, grams, size = [], [], 0
    for i, text in enumerate(texts):
        for g in _trigrams(text or ""):
            rows.append(i)
            grams.append(g)
            size += len(g)
            if size > SLICE or len(rows) == 256:
                add(rows, grams)
                rows, grams, size = [], [], 0
    if rows:
        add(rows, grams)
    return out


def learn_profiles(labelled: DataFrame, text_col: str, lang_col: str) -> dict[str, list[float]]:
    """The prototype vector of each language: the bundle of all its texts in ``labelled``.

    Every task adds up its own texts, Spark adds up the tasks; one vector for each language
    reaches the driver.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            vectors = bundle(rows["text"].tolist())
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for lang, own in rows.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": lang, "dim": np.arange(DIMENSIONS), "x": vectors[own].sum(0).astype(float)})

    found: dict[str, list[float]] = {}
    rows = (labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInPandas(sums, "lang string, dim int, x double").groupBy("lang", "dim").agg(F.sum("x").alias("x")))
    for lang, x in (rows.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dim", "x"))).alias("x")).collect()):
        found[lang] = [p.x for p in x]
    return found


def detect_language(text: Column, profiles: dict[str, list[float]]) -> Column:
    """Struct (lang, score) of a text column: the profile of the largest cosine, and that cosine.

    ``und`` with score 0 for a text that is null or has no letter, or without any profile.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = bundle(texts.tolist())
            size = np.linalg.norm(vectors, axis=1)
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool) & bool(names)
            if not names:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            cosines = vectors @ matrix.T / np.maximum(size, 1e-9)[:, None]
            best = cosines.argmax(1)
            yield pd.DataFrame({
                "lang": np.where(lettered, np.array(names, object)[best], UNKNOWN),
                "score": np.where(lettered, cosines.max(1).clip(0, 1), 0.0).astype(float)})
    return of(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", per_language: int = 3000) -> DataFrame:
    """One row per row of ``docs``: its id, lang_pred and score (0 to 1).

    The profiles are learned from about ``per_language`` texts of each language in
    ``labelled``. Only the text decides a prediction. Null texts and texts without letters get
    ``und``; if no row is labelled, all do. An empty table gives no rows.
    """
    profiles = learn_profiles(labelled_sample(labelled, id_col, lang_col, per_language), text_col, lang_col)
    return (docs.select(F.col(id_col), detect_language(F.col(text_col), profiles).alias("_found"))
            .select(id_col, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
