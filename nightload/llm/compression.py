"""Texts that compress too well or hardly at all: repetitive ones and noise."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from nightload.llm.words import repeated_words, word_numbers


class Band(NamedTuple):
    """Accepted size ratios (plain to compressed) of texts of at least ``size`` bytes."""
    size: int
    lowest: float
    highest: float


#: Prose in any script lies well inside: about 1.3 to 2 for a paragraph, 2 to 3 for a book. Encoded
#: data stays near 1.3 at any length, and texts that say the same thing again exceed 4 soon.
BANDS = (Band(0, 0.0, 3.0), Band(128, 1.0, 3.0), Band(512, 1.2, 3.5), Band(2048, 1.35, 4.0), Band(16384, 1.4, 5.0))
CHUNK = 4096
WHITE, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "ratio double, lowest_ratio double, highest_ratio double, in_band boolean")


def fits(size: int, ratio: float, bands: tuple[Band, ...] = BANDS) -> bool:
    """Whether a ratio is accepted for a text of ``size`` bytes."""
    band = max(b for b in bands if b.size <= size)
    return band.lowest <= ratio <= band.highest


def measure(text: bytes, compressor: zstandard.ZstdCompressor, bands: tuple[Band, ...] = BANDS) -> tuple:
    """The ``MEASURES`` of a whole text: its counts, its size ratio and those of its chunks.

    Every chunk of ``CHUNK`` bytes has to fit its band like the whole text, so that a long document
    can't hide a repetitive or encoded passage. Lines without a word are never repeats.
    """
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    parts = [text, *(text[k:k + CHUNK] for k in range(0, len(text), CHUNK))] if len(text) > CHUNK else [text]
    ratios = [len(p) / len(compressor.compress(p)) for p in parts]
    return (len(words), len(text.translate(None, WHITE).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(word_numbers(words), 5),
            ratios[0], min(ratios), max(ratios), all(fits(len(p), r, bands) for p, r in zip(parts, ratios)))


def screen_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bands: tuple[Band, ...] = BANDS, fewest_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """One row per row of ``docs``: its id, counts, base_failed, kept, and size ratios.

    ``base_failed`` marks texts of under ``fewest_words`` words and those with over ``most_repeated``
    percent of their words in a stretch of five that occurs again. The others are kept if the whole text and
    each of its chunks compress within the ``bands``. A null text counts as empty and fails; repeated
    rows and null ids come back as they are. An empty table gives no rows. Other columns of ``docs``
    are not looked at.
    """
    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor, names = zstandard.ZstdCompressor(level=3), [m.split()[0] for m in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t or b"", compressor, bands) for t in texts], columns=names)

    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (docs.select(F.col(id_col).alias("_id"), measured(F.col(text_col).cast("binary")).alias("m")).select("_id", "m.*")
            .select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"),
                    "ratio", "lowest_ratio", "highest_ratio"))
