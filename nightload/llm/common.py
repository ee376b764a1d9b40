"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MISSING_ID = -(2**63)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster and changes only A-Z where all characters are ASCII.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable way to set rows aside."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hash of the id.

    Rarer labels keep all their rows. The size is bounded by the number of labels times
    ``per_label``, whatever the size of ``rows``; the same rows come back every time.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col(label_col) == F.lit(label), min(1.0, per_label / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label_col).isNotNull() & (place < share))


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str, mark: Column) -> DataFrame:
    """The rows of ``docs`` whose id and ``mark`` stand in ``kept`` (columns ``_id``, ``_mark``).

    All columns of ``docs`` come back unchanged. Rows equal in both are repeats of one
    document, of which one stays. A null id counts as one id of its own.
    """
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col), F.lit(MISSING_ID)).alias("_id"), mark.alias("_mark"))
    return named.join(kept, ["_id", "_mark"], "left_semi").dropDuplicates(["_id", "_mark"]).select("row.*")
