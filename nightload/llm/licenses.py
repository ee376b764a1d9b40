"""License scan: known statements and license texts found by diagonals of matching word runs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from nightload.llm.common import ascii_lower
from nightload.llm.license_texts import LICENSE_TEXTS

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Statement:
    """Text that marks a license. An exact one must stand word for word; a full one is a whole license text.

    Full texts are compared by runs of five words, the others by pairs.
    """

    label: str
    words: str
    exact: bool = False
    full: bool = False

    def runs(self) -> list[list[str]]:
        words, length = re.findall(WORD, self.words.lower()), 5 if self.full else 2
        return [words[at:at + length] for at in range(len(words) - length + 1)]


PHRASES = [
    Statement("cc-by", "cc by", True),
    Statement("gpl", "general public license", True),
    Statement("reserved", "all rights reserved", True),
]
NOTICES = [
    Statement("apache-2.0", "licensed under the apache license version 2 0"),
    Statement("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                     "provided that the following conditions are met"),
    Statement("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Statement("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Statement("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of "
                         "the gnu general public license"),
    Statement("mit", "released under the mit license"),
    Statement("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Statement("agpl-3.0", "under the terms of the gnu affero general public license"),
    Statement("lgpl", "under the terms of the gnu lesser general public license"),
    Statement("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    Statement("cc-by-sa", "creative commons attribution sharealike"),
]
TEXTS = [Statement(label, text, full=True) for label, text in LICENSE_TEXTS]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  statements: list[Statement] | None = None, coverage: float = 0.8, drift: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, n_words and the license statements in its whole text.

    Every rolling pair of words is hashed and joined to the places of the statements; for a full
    license text the next three words must match as well. A match votes for the diagonal on which the
    statement would begin in the text. Exact statements need all votes of one diagonal. For the others,
    diagonals at most ``drift`` words apart (a twentieth of a longer statement) are merged, so that a few
    added, missing or changed words do no harm, and the merged span is accepted if its votes cover
    ``coverage`` of the statement and it isn't much longer than that.

    Columns: n_base, first_word, last_word, base_labels for exact statements (number of places,
    smallest and largest start, labels); labels for all; score, the best coverage accepted; full_labels,
    the licenses whose whole text stands there. A null or empty text has no words and labels ''.
    An empty table gives no rows.
    """
    statements = [*PHRASES, *NOTICES, *TEXTS] if statements is None else statements
    places = [(number, at, run[0], run[1], run[2:], len(runs), s.label, s.exact, s.full)
              for number, s in enumerate(statements) for runs in [s.runs()] for at, run in enumerate(runs)]
    known = (docs.sparkSession.createDataFrame(
        places, "statement int, at int, a2 string, b2 string, more array<string>, runs int, label string, exact boolean, full boolean")
             .withColumn("hash2", F.xxhash64("a2", "b2")))

    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(WORD), F.lit(0))
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("a"))
    # The last word has no successor; its row tells the number of words.
    following = [F.expr(f"slice(a, {k}, greatest(size(a), 1))").alias(c) for k, c in enumerate("bcde", 2)]
    pairs = (split.select("row", "id", F.posexplode_outer(F.arrays_zip("a", *following)).alias("pos", "run"))
             .select("row", "id", "pos", *[F.col(f"run.{c}").alias(c) for c in "abcde"]))
    same = (F.xxhash64("a", "b") == F.col("hash2")) & (F.col("a") == F.col("a2")) & (F.col("b") == F.col("b2"))
    same &= ~F.col("full") | (F.array("c", "d", "e") == F.col("more"))
    hits = (pairs.join(F.broadcast(known), same, "left")
            .where(F.col("statement").isNotNull() | F.col("b").isNull())
            .select("row", "id", "pos", "statement", "runs", "label", "exact", "full", F.col("b").isNull().alias("end"),
                    (F.col("pos") - F.col("at")).alias("start")))

    # Everything below groups by row first, so one exchange of the few hits is enough.
    diagonals = hits.repartition("row").groupBy("row", "id", "statement", "start", "runs", "label", "exact", "full").agg(
        F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"),
        F.max(F.when(F.col("end"), F.col("pos") + 1)).alias("n_words"))
    order = Window.partitionBy("row", "statement").orderBy("start")
    slack = F.greatest(F.lit(drift), F.col("runs") / 20)
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(order) > slack), F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy("row", "id", "statement", "span", "runs", "label", "exact", "full")
             .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"),
                  F.min("start").alias("start"), F.max("n_words").alias("n_words")))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    long = F.col("last") - F.col("first") + 1 > F.col("runs") + 2 * slack
    found = F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise((share >= coverage) & ~long)
    base = found & F.col("exact")

    def joined(which):
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row", "id").agg(
        F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.when(base, True)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
        joined(found & F.col("full")).alias("full_labels"),
    ).drop("row").withColumnRenamed("id", id_col)
