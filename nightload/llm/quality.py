"""Quality scores from a sparse ensemble of readable rules."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.common import labelled_sample
from nightload.session import checkpointed

#: Shares of all bytes, words or lines of a text, and two sizes.
STATISTICS = [
    "words", "word_length", "distinct_words", "repeated_next", "upper", "digits", "symbols", "bars",
    "punctuation", "spaces", "beyond_ascii", "distinct_lines",
]
Rule = tuple[tuple[str, str, float], ...]


def _group(characters: str) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(characters.encode())] = True
    return chosen


GROUPS = np.array([
    _group("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _group("0123456789"), _group("#$%&*+<=>@[]^_{}~\\/"), _group("|"),
    _group(".,;:!?'\"()-"), _group(" \t\n\r\v\f"), np.arange(256) >= 128,
], float)


def describe(text: bytes | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a whole text; all 0 for a null or empty one."""
    if not text:
        return (0.0,) * len(STATISTICS)
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    shares = GROUPS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    return (float(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, *map(float, shares), len(set(lines)) / len(lines))


def statistics(text: Column) -> Column:
    """Struct of the ``STATISTICS`` of a string column."""
    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([describe(t) for t in texts], columns=STATISTICS)
    return of(text.cast("binary"))


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path of the trees in a model's ``toDebugString``, from the root to a node, as a rule."""
    rules: set[Rule] = set()
    path: list[tuple[str, str, float]] = []
    root = 0
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if "Tree" in line:
            path, root = [], depth
        elif m := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            # A node's conditions stand one step deeper than its parent's.
            steps = [s for s in path if s[3] < depth]
            path = [*steps, (names[int(m[1])], m[2], float(m[3]), depth)]
            rules.add(tuple(sorted(s[:3] for s in path)))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    condition = F.lit(True)
    for name, sign, bound in rule:
        condition &= F.col(name) <= bound if sign == "<=" else F.col(name) > bound
    return condition.cast("double")


class RuleEnsemble:
    """Weighted rules over text statistics; ``score()`` is a plain Spark expression."""

    def __init__(self, weights: dict[Rule, float], intercept: float):
        self.weights, self.intercept = weights, intercept

    def score(self) -> Column:
        """Chance of a good text, from the columns named in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += weight * holds(rule)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, text_col: str, label_col: str, trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 11) -> RuleEnsemble:
    """Learns rules from rows labelled 1 (good) or 0.

    Shallow trees propose rules, and a lasso logistic regression keeps the few that matter. If
    all labels are equal, or there is none, the ensemble has no rules and scores everything
    with the share of good labels (1 without labels).
    """
    rows = checkpointed(labelled.select(statistics(F.col(text_col)).alias("s"), F.col(label_col).cast("double").alias("label"))
                        .select("s.*", "label"))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max(good / n if n else 1.0, 1e-6), 1 - 1e-6)
        return RuleEnsemble({}, math.log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, STATISTICS))
    fired = rows.select("label", *[holds(r).alias(f"r{i}") for i, r in enumerate(rules)])
    fired = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired.cache())
    fired.unpersist()
    return RuleEnsemble({r: float(w) for r, w in zip(rules, lasso.coefficients) if w}, float(lasso.intercept))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_label: int = 4000) -> RuleEnsemble:
    """Fits the ensemble to about ``per_label`` documents of each value in ``labels``.

    The chosen labels are few whatever the size of the tables, so they are broadcast and no
    text is shuffled. A repeated id in ``labels`` counts once.
    """
    chosen = (labelled_sample(labels.where(F.col(id_col).isNotNull()), id_col, label_col, per_label)
              .groupBy(id_col).agg(F.min(label_col).alias("_label")))
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    return fit_rules(sample, text_col, "_label")


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, and the ``score`` (0 to 1) of its whole text; null counts as empty."""
    named = docs.select(F.struct("*").alias("row"), statistics(F.col(text_col)).alias("s"))
    return named.select("row", "s.*").select("row", model.score().alias("score"))
