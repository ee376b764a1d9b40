"""Mixing documents to target domain weights with soft domain membership."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.common import labelled_sample
from nightload.session import checkpointed

PAIRS = 512
SLICE = 1 << 22


def pair_shares(text: bytes) -> np.ndarray:
    """How often each hashed pair of neighbouring bytes occurs in a text, as root shares."""
    counts = np.zeros(PAIRS)
    for start in range(0, len(text), SLICE):
        b = np.frombuffer(text[start:start + SLICE + 1], np.uint8).astype(np.uint16) | 32
        counts += np.bincount((b[:-1] * 181 + b[1:]) % PAIRS, minlength=PAIRS)
    return np.sqrt(counts / max(1.0, counts.sum()))


class DomainClassifier:
    """Posterior chance of each domain for a text, by multinomial logistic regression."""

    def __init__(self, domains: list[str], weights: np.ndarray, intercepts: np.ndarray):
        self.domains, self.weights, self.intercepts = domains, weights, intercepts

    def read(self, text: Column) -> Column:
        """Struct (tokens, posteriors) of a string column: its white-space words and chances.

        A null text counts as empty: no tokens, and the chances of a text that says nothing.
        """
        weights, intercepts = self.weights, self.intercepts

        @F.pandas_udf("tokens long, posteriors array<double>")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                shares = np.array([pair_shares(t or b"") for t in texts]).reshape(len(texts), PAIRS)
                odds = shares @ weights.T + intercepts
                odds = np.exp(odds - odds.max(1, keepdims=True))
                yield pd.DataFrame({"tokens": [len((t or b"").split()) for t in texts],
                                    "posteriors": list(odds / odds.sum(1, keepdims=True))})
        return of(text.cast("binary"))


def learn_domains(labelled: DataFrame, id_col: str, text_col: str, domain_col: str,
                  per_domain: int = 1500) -> DomainClassifier:
    """Learns from about ``per_domain`` labelled texts of each domain.

    With a single domain, or none (then named ''), every text belongs to it fully.
    """
    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([pair_shares(t or b"") for t in texts])

    sample = labelled_sample(labelled, id_col, domain_col, per_domain)
    rows = checkpointed(sample.select(F.col(domain_col).cast("string").alias("domain"),
                                      shares(F.col(text_col).cast("binary")).alias("x")))
    domains = sorted(r[0] for r in rows.select("domain").distinct().collect())
    if len(domains) < 2:
        return DomainClassifier(domains or [""], np.zeros((1, PAIRS)), np.zeros(1))
    number = F.array_position(F.lit(domains), F.col("domain")).cast("double") - 1
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40).fit(
        rows.select(number.alias("label"), array_to_vector("x").alias("features")))
    return DomainClassifier(domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray())


def fit_rates(members: DataFrame, targets: list[float], rounds: int = 60, tolerance: float = 1e-6) -> Column:
    """A column with the rate of each row, given its columns ``tokens`` and ``posteriors``.

    Least squares by projected gradient: rates start at 1, and every round moves each rate
    against the errors of the domains its text belongs to, but never below 0, until the
    expected tokens of every domain meet ``targets``. Each round is one aggregation that returns
    a number per domain; the rates themselves never leave the workers, since they follow from
    the errors of the rounds so far.
    """
    k = len(targets)
    share = [F.col("posteriors")[i] for i in range(k)]

    def totals(rate: Column) -> np.ndarray:
        row = members.agg(*[F.coalesce(F.sum(F.col("tokens") * rate * p), F.lit(0.0)) for p in share]).first()
        return np.array(row, float)

    natural = np.maximum(totals(F.lit(1.0)), 1e-9)
    goal, steps = np.array(targets, float), []

    def rates() -> Column:
        # One fold over the rounds, not an expression that grows in depth.
        moves = F.lit([[float(x) for x in s] for s in steps]) if steps else F.array().cast("array<array<double>>")
        return F.aggregate(moves, F.lit(1.0), lambda rate, move: F.greatest(
            F.lit(0.0), rate - sum((move[i] * share[i] for i in range(k)), F.lit(0.0))))

    best, least = 0, np.inf
    speed, now = 1.0, natural
    for _ in range(rounds):
        error = (now - goal) / natural
        size = float(np.abs(now - goal).sum() / max(goal.sum(), 1e-9))
        if size < least:
            best, least = len(steps), size
        elif len(steps) - best > 5:
            break
        if size < tolerance:
            break
        steps.append(speed * error)
        now = totals(rates())
    steps = steps[:best]
    return rates()


def target_tokens(members: DataFrame, weights: list[float]) -> list[float]:
    """Token totals in the proportions ``weights``, as small as they can be with no domain cut down."""
    sums = members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("posteriors")[i]), F.lit(0.0))
                         for i in range(len(weights))]).first()
    budget = max((s / w for s, w in zip(sums, weights) if w > 0), default=0.0)
    return [budget * w for w in weights]


def evened_weights(members: DataFrame, k: int, power: float = 0.7) -> list[float]:
    """Domain weights in proportion to their tokens to the ``power``: small domains gain share."""
    sums = members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("posteriors")[i]), F.lit(0.0)) for i in range(k)]).first()
    raised = [max(s, 0.0) ** power for s in sums]
    return [r / sum(raised) for r in raised] if sum(raised) else [1 / k] * k


def repeat_by_rate(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, domain_col: str) -> DataFrame:
    """``docs`` with each row repeated as its rate says, so that small domains gain weight.

    The targets even out the domains' token shares without cutting any domain down. A rate of 2.4
    gives two copies, and a third for four rows in ten, chosen by a hash of id and text; every row
    stays at least once. All columns are kept. Rows of any content are taken, nulls included.
    """
    classifier = learn_domains(labelled, id_col, text_col, domain_col)
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                        classifier.read(F.col(text_col)).alias("_m"),
                        (F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) / 1_000_000).alias("_place"))
    members = checkpointed(named.select("_m.*"))
    rate = fit_rates(members, target_tokens(members, evened_weights(members, len(classifier.domains))))
    rated = named.select("_row", "_place", "_m.*").withColumn("_rate", rate)
    copies = F.greatest(F.lit(1), F.floor(F.col("_rate") + F.col("_place")).cast("int"))
    return rated.select("_row", F.explode(F.sequence(F.lit(1), copies))).select("_row.*")
