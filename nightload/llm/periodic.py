"""Passages that repeat the same words over and over, found exactly and collapsed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from nightload.llm.words import stretch_numbers, word_numbers

#: A run has at least this many words, and at least this many copies of its period.
SHORTEST, COPIES = 24, 3
#: Words compared at once when looking for a run; every run has such a stretch at each of its lags.
PROBE = 8


def promising_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the segments that runs may lie in.

    A run has each of its words at least ``COPIES`` times. So a word that is rarer within a segment
    can't belong to a run there and splits it, which makes other words rare in the parts, until
    nothing splits any more.
    """
    todo, stable = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        if end - start < SHORTEST:
            continue
        _, part, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[part] < COPIES)
        if not len(rare):
            stable.append((start, end))
            continue
        edges = np.concatenate(([-1], rare, [end - start]))
        wide = np.flatnonzero(np.diff(edges) > SHORTEST)
        todo += [(start + int(edges[k]) + 1, start + int(edges[k + 1])) for k in wide]
    return stable


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    n, at, size = min(len(a), len(b)), 0, 32
    while at < n:
        differs = a[at:min(n, at + size)] != b[at:min(n, at + size)]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, 2 * size
    return n


def scan_lags(words: np.ndarray) -> dict[tuple[int, int], int]:
    """The runs of a segment: (start, end) and the smallest period.

    A run with period q has words that equal the one q later over a stretch of at least
    ``max(SHORTEST, COPIES * q) - q``. So it is enough to look at one place per such stretch, and the
    places for all lags together are about n log n. A lag that is a multiple of a known run's period finds
    only that run again within it, and is passed over there.
    """
    runs: dict[tuple[int, int], int] = {}
    probes = stretch_numbers(words, PROBE)
    if len(words) < SHORTEST or probes.max() + 1 == len(probes):
        return runs
    period, until = np.full(len(words), len(words)), np.zeros(len(words), np.int64)
    for lag in range(1, len(words) // COPIES + 1):
        needed = max(SHORTEST, COPIES * lag) - lag
        step = needed - PROBE + 1
        places = np.flatnonzero(probes[:-lag:step] == probes[lag::step]) * step
        places = places[(lag % period[places] != 0) | (places + lag >= until[places])]
        stop = 0
        for at in places.tolist():
            if at < stop:
                continue
            start = at - _agreeing(words[:at][::-1], words[:at + lag][::-1])
            stop = at + _agreeing(words[at:], words[at + lag:])
            end = stop + lag
            if stop - start >= needed and (start, end) not in runs:
                runs[start, end] = lag
                further = until[start:end] < end
                period[start:end][further] = lag
                until[start:end][further] = end
    return runs


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a text, by start and period."""
    numbers = word_numbers(words)
    return sorted((first + start, end - start, lag) for first, last in promising_segments(numbers)
                  for (start, end), lag in scan_lags(numbers[first:last]).items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run reduced to its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept).tolist()])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and the ``collapsed`` text.

    A run is a stretch of words with a smallest period q that fills at least ``COPIES`` periods and
    ``SHORTEST`` words and can't be extended. ``collapsed`` has the words that aren't repeats within a
    run, joined by single spaces. Words are split at ASCII white space and compared as written. A null
    or empty text has no runs and collapses to an empty one; repeated rows and null ids come back as
    they are. An empty table gives no rows. Other columns of ``docs`` are not looked at.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                split = [(t or b"").split() for t in some.column(1).to_pylist()]
                runs = [find_runs(words) for words in split]
                yield pa.RecordBatch.from_arrays([
                    some.column(0),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(RUN)),
                    pa.array([collapse(w, r).decode() for w, r in zip(split, runs)], pa.string())], names=["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("id", id_col))


def most_repetitive(runs: Column) -> Column:
    """The run with the most copies of its period; of equal ones the first, then the shortest. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        # As products, since quotients are rounded. Runs come in order, so an equal one never wins.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What ``periodic_runs`` found, in one short row per document.

    n_runs; start, length, period and exponent_milli (thousandths of a period) of the most
    repetitive run, null without one; SHA-256 digests of the list of runs and of the collapsed text.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), most_repetitive(F.col("runs")).alias("top"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(id_col, "n_runs", "top.start", "top.length", "top.period",
             F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
