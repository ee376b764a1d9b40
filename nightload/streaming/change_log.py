"""Applying the source change log to the customer state as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nightload.operators.changes import STATE_COLUMNS, entry_as_state, latest_entries
from nightload.sources.schemas import CUSTOMER_CHANGES
from nightload.streaming.common import file_stream, run_until_caught_up, state_table, update_state


def initial_state(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as state: no log position applied yet, not deleted."""
    return snapshot.select(*STATE_COLUMNS, F.lit(None).cast("long").alias("last_seq"),
                           F.lit(False).alias("deleted"))


def apply_batch(state: DataFrame, entries: DataFrame, key: str = "IdCliente") -> DataFrame:
    """New state after a batch of log entries; older or repeated entries change nothing.

    Per key the batch's latest entry (largest seq) is applied only when its seq is
    larger than the last one applied to that key. A delete leaves a tombstone that
    remembers its seq, so an older entry arriving late cannot bring the row back.
    """
    latest = latest_entries(entries, key)
    incoming = entry_as_state(latest, key, ("seq", "op"))
    s = state.select(F.col(key).alias("_ks"), *[F.col(c).alias("s_" + c) for c in state.columns if c != key])
    n = incoming.select(F.col(key).alias("_kn"), *[F.col(c).alias("n_" + c) for c in incoming.columns if c != key])
    j = s.join(n, F.col("_ks") == F.col("_kn"), "full_outer")
    take = F.col("_kn").isNotNull() & (
        F.col("_ks").isNull() | F.col("s_last_seq").isNull() | (F.col("n_seq") > F.col("s_last_seq")))
    deleted = F.col("n_op") == "D"
    cols = [F.coalesce(F.col("_ks"), F.col("_kn")).alias(key)]
    for c in STATE_COLUMNS[1:]:
        new_value = F.when(deleted, F.lit(None)).otherwise(F.col("n_" + c))
        cols.append(F.when(take, new_value).otherwise(F.col("s_" + c)).alias(c))
    cols.append(F.when(take, F.col("n_seq")).otherwise(F.col("s_last_seq")).alias("last_seq"))
    cols.append(F.when(take, deleted).otherwise(F.col("s_deleted")).alias("deleted"))
    return j.select(*cols)


def stream_change_log(spark: SparkSession, source: str, snapshot: DataFrame, state_dir: str,
                      checkpoint: str, max_files: int | None = None,
                      key: str = "IdCliente") -> DataFrame:
    """Keep the customer state current from a streamed change log; return the state.

    The state table starts as the snapshot (written once, on the first run) and is
    split into key-hash buckets; each batch writes a new version, in which only the buckets
    its keys fall in are new. Applying an entry is idempotent (older or repeated positions change nothing),
    so the result is the same whatever the batch boundaries, the arrival order or a
    replay after a failure.
    """
    first = initial_state(snapshot)
    state = state_table(spark, state_dir, first.schema, key)
    if state.latest() is None:
        state.write(first, number=0)
    log = file_stream(spark, source, CUSTOMER_CHANGES, max_files=max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_state(state, batch, batch_id, lambda rows, entries: apply_batch(rows, entries, key))

    run_until_caught_up(log, handle, checkpoint)
    return state.read().where(~F.col("deleted")).select(*STATE_COLUMNS)
