"""Applying the customer feed to the master as a stream of upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightload.operators.customers import MASTER_COLUMNS, as_master_rows, clean_customer_feed, upsert
from nightload.sources.schemas import CUSTOMER_FEED
from nightload.streaming.common import file_stream, run_until_caught_up, state_table, update_state


def stream_customer_upsert(spark: SparkSession, source: str, master: DataFrame, aliases: DataFrame,
                           state_dir: str, checkpoint: str, max_files: int | None = None,
                           key: str = "IdCliente") -> DataFrame:
    """Clean each streamed batch of feed lines and upsert it into the master.

    The master state starts as ``master`` (written once, on the first run) and is
    split into key-hash buckets; each batch writes a new version, in which only the buckets of its keys are new.
    Upserting the same lines twice changes nothing more, so a replayed batch is safe.
    Returns the current master.
    """
    first = master.select(*MASTER_COLUMNS)
    state = state_table(spark, state_dir, first.schema, key)
    if state.latest() is None:
        state.write(first, number=0)
    feed = file_stream(spark, source, CUSTOMER_FEED, max_files=max_files)

    def apply(rows: DataFrame, batch: DataFrame) -> DataFrame:
        incoming = as_master_rows(clean_customer_feed(batch.withColumnRenamed(key, "ID"), aliases)).select(*MASTER_COLUMNS)
        return upsert(rows, incoming).select(*MASTER_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_state(state, batch.withColumnRenamed("ID", key), batch_id, apply)

    run_until_caught_up(feed, handle, checkpoint)
    return state.read()
