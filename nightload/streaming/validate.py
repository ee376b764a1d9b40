"""Continuous validation of the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from nightload.session import run_together
from nightload.sources.schemas import SALES_FEED
from nightload.streaming.common import file_stream, read_batches, run_until_caught_up, write_batch


def stream_validate_feed(spark: SparkSession, source: str, products: DataFrame, out_dir: str,
                         checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Route each streamed feed line to staging (accepted) or quarantine (rejected).

    Every line is judged on its own, so the result does not depend on how the feed
    is split into batches. Returns all rejected lines with their failed rules.
    """
    from nightload.plans.quality_jobs import check_sales_feed
    lines = file_stream(spark, source, SALES_FEED, max_files=max_files)

    def route(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = check_sales_feed(batch, products)
        run_together(lambda: write_batch(rejected, f"{out_dir}/cuarentena", batch_id),
                     lambda: write_batch(accepted, f"{out_dir}/staging", batch_id))

    run_until_caught_up(lines, route, checkpoint)
    schema = StructType([*SALES_FEED.fields, StructField("failed", ArrayType(StringType()))])
    return read_batches(spark, f"{out_dir}/cuarentena", schema)
