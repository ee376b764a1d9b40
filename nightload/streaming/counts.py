"""Running line counts per sale date over a streamed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from nightload.streaming.common import file_stream, run_until_caught_up


def stream_daily_counts(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                        checkpoint: str, date_col: str = "Fecha",
                        max_files: int | None = None) -> DataFrame:
    """Lines per date, counted as the feed streams in; late lines count to their date.

    A stateful streaming aggregation without a watermark (no line is ever too
    late); its state lives in the checkpoint. Each batch replaces the counts table
    with the complete current counts, so a replayed batch writes the same table.
    """
    lines = file_stream(spark, source, schema, max_files=max_files)
    counts = lines.groupBy(date_col).agg(F.count(F.lit(1)).alias("lines"))
    path = f"{out_dir}/conteo_diario"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    run_until_caught_up(counts, publish, checkpoint, output_mode="complete")
    return spark.read.parquet(path)
