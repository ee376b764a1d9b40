"""Scan stored tables (one Parquet dataset per table) by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nightload.sources.schemas import DECLARED


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               cols: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; optionally only some columns.

    Tables with a declared schema are projected onto it (same names, order and
    types), so a source that widened or reordered columns still reads the same.
    Column selection reaches the Parquet scan, so unused columns are never read.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = DECLARED.get(name)
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if cols:
        df = df.select(*cols)
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).venta``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
