"""Shared plumbing of the jobs: table access, run identity and output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nightload.run import DEFAULT_RUN, RunInfo
from nightload.session import checkpointed, run_together, source_tag, work_dir
from nightload.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def output_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder where ``job`` keeps the outputs it maintains for the tables of ``tables_dir``."""
    return work_dir(spark, "warehouse", source_tag(tables_dir), job)


__all__ = ["tables", "output_dir", "checkpointed", "run_together", "DEFAULT_RUN", "RunInfo"]
