"""Writers that make reruns idempotent and leave open results alone.

Every write goes to a new folder, so no job deletes files that another result still
reads, and a write that stops half-way changes nothing. The latest complete folder is the
current one: of a snapshot as a whole, of a log for each run. Older ones stay until the
operator of the warehouse removes them.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

TAKEN_BACK = "-taken-back"


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist. Other errors are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(where) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there. A storage fault is raised, never taken for a missing path."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file or folder at ``path`` last changed, in milliseconds."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).getModificationTime()


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The latest complete attempt in ``path``; None if there is none or it was taken back."""
    done = [f for f in folders(spark, path) if f.startswith("attempt=")
            and (f.endswith(TAKEN_BACK) or path_exists(spark, f"{path}/{f}/_SUCCESS"))]
    return f"{path}/{done[-1]}" if done and not done[-1].endswith(TAKEN_BACK) else None


def take_back_runs(spark: SparkSession, path: str, first_day: dt.date) -> list[str]:
    """Makes the runs of the log at ``path`` dated ``first_day`` or later count as never written; returns their ids.

    Nothing is deleted: an empty attempt marks each run, and writing the run again makes it count.
    """
    ids = [f.removeprefix("run_id=") for f in folders(spark, path) if f.startswith("run_id=")]
    late = [i for i in ids if i[-10:] >= first_day.isoformat() and current_folder(spark, f"{path}/run_id={i}")]
    for run_id in late:
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run_id={run_id}/attempt={time.time_ns():020d}{TAKEN_BACK}")
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(mark)
    return late


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and read it back."""
    target = f"{path}/attempt={time.time_ns():020d}"
    df.write.partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def append_run(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Append ``df`` to the log table at ``path`` as the rows of run ``run_id``.

    Writing the same run again replaces its rows, also by none, while other runs' rows
    stay. Returns the rows written.
    """
    return write_snapshot(df, f"{path}/run_id={run_id}")


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Current version of the table at ``path``; no rows if it was never written."""
    found = current_folder(spark, path)
    return spark.read.schema(schema).parquet(found) if found else spark.createDataFrame([], schema)


def read_run(spark: SparkSession, path: str, run_id: str, schema: StructType) -> DataFrame:
    """Current rows of one run of a log; none if the run never wrote."""
    return read_snapshot(spark, f"{path}/run_id={run_id}", schema)


def earlier_runs(spark: SparkSession, path: str, run_date: dt.date) -> list[str]:
    """Ids of the runs of a log dated before ``run_date``, oldest first.

    Run ids end in their ISO date. Only runs with a complete output count, and never those
    of ``run_date`` itself, so a rerun starts from the same state as the first attempt.
    """
    ids = [f.removeprefix("run_id=") for f in folders(spark, path) if f.startswith("run_id=")]
    early = [i for i in ids if i[-10:] < run_date.isoformat() and current_folder(spark, f"{path}/run_id={i}")]
    return sorted(early, key=lambda i: (i[-10:], i))


def read_log(spark: SparkSession, path: str, schema: StructType, run_ids: list[str] | None = None) -> DataFrame:
    """Current rows of all runs of a log (or of ``run_ids``), with their ``run_id``."""
    full = StructType([*schema.fields, StructField("run_id", StringType())])
    names = folders(spark, path) if run_ids is None else [f"run_id={i}" for i in run_ids]
    found = [r for r in (current_folder(spark, f"{path}/{f}") for f in names if f.startswith("run_id=")) if r]
    if not found:
        return spark.createDataFrame([], full)
    rows = spark.read.option("basePath", path).schema(full).parquet(*found)
    return rows.select(*[f.name for f in full.fields])
