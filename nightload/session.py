"""Spark session settings and the shared work folder used for lineage cuts and outputs."""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions), a fixed session time zone for
# timestamp_ntz arithmetic, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "nightload", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor can reach;
    it is read from the session, never invented here.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that cut lineage or write outputs")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (it needs the context's checkpoint dir)."""
    checkpoint_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Cuts the lineage (a lost executor does not send recomputation back to the
    sources) and lets several consumers read one materialized copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder under the work root and continue from there.

    The planner then knows the true size, which it doesn't after a checkpoint: a small lookup table is
    broadcast, so the rows that look it up are neither shuffled nor sorted.
    """
    path = work_dir(df.sparkSession, "lookups", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(*steps):
    """Run independent steps (each submitting its own Spark jobs) side by side.

    Returns their results in order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


# Version of the folder layout under the work root. Outputs and stream checkpoints
# written by an incompatible layout live under another version and are never read.
LAYOUT_VERSION = "layout-3"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A deterministic folder under the shared checkpoint root.

    Jobs write their outputs under ``<root>/nightload/<layout>/<parts...>`` so that a
    rerun of the same run replaces its own output instead of adding a second copy.
    """
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "nightload", LAYOUT_VERSION, *parts])


def source_tag(path: str) -> str:
    """Short stable tag for an input folder, to keep outputs of different inputs apart."""
    name = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(name.encode()).hexdigest()[:10]
