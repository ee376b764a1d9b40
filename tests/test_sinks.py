"""Run-scoped outputs: rerunning a run replaces its rows, other runs stay."""

from __future__ import annotations

import os

from nightload.sources.sinks import append_run, read_log, read_run, write_snapshot


def test_rerun_replaces_only_its_own_partition(spark, scratch):
    path = os.path.join(scratch, "log")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        append_run(spark.createDataFrame([(1,), (1,)], "x int"), path, "run-a")
        append_run(spark.createDataFrame([(2,)], "x int"), path, "run-b")
        again = append_run(spark.createDataFrame([(3,)], "x int"), path, "run-a")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert [r.x for r in again.collect()] == [3]
    assert sorted((r.x, r.run_id) for r in read_log(spark, path, again.schema).collect()) == [(2, "run-b"), (3, "run-a")]


def test_empty_run_reads_back_empty(spark, scratch):
    path = os.path.join(scratch, "log")
    empty = spark.createDataFrame([], "x int")
    assert append_run(empty, path, "run-a").collect() == []
    assert read_run(spark, path, "run-a", empty.schema).collect() == []
    append_run(spark.createDataFrame([(1,)], "x int"), path, "run-a")
    append_run(empty, path, "run-a")
    assert read_log(spark, path, empty.schema).collect() == []


def test_open_results_survive_a_rerun(spark, scratch):
    first = write_snapshot(spark.createDataFrame([(1,)], "x int"), os.path.join(scratch, "snap"))
    write_snapshot(spark.createDataFrame([(2,)], "x int"), os.path.join(scratch, "snap"))
    assert [r.x for r in first.collect()] == [1]


def test_snapshot_overwrites(spark, scratch):
    path = os.path.join(scratch, "snap")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), path)
    assert [r.x for r in write_snapshot(spark.createDataFrame([(2,)], "x int"), path).collect()] == [2]
