"""Runs on successive days build on each other, and repeating the latest changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nightload.plans import change_jobs
from nightload.plans.audit_jobs import append_table_sizes
from nightload.run import DEFAULT_RUN, RunInfo
from nightload.sources.sinks import read_log
from nightload.sources.tables import read_table
from tests.oracle import duck, rows_of_duck, rows_of_spark

NEXT_RUN = RunInfo("etl", dt.datetime(2021, 1, 2), dt.date(2021, 1, 2))


@pytest.mark.parametrize("split", [0, 1 << 62])
def test_stored_history_continues_with_the_next_run(spark, data_dir, scratch, split):
    d = os.path.join(data_dir, "odd")
    tables = os.path.join(scratch, "tables")
    log = read_table(spark, d, "cliente_cambios")
    middle = log.agg(F.median("seq")).first()[0] if split == 0 else split
    read_table(spark, d, "cliente").write.parquet(f"{tables}/cliente.parquet")
    log.where(F.col("seq") <= middle).write.parquet(f"{tables}/cliente_cambios.parquet")
    change_jobs.run_customer_history(spark, tables, DEFAULT_RUN, f"{scratch}/history")
    both = change_jobs.run_customer_history(spark, d, NEXT_RUN, f"{scratch}/history")
    assert rows_of_spark(both) == rows_of_duck(duck(d), change_jobs.CUSTOMER_HISTORY_SQL)


def test_table_size_ids_continue_and_a_rerun_adds_none(spark, scratch):
    rows = [("a", spark.range(3)), ("b", spark.range(0))]
    for run in (DEFAULT_RUN, NEXT_RUN, NEXT_RUN):
        sizes = append_table_sizes(rows, f"{scratch}/log", run)
    stored = read_log(spark, f"{scratch}/log", sizes.schema).orderBy("id_registro").collect()
    assert [(r.id_registro, r.tabla, r.cantidadRegistros) for r in stored] == [
        (1, "a", 3), (2, "b", 0), (3, "a", 3), (4, "b", 0)]
