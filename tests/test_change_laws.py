"""Laws of change capture: replaying a snapshot diff rebuilds the new snapshot, the
current history versions equal the replayed state, and replay ignores storage order."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from nightload.operators import changes
from nightload.sources.tables import Tables
from tests.oracle import rows_of_spark


def test_current_history_equals_replayed_state(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    history = changes.customer_history(t.cliente, t.cliente_cambios)
    current = history.where(F.col("is_current") & ~F.col("deleted")).select("IdCliente", *changes.LOG_VALUES)
    state = changes.apply_change_log(t.cliente, t.cliente_cambios).select("IdCliente", *changes.LOG_VALUES)
    assert rows_of_spark(current) == rows_of_spark(state)


def test_replay_ignores_storage_order_and_repeats(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    log = t.cliente_cambios
    shuffled = log.unionByName(log.limit(40)).repartition(5).orderBy(F.rand(3))
    assert rows_of_spark(changes.apply_change_log(t.cliente, shuffled)) == \
        rows_of_spark(changes.apply_change_log(t.cliente, log))


def test_history_kept_in_two_steps_equals_one_step(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    log = t.cliente_cambios
    first = log.where(F.abs(F.xxhash64("seq")) % 3 != 0)
    late = log.where(F.abs(F.xxhash64("seq")) % 3 == 0).unionByName(log.limit(30))
    step1 = changes.keep_history(changes.initial_history(t.cliente), first)
    step2 = changes.keep_history(step1, late)
    assert rows_of_spark(step2) == rows_of_spark(changes.customer_history(t.cliente, log))


def test_version_on_day_follows_log_order(spark):
    d = dt.date
    versions = spark.createDataFrame(
        [(1, 1, None, "master"), (1, 2, d(2020, 3, 1), "march"), (1, 3, d(2020, 2, 1), "late entry"), (1, 4, d(2020, 5, 1), "may"),
         (2, 1, d(2020, 3, 1), "only logged"), (None, 1, None, "no key")],
        "IdCliente long, version int, valid_from date, name string")
    sales = [(1, d(2020, 1, 31), "master"), (1, d(2020, 2, 1), "late entry"), (1, d(2020, 4, 1), "late entry"), (1, d(2020, 5, 1), "may"),
             (1, d(2020, 5, 1), "may"), (1, None, None), (2, d(2020, 2, 29), None), (2, d(2021, 1, 1), "only logged"),
             (3, d(2020, 1, 1), None), (None, d(2020, 1, 1), None)]
    rows = spark.createDataFrame([s[:2] for s in sales], "IdCliente long, Fecha date")
    found = changes.version_on_day(rows, versions, "Fecha", ["name"])
    assert rows_of_spark(found) == Counter(sales)
