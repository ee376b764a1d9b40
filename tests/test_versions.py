"""Table versions with shared parts, and what is built on them: corrections and stream state."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from nightload.streaming import audit as audit_stream
from tests.test_streaming import _land


def sale(key, day, price="10.000", branch=1, employee=5, quantity=2):
    day = dt.date.fromisoformat(day)
    return (key, day, day, 1, 7, branch, branch * 1_000_000 + employee if branch else None, 3, Decimal(price), quantity, 1)


def line(key, day, price="10", branch=1, employee=5):
    day = dt.date.fromisoformat(day)
    return (key, day, day, 1, 7, branch, employee, 3, price, "2\r")


SOLD = [sale(1, "2020-01-05"), sale(2, "2020-01-06"), sale(3, "2020-02-01"), sale(4, "2020-03-01"), sale(4, "2020-03-01"),
        sale(5, "2020-03-02"), sale(None, "2020-03-03"), sale(6, "2020-04-01"), sale(7, "2020-05-01")]


def test_student_messages_continue_over_batches_and_restarts(spark, data_dir, scratch):
    students = spark.read.parquet(os.path.join(data_dir, "sf0.001", "alumno.parquet"))
    args = (spark, f"{scratch}/in", students.schema, "New: ", "cedulaIdentidad", ["nombre", "apellido"], "etl", f"{scratch}/out", f"{scratch}/ckpt")
    for k in range(3):
        _land(students.where(F.col("cedulaIdentidad") % 3 == k), f"{scratch}/in", f"s{k}")
        log = audit_stream.stream_messages(*args, max_files=1).collect()
    n = students.count()
    assert sorted(r.idAuditoria for r in log) == list(range(1, n + 1))
    assert {r.descripcion for r in log} == {f"New: {s.cedulaIdentidad}{s.nombre or ''}{s.apellido or ''}" for s in students.collect()}
    assert all(r.fecha_y_hora is not None and r.usuario == "etl" for r in log)
