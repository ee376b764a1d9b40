"""Streams give the batch result whatever the batch split, order or restarts.

Input files are cut from the smallest tables and landed one by one in a fresh folder.
"""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nightload.operators.changes import apply_change_log
from nightload.plans.quality_jobs import check_sales_feed
from nightload.sources.schemas import SALES, SALES_FEED
from nightload.sources.tables import read_table
from nightload.streaming import audit as audit_stream
from nightload.streaming import change_log, counts, validate
from tests.oracle import rows_of_spark


def _land(df, folder, name):
    """Write ``df`` as one Parquet file in ``folder`` (a new arrival for the stream)."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(df.toArrow(), os.path.join(folder, f"{name}.parquet"))
    time.sleep(0.05)


def _chunks(df, n, order_col):
    """``df`` cut into ``n`` pieces by the hash of ``order_col`` (an arbitrary order)."""
    bucket = F.abs(F.xxhash64(order_col)) % n
    return [df.where(bucket == i) for i in range(n)]


def test_change_log_stream_out_of_order_with_redelivery_and_restart(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    snapshot = read_table(spark, d, "cliente")
    log = read_table(spark, d, "cliente_cambios")
    landing = os.path.join(scratch, "landing")
    pieces = _chunks(log, 4, "seq")
    for i, piece in enumerate(pieces[:2]):
        _land(piece, landing, f"c{i}")
    args = (spark, landing, snapshot, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt"))
    change_log.stream_change_log(*args, max_files=1)
    for i, piece in enumerate(pieces[2:], start=2):
        _land(piece, landing, f"c{i}")
    _land(pieces[0].limit(50), landing, "redelivered")
    got = change_log.stream_change_log(*args, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(apply_change_log(snapshot, log))


def test_daily_counts_and_validation_streams(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, d, "venta_novedades")
    products = read_table(spark, d, "producto")
    landing = os.path.join(scratch, "landing")
    pieces = _chunks(feed, 3, "IdVenta")
    _land(pieces[0], landing, "f0")
    counts.stream_daily_counts(spark, landing, SALES_FEED, os.path.join(scratch, "c"),
                               os.path.join(scratch, "cc"))
    _land(pieces[1], landing, "f1")
    _land(pieces[2], landing, "f2")
    got = counts.stream_daily_counts(spark, landing, SALES_FEED, os.path.join(scratch, "c"),
                                     os.path.join(scratch, "cc"), max_files=1)
    want = feed.groupBy("Fecha").agg(F.count(F.lit(1)).alias("lines"))
    assert rows_of_spark(got) == rows_of_spark(want)
    rejected = validate.stream_validate_feed(spark, landing, products, os.path.join(scratch, "v"),
                                             os.path.join(scratch, "vc"), max_files=1)
    assert rows_of_spark(rejected) == rows_of_spark(check_sales_feed(feed, products)[1])


def test_audit_stream_continues_the_count_log(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    sales = read_table(spark, d, "venta")
    landing = os.path.join(scratch, "landing")
    pieces = _chunks(sales, 3, "IdVenta")
    cols = ["Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdEmpleado", "IdProducto"]
    out = os.path.join(scratch, "out")
    _land(pieces[0], landing, "s0")
    audit_stream.stream_audit(spark, landing, SALES, cols, "etl", out, os.path.join(scratch, "ck"))
    _land(pieces[1], landing, "s1")
    _land(pieces[2], landing, "s2")
    rows = audit_stream.stream_audit(spark, landing, SALES, cols, "etl", out, os.path.join(scratch, "ck"),
                                     max_files=1)
    assert rows_of_spark(rows.select(*cols)) == rows_of_spark(sales.select(*cols))
    log = audit_stream.count_log(spark, out).collect()
    n = sales.count()
    assert sorted(r.id_registro for r in log) == list(range(1, n + 1))
    assert all(r.cantidadRegistros == r.id_registro for r in log)
