"""Jobs whose exact rows are partly open: check the parts that are fixed."""

from __future__ import annotations

import os

from nightload.plans import quality_jobs, reports
from tests.oracle import duck, rows_of_duck, rows_of_spark


def test_newest_sales_positions_follow_the_order(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    rows = sorted(reports.newest_sales(spark, d).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.Fecha.toordinal(), r.IdVenta is None, -(r.IdVenta or 0)) for r in rows]
    assert keys == sorted(keys)
    venta = rows_of_duck(duck(d), "SELECT IdVenta, Fecha, IdCliente, IdProducto, Precio, Cantidad FROM venta")
    assert rows_of_spark(reports.newest_sales(spark, d).drop("position")) == venta


def test_preview_rows_are_table_rows(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    shown = rows_of_spark(reports.preview_rows(spark, d))
    venta = rows_of_duck(duck(d), "SELECT * FROM venta")
    assert sum(shown.values()) == 10 and not (shown - venta)


def test_error_events_ids_and_contents(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    events = quality_jobs.error_events(spark, d)
    rows = events.collect()
    assert sorted(r.error_id for r in rows) == list(range(1, len(rows) + 1))
    assert {r.run_id for r in rows} == {"etl-2021-01-01"}
    want = rows_of_duck(duck(d), f"""
        WITH v AS ({quality_jobs.VALIDATE_SALES_FEED_SQL})
        SELECT IdVenta, unnest(failed) AS rule, Fecha_Entrega, IdCanal, Precio, Cantidad, IdProducto FROM v""")
    value_of = {"id_null": lambda r: None, "delivery_before_sale": lambda r: str(r[2]),
                "bad_channel": lambda r: None if r[3] is None else str(r[3]),
                "price_unparseable": lambda r: r[4], "qty_unparseable": lambda r: r[5],
                "unknown_product": lambda r: str(r[6])}
    expected = {}
    for r, n in want.items():
        key = (r[0], r[1], value_of[r[1]](r))
        expected[key] = expected.get(key, 0) + n
    got = {}
    for r in rows:
        key = (r.IdVenta, r.rule, r.value)
        got[key] = got.get(key, 0) + 1
    assert got == expected


def test_error_event_ids_continue_across_runs(spark, data_dir, scratch):
    import datetime as dt
    from nightload.run import RunInfo
    # A folder of its own (a link to the smallest tables), so these runs get their own
    # event table.
    d = os.path.join(scratch, "tables")
    os.symlink(os.path.join(data_dir, "sf0.001"), d)
    tag = f"etl-events-{os.getpid()}"
    first = sorted(r.error_id for r in quality_jobs.error_events(
        spark, d, RunInfo(tag, dt.datetime(2021, 1, 1), dt.date(2021, 1, 1))).collect())
    n = len(first)
    assert n > 0 and first == list(range(first[0], first[0] + n))
    second = quality_jobs.error_events(spark, d, RunInfo(tag, dt.datetime(2021, 1, 2), dt.date(2021, 1, 2)))
    ids = sorted(r.error_id for r in second.collect())
    assert ids == list(range(first[-1] + 1, first[-1] + 1 + n))
    # Rerunning the second run replaces its events with the same ids.
    again = quality_jobs.error_events(spark, d, RunInfo(tag, dt.datetime(2021, 1, 2), dt.date(2021, 1, 2)))
    assert sorted(r.error_id for r in again.collect()) == ids
