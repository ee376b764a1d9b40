"""Approximate statistics stay inside their stated error, and sampling behaves as drawn."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import functions as F

from nightload.operators import sampling
from nightload.plans import quality_jobs, sampling_jobs


def _path(data_dir, folder, table):
    return os.path.join(data_dir, folder, f"{table}.parquet")


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.Fecha: (r.lines, r.customers_est)
           for r in quality_jobs.approx_distinct_customers_by_day(spark, d).collect()}
    exact = duckdb.sql(f"SELECT Fecha, count(*), count(DISTINCT IdCliente) FROM "
                       f"'{_path(data_dir, 'sf0.01', 'venta_novedades')}' GROUP BY Fecha").fetchall()
    assert len(got) == len(exact)
    for day, lines, distinct in exact:
        assert got[day][0] == lines
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_approx_top_products(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.IdProducto: r.rows_est for r in quality_jobs.approx_top_products(spark, d).collect()}
    counts = dict(duckdb.sql(f"SELECT IdProducto, count(*) FROM '{_path(data_dir, 'sf0.01', 'venta_novedades')}' "
                             f"WHERE IdProducto IS NOT NULL GROUP BY IdProducto").fetchall())
    total = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total


def _rank_ok(values, estimate, q, slack):
    values = sorted(values)
    exact_rank = math.ceil(q * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= slack


def test_approx_price_quantiles_rank_error(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = quality_jobs.approx_price_quantiles(spark, d).collect()
    prices = {}
    for p, v in duckdb.sql(f"SELECT IdProducto, Precio::DOUBLE FROM '{_path(data_dir, 'sf0.01', 'venta')}' "
                           f"WHERE IdProducto IS NOT NULL").fetchall():
        prices.setdefault(p, []).append(v)
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r.IdProducto]
        assert r.rows == len(vals)
        slack = max(1, 0.01 * len(vals))
        assert _rank_ok(vals, r.p50, 0.5, slack) and _rank_ok(vals, r.p95, 0.95, slack)


def test_profile_columns_approx_rank_error(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r.column_name: r for r in quality_jobs.profile_columns_approx(spark, d).collect()}
    sources = {"Precio": ("venta", "Precio"), "Cantidad": ("venta", "Cantidad"),
               "IdCliente": ("venta_novedades", "IdCliente")}
    for name, (table, col) in sources.items():
        vals = [v for (v,) in duckdb.sql(f"SELECT {col}::DOUBLE FROM '{_path(data_dir, 'sf0.01', table)}'").fetchall()]
        non_null = [v for v in vals if v is not None]
        r = got[name]
        assert r.rows == len(vals) and r.nulls == len(vals) - len(non_null)
        assert r.min_value == min(non_null) and r.max_value == max(non_null)
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(non_null, est, q, 0.01 * len(non_null))


def test_sample_size_within_six_sigma(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    got = sampling_jobs.sample_size(spark, d).first().sample_rows
    n = 1
    for t in ("cliente", "producto", "empleado"):
        n *= duckdb.sql(f"SELECT count(*) FROM '{_path(data_dir, 'sf0.001', t)}'").fetchall()[0][0]
    p = sampling_jobs.COUNT_SAMPLE_RATE
    assert abs(got - n * p) <= 6 * math.sqrt(n * p * (1 - p))


def test_sampled_triples_are_distinct_and_valid(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    cli = spark.read.parquet(_path(data_dir, "sf0.001", "cliente"))
    prod = spark.read.parquet(_path(data_dir, "sf0.001", "producto")).select("IdProducto", "Precio")
    emp = spark.read.parquet(_path(data_dir, "sf0.001", "empleado")).select("IdSucursal", "CodigoEmpleado")
    triples = sampling.sample_triples(cli, prod, emp, 0.0005, seed=3)
    rows = triples.collect()
    n = cli.count() * prod.count() * emp.count()
    assert abs(len(rows) - n * 0.0005) <= 6 * math.sqrt(n * 0.0005)
    keys = {(r.IdCliente, r.IdProducto, r.IdSucursal, r.CodigoEmpleado) for r in rows}
    assert len(keys) == len(rows)
    valid_emp = {(r.IdSucursal, r.CodigoEmpleado) for r in emp.collect()}
    assert all((r.IdSucursal, r.CodigoEmpleado) in valid_emp for r in rows)
    day = sampling_jobs.sample_day_sales(spark, d)
    out = day.collect()
    assert len(out) <= 30
    assert all(0 <= (r.Fecha_Entrega - r.Fecha).days <= 5 and r.IdCanal in (1, 2, 3) and r.Cantidad in (1, 2, 3)
               for r in out)


def test_rounded_draws_have_the_stated_shares(spark):
    df = spark.range(200000).select((F.round(F.rand(5) * 5)).cast("int").alias("d"),
                                    (F.round(F.rand(6) * 2) + 1).cast("int").alias("c"))
    d = {r.d: r["count"] / 200000 for r in df.groupBy("d").count().collect()}
    c = {r.c: r["count"] / 200000 for r in df.groupBy("c").count().collect()}
    for k, share in {0: .1, 1: .2, 2: .2, 3: .2, 4: .2, 5: .1}.items():
        assert abs(d[k] - share) < 0.01
    for k, share in {1: .25, 2: .5, 3: .25}.items():
        assert abs(c[k] - share) < 0.01
