"""Physical plans: filters and columns reach the scan, lookups are broadcast, the core
jobs stay in the JVM, and no fact-sized data is gathered into a single partition."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from nightload.operators.sales import load_new_sales, new_rows_of_batch, sale_outlier_flag, screen_outliers
from nightload.plans import change_jobs, customers, quality_jobs, reports
from nightload.sources.tables import Tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_year_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_of(reports.sales_in_year(spark, tables_dir))
    assert "GreaterThanOrEqual(Fecha,2020-01-01)" in plan and "LessThan(Fecha,2021-01-01)" in plan
    plan = plan_of(quality_jobs.profile_columns(spark, tables_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("IdCliente" not in line and "Fecha" not in line for line in read)


def test_alias_lookup_is_a_broadcast_hash_join(spark, tables_dir):
    plan = plan_of(customers.clean_customer_feed(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [
    lambda s, d: load_new_sales(Tables(s, d).venta_novedades, Tables(s, d).venta, Tables(s, d).producto).enriched,
    customers.upsert_customers, change_jobs.apply_change_log, reports.history_outliers,
    reports.edited_loaded_sales, quality_jobs.validate_sales_feed,
    customers.customer_snapshot_diff, quality_jobs.approx_price_quantiles,
])
def test_core_jobs_stay_in_the_jvm_and_never_gather_rows(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_many_sales_are_screened_without_gathering_a_product(spark):
    sales = spark.range(2_000_000).selectExpr("id AS IdVenta", "int(id % 3) AS IdProducto", "1 AS Cantidad", "if(id = 7, -1, 2) AS Precio")
    flagged = sale_outlier_flag(screen_outliers(sales))
    plan = plan_of(flagged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.IdVenta for r in flagged.where("Outlier = 0").collect()] == [7]


def test_keys_found_for_a_large_batch_are_not_sorted_again(spark):
    batch, loaded = (spark.createDataFrame([(k,) for k in keys], "IdVenta long") for keys in ([1, 1, 2, 3, 3, None], [1, 1, 4, None]))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fresh = new_rows_of_batch(batch, loaded)
        plan = plan_of(fresh)
        assert sorted(str(r.IdVenta) for r in fresh.collect()) == ["2", "3", "3", "None"]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    # The loaded keys, the batch's keys and its lines are sorted once each.
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.M)) == 3
