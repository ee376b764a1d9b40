"""Surrogate keys of the initial fact table."""

from __future__ import annotations

import os

from nightload.plans.reports import run_initial_fact_load


def test_missing_codes_leave_keys_unambiguous(spark, data_dir, scratch):
    fact = run_initial_fact_load(spark, os.path.join(data_dir, "odd"), out_dir=scratch)
    missing = fact.where("IdProducto IS NULL OR IdSucursal IS NULL")
    assert missing.count() > 0
    expected = ("concat(coalesce(string(IdProducto), 'unknown'), '-', coalesce(string(IdSucursal), 'unknown'), '-', IdFecha)")
    assert missing.where(f"NOT IdProductoSucursalFecha <=> {expected}").count() == 0
