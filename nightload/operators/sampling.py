"""Bernoulli sampling of customer x product x employee combinations, without listing them.

Keeping each of N = C x P x E triples independently with probability p is the same
as: for every customer, draw how many of its P x E (product, employee) cells are
kept, K_c ~ Binomial(P x E, p), then pick K_c distinct cells uniformly. So the work
is one draw per customer row (spread over the customer table's partitions) plus one
row per kept triple; the cross product is never formed. Cells map back to a product
and an employee through dense numbering of those two tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from nightload.functions.sequence import consecutive_ids


def _binomial_draws(cells: int, p: float, seed: int, with_cells: bool):
    """Per-partition draw function for ``mapInPandas`` (one generator per task)."""
    def draw(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext
        ctx = TaskContext.get()
        rng = np.random.default_rng([seed, ctx.partitionId() if ctx else 0])
        for pdf in batches:
            k = rng.binomial(cells, p, size=len(pdf)) if len(pdf) else np.zeros(0, dtype=np.int64)
            if not with_cells:
                yield pd.DataFrame({"key": pdf["key"].to_numpy(), "kept": k.astype("int64")})
                continue
            drawn = np.flatnonzero(k)
            if len(drawn):
                picked = [rng.choice(cells, size=n, replace=False) for n in k[drawn]]
                yield pd.DataFrame({"key": np.repeat(pdf["key"].to_numpy(), k), "cell": np.concatenate(picked)})
    return draw


def sample_size(customers: DataFrame, products: DataFrame, employees: DataFrame, p: float,
                seed: int = 0, key: str = "IdCliente") -> DataFrame:
    """One row: how many triples a Bernoulli(p) sample of the cross product keeps."""
    cells = products.count() * employees.count()
    draws = customers.select(F.col(key).alias("key")).mapInPandas(
        _binomial_draws(cells, p, seed, with_cells=False), "key long, kept long")
    return draws.agg(F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("sample_rows"))


def sample_triples(customers: DataFrame, products: DataFrame, employees: DataFrame, p: float,
                   seed: int = 0, key: str = "IdCliente",
                   product_order: list[str] = ("IdProducto",),
                   employee_order: list[str] = ("IdSucursal", "CodigoEmpleado"), limit: int | None = None) -> DataFrame:
    """Kept triples as (customer key, product row columns, employee row columns).

    ``limit`` leaves that many of them, chosen uniformly before products and employees are looked up.
    """
    n_emp = employees.count()
    cells = products.count() * n_emp
    prod = consecutive_ids(products, [F.col(c).asc() for c in product_order], "_pidx", start=0)
    emp = consecutive_ids(employees, [F.col(c).asc() for c in employee_order], "_eidx", start=0)
    kept = customers.select(F.col(key).alias("key")).mapInPandas(
        _binomial_draws(cells, p, seed, with_cells=True), "key long, cell long")
    if limit is not None:
        # Top-k by a random key: each task keeps only its own k best.
        kept = kept.orderBy(F.rand(seed)).limit(limit)
    kept = kept.select(F.col("key").alias(key),
                       F.floor(F.col("cell") / F.lit(n_emp)).cast("long").alias("_pidx"),
                       (F.col("cell") % F.lit(n_emp)).cast("long").alias("_eidx"))
    return (kept.join(prod, "_pidx").join(emp, "_eidx")
                .drop("_pidx", "_eidx"))


def sample_day_sales(customers: DataFrame, products: DataFrame, employees: DataFrame,
                     day: dt.date, p: float, seed: int = 0, limit: int | None = 30) -> DataFrame:
    """A random day of synthetic sales drawn from the cross product (no sale key).

    Delivery is 0..5 days after ``day`` with probabilities 10/20/20/20/20/10 %, and
    channel and quantity are 1..3 with 25/50/25 % (rounded uniform draws). Price is
    the catalogue price of the drawn product; branch and employee code come from the
    drawn employee. ``limit`` returns that many of the kept triples, chosen uniformly.
    """
    triples = sample_triples(customers, products.select("IdProducto", "Precio"),
                             employees.select("IdSucursal", "CodigoEmpleado"), p, seed, limit=limit)
    day_col = F.lit(day)
    return triples.select(
        day_col.alias("Fecha"),
        F.date_add(day_col, F.round(F.rand(seed + 1) * 5).cast("int")).alias("Fecha_Entrega"),
        (F.round(F.rand(seed + 2) * 2) + 1).cast("int").alias("IdCanal"),
        F.col("IdCliente").cast("long"),
        F.col("IdSucursal").cast("int"),
        F.col("CodigoEmpleado").cast("int").alias("IdEmpleado"),
        F.col("IdProducto").cast("int"),
        F.col("Precio").cast("decimal(15,3)"),
        (F.round(F.rand(seed + 3) * 2) + 1).cast("int").alias("Cantidad"))
