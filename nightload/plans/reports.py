"""Report jobs over the loaded sales, the feeds and the customer master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from nightload.functions.dates import date_key, year_range
from nightload.functions.text import PRICE_PATTERN, matches
from nightload.operators import reports
from nightload.operators.quality import history_outliers as screen_history
from nightload.operators.sales import FEED_COLUMNS, new_rows
from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.plans.sales_load import LOAD_NEW_SALES_SQL, load_new_sales_job
from nightload.sources.sinks import append_run, earlier_runs, read_log, write_snapshot

SALES_COLUMNS = ["IdVenta", "Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdSucursal",
                 "IdEmpleado", "IdProducto", "Precio", "Cantidad", "Outlier"]
CUSTOMER_FEED_COLUMNS = ["ID", "Provincia", "Nombre_y_Apellido", "Domicilio", "Telefono", "Edad",
                         "Localidad", "X", "Y", "Fecha_Alta", "Usuario_Alta",
                         "Fecha_Ultima_Modificacion", "Usuario_Ultima_Modificacion", "Marca_Baja",
                         "col10"]

# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# ---------------------------------------------------------------------------

DAILY_SALES_COUNTS_SQL = "SELECT Fecha, count(*) AS rows FROM venta GROUP BY Fecha"

SALES_IN_YEAR_SQL = "SELECT * FROM venta WHERE Fecha BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"

SALE_LOOKUP_SQL = "SELECT * FROM venta WHERE IdVenta = (SELECT max(IdVenta) FROM venta)"

TOP_CUSTOMER_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY IdCliente DESC))::INTEGER AS position, IdCliente, Nombre_Y_Apellido
FROM cliente ORDER BY IdCliente DESC LIMIT 10
"""

LATE_NEW_SALES_SQL = """
WITH m AS (SELECT max(Fecha) AS m FROM venta)
SELECT f.IdVenta, f.Fecha, (m.m - f.Fecha)::INTEGER AS days_late
FROM venta_novedades f, m
WHERE (f.IdVenta IS NULL OR NOT EXISTS (SELECT 1 FROM venta v WHERE v.IdVenta = f.IdVenta))
  AND f.Fecha <= m.m
"""

LOAD_SINCE_SQL = """
WITH m AS (SELECT max(Fecha) AS m FROM venta)
SELECT f.*, c.anio, c.mes
FROM venta_novedades f JOIN calendario c ON c.fecha = f.Fecha, m
WHERE m.m IS NULL OR f.Fecha > m.m
"""

REPEATED_SALE_KEYS_SQL = """
WITH v AS (
    SELECT IdVenta, Fecha, Fecha_Entrega, IdCanal, IdCliente, IdSucursal, IdEmpleado, IdProducto,
           Precio, Cantidad, count(*) AS n
    FROM venta_novedades WHERE IdVenta IS NOT NULL
    GROUP BY ALL
)
SELECT IdVenta, sum(n)::BIGINT AS lines, count(*) AS versions FROM v GROUP BY IdVenta HAVING sum(n) >= 2
"""

REPEATED_CUSTOMER_LINES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM cliente_novedades GROUP BY ALL)
SELECT ID, sum(n)::BIGINT AS lines, count(*) AS versions FROM v GROUP BY ID HAVING sum(n) >= 2
"""

EDITED_LOADED_SALES_SQL = r"""
WITH once AS (SELECT IdVenta FROM venta WHERE IdVenta IS NOT NULL GROUP BY IdVenta HAVING count(*) = 1),
o AS (SELECT v.* FROM venta v JOIN once USING (IdVenta)),
f AS (
    SELECT IdVenta, Fecha, Fecha_Entrega, IdCanal, IdCliente, IdSucursal, IdProducto,
        CASE WHEN coalesce(regexp_full_match(Precio, '[+-]?[0-9]+(\.[0-9]{0,3})?'), false)
                  AND TRY_CAST(Precio AS DECIMAL(15,3)) <> 0
             THEN TRY_CAST(Precio AS DECIMAL(15,3)) END AS Precio
    FROM venta_novedades
),
j AS (SELECT o.IdVenta, o.Fecha AS oF, f.Fecha AS nF, o.Fecha_Entrega AS oE, f.Fecha_Entrega AS nE,
             o.IdCanal AS oC, f.IdCanal AS nC, o.IdCliente AS oK, f.IdCliente AS nK,
             o.IdSucursal AS oS, f.IdSucursal AS nS, o.IdProducto AS oP, f.IdProducto AS nP,
             o.Precio AS oM, f.Precio AS nM
      FROM o JOIN f ON o.IdVenta = f.IdVenta)
SELECT DISTINCT * FROM (
    SELECT IdVenta, 'Fecha' AS column_name, strftime(oF, '%Y-%m-%d') AS loaded_value,
           strftime(nF, '%Y-%m-%d') AS feed_value FROM j WHERE oF IS DISTINCT FROM nF
    UNION ALL SELECT IdVenta, 'Fecha_Entrega', strftime(oE, '%Y-%m-%d'), strftime(nE, '%Y-%m-%d')
        FROM j WHERE oE IS DISTINCT FROM nE
    UNION ALL SELECT IdVenta, 'IdCanal', oC::VARCHAR, nC::VARCHAR FROM j WHERE oC IS DISTINCT FROM nC
    UNION ALL SELECT IdVenta, 'IdCliente', oK::VARCHAR, nK::VARCHAR FROM j WHERE oK IS DISTINCT FROM nK
    UNION ALL SELECT IdVenta, 'IdSucursal', oS::VARCHAR, nS::VARCHAR FROM j WHERE oS IS DISTINCT FROM nS
    UNION ALL SELECT IdVenta, 'IdProducto', oP::VARCHAR, nP::VARCHAR FROM j WHERE oP IS DISTINCT FROM nP
    UNION ALL SELECT IdVenta, 'Precio', oM::VARCHAR, nM::VARCHAR FROM j
        WHERE nM IS NOT NULL AND oM IS DISTINCT FROM nM
)
"""

HISTORY_OUTLIERS_SQL = """
WITH s AS (
    SELECT IdProducto, count(*) AS n, avg(Cantidad::DOUBLE) AS qm, stddev_pop(Cantidad::DOUBLE) AS qs,
           avg(Precio::DOUBLE) AS pm, stddev_pop(Precio::DOUBLE) AS ps
    FROM venta WHERE IdProducto IS NOT NULL GROUP BY IdProducto
), j AS (SELECT v.*, s.n, s.qm, s.qs, s.pm, s.ps FROM venta v JOIN s USING (IdProducto))
SELECT IdVenta, Fecha, IdProducto, 2 AS Motivo, Cantidad::DECIMAL(15,3) AS value FROM j
WHERE Cantidad < 0 OR (n > 10 AND (Cantidad > qm + 3 * qs OR Cantidad < qm - 3 * qs))
UNION ALL
SELECT IdVenta, Fecha, IdProducto, 3, Precio::DECIMAL(15,3) FROM j
WHERE Precio < 0 OR (n > 10 AND (Precio::DOUBLE > pm + 3 * ps OR Precio::DOUBLE < pm - 3 * ps))
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def newest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loaded sales numbered newest first (date, then sale key, null keys last)."""
    v = tables(spark, tables_dir).venta.select("IdVenta", "Fecha", "IdCliente", "IdProducto",
                                               "Precio", "Cantidad")
    order = [F.col("Fecha").desc_nulls_last(), F.col("IdVenta").desc_nulls_last()]
    return reports.newest_first(v, order)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten loaded sales, for a quick look."""
    return reports.preview(tables(spark, tables_dir).venta, 10)


def daily_sales_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded sales per sale date."""
    return reports.daily_counts(tables(spark, tables_dir).venta, "Fecha")


def sales_in_year(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Loaded sales of one year (a date range, pushed to the scan)."""
    return tables(spark, tables_dir).venta.where(year_range("Fecha", year))


def sale_lookup(spark: SparkSession, tables_dir: str, key: int | None = None) -> DataFrame:
    """Loaded rows of one sale; by default the largest sale key."""
    venta = tables(spark, tables_dir).venta
    k = F.lit(key) if key is not None else venta.agg(F.max("IdVenta")).scalar()
    return venta.where(F.col("IdVenta") == k)


def top_customer_ids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest customer keys of the master, largest first."""
    cliente = tables(spark, tables_dir).cliente.select("IdCliente", "Nombre_Y_Apellido")
    return reports.top_k(cliente, [F.col("IdCliente").desc()], k)


def late_new_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sales dated on or before the last loaded date, with how many days late."""
    t = tables(spark, tables_dir)
    last = t.venta.agg(F.max("Fecha")).scalar()
    fresh = new_rows(t.venta_novedades.select("IdVenta", "Fecha"), t.venta)
    return (fresh.where(F.col("Fecha") <= last)
                 .select("IdVenta", "Fecha", F.datediff(last, F.col("Fecha")).cast("int").alias("days_late")))


def load_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines dated after the last loaded date, with the calendar's year and month."""
    t = tables(spark, tables_dir)
    last = t.venta.agg(F.max("Fecha")).scalar()
    cal = t.calendario.select(F.col("fecha").alias("Fecha"), "anio", "mes")
    fresh = t.venta_novedades.where(last.isNull() | (F.col("Fecha") > last))
    return fresh.join(cal, "Fecha").select(*FEED_COLUMNS, "anio", "mes")


def repeated_sale_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale keys on several feed lines: lines and distinct versions."""
    return reports.repeated_keys(tables(spark, tables_dir).venta_novedades, "IdVenta", FEED_COLUMNS)


def repeated_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys on several feed lines: lines and distinct versions."""
    return reports.repeated_keys(tables(spark, tables_dir).cliente_novedades, "ID", CUSTOMER_FEED_COLUMNS)


def feed_price() -> Column:
    """The feed's price as a number; null unless it is one and not zero."""
    number = F.col("Precio").try_cast("decimal(15,3)")
    return F.when(matches(F.col("Precio"), PRICE_PATTERN) & (number != 0), number)


def edited_loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded sales whose values the feed now shows differently (ignored by the load)."""
    t = tables(spark, tables_dir)
    compared = [("Fecha", "date", None), ("Fecha_Entrega", "date", None), ("IdCanal", "int", None),
                ("IdCliente", "int", None), ("IdSucursal", "int", None), ("IdProducto", "int", None),
                ("Precio", "money", feed_price())]
    return reports.edited_rows(t.venta, t.venta_novedades, "IdVenta", compared)


def history_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and price outliers per product over the whole loaded history."""
    return screen_history(tables(spark, tables_dir).venta)


INITIAL_FACT_KEYS = ["IdFecha", "Fecha", "IdSucursal", "IdProducto", "IdProductoFecha", "IdSucursalFecha",
                     "IdProductoSucursalFecha"]


def _initial_fact_rows(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows of the sales whose date is in ``dates``.

    ``IdFecha`` is the yyyymmdd date key; the combined keys join the product and/or branch
    code with it (``product-date``, ``branch-date``, ``product-branch-date``), where a
    missing code reads ``unknown``.
    """
    fid = date_key("Fecha")
    product, branch = (F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in ("IdProducto", "IdSucursal"))
    return sales.join(dates, "Fecha").select(
        fid.alias("IdFecha"), "Fecha", "IdSucursal", "IdProducto",
        F.concat_ws("-", product, fid).alias("IdProductoFecha"),
        F.concat_ws("-", branch, fid).alias("IdSucursalFecha"),
        F.concat_ws("-", product, branch, fid).alias("IdProductoSucursalFecha"),
        "IdVenta", "Precio", "Cantidad", "anio")


def _append_initial_fact(sales: DataFrame, calendar: DataFrame, out_dir: str, run: RunInfo) -> DataFrame:
    """Append the run's fact rows, partitioned by year, and report sales without a calendar date."""
    dates = calendar.select(F.col("fecha").alias("Fecha"), "anio")
    sales = sales.select("IdVenta", "Fecha", "IdSucursal", "IdProducto", "Precio", "Cantidad")
    append_run(sales.join(dates, "Fecha", "left_anti"), f"{out_dir}/ventas_sin_calendario", run.run_id)
    return write_snapshot(_initial_fact_rows(sales, dates), f"{out_dir}/fact_inicial/run_id={run.run_id}",
                          ("anio",)).drop("anio")


def run_initial_fact_load(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN,
                          out_dir: str | None = None) -> DataFrame:
    """Write the initial sales fact with date, branch and product surrogate keys.

    Sales whose date is missing from the calendar are reported apart
    (``ventas_sin_calendario``), not loaded.
    """
    t = tables(spark, tables_dir)
    return _append_initial_fact(t.venta, t.calendario, out_dir or output_dir(spark, tables_dir, "fact_inicial"), run)


def initial_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial sales fact table with its surrogate keys."""
    return run_initial_fact_load(spark, tables_dir)


EXTEND_INITIAL_FACT_SQL = f"""
WITH added AS ({LOAD_NEW_SALES_SQL}),
grown AS (
    SELECT Fecha, IdSucursal, IdProducto FROM venta UNION ALL SELECT Fecha, IdSucursal, IdProducto FROM added
),
named AS (
    SELECT *, strftime(Fecha, '%Y%m%d') AS d, coalesce(IdProducto::VARCHAR, 'unknown') AS p,
        coalesce(IdSucursal::VARCHAR, 'unknown') AS b
    FROM grown WHERE Fecha IN (SELECT fecha FROM calendario)
)
SELECT d::INTEGER AS IdFecha, Fecha, IdSucursal, IdProducto, p || '-' || d AS IdProductoFecha,
    b || '-' || d AS IdSucursalFecha, p || '-' || b || '-' || d AS IdProductoSucursalFecha
FROM named
WHERE Fecha > coalesce((SELECT max(Fecha) FROM venta WHERE Fecha IN (SELECT fecha FROM calendario)), DATE '0001-01-01')
"""


def run_extend_initial_fact(sales: DataFrame, calendar: DataFrame, out_dir: str, run: RunInfo) -> DataFrame:
    """Append to the stored initial fact the ``sales`` dated after its last date; returns the rows added.

    The last date is that of runs dated before ``run``, so a rerun replaces its own rows.
    """
    spark, path = sales.sparkSession, f"{out_dir}/fact_inicial"
    stored = read_log(spark, path, sales.select("Fecha").schema, earlier_runs(spark, path, run.run_date))
    last = stored.agg(F.max("Fecha")).first()[0]
    later = sales if last is None else sales.where(F.col("Fecha") > F.lit(last))
    return _append_initial_fact(later, calendar, out_dir, run)


def extend_initial_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the day after the initial load adds to its fact table, once new sales are loaded."""
    out_dir, t = output_dir(spark, tables_dir, "extend_initial_fact"), tables(spark, tables_dir)
    run_initial_fact_load(spark, tables_dir, DEFAULT_RUN, out_dir)
    columns = ["IdVenta", "Fecha", "IdSucursal", "IdProducto", "Precio", "Cantidad"]
    grown = t.venta.select(*columns).unionByName(load_new_sales_job(spark, tables_dir).select(*columns))
    day = dt.timedelta(days=1)
    next_run = RunInfo(DEFAULT_RUN.user, DEFAULT_RUN.ts + day, DEFAULT_RUN.run_date + day)
    return run_extend_initial_fact(grown, t.calendario, out_dir, next_run).select(*INITIAL_FACT_KEYS)


BRANCH_MONTHLY_RESULT_SQL = """
WITH bought AS (
    SELECT IdProducto, Fecha, Precio FROM compra WHERE Precio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY IdProducto, Fecha ORDER BY IdCompra DESC NULLS LAST, Precio DESC) = 1),
lines AS (
    SELECT v.IdSucursal, v.Fecha, v.Precio * v.Cantidad AS sales, b.Precio * v.Cantidad AS cost,
           0 AS expenses, CASE WHEN b.Precio IS NULL THEN 1 ELSE 0 END AS uncosted
    FROM (SELECT * FROM venta WHERE Outlier = 1) v
    ASOF LEFT JOIN bought b ON v.IdProducto = b.IdProducto AND v.Fecha >= b.Fecha
    UNION ALL
    SELECT IdSucursal, Fecha, 0, 0, Monto, 0 FROM gasto),
months AS (
    SELECT IdSucursal, year(Fecha) AS anio, month(Fecha) AS mes, coalesce(sum(sales), 0) AS sales,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(expenses), 0) AS expenses, sum(uncosted) AS uncosted_rows
    FROM lines WHERE Fecha IS NOT NULL GROUP BY ALL)
SELECT IdSucursal, anio, mes, sales, cost, expenses, sales - cost - expenses AS result, uncosted_rows FROM months
"""


def branch_monthly_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's sales, cost of goods sold, expenses and result by month.

    Sales screened as outliers are left out. A sold unit costs what its product's last purchase
    on or before that day did; without one it costs 0 and counts in ``uncosted_rows``. Rows
    without a date belong to no month. The last purchase is looked up once for each product and
    day with sales, so a product with very many sales makes no large group.
    """
    t = tables(spark, tables_dir)
    sales = t.venta.where("Outlier = 1 AND Fecha IS NOT NULL").select("IdSucursal", "IdProducto", "Fecha", "Precio", "Cantidad")
    bought = (t.compra.where("Precio IS NOT NULL AND Fecha IS NOT NULL AND IdProducto IS NOT NULL")
              .groupBy("IdProducto", "Fecha").agg(F.max(F.struct("IdCompra", "Precio"))["Precio"].alias("unit_cost")))
    sold = sales.where("IdProducto IS NOT NULL").select("IdProducto", "Fecha").distinct()
    so_far = Window.partitionBy("IdProducto").orderBy("Fecha").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    costs = (sold.withColumn("sold", F.lit(True)).unionByName(bought, allowMissingColumns=True)
             .withColumn("unit_cost", F.last("unit_cost", ignorenulls=True).over(so_far))
             .where("sold").drop("sold"))
    lines = sales.join(costs, ["IdProducto", "Fecha"], "left").select(
        "IdSucursal", "Fecha", (F.col("Precio") * F.col("Cantidad")).alias("sales"),
        (F.col("unit_cost") * F.col("Cantidad")).alias("cost"), F.col("unit_cost").isNull().cast("int").alias("uncosted"))
    spent = t.gasto.where("Fecha IS NOT NULL").select("IdSucursal", "Fecha", F.col("Monto").alias("expenses"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,3)").alias(name)

    months = (lines.unionByName(spent, allowMissingColumns=True)
              .groupBy("IdSucursal", F.year("Fecha").alias("anio"), F.month("Fecha").alias("mes"))
              .agg(total("sales"), total("cost"), total("expenses"), F.coalesce(F.sum("uncosted"), F.lit(0)).alias("uncosted_rows")))
    result = (F.col("sales") - F.col("cost") - F.col("expenses")).cast("decimal(38,3)").alias("result")
    return months.select("IdSucursal", "anio", "mes", "sales", "cost", "expenses", result, "uncosted_rows")
