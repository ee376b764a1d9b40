"""Round trips of the two staged feeds through their source text formats."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.sources import delimited
from nightload.sources.schemas import CUSTOMER_FEED, SALES_FEED
from nightload.sources.sinks import append_run

SALES_FEED_CSV_SQL = """
SELECT IdVenta, Fecha, Fecha_Entrega, IdCanal, IdCliente, IdSucursal, IdEmpleado, IdProducto,
       coalesce(Precio, '') AS Precio, coalesce(Cantidad, '') AS Cantidad
FROM venta_novedades
WHERE coalesce(Precio, '') NOT LIKE '%,%' AND coalesce(Cantidad, '') NOT LIKE '%,%'
"""

CUSTOMER_FEED_CSV_SQL = """
SELECT ID, coalesce(Provincia, '') AS Provincia, coalesce(Nombre_y_Apellido, '') AS Nombre_y_Apellido,
    coalesce(Domicilio, '') AS Domicilio, coalesce(Telefono, '') AS Telefono, coalesce(Edad, '') AS Edad,
    coalesce(Localidad, '') AS Localidad, coalesce(X, '') AS X, coalesce(Y, '') AS Y, Fecha_Alta,
    coalesce(Usuario_Alta, '') AS Usuario_Alta, Fecha_Ultima_Modificacion,
    coalesce(Usuario_Ultima_Modificacion, '') AS Usuario_Ultima_Modificacion, Marca_Baja,
    coalesce(col10, '') AS col10
FROM cliente_novedades
"""


def sales_feed_csv(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Write the sales feed in its plain comma format, read it back with the declared schema.

    Rejected lines (wrong field count, e.g. a price with a decimal comma) are written
    to a report for the run.
    """
    out_dir = output_dir(spark, tables_dir, "feed_files")
    path = f"{out_dir}/venta_novedades_csv/run_id={run.run_id}/{time.time_ns():020d}"
    delimited.write_delimited(tables(spark, tables_dir).venta_novedades, path, ",")
    rows, rejected = delimited.read_plain_csv(spark, path, SALES_FEED)
    append_run(rejected, f"{out_dir}/venta_novedades_csv_rechazadas", run.run_id)
    return rows


def customer_feed_csv(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Write the customer feed in its quoted semicolon format and read it back; report malformed lines."""
    out_dir = output_dir(spark, tables_dir, "feed_files")
    path = f"{out_dir}/cliente_novedades_csv/run_id={run.run_id}/{time.time_ns():020d}"
    delimited.write_delimited(tables(spark, tables_dir).cliente_novedades, path, ";", quote='"')
    rows, rejected = delimited.read_quoted_csv(spark, path, CUSTOMER_FEED)
    append_run(rejected, f"{out_dir}/cliente_novedades_csv_rechazadas", run.run_id)
    return rows
