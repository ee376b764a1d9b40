"""Audited maintenance of the sales fact copy, count logs and student audit jobs.

The fact copy is the sales table without branch and outlier columns. Each job
writes its new state and its logs under the shared work folder; logs are run
partitions, so rerunning a run leaves exactly one copy of each output.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from nightload.functions.dates import whole_months, year_range
from nightload.operators import audit
from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, run_together, tables
from nightload.sources.schemas import SALES
from nightload.sources.sinks import append_run, earlier_runs, modified_at, read_log, read_run, read_snapshot, write_snapshot
from nightload.sources.versions import PartedTable

FACT_COLUMNS = ["IdVenta", "Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdEmpleado",
                "IdProducto", "Precio", "Cantidad"]
INSERT_AUDIT_COLUMNS = ["Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdEmpleado", "IdProducto"]
UPDATE_AUDIT_COLUMNS = ["Fecha", "IdCliente", "IdProducto", "Precio", "Cantidad"]

RELOAD_YEAR = 2020
# Price correction applied by ``price_update``: product, date range, new price.
PRICE_FIX_PRODUCT = 42737
PRICE_FIX_FROM = dt.date(2020, 12, 1)
PRICE_FIX_TO = dt.date(2020, 12, 31)
PRICE_FIX_VALUE = "450.000"
# Product-code merge logged by ``audit_old_new``: old code, new code, year.
MERGE_FROM_PRODUCT = 40005
MERGE_TO_PRODUCT = 40002
MERGE_YEAR = 2020
# Sales dated before this are purged by ``audit_deletes``.
PURGE_BEFORE = dt.date(2016, 1, 1)
# Message prefix of the student insert audit (spelling as used by the source system).
STUDENT_MESSAGE_PREFIX = "Nueva insersión: "
TENURE_AS_OF = dt.date(2021, 1, 1)

_TS = "TIMESTAMP '2021-01-01 00:00:00'"
_FACT_SELECT = ", ".join(FACT_COLUMNS)

# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB)
# ---------------------------------------------------------------------------

FACT_RELOAD_SQL = f"""
SELECT {_FACT_SELECT} FROM venta WHERE Fecha >= DATE '2020-01-01' AND Fecha < DATE '2021-01-01'
"""

AUDIT_INSERTS_SQL = f"""
SELECT Fecha, Fecha_Entrega, IdCanal, IdCliente, IdEmpleado, IdProducto,
       'etl' AS usuario, {_TS} AS fechaModificacion
FROM venta WHERE Fecha >= DATE '2020-01-01' AND Fecha < DATE '2021-01-01'
"""

RUNNING_ROW_COUNT_SQL = f"""
SELECT row_number() OVER () AS id_registro,
       (SELECT count(*) FROM venta WHERE year(Fecha) = 2019) + row_number() OVER () AS cantidadRegistros,
       'etl' AS usuario, {_TS} AS fecha_hora
FROM venta WHERE year(Fecha) = 2020
"""

RECONCILE_COUNTS_SQL = """
SELECT n AS fact_rows, n AS audit_rows, true AS matched
FROM (SELECT count(*) AS n FROM venta WHERE year(Fecha) = 2020)
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 1 AS id_registro, 'venta' AS tabla, {_TS} AS fecha_hora, (SELECT count(*) FROM venta) AS cantidadRegistros
UNION ALL SELECT 2, 'venta_novedades', {_TS}, (SELECT count(*) FROM venta_novedades)
UNION ALL SELECT 3, 'cliente', {_TS}, (SELECT count(*) FROM cliente)
UNION ALL SELECT 4, 'cliente_novedades', {_TS}, (SELECT count(*) FROM cliente_novedades)
"""

COUNT_LOG_BY_DAY_SQL = """
WITH b AS (SELECT count(*) AS c FROM venta WHERE Fecha < DATE '2020-01-01'),
d AS (SELECT Fecha AS dia, count(*) AS rows_logged FROM venta WHERE year(Fecha) = 2020 GROUP BY Fecha)
SELECT dia, rows_logged, (b.c + sum(rows_logged) OVER (ORDER BY dia))::BIGINT AS closing_count FROM d, b
"""

PRICE_UPDATE_SQL = """
SELECT IdVenta, Fecha, Fecha_Entrega, IdCanal, IdCliente, IdEmpleado, IdProducto,
    CASE WHEN IdProducto = 42737 AND Fecha BETWEEN DATE '2020-12-01' AND DATE '2020-12-31'
         THEN 450.000::DECIMAL(15,3) ELSE Precio END AS Precio, Cantidad
FROM venta
"""

AUDIT_UPDATES_SQL = f"""
SELECT Fecha, IdCliente, IdProducto, Precio, Cantidad, 'etl' AS usuario, {_TS} AS fechaModificacion
FROM venta WHERE IdProducto = 42737 AND Fecha BETWEEN DATE '2020-12-01' AND DATE '2020-12-31'
"""

AUDIT_OLD_NEW_SQL = f"""
SELECT Fecha, IdCliente AS IdCliente_old, IdCliente AS IdCliente_new,
       IdProducto AS IdProducto_old, 40002 AS IdProducto_new, 'etl' AS usuario, {_TS} AS fechaModificacion
FROM venta WHERE IdProducto = 40005 AND year(Fecha) = 2020
"""

AUDIT_DELETES_SQL = f"""
SELECT {_FACT_SELECT}, 'etl' AS usuario, {_TS} AS fecha_baja FROM venta WHERE Fecha < DATE '2016-01-01'
"""

AUDIT_MESSAGES_SQL = f"""
SELECT row_number() OVER (ORDER BY cedulaIdentidad) AS idAuditoria,
       'Nueva insersión: ' || cedulaIdentidad::VARCHAR || coalesce(nombre, '') || coalesce(apellido, '')
           AS descripcion,
       {_TS} AS fecha_y_hora, 'etl' AS usuario
FROM alumno
"""

STUDENT_COUNT_SQL = "SELECT count(*) AS total FROM alumno"

TENURE_MONTHS_SQL = """
SELECT cedulaIdentidad,
    (12 * (2021 - year(fechaInicio)) + (1 - month(fechaInicio))
        - CASE WHEN 1 < day(fechaInicio) THEN 1 ELSE 0 END)::INTEGER AS months
FROM alumno
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _fact_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).venta.select(*FACT_COLUMNS)


def run_fact_reload(spark: SparkSession, tables_dir: str, year: int = RELOAD_YEAR,
                    run: RunInfo = DEFAULT_RUN, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Empty the fact copy and reload it with one year of sales, auditing every insert.

    The reloaded rows are written first (the truncate-and-insert is one overwrite);
    the insert audit and the running count log are computed from the written copy,
    so all three outputs describe exactly the same rows.
    """
    out_dir = out_dir or output_dir(spark, tables_dir, "fact_venta")
    rows = _fact_copy(spark, tables_dir).where(year_range("Fecha", year))
    fact = write_snapshot(rows, f"{out_dir}/fact_venta")
    audit_rows, counts = run_together(
        lambda: append_run(audit.audit_inserts(fact, INSERT_AUDIT_COLUMNS, run),
                           f"{out_dir}/fact_venta_auditoria", run.run_id),
        lambda: append_run(audit.running_row_count(0, fact, run),
                           f"{out_dir}/fact_venta_registros", run.run_id))
    return {"fact": fact, "audit": audit_rows, "counts": counts}


def fact_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact copy after reloading it with the sales of 2020."""
    return run_fact_reload(spark, tables_dir)["fact"]


FACT_RELOAD_RERUN_SQL = """
SELECT output, n AS rows_first, n AS rows_rerun
FROM (SELECT unnest(['fact', 'audit', 'count_log']) AS output),
     (SELECT count(*) AS n FROM venta WHERE year(Fecha) = 2020)
"""


def fact_reload_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each stored output of the fact reload after its first run and after a rerun.

    Equal numbers show that repeating a run leaves one copy of everything.
    """
    out_dir = output_dir(spark, tables_dir, "fact_reload_rerun")

    def stored_after_reload() -> dict[str, DataFrame]:
        out = run_fact_reload(spark, tables_dir, out_dir=out_dir)
        return {
            "fact": read_snapshot(spark, f"{out_dir}/fact_venta", out["fact"].schema),
            "audit": read_run(spark, f"{out_dir}/fact_venta_auditoria", DEFAULT_RUN.run_id, out["audit"].schema),
            "count_log": read_run(spark, f"{out_dir}/fact_venta_registros", DEFAULT_RUN.run_id, out["counts"].schema),
        }

    first, again = stored_after_reload(), stored_after_reload()
    rows = [first[name].agg(F.count(F.lit(1)).alias("rows_first"))
            .select(F.lit(name).alias("output"), "rows_first",
                    again[name].agg(F.count(F.lit(1))).scalar().alias("rows_rerun")) for name in first]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def audit_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert audit trail of the fact reload."""
    return run_fact_reload(spark, tables_dir)["audit"]


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the reloaded fact copy and of its insert audit, side by side."""
    out = run_fact_reload(spark, tables_dir)
    audit_rows = out["audit"].agg(F.count(F.lit(1))).scalar()
    return (out["fact"].agg(F.count(F.lit(1)).alias("fact_rows"))
            .select("fact_rows", audit_rows.alias("audit_rows"))
            .withColumn("matched", F.col("fact_rows") == F.col("audit_rows")))


def running_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table size after each 2020 sale inserted onto a table holding the 2019 sales."""
    venta = tables(spark, tables_dir).venta
    before = venta.where(year_range("Fecha", 2019)).agg(F.count(F.lit(1))).scalar()
    inserted = venta.where(year_range("Fecha", 2020))
    return audit.running_row_count(before, inserted, DEFAULT_RUN)


def count_log_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary of the count log of replaying 2020's sales as inserts, in date order."""
    venta = tables(spark, tables_dir).venta.select("Fecha")
    before = venta.where(F.col("Fecha") < F.lit(dt.date(2020, 1, 1))).agg(F.count(F.lit(1))).scalar()
    return audit.daily_closing_counts(before, venta.where(year_range("Fecha", 2020)), "Fecha")


def append_table_sizes(named_tables: list[tuple[str, DataFrame]], log_path: str, run: RunInfo) -> DataFrame:
    """Append the run's entry per table to the stored size log, ids continuing after earlier runs."""
    spark = named_tables[0][1].sparkSession
    earlier = read_log(spark, log_path, StructType().add("id_registro", LongType()),
                       earlier_runs(spark, log_path, run.run_date))
    return append_run(audit.table_row_counts(named_tables, run, earlier.count() + 1), log_path, run.run_id)


TABLE_SIZE_LOG_SQL = """
WITH months AS (SELECT m, last_day(make_date(2020, m::INTEGER, 1)) AS day FROM range(1, 13) r(m)),
dated AS (
    SELECT 1 AS k, Fecha FROM venta UNION ALL SELECT 2, Fecha FROM gasto UNION ALL SELECT 3, Fecha FROM compra
)
SELECT (3 * (m - 1) + k)::BIGINT AS id_registro, tabla, day::TIMESTAMP AS fecha_hora,
    (SELECT count(*) FROM dated d WHERE d.k = t.k AND d.Fecha <= day) AS cantidadRegistros
FROM months, (VALUES (1, 'venta'), (2, 'gasto'), (3, 'compra')) t(k, tabla)
"""


def table_size_log(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """The stored log of table sizes after one run at the end of each month of ``year``."""
    t, log_path = tables(spark, tables_dir), f"{output_dir(spark, tables_dir, 'table_size_log')}/{year}"
    runs = []
    for month in range(1, 13):
        day = dt.date(year, month, calendar.monthrange(year, month)[1])
        runs.append(RunInfo(DEFAULT_RUN.user, dt.datetime.combine(day, dt.time()), day))
        sizes = append_table_sizes([(n, getattr(t, n).where(F.col("Fecha") <= F.lit(day)))
                                    for n in ("venta", "gasto", "compra")], log_path, runs[-1])
    return read_log(spark, log_path, sizes.schema, [r.run_id for r in runs]).drop("run_id")


def table_row_counts(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """One row-count log entry per warehouse table for the run, appended to the stored log."""
    t = tables(spark, tables_dir)
    names = ["venta", "venta_novedades", "cliente", "cliente_novedades"]
    return append_table_sizes([(n, getattr(t, n)) for n in names],
                              output_dir(spark, tables_dir, "table_row_counts"), run)


FACT_SCHEMA = StructType([f for f in SALES.fields if f.name in FACT_COLUMNS])


def fact_versions(spark: SparkSession, tables_dir: str) -> PartedTable:
    """The versions of the fact copy, in monthly parts; version 0 is the sales table as it is loaded now.

    A changed sales table starts versions of its own.
    """
    loaded_at = modified_at(spark, tables(spark, tables_dir).path("venta"))
    path = f"{output_dir(spark, tables_dir, 'fact_venta')}/versions/loaded_at={loaded_at}"
    table = PartedTable(spark, path, FACT_SCHEMA, F.date_format("Fecha", "yyyy-MM"))
    if table.latest() is None:
        table.write(_fact_copy(spark, tables_dir), number=0)
    return table


def update_parts(table: PartedTable, condition: Column, assignments: dict[str, Column], number: int | None = None,
                 base: int | None = None) -> DataFrame:
    """Applies ``audit.update_where`` to a version and returns the changes. Only months with a matching row are written."""
    touched = table.parts_of(table.read(number=base).where(condition))
    state, changes = audit.update_where(table.read(touched, base), condition, assignments)
    table.write(state, touched, base, number)
    return changes


# Versions of the fact copy that the jobs below derive from version 0.
PRICE_VERSION, MERGE_VERSION, PURGE_VERSION = 1, 2, 3


def _price_fix_condition():
    return ((F.col("IdProducto") == F.lit(PRICE_FIX_PRODUCT))
            & F.col("Fecha").between(F.lit(PRICE_FIX_FROM), F.lit(PRICE_FIX_TO)))


def run_price_update(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN,
                     out_dir: str | None = None) -> dict[str, DataFrame]:
    """Apply the price correction to the fact copy; write the months it changes and its audit."""
    out_dir = out_dir or output_dir(spark, tables_dir, "fact_venta")
    table = fact_versions(spark, tables_dir)
    changes = update_parts(table, _price_fix_condition(), {"Precio": F.lit(PRICE_FIX_VALUE).cast("decimal(15,3)")},
                           PRICE_VERSION, base=0)
    log = append_run(audit.audit_updates(changes, UPDATE_AUDIT_COLUMNS, run), f"{out_dir}/fact_venta_cambios", run.run_id)
    return {"state": table.read(number=PRICE_VERSION), "audit": log}


def price_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact copy after the price correction."""
    return run_price_update(spark, tables_dir)["state"]


def audit_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-update values of every row touched by the price correction."""
    return run_price_update(spark, tables_dir)["audit"]


def audit_old_new(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Old and new customer and product for each row of the product-code merge."""
    out_dir = output_dir(spark, tables_dir, "fact_venta")
    cond = (F.col("IdProducto") == F.lit(MERGE_FROM_PRODUCT)) & year_range("Fecha", MERGE_YEAR)
    changes = update_parts(fact_versions(spark, tables_dir), cond, {"IdProducto": F.lit(MERGE_TO_PRODUCT)}, MERGE_VERSION, base=0)
    log = audit.audit_old_new(changes, ["Fecha"], ["IdCliente", "IdProducto"], run)
    return append_run(log, f"{out_dir}/fact_venta_old_new", run.run_id)


def audit_deletes(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Purge sales dated before 2016 from the fact copy; return the log of removed rows."""
    out_dir = output_dir(spark, tables_dir, "fact_venta")
    table, old = fact_versions(spark, tables_dir), F.col("Fecha") < F.lit(PURGE_BEFORE)
    touched = table.parts_of(table.read(number=0).where(old))
    remaining, log = audit.audit_deletes(table.read(touched, 0), old, run)
    written = append_run(log, f"{out_dir}/fact_venta_bajas", run.run_id)
    table.write(remaining, touched, base=0, number=PURGE_VERSION)
    return written


def audit_messages(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Stored, numbered text audit message per student, all students counting as inserted."""
    alumno = tables(spark, tables_dir).alumno
    messages = audit.audit_messages(alumno, STUDENT_MESSAGE_PREFIX, "cedulaIdentidad", ["nombre", "apellido"], run)
    return append_run(messages, output_dir(spark, tables_dir, "audit_messages"), run.run_id)


def student_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of student rows."""
    return tables(spark, tables_dir).alumno.agg(F.count(F.lit(1)).alias("total"))


def tenure_months(spark: SparkSession, tables_dir: str, as_of: dt.date = TENURE_AS_OF) -> DataFrame:
    """Whole months each student has been enrolled, up to ``as_of``."""
    alumno = tables(spark, tables_dir).alumno
    return alumno.select("cedulaIdentidad", whole_months("fechaInicio", F.lit(as_of)).alias("months"))
