"""Customer jobs: feed cleaning, place mapping reports, the master upsert and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nightload.operators import customers as cust
from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.sources.sinks import write_snapshot

# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB). Text "folded" for the Spanish case- and accent-blind
# comparison: lower-case, ñ protected from accent stripping, trailing spaces cut.
# ---------------------------------------------------------------------------

CLEAN_CUSTOMER_FEED_CTE = r"""
feed AS (SELECT DISTINCT * FROM cliente_novedades),
filled AS (
    SELECT ID,
        CASE WHEN Nombre_y_Apellido IS NULL OR trim(Nombre_y_Apellido, ' ') = '' THEN 'Sin Dato'
             ELSE Nombre_y_Apellido END AS Nombre_y_Apellido,
        CASE WHEN Domicilio IS NULL OR trim(Domicilio, ' ') = '' THEN 'Sin Dato' ELSE Domicilio END AS Domicilio,
        CASE WHEN Provincia IS NULL OR trim(Provincia, ' ') = '' THEN 'Sin Dato' ELSE Provincia END AS Provincia,
        CASE WHEN Localidad IS NULL OR trim(Localidad, ' ') = '' THEN 'Sin Dato' ELSE Localidad END AS Localidad,
        Telefono, Edad, X, Y, Fecha_Alta, Usuario_Alta, Fecha_Ultima_Modificacion,
        Usuario_Ultima_Modificacion, Marca_Baja
    FROM feed
),
alias AS (
    SELECT rtrim(strip_accents(replace(lower(Provincia_Original), 'ñ', '<enye>')), ' ') AS pk,
           rtrim(strip_accents(replace(lower(Localidad_Original), 'ñ', '<enye>')), ' ') AS lk,
           IdLocalidad
    FROM aux_localidad
),
mapped AS (
    SELECT f.*, coalesce(a.IdLocalidad, 0) AS IdLocalidad,
        CASE WHEN f.Y IS NULL OR trim(f.Y, ' ') = '' THEN 0::DECIMAL(13,10)
             ELSE TRY_CAST(replace(f.Y, ',', '.') AS DECIMAL(13,10)) END AS lat0,
        CASE WHEN f.X IS NULL OR trim(f.X, ' ') = '' THEN 0::DECIMAL(13,10)
             ELSE TRY_CAST(replace(f.X, ',', '.') AS DECIMAL(13,10)) END AS lon0
    FROM filled f LEFT JOIN alias a
      ON a.pk = rtrim(strip_accents(replace(lower(f.Provincia), 'ñ', '<enye>')), ' ')
     AND a.lk = rtrim(strip_accents(replace(lower(f.Localidad), 'ñ', '<enye>')), ' ')
),
swapped AS (
    SELECT m.*,
        CASE WHEN lat0 < -55 THEN lon0 ELSE lat0 END AS lat1,
        CASE WHEN lat0 < -55 THEN lat0 ELSE lon0 END AS lon1,
        coalesce(TRY_CAST(regexp_extract(Edad, '^[0-9]+') AS DOUBLE), 0) AS age
    FROM mapped m
),
cleaned AS (
    SELECT ID, Provincia, Localidad, Nombre_y_Apellido, Domicilio, Telefono, Edad,
        CASE WHEN Edad IS NULL THEN '-' WHEN age <= 30 THEN '1_Hasta 30 años'
             WHEN age <= 40 THEN '2_De 31 a 40 años' WHEN age <= 50 THEN '3_De 41 a 50 años'
             WHEN age <= 60 THEN '4_De 51 a 60 años' ELSE '5_Desde 60 años' END AS Rango_Etario,
        IdLocalidad,
        CASE WHEN lat1 > 0 THEN -lat1 ELSE lat1 END AS Latitud,
        CASE WHEN lon1 > 0 THEN -lon1 ELSE lon1 END AS Longitud,
        Fecha_Alta, Usuario_Alta, Fecha_Ultima_Modificacion, Usuario_Ultima_Modificacion, Marca_Baja
    FROM swapped
)
"""

CLEAN_CUSTOMER_FEED_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE}
SELECT ID, Nombre_y_Apellido, Domicilio, Telefono, Edad, Rango_Etario, IdLocalidad, Latitud,
       Longitud, Fecha_Alta, Usuario_Alta, Fecha_Ultima_Modificacion, Usuario_Ultima_Modificacion,
       Marca_Baja
FROM cleaned
"""

UNMAPPED_CUSTOMERS_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE}
SELECT ID, Provincia, Localidad, Nombre_y_Apellido FROM cleaned WHERE IdLocalidad = 0
"""

UNMAPPED_SPELLINGS_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE}
SELECT Provincia, Localidad, count(DISTINCT ID) AS customers
FROM cleaned WHERE IdLocalidad = 0 GROUP BY Provincia, Localidad
"""

IMPUTE_CUSTOMER_COORDINATES_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE}
SELECT c.ID, c.IdLocalidad,
    CASE WHEN c.Latitud = 0 AND l.IdLocalidad IS NOT NULL THEN l.Latitud ELSE c.Latitud END AS Latitud,
    CASE WHEN c.Longitud = 0 AND l.IdLocalidad IS NOT NULL THEN l.Longitud ELSE c.Longitud END AS Longitud
FROM cleaned c LEFT JOIN localidad l ON l.IdLocalidad = c.IdLocalidad AND c.IdLocalidad <> 0
"""


def _fold_sql(expr: str) -> str:
    return f"rtrim(strip_accents(replace(lower({expr}), 'ñ', '<enye>')), ' ')"


def _changed_sql() -> str:
    """Whether master row ``m`` and cleaned feed row ``n`` differ in a tracked column."""
    diffs = []
    for c in cust.TRACKED:
        feed_c = "n.Nombre_y_Apellido" if c == "Nombre_Y_Apellido" else f"n.{c}"
        if c in cust.TRACKED_TEXT:
            diffs.append(f"coalesce({_fold_sql('m.' + c)} <> {_fold_sql(feed_c)}, false)")
        else:
            diffs.append(f"coalesce(m.{c} <> {feed_c}, false)")
    return "(" + " OR ".join(diffs) + ")"


CUSTOMER_CHANGED_SQL = _changed_sql()


def _upsert_sql() -> str:
    changed = CUSTOMER_CHANGED_SQL
    cols = []
    for c in cust.MASTER_COLUMNS[1:]:
        feed_c = "n.Nombre_y_Apellido" if c == "Nombre_Y_Apellido" else f"n.{c}"
        if c in ("Fecha_Alta", "Usuario_Alta"):
            cols.append(f"CASE WHEN m.IdCliente IS NULL THEN {feed_c} ELSE m.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN m.IdCliente IS NULL OR (n.ID IS NOT NULL AND ({changed})) "
                        f"THEN {feed_c} ELSE m.{c} END AS {c}")
    return (f"WITH {CLEAN_CUSTOMER_FEED_CTE}\n"
            f"SELECT coalesce(m.IdCliente, n.ID) AS IdCliente, {', '.join(cols)}\n"
            f"FROM cliente m FULL OUTER JOIN cleaned n ON m.IdCliente = n.ID")


UPSERT_CUSTOMERS_SQL = _upsert_sql()

CUSTOMER_SNAPSHOT_DIFF_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE},
j AS (
    SELECT m.IdCliente AS ko, n.ID AS kn,
        list_filter([
            CASE WHEN m.Nombre_Y_Apellido IS DISTINCT FROM n.Nombre_y_Apellido THEN 'Nombre_Y_Apellido' END,
            CASE WHEN m.Domicilio IS DISTINCT FROM n.Domicilio THEN 'Domicilio' END,
            CASE WHEN m.Telefono IS DISTINCT FROM n.Telefono THEN 'Telefono' END,
            CASE WHEN m.Edad IS DISTINCT FROM n.Edad THEN 'Edad' END,
            CASE WHEN m.Rango_Etario IS DISTINCT FROM n.Rango_Etario THEN 'Rango_Etario' END,
            CASE WHEN m.IdLocalidad IS DISTINCT FROM n.IdLocalidad THEN 'IdLocalidad' END,
            CASE WHEN m.Latitud IS DISTINCT FROM n.Latitud THEN 'Latitud' END,
            CASE WHEN m.Longitud IS DISTINCT FROM n.Longitud THEN 'Longitud' END,
            CASE WHEN m.Fecha_Ultima_Modificacion IS DISTINCT FROM n.Fecha_Ultima_Modificacion
                 THEN 'Fecha_Ultima_Modificacion' END,
            CASE WHEN m.Usuario_Ultima_Modificacion IS DISTINCT FROM n.Usuario_Ultima_Modificacion
                 THEN 'Usuario_Ultima_Modificacion' END,
            CASE WHEN m.Marca_Baja IS DISTINCT FROM n.Marca_Baja THEN 'Marca_Baja' END
        ], lambda x: x IS NOT NULL) AS names
    FROM cliente m FULL OUTER JOIN cleaned n ON m.IdCliente = n.ID
)
SELECT coalesce(ko, kn) AS IdCliente,
    CASE WHEN ko IS NULL THEN 'I' WHEN kn IS NULL THEN 'D' ELSE 'U' END AS op,
    CASE WHEN ko IS NULL OR kn IS NULL THEN []::VARCHAR[] ELSE names END AS changed
FROM j WHERE ko IS NULL OR kn IS NULL OR len(names) > 0
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return cust.clean_customer_feed(t.cliente_novedades, t.aux_localidad)


def clean_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer feed lines, cleaned and mapped to locality ids."""
    return _cleaned(spark, tables_dir).select(*cust.CLEAN_COLUMNS)


def unmapped_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed customers whose place spelling matches no alias (they load with locality 0)."""
    return (cust.unmapped_rows(_cleaned(spark, tables_dir))
            .select("ID", "Provincia", "Localidad", "Nombre_y_Apellido"))


def unmapped_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per unmapped (province, locality) spelling."""
    return (cust.unmapped_rows(_cleaned(spark, tables_dir))
            .groupBy("Provincia", "Localidad")
            .agg(F.count_distinct("ID").alias("customers")))


def impute_customer_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customers with zero coordinates filled from their locality."""
    t = tables(spark, tables_dir)
    return (cust.impute_coordinates(_cleaned(spark, tables_dir), t.localidad)
            .select("ID", "IdLocalidad", "Latitud", "Longitud"))


def run_customer_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Write the new customer master as this run's snapshot and return it.

    The snapshot goes to a folder of its own per run, never over the master being
    read. The returned frame keeps ``_action`` ('I', 'U' or null) for reporting.
    """
    out_dir = out_dir or output_dir(spark, tables_dir, "customers")
    t = tables(spark, tables_dir)
    new_master = cust.upsert_customers(t.cliente, t.cliente_novedades, t.aux_localidad)
    return write_snapshot(new_master, f"{out_dir}/cliente/run_id={run.run_id}")


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new customer master after updating changed and inserting new customers."""
    return run_customer_upsert(spark, tables_dir).select(*cust.MASTER_COLUMNS)


def customer_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, deleted or updated between the master and the cleaned feed."""
    t = tables(spark, tables_dir)
    new = cust.as_master_rows(_cleaned(spark, tables_dir))
    return cust.snapshot_diff(t.cliente, new, "IdCliente", cust.TRACKED)


# Distance from the locality beyond which a customer's coordinates are reported.
DRIFT_KM = 50.0

CUSTOMER_COORDINATE_DRIFT_SQL = f"""
WITH {CLEAN_CUSTOMER_FEED_CTE},
d AS (
    SELECT c.ID, c.IdLocalidad, c.Latitud, c.Longitud, l.Latitud AS loc_lat, l.Longitud AS loc_lon,
        round(2 * 6371.0 * asin(sqrt(
            pow(sin((radians(l.Latitud::DOUBLE) - radians(c.Latitud::DOUBLE)) / 2), 2)
            + cos(radians(c.Latitud::DOUBLE)) * cos(radians(l.Latitud::DOUBLE))
              * pow(sin((radians(l.Longitud::DOUBLE) - radians(c.Longitud::DOUBLE)) / 2), 2))), 3)
            AS distance_km
    FROM cleaned c JOIN localidad l ON l.IdLocalidad = c.IdLocalidad
    WHERE c.IdLocalidad <> 0 AND c.Latitud <> 0 AND c.Longitud <> 0
      AND l.Latitud <> 0 AND l.Longitud <> 0
)
SELECT * FROM d WHERE distance_km > {DRIFT_KM}
"""


def customer_coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed customers placed more than 50 km from their locality: likely a wrong
    locality mapping, or coordinates swapped or mistyped in a way the latitude rule
    does not catch.
    """
    t = tables(spark, tables_dir)
    drift = cust.coordinate_drift(_cleaned(spark, tables_dir), t.localidad, DRIFT_KM)
    return drift.select("ID", "IdLocalidad", "Latitud", "Longitud", "loc_lat", "loc_lon", "distance_km")
