"""Validation, error-event, profiling and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nightload.functions.numbers import decimal_comma_ok, price_ok, quantity_ok
from nightload.functions.text import AGE_PATTERN, is_blank, matches
from nightload.operators import profile
from nightload.operators.quality import error_events as build_events
from nightload.operators.quality import known_values_flag, validate_rows
from nightload.operators.sales import FEED_COLUMNS
from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.sources.schemas import CUSTOMER_FEED, SALES_FEED
from nightload.sources.sinks import append_run, earlier_runs, read_log

# Declared text lengths of the customer feed (characters).
NAME_MAX, ADDRESS_MAX, PHONE_MAX = 80, 150, 30
# Channels that exist.
CHANNELS = [1, 2, 3]

_PRICE_OK_SQL = ("(Precio IS NULL OR trim(Precio, ' ') = '' OR "
                 r"coalesce(regexp_full_match(Precio, '[+-]?[0-9]+(\.[0-9]{0,3})?'), false))")
_QTY_OK_SQL = ("(replace(Cantidad, chr(13), '') IS NULL OR trim(replace(Cantidad, chr(13), ''), ' ') = '' OR "
               "coalesce(regexp_full_match(replace(Cantidad, chr(13), ''), '[+-]?[0-9]+'), false))")

VALIDATE_SALES_FEED_SQL = f"""
WITH checked AS (
    SELECT f.*, list_filter([
        CASE WHEN f.IdVenta IS NULL THEN 'id_null' END,
        CASE WHEN f.Fecha_Entrega < f.Fecha THEN 'delivery_before_sale' END,
        CASE WHEN f.IdCanal IS NULL OR f.IdCanal NOT IN (1, 2, 3) THEN 'bad_channel' END,
        CASE WHEN NOT {_PRICE_OK_SQL} THEN 'price_unparseable' END,
        CASE WHEN NOT {_QTY_OK_SQL} THEN 'qty_unparseable' END,
        CASE WHEN f.IdProducto IS NOT NULL AND p.IdProducto IS NULL THEN 'unknown_product' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM venta_novedades f
    LEFT JOIN (SELECT DISTINCT IdProducto FROM producto) p ON p.IdProducto = f.IdProducto
)
SELECT * FROM checked WHERE len(failed) > 0
"""

VALIDATE_CUSTOMER_FEED_SQL = """
WITH lines AS (SELECT DISTINCT * FROM cliente_novedades),
checked AS (
    SELECT ID, list_filter([
        CASE WHEN length(Nombre_y_Apellido) > 80 THEN 'name_too_long' END,
        CASE WHEN length(Domicilio) > 150 THEN 'address_too_long' END,
        CASE WHEN length(Telefono) > 30 THEN 'phone_too_long' END,
        CASE WHEN Edad IS NOT NULL AND trim(Edad, ' ') <> ''
                  AND NOT regexp_full_match(Edad, '[0-9]{1,3}') THEN 'age_unparseable' END,
        CASE WHEN (X IS NOT NULL AND trim(X, ' ') <> '' AND NOT regexp_full_match(X, '[+-]?[0-9]+(,[0-9]+)?'))
               OR (Y IS NOT NULL AND trim(Y, ' ') <> '' AND NOT regexp_full_match(Y, '[+-]?[0-9]+(,[0-9]+)?'))
             THEN 'coordinate_unparseable' END,
        CASE WHEN Marca_Baja IS NULL OR Marca_Baja NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN Fecha_Ultima_Modificacion < Fecha_Alta THEN 'modified_before_created' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM lines
)
SELECT * FROM checked WHERE len(failed) > 0
"""

PROFILE_COLUMNS_SQL = """
WITH v AS (
    SELECT 'Precio' AS column_name, Precio::DOUBLE AS value FROM venta
    UNION ALL SELECT 'Cantidad', Cantidad::DOUBLE FROM venta
    UNION ALL SELECT 'IdCanal', IdCanal::DOUBLE FROM venta
),
s AS (
    SELECT column_name, count(*) AS rows, count(*) - count(value) AS nulls, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean, count(value) AS n
    FROM v GROUP BY column_name
),
c AS (
    SELECT column_name, value, sum(w) OVER (PARTITION BY column_name ORDER BY value) AS cum
    FROM (SELECT column_name, value, count(*) AS w FROM v WHERE value IS NOT NULL GROUP BY ALL)
)
SELECT s.column_name, s.rows, s.nulls, s.min_value, s.max_value, s.mean,
    min(CASE WHEN c.cum >= ceil(s.n * 0.25) THEN c.value END) AS p25,
    min(CASE WHEN c.cum >= ceil(s.n * 0.5) THEN c.value END) AS p50,
    min(CASE WHEN c.cum >= ceil(s.n * 0.75) THEN c.value END) AS p75
FROM s LEFT JOIN c USING (column_name)
GROUP BY s.column_name, s.rows, s.nulls, s.min_value, s.max_value, s.mean
"""

VALUE_FREQUENCIES_SQL = """
WITH v AS (
    SELECT 'IdCanal' AS column_name, IdCanal::VARCHAR AS value FROM venta_novedades
    UNION ALL SELECT 'IdSucursal', IdSucursal::VARCHAR FROM venta_novedades
    UNION ALL SELECT 'IdProducto', IdProducto::VARCHAR FROM venta_novedades
), t AS (SELECT count(*) AS total FROM venta_novedades)
SELECT column_name, value, count(*) AS rows, count(*) / any_value(t.total) AS share,
    CASE WHEN count(*) / any_value(t.total) < 0.0001 THEN 'rare'
         WHEN count(*) / any_value(t.total) > 0.05 THEN 'common' END AS mark
FROM v, t GROUP BY column_name, value
"""

KEY_CANDIDATES_SQL = """
SELECT 'venta_novedades' AS tbl, 'IdVenta' AS cols, count(*) AS rows, count(*) - count(IdVenta) AS null_rows,
       count(DISTINCT IdVenta) AS distinct_values,
       (count(*) - count(IdVenta) = 0 AND count(DISTINCT IdVenta) = count(*)) AS is_key FROM venta_novedades
UNION ALL
SELECT 'venta_novedades', 'IdVenta,Precio', count(*), count_if(IdVenta IS NULL OR Precio IS NULL),
       (SELECT count(*) FROM (SELECT DISTINCT IdVenta, Precio FROM venta_novedades
                              WHERE IdVenta IS NOT NULL AND Precio IS NOT NULL)),
       count_if(IdVenta IS NULL OR Precio IS NULL) = 0
       AND (SELECT count(*) FROM (SELECT DISTINCT IdVenta, Precio FROM venta_novedades
                                  WHERE IdVenta IS NOT NULL AND Precio IS NOT NULL)) = count(*)
FROM venta_novedades
UNION ALL
SELECT 'venta', 'IdVenta', count(*), count(*) - count(IdVenta), count(DISTINCT IdVenta),
       count(*) - count(IdVenta) = 0 AND count(DISTINCT IdVenta) = count(*) FROM venta
UNION ALL
SELECT 'cliente_novedades', 'ID', count(*), count(*) - count(ID), count(DISTINCT ID),
       count(*) - count(ID) = 0 AND count(DISTINCT ID) = count(*) FROM cliente_novedades
UNION ALL
SELECT 'cliente', 'IdCliente', count(*), count(*) - count(IdCliente), count(DISTINCT IdCliente),
       count(*) - count(IdCliente) = 0 AND count(DISTINCT IdCliente) = count(*) FROM cliente
"""


def _fk_sql(child_tbl, child_col, parent_tbl, parent_col):
    return f"""
SELECT '{child_tbl}.{child_col}' AS child, '{parent_tbl}.{parent_col}' AS parent,
    count(*) AS child_values, count(p.v) AS matched,
    CASE WHEN count(*) > 0 THEN count(p.v) / count(*) END AS share
FROM (SELECT DISTINCT {child_col} AS v FROM {child_tbl} WHERE {child_col} IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT {parent_col} AS v FROM {parent_tbl}) p ON p.v = c.v"""


FOREIGN_KEY_PAIRS = [
    ("venta_novedades", "IdCliente", "cliente", "IdCliente"),
    ("venta_novedades", "IdProducto", "producto", "IdProducto"),
    ("venta", "IdProducto", "producto", "IdProducto"),
    ("venta_novedades", "IdEmpleado", "empleado", "CodigoEmpleado"),
    ("cliente", "IdLocalidad", "localidad", "IdLocalidad"),
]

FOREIGN_KEY_CANDIDATES_SQL = "\nUNION ALL".join(_fk_sql(*p) for p in FOREIGN_KEY_PAIRS)

DEPENDENCY_PAIRS = [
    ("venta_novedades", ["IdVenta"], ["Precio"]),
    ("venta", ["IdVenta"], ["IdProducto"]),
    ("venta", ["IdEmpleado"], ["IdSucursal"]),
    ("empleado", ["CodigoEmpleado"], ["IdSucursal"]),
    ("aux_localidad", ["Provincia_Original", "Localidad_Original"], ["IdLocalidad"]),
]


def _fd_sql(tbl, lhs, rhs):
    a, b = ", ".join(lhs), ", ".join(rhs)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in lhs)
    return f"""
SELECT '{tbl}' AS tbl, '{",".join(lhs)}' AS lhs, '{",".join(rhs)}' AS rhs, count(*) AS groups,
    count_if(nb > 1) AS violations, count_if(nb > 1) = 0 AS holds
FROM (SELECT {a}, count(*) AS nb FROM (SELECT DISTINCT {a}, {b} FROM {tbl} WHERE {nn}) GROUP BY {a})"""


FUNCTIONAL_DEPENDENCIES_SQL = "\nUNION ALL".join(_fd_sql(*p) for p in DEPENDENCY_PAIRS)


# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------

def sales_feed_rules() -> list[tuple[str, Column]]:
    """Screens of a sales feed line, in report order (needs ``_known_product``)."""
    return [
        ("id_null", F.col("IdVenta").isNull()),
        ("delivery_before_sale", F.col("Fecha_Entrega") < F.col("Fecha")),
        ("bad_channel", F.col("IdCanal").isNull() | ~F.col("IdCanal").isin(CHANNELS)),
        ("price_unparseable", ~price_ok("Precio")),
        ("qty_unparseable", ~quantity_ok("Cantidad")),
        ("unknown_product", F.col("IdProducto").isNotNull() & ~F.col("_known_product")),
    ]


def sales_rule_values() -> dict[str, Column]:
    """Offending value of each sales rule, as text."""
    return {
        "id_null": F.col("IdVenta").cast("string"),
        "delivery_before_sale": F.date_format("Fecha_Entrega", "yyyy-MM-dd"),
        "bad_channel": F.col("IdCanal").cast("string"),
        "price_unparseable": F.col("Precio"),
        "qty_unparseable": F.col("Cantidad"),
        "unknown_product": F.col("IdProducto").cast("string"),
    }


def customer_feed_rules() -> list[tuple[str, Column]]:
    """Screens of a customer feed line, in report order."""
    def text_ok(c, pattern):
        return is_blank(c) | matches(c, pattern)
    return [
        ("name_too_long", F.char_length("Nombre_y_Apellido") > NAME_MAX),
        ("address_too_long", F.char_length("Domicilio") > ADDRESS_MAX),
        ("phone_too_long", F.char_length("Telefono") > PHONE_MAX),
        ("age_unparseable", ~text_ok(F.col("Edad"), AGE_PATTERN)),
        ("coordinate_unparseable", ~decimal_comma_ok("X") | ~decimal_comma_ok("Y")),
        ("bad_flag", F.col("Marca_Baja").isNull() | ~F.col("Marca_Baja").isin(0, 1)),
        ("modified_before_created", F.col("Fecha_Ultima_Modificacion") < F.col("Fecha_Alta")),
    ]


def check_sales_feed(feed: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) sales feed lines; rejected carry ``failed``."""
    marked = known_values_flag(feed.select(*FEED_COLUMNS), "IdProducto", products, "IdProducto",
                               "_known_product")
    accepted, rejected = validate_rows(marked, sales_feed_rules())
    return accepted.drop("_known_product"), rejected.drop("_known_product")


def check_customer_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct customer feed lines; rejected carry ``failed``."""
    return validate_rows(feed.dropDuplicates(), customer_feed_rules())


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def validate_sales_feed(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Rejected sales feed lines with the rules they fail; writes both outputs."""
    t = tables(spark, tables_dir)
    out_dir = output_dir(spark, tables_dir, "validation")
    accepted, rejected = check_sales_feed(t.venta_novedades, t.producto)
    append_run(accepted, f"{out_dir}/venta_aceptada", run.run_id)
    return append_run(rejected, f"{out_dir}/venta_rechazada", run.run_id)


def validate_customer_feed(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """Customer feed lines failing length or parseability rules; writes both outputs."""
    t = tables(spark, tables_dir)
    out_dir = output_dir(spark, tables_dir, "validation")
    accepted, rejected = check_customer_feed(t.cliente_novedades)
    append_run(accepted, f"{out_dir}/cliente_aceptado", run.run_id)
    return append_run(rejected, f"{out_dir}/cliente_rechazado", run.run_id).select("ID", "failed")


def error_events(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN) -> DataFrame:
    """One keyed error event per failed screen per sales feed line, appended for the run.

    Ids continue after the last id stored by runs of earlier dates, whatever later runs stored. Each run also records its
    last id in a one-row summary, so finding where to continue reads one row per run
    instead of every stored event.
    """
    t = tables(spark, tables_dir)
    base = output_dir(spark, tables_dir, "validation")
    ends_schema = StructType([StructField("last_id", LongType())])
    log_path = f"{base}/eventos_error_fin"
    ends = read_log(spark, log_path, ends_schema, earlier_runs(spark, log_path, run.run_date))
    last = ends.agg(F.max("last_id")).first()[0] or 0
    _, rejected = check_sales_feed(t.venta_novedades, t.producto)
    events = build_events(rejected, "IdVenta", sales_rule_values(), run, start=last + 1)
    written = append_run(events.drop("run_id"), f"{base}/eventos_error", run.run_id)
    append_run(written.agg(F.coalesce(F.max("error_id"), F.lit(last)).cast("long").alias("last_id")),
               f"{base}/eventos_error_fin", run.run_id)
    return written.select("error_id", F.lit(run.run_id).alias("run_id"), "IdVenta", "rule", "value")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of price, quantity and channel of the loaded sales."""
    return profile.profile_columns(tables(spark, tables_dir).venta, ["Precio", "Cantidad", "IdCanal"])


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap profile (approximate quartiles) of loaded price and quantity and feed customers."""
    t = tables(spark, tables_dir)
    values = profile.long_values(t.venta, ["Precio", "Cantidad"]).unionByName(
        profile.long_values(t.venta_novedades, ["IdCliente"]))
    return profile.profile_columns_approx(values)


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of channel, branch and product in the sales feed."""
    return profile.value_frequencies(tables(spark, tables_dir).venta_novedades,
                                     ["IdCanal", "IdSucursal", "IdProducto"])


def key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which candidate column sets are keys of the feeds and masters."""
    t = tables(spark, tables_dir)
    cands = [("venta_novedades", t.venta_novedades, ["IdVenta"]),
             ("venta_novedades", t.venta_novedades, ["IdVenta", "Precio"]),
             ("venta", t.venta, ["IdVenta"]),
             ("cliente_novedades", t.cliente_novedades, ["ID"]),
             ("cliente", t.cliente, ["IdCliente"])]
    return profile.union_all([profile.key_candidate(n, df, c) for n, df, c in cands])


def foreign_key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containment of child columns in parent columns."""
    t = tables(spark, tables_dir)
    return profile.union_all([
        profile.foreign_key_candidate(f"{ct}.{cc}", getattr(t, ct), cc, f"{pt}.{pc}", getattr(t, pt), pc)
        for ct, cc, pt, pc in FOREIGN_KEY_PAIRS])


def functional_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether assumed business rules A -> B hold, with violating group counts."""
    t = tables(spark, tables_dir)
    return profile.union_all([profile.functional_dependency(tbl, getattr(t, tbl), lhs, rhs)
                              for tbl, lhs, rhs in DEPENDENCY_PAIRS])


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str,
                                     lg_config_k: int = 16) -> DataFrame:
    """Feed lines and estimated distinct customers per sale date.

    A mergeable HyperLogLog sketch per date (Apache DataSketches): partial sketches
    are built before the shuffle, so a hot customer or a busy day costs no more than
    a sketch. Small cardinalities are kept as exact hash lists inside the sketch, and
    with 2^16 buckets the relative standard error of large ones is about 0.4 %.
    """
    feed = tables(spark, tables_dir).venta_novedades
    sketch = F.hll_sketch_agg("IdCliente", lg_config_k)
    return feed.groupBy("Fecha").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(sketch).cast("double").alias("customers_est"))


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the feed lines, with their line counts.

    One partially aggregated count per product; the total is the sum of those
    counts, taken from the same aggregate (its shuffle is reused), so the feed is
    scanned once.
    """
    feed = tables(spark, tables_dir).venta_novedades
    counts = (feed.where(F.col("IdProducto").isNotNull()).groupBy("IdProducto")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.agg(F.sum("_rows")).scalar()
    return (counts.where(F.col("_rows") >= total * F.lit(share))
                  .select("IdProducto", F.col("_rows").cast("double").alias("rows_est")))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per product: rows and approximate median and 95th percentile of the loaded price."""
    venta = tables(spark, tables_dir).venta
    q = F.percentile_approx(F.col("Precio").cast("double"), [0.5, 0.95], accuracy)
    return (venta.where(F.col("IdProducto").isNotNull()).groupBy("IdProducto")
                 .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
                 .select("IdProducto", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def _patterns_sql(table: str, names: list[str]) -> str:
    pattern = r"regexp_replace(regexp_replace({0}, '[\p{{L}}\p{{M}}]+', 'a', 'g'), '\p{{Nd}}', '9', 'g')"
    return " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, {pattern.format(n)} AS pattern, count(*) AS rows, "
        f"count(*) / (SELECT count(*) FROM {table}) AS share, min({n}) AS example FROM {table} GROUP BY 2" for n in names)


VALUE_PATTERNS_SQL = " UNION ALL ".join(
    _patterns_sql(table, [f.name for f in schema.fields if f.dataType == StringType()])
    for table, schema in (("cliente_novedades", CUSTOMER_FEED), ("venta_novedades", SALES_FEED)))


def value_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forms that the values of both feeds' text columns take, to find those that break a pattern."""
    t = tables(spark, tables_dir)
    return profile.value_patterns(t.cliente_novedades).unionByName(profile.value_patterns(t.venta_novedades))
