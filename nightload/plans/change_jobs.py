"""Change-capture jobs: replay the source change log, keep customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nightload.operators import changes
from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.plans.sales_load import ACCEPTED_NEW_SALES_CTE, load_new_sales_job
from nightload.sources.sinks import earlier_runs, read_run, write_snapshot

_VALUES = ", ".join(changes.LOG_VALUES)

APPLY_CHANGE_LOG_SQL = f"""
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY IdCliente ORDER BY seq DESC) AS rn
                   FROM cliente_cambios) WHERE rn = 1
)
SELECT coalesce(c.IdCliente, l.IdCliente) AS IdCliente,
    {", ".join(f"CASE WHEN l.IdCliente IS NOT NULL THEN l.{v} ELSE c.{v} END AS {v}" for v in changes.LOG_VALUES)},
    CASE WHEN l.IdCliente IS NOT NULL THEN l.changed_at::DATE ELSE c.Fecha_Ultima_Modificacion END
        AS Fecha_Ultima_Modificacion,
    CASE WHEN l.IdCliente IS NOT NULL THEN l.usuario ELSE c.Usuario_Ultima_Modificacion END
        AS Usuario_Ultima_Modificacion
FROM cliente c FULL OUTER JOIN latest l ON c.IdCliente = l.IdCliente
WHERE l.IdCliente IS NULL OR l.op <> 'D'
"""

CUSTOMER_HISTORY_SQL = f"""
WITH v AS (
    SELECT IdCliente, NULL::BIGINT AS seq_from, false AS deleted, {_VALUES} FROM cliente
    UNION ALL
    SELECT IdCliente, seq, op = 'D',
        {", ".join(f"CASE WHEN op = 'D' THEN NULL ELSE {v} END" for v in changes.LOG_VALUES)}
    FROM (SELECT DISTINCT * FROM cliente_cambios)
)
SELECT IdCliente, (row_number() OVER w)::INTEGER AS version, seq_from, lead(seq_from) OVER w AS seq_to,
    lead(seq_from) OVER w IS NULL AS is_current, deleted, {_VALUES}
FROM v WINDOW w AS (PARTITION BY IdCliente ORDER BY seq_from NULLS FIRST)
"""


def apply_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customer state: the master with the latest log entry per customer applied."""
    t = tables(spark, tables_dir)
    return changes.apply_change_log(t.cliente, t.cliente_cambios)


def run_customer_history(spark: SparkSession, tables_dir: str, run: RunInfo = DEFAULT_RUN,
                         out_dir: str | None = None) -> DataFrame:
    """Write the history table (superseded versions closed, new ones appended) for the run.

    It continues the history that the latest earlier run stored: log entries already in it
    are left out, and master customers it lacks join with their current row.
    """
    out_dir = out_dir or output_dir(spark, tables_dir, "customer_history")
    t = tables(spark, tables_dir)
    start, log = changes.initial_history(t.cliente), t.cliente_cambios
    earlier = earlier_runs(spark, out_dir, run.run_date)
    if earlier:
        stored = read_run(spark, out_dir, earlier[-1], changes.keep_history(start, log).schema)
        known = stored.select("IdCliente", F.col("seq_from").alias("seq")).where("seq IS NOT NULL")
        log = log.join(known, ["IdCliente", "seq"], "left_anti")
        start = stored.unionByName(start.join(stored, "IdCliente", "left_anti"))
    history = changes.keep_history(start, log)
    return write_snapshot(history, f"{out_dir}/run_id={run.run_id}")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with its validity range."""
    return run_customer_history(spark, tables_dir).select(*changes.HISTORY_COLUMNS)


LATE_CHANGE_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT seq, IdCliente, op, changed_at FROM cliente_cambios),
w AS (
    SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest_before
    FROM e
)
SELECT seq, IdCliente, op, changed_at, latest_before,
       (epoch_us(latest_before) - epoch_us(changed_at)) // 1000000 AS seconds_late
FROM w WHERE changed_at < latest_before
"""


def late_change_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-log entries stamped earlier than an entry before them in log order.

    Such entries show capture delays; they are why replay orders by log position and
    never by time. Repeated entries count once; ``seconds_late`` is whole seconds elapsed. The latest earlier stamp is a running
    maximum over the whole log in ``seq`` order, computed across range partitions.
    """
    from nightload.functions.sequence import running_max
    log = tables(spark, tables_dir).cliente_cambios.select("seq", "IdCliente", "op", "changed_at")
    entries = log.dropDuplicates(["seq"])
    marked = running_max(entries, [F.col("seq").asc()], "changed_at", "latest_before")
    return (marked.where(F.col("changed_at") < F.col("latest_before"))
                  .select("seq", "IdCliente", "op", "changed_at", "latest_before",
                          F.timestamp_diff("SECOND", F.col("changed_at"), F.col("latest_before"))
                           .alias("seconds_late")))


SALE_CUSTOMER_VERSIONS_SQL = f"""
WITH {ACCEPTED_NEW_SALES_CTE},
sales AS (
    SELECT IdVenta, Fecha, IdCliente FROM venta
    UNION ALL SELECT IdVenta, Fecha, IdCliente FROM accepted
),
numbered AS (SELECT row_number() OVER () AS n, * FROM sales),
versions AS (
    SELECT h.*, l.changed_at::DATE AS valid_from FROM ({CUSTOMER_HISTORY_SQL}) h
    LEFT JOIN (SELECT DISTINCT seq, changed_at FROM cliente_cambios) l ON l.seq = h.seq_from
)
SELECT s.IdVenta, s.Fecha, s.IdCliente, v.version, v.deleted, v.IdLocalidad, v.Marca_Baja
FROM numbered s LEFT JOIN versions v
    ON v.IdCliente = s.IdCliente AND (v.seq_from IS NULL OR v.valid_from <= s.Fecha)
QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY v.version DESC NULLS LAST) = 1
"""


def sale_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale, today's included, with the version of its customer that held on the sale date."""
    t, columns = tables(spark, tables_dir), ["IdVenta", "Fecha", "IdCliente"]
    sales = t.venta.select(*columns).unionByName(load_new_sales_job(spark, tables_dir).select(*columns))
    versions = changes.dated_versions(changes.customer_history(t.cliente, t.cliente_cambios), t.cliente_cambios)
    return changes.version_on_day(sales, versions, "Fecha", ["version", "deleted", "IdLocalidad", "Marca_Baja"])
