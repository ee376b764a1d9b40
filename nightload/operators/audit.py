"""Audit trails: what row triggers would log, computed as set operations on a write.

Each function reads the rows (or old/new pairs) of one write and returns log rows.
User and time come from the run, fixed once by the caller, so logs are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from nightload.functions.sequence import consecutive_ids
from nightload.run import RunInfo


def audit_inserts(inserted: DataFrame, cols: list[str], run: RunInfo,
                  user_col: str = "usuario", ts_col: str = "fechaModificacion") -> DataFrame:
    """One log row per inserted row: the chosen columns, the run user and time."""
    return inserted.select(*cols, F.lit(run.user).alias(user_col),
                           F.lit(run.ts).cast("timestamp_ntz").alias(ts_col))


def any_total_order(df: DataFrame) -> list[Column]:
    """A total order over all columns, spread evenly (hash first) for range partitioning."""
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(*cols).asc(), *[c.asc_nulls_last() for c in cols]]


def running_row_count(before_rows, inserted: DataFrame, run: RunInfo,
                      order: list[Column] | None = None, ts: Column | None = None,
                      first_id: int = 1) -> DataFrame:
    """Table size after each inserted row: n rows onto b rows log b+1 .. b+n.

    Without ``order`` and ``ts`` the log says nothing of single rows, so the rows are only
    counted, not sorted.

    ``before_rows`` is the size of the table before the inserts (an int or a scalar
    Column). ``order`` fixes which row is logged first (any total order by default);
    ``ts`` overrides the log time per row (default: the run time); ids start at
    ``first_id`` (to continue an existing log).
    """
    if order is None and ts is None:
        numbered = inserted.sparkSession.range(first_id, first_id + inserted.count()).toDF("id_registro")
    else:
        numbered = consecutive_ids(inserted, order or any_total_order(inserted), "id_registro", start=first_id)
    before = before_rows if isinstance(before_rows, Column) else F.lit(before_rows)
    stamp = ts if ts is not None else F.lit(run.ts).cast("timestamp_ntz")
    return numbered.select(
        "id_registro",
        (before.cast("long") + F.col("id_registro") - F.lit(first_id - 1)).alias("cantidadRegistros"),
        F.lit(run.user).alias("usuario"),
        stamp.cast("timestamp_ntz").alias("fecha_hora"))


def count_log_by_day(log: DataFrame, ts_col: str = "fecha_hora", id_col: str = "id_registro",
                     count_col: str = "cantidadRegistros") -> DataFrame:
    """Rows logged per day and the table size after the day's last logged insert."""
    return (log.groupBy(F.to_date(ts_col).alias("dia"))
               .agg(F.count(F.lit(1)).alias("rows_logged"),
                    F.max_by(count_col, id_col).cast("long").alias("closing_count")))


def daily_closing_counts(before_rows: Column, inserted: DataFrame, day_col: str) -> DataFrame:
    """What ``count_log_by_day`` says of rows inserted in the order of their days, without a log entry for each.

    The rows are counted per day; the running sum is over one row per day.
    """
    daily = inserted.groupBy(F.col(day_col).alias("dia")).agg(F.count(F.lit(1)).alias("rows_logged"))
    so_far = F.sum("rows_logged").over(Window.orderBy("dia"))
    return daily.select("dia", "rows_logged", (before_rows + so_far).cast("long").alias("closing_count"))


def table_row_counts(named_tables: list[tuple[str, DataFrame]], run: RunInfo, first_id: int = 1) -> DataFrame:
    """One (id, table, time, rows) log row per table, ids from ``first_id`` in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("cantidadRegistros"))
               .select(F.lit(i).cast("long").alias("id_registro"), F.lit(name).alias("tabla"),
                       F.lit(run.ts).cast("timestamp_ntz").alias("fecha_hora"), "cantidadRegistros")
             for i, (name, df) in enumerate(named_tables, start=first_id)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]
                 ) -> tuple[DataFrame, DataFrame]:
    """Apply ``assignments`` to rows meeting ``cond``: returns (new state, changes).

    Rows whose condition is null are unchanged. ``changes`` has one row per matched
    row, changed or not (as an update trigger fires), with ``old`` and ``new`` structs.
    """
    hit = F.coalesce(cond, F.lit(False))
    new_cols = {c: F.when(hit, v).otherwise(F.col(c)).cast(df.schema[c].dataType)
                for c, v in assignments.items()}
    state = df.withColumns(new_cols)
    matched = df.where(hit)
    changes = matched.select(
        F.struct(*[F.col(c) for c in df.columns]).alias("old"),
        F.struct(*[(assignments[c].cast(df.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
                   for c in df.columns]).alias("new"))
    return state, changes


def audit_updates(changes: DataFrame, cols: list[str], run: RunInfo,
                  user_col: str = "usuario", ts_col: str = "fechaModificacion") -> DataFrame:
    """Old values of each updated row, with user and time."""
    return changes.select(*[F.col(f"old.{c}").alias(c) for c in cols],
                          F.lit(run.user).alias(user_col),
                          F.lit(run.ts).cast("timestamp_ntz").alias(ts_col))


def audit_old_new(changes: DataFrame, same: list[str], pairs: list[str], run: RunInfo,
                  user_col: str = "usuario", ts_col: str = "fechaModificacion") -> DataFrame:
    """Old and new values side by side (``<c>_old``, ``<c>_new``) per updated row."""
    side = []
    for c in pairs:
        side += [F.col(f"old.{c}").alias(f"{c}_old"), F.col(f"new.{c}").alias(f"{c}_new")]
    return changes.select(*[F.col(f"old.{c}").alias(c) for c in same], *side,
                          F.lit(run.user).alias(user_col),
                          F.lit(run.ts).cast("timestamp_ntz").alias(ts_col))


def audit_deletes(df: DataFrame, cond: Column, run: RunInfo, user_col: str = "usuario",
                  ts_col: str = "fecha_baja") -> tuple[DataFrame, DataFrame]:
    """Remove rows meeting ``cond`` and log them: returns (remaining state, log).

    A row whose condition is null stays. The two outputs are complementary filters.
    """
    hit = F.coalesce(cond, F.lit(False))
    remaining = df.where(~hit)
    log = df.where(hit).select("*", F.lit(run.user).alias(user_col),
                               F.lit(run.ts).cast("timestamp_ntz").alias(ts_col))
    return remaining, log


def audit_messages(inserted: DataFrame, prefix: str, key: str, parts: list[str], run: RunInfo,
                   first_id: int = 1) -> DataFrame:
    """A numbered text message per inserted row: prefix, key and parts, no separators.

    A null part counts as empty text. Messages are numbered from ``first_id`` in ascending key.
    """
    text = F.concat(F.lit(prefix), F.col(key).cast("string"),
                    *[F.coalesce(F.col(p), F.lit("")) for p in parts])
    msgs = inserted.select(F.col(key), text.alias("descripcion"))
    numbered = consecutive_ids(msgs, [F.col(key).asc_nulls_last()], "idAuditoria", start=first_id)
    return numbered.select("idAuditoria", "descripcion",
                           F.lit(run.ts).cast("timestamp_ntz").alias("fecha_y_hora"),
                           F.lit(run.user).alias("usuario"))
