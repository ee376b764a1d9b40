"""Change capture: replaying an extracted change log and keeping customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from nightload.functions.sequence import rank_within

# Value columns carried by each change-log entry.
LOG_VALUES = ["Nombre_Y_Apellido", "Domicilio", "Telefono", "Edad", "IdLocalidad", "Marca_Baja"]
STATE_COLUMNS = ["IdCliente", *LOG_VALUES, "Fecha_Ultima_Modificacion", "Usuario_Ultima_Modificacion"]
HISTORY_COLUMNS = ["IdCliente", "version", "seq_from", "seq_to", "is_current", "deleted", *LOG_VALUES]


def latest_entries(log: DataFrame, key: str = "IdCliente", seq: str = "seq") -> DataFrame:
    """The entry with the largest ``seq`` per key, as columns ``seq``, ``op`` and values.

    ``max_by`` is partially aggregated before the shuffle, so a key with a large share
    of the log never gathers in one task; repeated entries (same seq) are identical, so
    they do not change the winner, whatever the storage order.
    """
    entry = F.struct(F.col(seq).alias("seq"), "op", "changed_at", "usuario", *LOG_VALUES)
    return (log.groupBy(key).agg(F.max_by(entry, seq).alias("e"))
               .select(key, "e.*"))


def entry_as_state(entries: DataFrame, key: str = "IdCliente", keep: tuple[str, ...] = ()) -> DataFrame:
    """Log entries in the shape of customer state rows (plus the ``keep`` columns)."""
    return entries.select(key, *LOG_VALUES,
                          F.to_date("changed_at").alias("Fecha_Ultima_Modificacion"),
                          F.col("usuario").alias("Usuario_Ultima_Modificacion"), *keep)


def apply_change_log(snapshot: DataFrame, log: DataFrame, key: str = "IdCliente",
                     seq: str = "seq") -> DataFrame:
    """Current state: the snapshot with each key's latest log entry applied.

    'D' removes the key; 'I' and 'U' replace the values (nulls included) and stamp
    the modification date and user; keys without entries keep their snapshot row.
    """
    latest = latest_entries(log, key, seq)
    upd = entry_as_state(latest, key, ("op",)).withColumnRenamed("op", "_op")
    snap = snapshot.select(*STATE_COLUMNS)
    s = snap.select(F.col(key).alias("_ks"), *[F.col(c).alias("s_" + c) for c in STATE_COLUMNS[1:]])
    u = upd.select(F.col(key).alias("_ku"), "_op", *[F.col(c).alias("u_" + c) for c in STATE_COLUMNS[1:]])
    j = s.join(u, F.col("_ks") == F.col("_ku"), "full_outer")
    has_entry = F.col("_ku").isNotNull()
    out = [F.coalesce(F.col("_ks"), F.col("_ku")).alias(key)]
    out += [F.when(has_entry, F.col("u_" + c)).otherwise(F.col("s_" + c)).alias(c) for c in STATE_COLUMNS[1:]]
    return j.where(~has_entry | (F.col("_op") != "D")).select(*out)


def initial_history(snapshot: DataFrame, key: str = "IdCliente") -> DataFrame:
    """A history table holding each snapshot row as version 1 (no log position yet)."""
    return snapshot.select(key, F.lit(1).alias("version"), F.lit(None).cast("long").alias("seq_from"),
                           F.lit(None).cast("long").alias("seq_to"), F.lit(True).alias("is_current"),
                           F.lit(False).alias("deleted"), *LOG_VALUES)


def keep_history(history: DataFrame, log: DataFrame, key: str = "IdCliente",
                 seq: str = "seq") -> DataFrame:
    """Add the versions of new log entries to a history table, closing superseded ones.

    Customers without new entries keep their rows untouched. For the others, their
    existing versions and the new entries (a redelivered entry counts once, and a late
    one is placed by its log position) are ranked again by position: ``version``
    numbers them, ``seq_to`` is the next version's ``seq_from`` and only the last is
    current. Delete entries become versions with ``deleted`` set and null values.
    Ranking is range-partitioned, so one customer with a huge log spans several tasks.
    """
    is_delete = F.col("op") == "D"
    entries = log.dropDuplicates([seq]).select(
        key, F.col(seq).cast("long").alias("seq_from"), is_delete.alias("deleted"),
        *[F.when(is_delete, F.lit(None).cast(log.schema[c].dataType)).otherwise(F.col(c)).alias(c)
          for c in LOG_VALUES])
    touched = entries.select(key).distinct()
    kept = history.join(touched, key, "left_anti")
    earlier = history.join(touched, key, "left_semi").select(key, "seq_from", "deleted", *LOG_VALUES)
    merged = earlier.unionByName(entries).dropDuplicates([key, "seq_from"])
    ranked = rank_within(merged, [key], "seq_from", "version", "seq_to")
    rebuilt = ranked.select(key, "version", "seq_from", "seq_to",
                            F.col("seq_to").isNull().alias("is_current"), "deleted", *LOG_VALUES)
    return kept.select(*HISTORY_COLUMNS).unionByName(rebuilt.select(*HISTORY_COLUMNS))


def customer_history(snapshot: DataFrame, log: DataFrame, key: str = "IdCliente",
                     seq: str = "seq") -> DataFrame:
    """Every version of each customer with its validity range in log positions.

    Version 1 is the snapshot row (``seq_from`` null); then one version per distinct
    log entry in ascending ``seq``. ``seq_to`` is the next version's ``seq_from``.
    """
    return keep_history(initial_history(snapshot, key), log, key, seq)


def dated_versions(history: DataFrame, log: DataFrame, key: str = "IdCliente", seq: str = "seq") -> DataFrame:
    """A history's versions with ``valid_from``, the day of their log entry; null, the beginning, for snapshot rows.

    Versions whose log entry has no stamp are left out, as they hold on no known day.
    """
    stamps = log.dropDuplicates([seq]).select(key, F.col(seq).cast("long").alias("seq_from"),
                                              F.to_date("changed_at").alias("valid_from"))
    return history.join(stamps, [key, "seq_from"], "left").where("seq_from IS NULL OR valid_from IS NOT NULL")


def version_on_day(rows: DataFrame, versions: DataFrame, day: str, carry: list[str], key: str = "IdCliente") -> DataFrame:
    """``rows`` with the columns ``carry`` of the version of their key that held on ``day``.

    That is the highest ``version`` whose ``valid_from`` is on or before the day, so a late entry with
    an early stamp counts from its stamp on. The columns are null without such a version, key or day.

    The answer depends on key and day only. It is worked out once for each pair that occurs, after
    reducing the versions to the highest of each day, so a key never has more rows to order than
    there are days, however many rows and versions it has.
    """
    version = F.struct(F.col("version").alias("number"), F.struct(*carry).alias("values"))
    starts = (versions.where(F.col(key).isNotNull()).groupBy(key, F.col("valid_from").alias(day))
              .agg(F.max_by(version, "version").alias("held")))
    asked = (rows.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
             .select(key, day, F.lit(None).cast(starts.schema["held"].dataType).alias("held")))
    until = Window.partitionBy(key).orderBy(F.col(day).asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = (starts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
            .withColumn("held", F.max_by("held", "held.number").over(until)).where("asked").select(key, day, "held"))
    return rows.join(held, [key, day], "left").select(*[F.col(c) for c in rows.columns], *[F.col(f"held.values.{c}") for c in carry])


def diff_as_change_log(old: DataFrame, new: DataFrame, run, key: str = "IdCliente",
                       first_seq: int = 1) -> DataFrame:
    """Change-log entries that turn snapshot ``old`` into snapshot ``new``.

    One entry per key inserted ('I'), deleted ('D') or changed in any replayed column
    ('U'; comparison is exact and null-safe), carrying the new values, the new
    modification date as ``changed_at`` and user as ``usuario`` (the run's for
    deletes). Entries get consecutive ``seq`` from ``first_seq`` in key order, so
    ``apply_change_log(old, diff_as_change_log(old, new))`` rebuilds ``new``.
    """
    from nightload.functions.sequence import consecutive_ids
    cols = STATE_COLUMNS[1:]
    o = old.select(F.col(key).alias("_ko"), *[F.col(c).alias("o_" + c) for c in cols])
    n = new.select(F.col(key).alias("_kn"), *[F.col(c).alias("n_" + c) for c in cols])
    j = o.join(n, F.col("_ko") == F.col("_kn"), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("o_" + c).eqNullSafe(F.col("n_" + c))
    op = (F.when(F.col("_ko").isNull(), F.lit("I"))
           .when(F.col("_kn").isNull(), F.lit("D"))
           .when(~same, F.lit("U")))
    deleted = F.col("_kn").isNull()
    entries = j.select(
        F.coalesce(F.col("_ko"), F.col("_kn")).alias(key), op.alias("op"),
        F.when(deleted, F.lit(run.ts)).otherwise(F.col("n_Fecha_Ultima_Modificacion"))
         .cast("timestamp_ntz").alias("changed_at"),
        *[F.col("n_" + c).alias(c) for c in LOG_VALUES],
        F.when(deleted, F.lit(run.user)).otherwise(F.col("n_Usuario_Ultima_Modificacion")).alias("usuario"),
    ).where(F.col("op").isNotNull())
    numbered = consecutive_ids(entries, [F.col(key).asc()], "seq", start=first_seq)
    return numbered.select("seq", key, "op", "changed_at", *LOG_VALUES, "usuario")
