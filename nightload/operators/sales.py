"""Incremental sales load: pick unseen feed lines, repair them, screen outliers.

The load keeps the order of the original process, because it changes results:
new lines are chosen by key first, prices are imputed before the statistics, the
statistics cover only today's accepted lines, quarantine rows keep the raw employee
code, and the employee key is composed last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from nightload.functions.numbers import (
    parse_price, parse_quantity, price_ok, quantity_missing, quantity_ok,
)
from nightload.session import checkpointed, stored
from nightload.sources.schemas import MONEY

FEED_COLUMNS = ["IdVenta", "Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdSucursal",
                "IdEmpleado", "IdProducto", "Precio", "Cantidad"]
LOADED_COLUMNS = ["IdVenta", "Fecha", "Fecha_Entrega", "IdCanal", "IdCliente", "IdSucursal",
                  "IdEmpleado", "IdProducto", "Precio", "Cantidad", "Outlier"]
QUARANTINE_COLUMNS = ["IdVenta", "Fecha", "Fecha_Entrega", "IdCliente", "IdSucursal",
                      "IdEmpleado", "IdProducto", "Precio", "Cantidad", "Motivo"]

# Quarantine reason codes.
REASON_MISSING_QTY = 1
REASON_QTY_OUTLIER = 2
REASON_PRICE_OUTLIER = 3

# Standard deviations beyond the mean that make a value an outlier, and the group
# size at or below which only negative values are screened (with n values the
# largest possible z-score is sqrt(n - 1), so small groups cannot exceed 3 sigma).
SIGMA_K = 3
MIN_ROWS_FOR_SIGMA = 10

# Multiplier that places the branch in front of the raw employee code.
EMPLOYEE_KEY_BASE = 1_000_000


def new_rows(feed: DataFrame, loaded: DataFrame, key: str = "IdVenta") -> DataFrame:
    """Feed lines whose ``key`` is null or absent from ``loaded``; repeats all kept.

    A left anti-join, not ``NOT IN``: one null key in ``loaded`` would make
    ``NOT IN`` return nothing. Lines with a null key bypass the join, so however
    many there are they never pile up in the single shuffle partition of the null key.
    """
    known = loaded.select(key).where(F.col(key).isNotNull())
    keyed = feed.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return keyed.unionByName(feed.where(F.col(key).isNull()))


def new_rows_of_batch(batch: DataFrame, loaded: DataFrame, key: str = "IdVenta") -> DataFrame:
    """``new_rows`` for a small batch against a large history.

    The batch's distinct keys are looked up in the history with a semi-join whose
    small side (the batch keys) the planner broadcasts, so the history is only
    scanned, never shuffled; the anti-join is then between two batch-sized frames. For a
    large batch the keys found stay in the order of the first join, which the second one needs.
    """
    keyed = batch.where(F.col(key).isNotNull())
    batch_keys = keyed.select(key).distinct()
    seen = loaded.select(key).where(F.col(key).isNotNull()).join(batch_keys, key, "left_semi")
    return keyed.join(seen, key, "left_anti").unionByName(batch.where(F.col(key).isNull()))


def repair_prices(lines: DataFrame, products: DataFrame, price_col: str = "Precio",
                  product_col: str = "IdProducto") -> DataFrame:
    """Retype text prices and impute zero prices from the product catalogue.

    Adds ``Precio_raw`` (the text), ``price_ok`` (parseable), ``imputed`` (the
    catalogue price was taken) and replaces ``Precio`` by decimal(15,3): blank is 0,
    a zero takes the catalogue price when the product has a non-null one.
    """
    catalogue = (products.select(F.col(product_col).alias("_pid"), F.col(price_col).alias("_cat_price"))
                         .where(F.col("_cat_price").isNotNull()))
    parsed = (lines.withColumn("Precio_raw", F.col(price_col))
                   .withColumn("price_ok", price_ok(price_col))
                   .withColumn(price_col, parse_price(price_col)))
    joined = parsed.join(catalogue, parsed[product_col] == catalogue["_pid"], "left")
    imputed = (F.col(price_col) == 0) & F.col("_cat_price").isNotNull()
    return (joined.withColumn("imputed", F.coalesce(imputed, F.lit(False)))
                  .withColumn(price_col, F.when(F.col("imputed"), F.col("_cat_price"))
                                          .otherwise(F.col(price_col)).cast(MONEY))
                  .drop("_pid", "_cat_price"))


def repair_quantities(lines: DataFrame, qty_col: str = "Cantidad") -> DataFrame:
    """Adds ``qty_missing`` and ``qty_ok`` and retypes quantity (missing becomes 1)."""
    return (lines.withColumn("qty_missing", quantity_missing(qty_col))
                 .withColumn("qty_ok", quantity_ok(qty_col))
                 .withColumn(qty_col, parse_quantity(qty_col)))


def group_stats(df: DataFrame, key: str = "IdProducto",
                measures: tuple[str, ...] = ("Cantidad", "Precio"), by: tuple[str, ...] = ()) -> DataFrame:
    """Row count, mean and population standard deviation of each measure per key.

    One hash aggregate for all measures; partial aggregation before the shuffle keeps
    a hot key (one product on a large share of rows) from landing in one task.
    Rows with a null key are left out. ``by`` adds grouping columns (e.g. the day).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.avg(v).alias(f"{m}_mean"), F.stddev_pop(v).alias(f"{m}_std")]
    return df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(*aggs)


def outlier_condition(value: Column, mean: Column, std: Column, n: Column,
                      k: int = SIGMA_K, min_rows: int = MIN_ROWS_FOR_SIGMA) -> Column:
    """Negative, or (for groups larger than ``min_rows``) strictly beyond mean +- k sigma.

    Only rows that found their group's statistics (``n`` not null) are screened.
    """
    v = value.cast("double")
    beyond = (v > mean + F.lit(k) * std) | (v < mean - F.lit(k) * std)
    screened = (v < 0) | ((n > F.lit(min_rows)) & beyond)
    return n.isNotNull() & F.coalesce(screened, F.lit(False))


def screen_outliers(df: DataFrame, key: str = "IdProducto",
                    measures: tuple[str, ...] = ("Cantidad", "Precio"), by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<measure>_outlier`` flags computed against per-key statistics of ``df``.

    Statistics are aggregated, stored and joined back on the key. Their size is known by
    then, so the planner broadcasts them when they are small: the rows of a hot key are
    never gathered and sorted in one task. A null key is never flagged.
    ``by`` computes the statistics separately per value of those columns.
    """
    stats = stored(group_stats(df, key, measures, by))
    stats = stats.select(*[F.col(c).alias("_by_" + c) for c in by], F.col(key).alias("_k"),
                         *[c for c in stats.columns if c not in (key, *by)])
    cond = df[key] == stats["_k"]
    for c in by:
        cond = cond & (df[c] == stats["_by_" + c])
    joined = df.join(stats, cond, "left")
    for m in measures:
        joined = joined.withColumn(
            f"{m}_outlier",
            outlier_condition(F.col(m), F.col(f"{m}_mean"), F.col(f"{m}_std"), F.col("n")))
    drop = ["_k", "n", *["_by_" + c for c in by]] + [f"{m}_{s}" for m in measures for s in ("mean", "std")]
    return joined.drop(*drop)


def sale_outlier_flag(df: DataFrame, key: str = "IdVenta") -> DataFrame:
    """``Outlier`` = 0 when any row with the same non-null sale key has an outlier value.

    Only the keys of outlying rows are stored (few, by the nature of outliers) and
    joined back. The planner broadcasts them when they are small, so the sales themselves
    are not shuffled by key. A row without a key belongs to no
    sale, so it gets 1 even if its own values are outliers (they are still quarantined).
    """
    row_flag = F.col("Cantidad_outlier") | F.col("Precio_outlier")
    flagged_keys = stored(df.where(row_flag & F.col(key).isNotNull())
                            .select(F.col(key).alias("_flagged_key")).distinct()).withColumn("_key_flagged", F.lit(True))
    joined = df.join(flagged_keys, df[key] == flagged_keys["_flagged_key"], "left")
    any_outlier = F.coalesce(F.col("_key_flagged"), F.lit(False))
    return (joined.withColumn("Outlier", F.when(any_outlier, 0).otherwise(1).cast("tinyint"))
                  .drop("_flagged_key", "_key_flagged"))


def compose_employee_key(df: DataFrame, branch: str = "IdSucursal", code: str = "IdEmpleado",
                         base: int = EMPLOYEE_KEY_BASE) -> DataFrame:
    """``code = branch * base + code`` in 64-bit arithmetic (int overflows past branch 2147)."""
    return df.withColumn(code, F.col(branch).cast("long") * F.lit(base) + F.col(code).cast("long"))


@dataclass
class SalesLoad:
    """Outputs of one sales load, all lazy DataFrames over the same enriched lines."""

    enriched: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.enriched.where(F.col("price_ok") & F.col("qty_ok"))

    @property
    def rejected(self) -> DataFrame:
        """New lines that cannot be loaded, with their original text values."""
        reasons = F.filter(F.array(
            F.when(~F.col("price_ok"), F.lit("price_unparseable")),
            F.when(~F.col("qty_ok"), F.lit("qty_unparseable"))), lambda x: x.isNotNull())
        return (self.enriched.where(~(F.col("price_ok") & F.col("qty_ok")))
                    .select(*[c for c in FEED_COLUMNS if c not in ("Precio", "Cantidad")],
                            F.col("Precio_raw").alias("Precio"), F.col("Cantidad_raw").alias("Cantidad"),
                            reasons.alias("failed")))

    @property
    def loaded(self) -> DataFrame:
        """Rows appended to the sales fact table."""
        return compose_employee_key(self.accepted).select(*LOADED_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """One row per (accepted line, reason); raw employee code, no channel."""
        none = F.lit(None).cast("struct<Cantidad:int,Motivo:int>")
        reasons = F.array(*[F.when(cond, F.struct(quantity.cast("int").alias("Cantidad"), F.lit(reason).alias("Motivo"))).otherwise(none)
                            for cond, quantity, reason in (
                                (F.col("qty_missing"), F.lit(0), REASON_MISSING_QTY),
                                (F.col("Cantidad_outlier"), F.col("Cantidad"), REASON_QTY_OUTLIER),
                                (F.col("Precio_outlier"), F.col("Cantidad"), REASON_PRICE_OUTLIER))])
        keep = [c for c in QUARANTINE_COLUMNS if c not in ("Cantidad", "Motivo")]
        lines = self.accepted.select(*keep, F.explode(F.array_compact(reasons)).alias("reason"))
        return lines.select(*keep, "reason.*").select(*QUARANTINE_COLUMNS)


def repair_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price and quantity repair of feed lines (keeps the raw quantity text)."""
    lines = lines.withColumn("Cantidad_raw", F.col("Cantidad"))
    return repair_quantities(repair_prices(lines, products))


def screen_repaired(repaired: DataFrame, by: tuple[str, ...] = ()) -> SalesLoad:
    """Reject unparseable lines, screen the accepted ones and flag sales."""
    ok = F.col("price_ok") & F.col("qty_ok")
    accepted = screen_outliers(repaired.where(ok), by=by)
    rejected = (repaired.where(~ok)
                .withColumn("Cantidad_outlier", F.lit(False))
                .withColumn("Precio_outlier", F.lit(False)))
    flagged = sale_outlier_flag(accepted).unionByName(
        rejected.withColumn("Outlier", F.lit(None).cast("tinyint")))
    return SalesLoad(flagged)


def load_new_sales(feed: DataFrame, loaded: DataFrame, products: DataFrame,
                   materialize=checkpointed) -> SalesLoad:
    """Unseen feed lines, repaired and screened, ready to append.

    Steps: new lines by key; price retyped and imputed from the catalogue; quantity
    retyped (missing is 1); unparseable lines rejected; per-product mean and
    population deviation of quantity and price over today's accepted lines; outlier
    flags; sale-level ``Outlier``; employee key composed on the loaded rows only.
    ``materialize`` (by default a checkpoint; a job may write a staging table
    instead, or pass None) is applied to the repaired lines, which the statistics,
    the flagged keys and the rows all read: the anti-join against the loaded sales
    then runs once instead of once per use.
    """
    fresh = new_rows(feed.select(*FEED_COLUMNS), loaded)
    repaired = repair_lines(fresh, products)
    if materialize is not None:
        repaired = materialize(repaired)
    return screen_repaired(repaired)


def load_by_day(feed: DataFrame, loaded: DataFrame, products: DataFrame,
                day: str = "Fecha", key: str = "IdVenta", small_batch: bool = False,
                materialize=checkpointed) -> SalesLoad:
    """The sales load applied to each day's lines in ascending day order, in one pass.

    Equivalent to running ``load_new_sales`` once per day, oldest first, each run
    seeing the sales appended by the earlier ones: a key not yet loaded is new on
    every day up to the first day on which one of its lines is accepted, and only
    that day's lines append it. Statistics are computed per day. ``small_batch``
    looks the batch's keys up in a large ``loaded`` (see ``new_rows_of_batch``);
    ``materialize`` is applied to the repaired lines, which are read three times.
    """
    pick = new_rows_of_batch if small_batch else new_rows
    fresh = pick(feed.select(*FEED_COLUMNS), loaded, key)
    repaired = repair_lines(fresh, products)
    if materialize is not None:
        repaired = materialize(repaired)
    ok = F.col("price_ok") & F.col("qty_ok")
    first_ok = (repaired.where(ok & F.col(key).isNotNull()).groupBy(key)
                        .agg(F.min(day).alias("_first_ok")))
    keyed = repaired.where(F.col(key).isNotNull()).join(first_ok, key, "left")
    keyed = keyed.where(F.col("_first_ok").isNull() | (F.col(day) <= F.col("_first_ok"))).drop("_first_ok")
    lines = keyed.unionByName(repaired.where(F.col(key).isNull()))
    return screen_repaired(lines, by=(day,))
