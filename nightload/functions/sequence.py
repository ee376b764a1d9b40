"""Consecutive numbering and running sums without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Both helpers here instead

1. range-partition the rows on the ordering (equal keys land in the same partition),
2. sort within each partition and take each row's position inside its partition,
3. checkpoint, so the partition assignment is fixed even if a task is recomputed,
4. add to each row the total of all earlier partitions, computed from a table with
   one row per partition (small by construction, so it is broadcast).

The work is spread over all partitions; only per-partition totals meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from nightload.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return local.checkpoint(eager=True)


def consecutive_ids(df: DataFrame, order: list[Column], id_col: str = "id",
                    start=1, partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start+1, ...`` following ``order``.

    ``order`` must be sort expressions (``F.col(c).asc_nulls_last()`` and so on).
    Rows equal in every ordering column take consecutive ids in any order among
    themselves; the rest of their columns spreads them over several partitions. ``start`` may be a literal or a scalar Column (e.g. the last stored
    id plus one). The new column is placed first.
    """
    local = _ranged(df, [*order, F.xxhash64(*df.columns).asc()], partitions)
    return _numbered(local, df.columns, id_col, start)


def row_ids(df: DataFrame, id_col: str = "id", start=1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in any order, without sorting or shuffling them."""
    ensure_checkpoint_dir(df.sparkSession)
    local = df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    return _numbered(local, df.columns, id_col, start)


def _numbered(local: DataFrame, cols: list[str], id_col: str, start) -> DataFrame:
    """Ids from each row's place in its partition and the sizes of the partitions before it."""
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_pid")
                 .select((start_col.cast("long") + F.col("_off") + pos).alias(id_col), *cols))


def running_sum(df: DataFrame, group: list[str], order: list[Column], weight: str,
                out_col: str, partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``weight`` within each ``group`` following ``order``.

    A hot group is split across several range partitions; each partition sums its own
    rows and adds the totals of the group's earlier partitions.
    """
    cols = df.columns
    local = _ranged(df, [*[F.col(g).asc() for g in group], *order], partitions)
    within = (Window.partitionBy("_pid", *group).orderBy("_mid")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = local.withColumn("_cum", F.sum(weight).over(within))
    totals = local.groupBy("_pid", *group).agg(F.sum(weight).alias("_tot"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group])
                 .select(*cols, (F.col("_off") + F.col("_cum")).alias(out_col)))


def rank_within(df: DataFrame, group: list[str], order_col: str, rank_col: str = "_rank",
                next_col: str = "_next", partitions: int | None = None) -> DataFrame:
    """1-based rank of each row within its group by ``order_col`` (nulls first), and the
    next row's ``order_col`` value (null for the group's last row).

    Like ``running_sum``, a hot group is spread over several range partitions: each
    partition ranks its own slice, and a per-(partition, group) table supplies the
    offset and the first value of the group's next slice.
    """
    cols = df.columns
    local = _ranged(df, [*[F.col(g).asc() for g in group], F.col(order_col).asc_nulls_first()],
                    partitions)
    within = Window.partitionBy("_pid", *group).orderBy("_mid")
    local = (local.withColumn("_r", F.row_number().over(within))
                  .withColumn("_nx", F.lead(order_col).over(within))
                  .withColumn("_is_last", F.lead("_mid").over(within).isNull()))
    chunks = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"),
                                               F.min_by(order_col, "_mid").alias("_first"))
    across = Window.partitionBy(*group).orderBy("_pid")
    chunks = chunks.select(
        "_pid", *group,
        F.coalesce(F.sum("_c").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lead("_first").over(across).alias("_next_first"),
        F.lead("_pid").over(across).isNotNull().alias("_has_next"))
    j = local.join(chunks, ["_pid", *group])
    nxt = F.when(F.col("_is_last"), F.when(F.col("_has_next"), F.col("_next_first"))).otherwise(F.col("_nx"))
    return j.select(*cols, (F.col("_off") + F.col("_r")).cast("int").alias(rank_col), nxt.alias(next_col))


def running_max(df: DataFrame, order: list[Column], value: str, out_col: str,
                exclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Largest ``value`` among the rows before each row in ``order`` (or up to it with
    ``exclusive=False``), over the whole frame.

    Each range partition computes its own running maximum; the maximum of all earlier
    partitions comes from a table with one row per partition (broadcast).
    """
    cols = df.columns
    local = _ranged(df, order, partitions)
    frame_end = -1 if exclusive else Window.currentRow
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, frame_end)
    local = local.withColumn("_m", F.max(value).over(within))
    totals = local.groupBy("_pid").agg(F.max(value).alias("_pm"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.max("_pm").over(earlier).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .select(*cols, F.greatest(F.col("_off"), F.col("_m")).alias(out_col)))
