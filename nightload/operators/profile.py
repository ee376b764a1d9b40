"""Table profiling: column statistics, frequencies, keys, references and dependencies.

Everything is a grouped aggregation (partially aggregated before each shuffle) so a
hot value never lands whole in one task. Exact quantiles use a distributed running
count over the distinct values instead of collecting a column into one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from nightload.functions.sequence import running_sum

PROFILE_SCHEMA_COLUMNS = ["column_name", "rows", "nulls", "min_value", "max_value", "mean",
                          "p25", "p50", "p75"]
QUARTILES = (("p25", "0.25"), ("p50", "0.50"), ("p75", "0.75"))


def long_values(df: DataFrame, cols: list[str], dtype: str = "double",
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One (column name, value) row per cell of ``cols`` (values cast to ``dtype``)."""
    typed = df.select(*[F.col(c).cast(dtype).alias(c) for c in cols])
    return typed.unpivot([], cols, name_col, value_col)


def basic_stats(values: DataFrame) -> DataFrame:
    """rows, nulls, min, max and mean per column of a (column_name, value) frame."""
    v = F.col("value")
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean"))


def exact_quantiles(values: DataFrame, quantiles=QUARTILES) -> DataFrame:
    """Per column, the smallest value v with at least q of the non-null values <= v.

    Distinct values are counted (one aggregate), then a running count over them is
    computed with range partitioning; the q-quantile is the first value whose running
    count reaches ceil(q * n), with q held as an exact decimal.
    """
    counts = (values.where(F.col("value").isNotNull())
                    .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w")))
    cum = running_sum(counts, ["column_name"], [F.col("value").asc()], "_w", "_cum")
    totals = counts.groupBy("column_name").agg(F.sum("_w").alias("_n"))
    j = cum.join(F.broadcast(totals), "column_name")
    aggs = []
    for name, q in quantiles:
        target = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(q).cast("decimal(10,4)"))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col("value"))).alias(name))
    return j.groupBy("column_name").agg(*aggs)


def profile_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact profile of numeric columns: counts, nulls, min, max, mean and quartiles."""
    values = long_values(df, cols)
    # An empty table still has its columns, with 0 rows.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    stats = names.join(basic_stats(values), "column_name", "left").fillna(0, ["rows", "nulls"])
    return (stats.join(exact_quantiles(values), "column_name", "left")
            .select(*PROFILE_SCHEMA_COLUMNS))


def profile_columns_approx(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Profile with exact counts, extremes and mean but approximate quartiles.

    ``values`` is a (column_name, value) frame (see ``long_values``). Quartiles come
    from mergeable quantile summaries: rank error at most n / ``accuracy``.
    """
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (values.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("nulls"),
                F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean"),
                q.alias("_q"))
            .select("column_name", "rows", "nulls", "min_value", "max_value", "mean",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def value_frequencies(df: DataFrame, cols: list[str], low: float = 0.0001,
                      high: float = 0.05) -> DataFrame:
    """Rows and share per (column, value); 'rare' below ``low``, 'common' above ``high``."""
    values = long_values(df, cols, "string")
    total = df.agg(F.count(F.lit(1))).scalar()
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / total
    return freq.select("column_name", "value", "rows", share.alias("share"),
                       F.when(share < low, F.lit("rare")).when(share > high, F.lit("common"))
                        .alias("mark"))


def key_candidate(tbl: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Whether ``cols`` identify the rows of ``df``: rows, null rows, distinct values."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_rows"),
                   F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_values"))
              .select(F.lit(tbl).alias("tbl"), F.lit(",".join(cols)).alias("cols"),
                      "rows", "null_rows", "distinct_values",
                      ((F.col("null_rows") == 0) & (F.col("distinct_values") == F.col("rows")))
                      .alias("is_key")))


def foreign_key_candidate(child_name: str, child: DataFrame, child_col: str,
                          parent_name: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Share of the distinct non-null child values found among the parent values."""
    values = child.select(F.col(child_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    parents = (parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull())
                     .distinct().withColumn("_hit", F.lit(1)))
    j = values.join(parents, "_v", "left")
    return (j.agg(F.count(F.lit(1)).alias("child_values"), F.count("_hit").alias("matched"))
             .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                     "child_values", "matched",
                     F.when(F.col("child_values") > 0, F.col("matched") / F.col("child_values"))
                      .alias("share")))


def functional_dependency(tbl: str, df: DataFrame, lhs: list[str], rhs: list[str]) -> DataFrame:
    """Whether ``lhs`` determines ``rhs``: groups and groups with several rhs values.

    Rows with a null in ``lhs`` are ignored; a null in ``rhs`` is a value of its own.
    """
    keep = F.lit(True)
    for c in lhs:
        keep = keep & F.col(c).isNotNull()
    pairs = df.where(keep).groupBy(*lhs, *rhs).agg(F.count(F.lit(1)).alias("_n"))
    per_lhs = pairs.groupBy(*lhs).agg(F.count(F.lit(1)).alias("_b"))
    return (per_lhs.agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("_b") > 1).alias("violations"))
                   .select(F.lit(tbl).alias("tbl"), F.lit(",".join(lhs)).alias("lhs"),
                           F.lit(",".join(rhs)).alias("rhs"), "groups", "violations",
                           (F.col("violations") == 0).alias("holds")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def value_pattern(value: Column) -> Column:
    """The form of a text: each run of letters as ``a``, each digit as ``9``, everything else as it is."""
    return F.regexp_replace(F.regexp_replace(value, r"[\p{L}\p{M}]+", "a"), r"\p{Nd}", "9")


def value_patterns(df: DataFrame) -> DataFrame:
    """How often each pattern occurs in each text column of ``df``, with its share and first value.

    All columns are profiled in one pass. Values are counted before they are shuffled, so a pattern that
    most rows share costs one partial row per task.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    values = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names])).alias("v"))
    counts = (values.select("v.*", value_pattern(F.col("v.value")).alias("pattern")).groupBy("column_name", "pattern")
              .agg(F.count("*").alias("rows"), F.min("value").alias("example")))
    return counts.select("column_name", "pattern", "rows", (F.col("rows") / df.agg(F.count("*")).scalar()).alias("share"), "example")
