"""Small general-purpose steps used when preparing and inspecting tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from nightload.functions.dates import year_range


def reshape(df: DataFrame, add: dict[str, Column] | None = None, drop: list[str] | None = None,
            order: list[str] | None = None) -> DataFrame:
    """Add columns (e.g. defaults), drop used or spare ones, and put columns in order."""
    out = df.withColumns(add or {})
    if drop:
        out = out.drop(*drop)
    if order:
        out = out.select(*order)
    return out


def filter_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows of one calendar year, as a date range so it reaches the Parquet scan."""
    return df.where(year_range(col, year))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (a null value matches nothing)."""
    return df.where(F.col(col) == F.lit(value))


def row_count(df: DataFrame, out_col: str = "total") -> DataFrame:
    """One row with the number of rows, rows with null columns included."""
    return df.agg(F.count(F.lit(1)).alias(out_col))
