"""SQL functions for users who query the warehouse with Spark SQL.

Each is a SQL-bodied temporary function, so Catalyst inlines it like any built-in
expression (no Python at run time).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Whole months from a start date to a reference date (2021-01-31 to 2021-02-28 is 0).
TENURE_MONTHS = """
CREATE OR REPLACE TEMPORARY FUNCTION tenure_months(start_date DATE, as_of DATE)
RETURNS INT
RETURN CAST(12 * (year(as_of) - year(start_date)) + (month(as_of) - month(start_date))
            - CASE WHEN day(as_of) < day(start_date) THEN 1 ELSE 0 END AS INT)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make the warehouse's SQL functions callable in this session."""
    spark.sql(TENURE_MONTHS)
