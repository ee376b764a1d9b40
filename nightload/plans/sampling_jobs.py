"""Synthetic-sales jobs: a sampled day of sales and the size of a larger sample."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession

from nightload.operators import sampling
from nightload.plans.common import tables

SAMPLE_DAY = dt.date(2021, 1, 1)
# Rate that yields a handful of sales per day at the warehouse's size, and the row cap.
DAY_SAMPLE_RATE = 0.0000007
DAY_SAMPLE_ROWS = 30
# Rate of the larger sample that is only counted.
COUNT_SAMPLE_RATE = 0.003


def sample_day_sales(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Up to 30 random synthetic sales for one day, for testing the daily load.

    Every call draws other sales, unless ``seed`` is given.
    """
    t = tables(spark, tables_dir)
    seed = random.randrange(2**31) if seed is None else seed
    return sampling.sample_day_sales(t.cliente, t.producto, t.empleado, SAMPLE_DAY,
                                     DAY_SAMPLE_RATE, seed, DAY_SAMPLE_ROWS)


def sample_size(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """How many customer x product x employee triples a 0.3 % Bernoulli sample keeps."""
    t = tables(spark, tables_dir)
    return sampling.sample_size(t.cliente, t.producto, t.empleado, COUNT_SAMPLE_RATE, seed)
