"""Loading sales by date ranges: overlapping ranges load no day twice, and missed days are found."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from nightload.plans.common import DEFAULT_RUN, RunInfo, output_dir, tables
from nightload.sources.schemas import SALES_FEED
from nightload.sources.sinks import append_run, earlier_runs, read_log

ASKED = StructType([StructField("fecha", DateType()), StructField("loads", BooleanType()), StructField("fills_gaps", BooleanType())])

LOAD_DATE_RANGES_SQL = """
WITH asked AS (
    SELECT c.fecha, r.run FROM calendario c
    JOIN (VALUES (1, 2015), (2, 2016), (3, 2017), (4, 2019), (5, 2020), (6, 2021)) r(run, y)
      ON c.fecha BETWEEN make_date(r.y - 1, 12, 31) AND make_date(r.y, 12, 31)
),
days AS (SELECT fecha FROM calendario WHERE fecha BETWEEN DATE '2014-12-31' AND DATE '2021-12-31')
SELECT d.fecha, (SELECT count(*) FROM asked a WHERE a.fecha = d.fecha)::INTEGER AS requests,
    coalesce((SELECT min(run) FROM asked a WHERE a.fecha = d.fecha), 7)::INTEGER AS run,
    (SELECT count(*) FROM venta_novedades v WHERE v.Fecha = d.fecha) AS lines
FROM days d
"""


def load_range(feed: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date, out_dir: str, run: RunInfo,
               missed_only: bool = False) -> DataFrame:
    """Appends the feed's lines from ``first`` to ``last``, without the days that runs dated earlier asked for.

    The run's dates are recorded (``fechas_pedidas``), so a boundary day shared with another range is
    loaded once and a day that no run asked for can be found. With ``missed_only`` the run asks for
    those days only. Days outside the calendar are never asked for. Repeating a run adds nothing.
    """
    spark, record = feed.sparkSession, f"{out_dir}/fechas_pedidas"
    known = read_log(spark, record, ASKED, earlier_runs(spark, record, run.run_date)).select("fecha").distinct().withColumn("known", F.lit(True))
    days = calendar.select("fecha").where(F.col("fecha").between(F.lit(first), F.lit(last))).join(known, "fecha", "left")
    if missed_only:
        days = days.where("known is null")
    asked = append_run(days.select("fecha", F.col("known").isNull().alias("loads"), F.lit(missed_only).alias("fills_gaps")), record, run.run_id)
    fresh = asked.where("loads").select(F.col("fecha").alias("Fecha"))
    lines = feed.where(F.col("Fecha").between(F.lit(first), F.lit(last))).join(fresh, "Fecha", "left_semi")
    return append_run(lines.select(*feed.columns), f"{out_dir}/venta", run.run_id)


def asked_dates(spark: SparkSession, out_dir: str, runs: list[RunInfo]) -> DataFrame:
    """For every date that ``runs`` asked for: how many did, leaving out those that fill gaps, which loaded it, and its lines.

    No request marks a gap, several a repeated boundary day; ``run`` counts the runs from 1.
    """
    number = F.element_at(F.create_map(*[F.lit(x) for n, r in enumerate(runs, 1) for x in (r.run_id, n)]), F.col("run_id"))
    ids = [r.run_id for r in runs]
    days = read_log(spark, f"{out_dir}/fechas_pedidas", ASKED, ids).groupBy("fecha").agg(
        F.count_if(~F.col("fills_gaps")).cast("int").alias("requests"), F.min(F.when(F.col("loads"), number)).alias("run"))
    lines = read_log(spark, f"{out_dir}/venta", SALES_FEED, ids).groupBy(F.col("Fecha").alias("fecha")).agg(F.count("*").alias("lines"))
    return days.join(lines, "fecha", "left").select("fecha", "requests", "run", F.coalesce("lines", F.lit(0)).alias("lines"))


def load_date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each date came into the sales, loaded year by year with the day before; 2018 was missed and is filled in."""
    t, out_dir = tables(spark, tables_dir), output_dir(spark, tables_dir, "load_date_ranges")
    years = [2015, 2016, 2017, 2019, 2020, 2021]
    ranges = [(dt.date(y - 1, 12, 31), dt.date(y, 12, 31)) for y in years]
    runs = [RunInfo(DEFAULT_RUN.user, DEFAULT_RUN.ts + dt.timedelta(n), DEFAULT_RUN.run_date + dt.timedelta(n)) for n in range(7)]
    for (first, last), run in zip(ranges, runs):
        load_range(t.venta_novedades, t.calendario, first, last, out_dir, run)
    load_range(t.venta_novedades, t.calendario, ranges[0][0], ranges[-1][1], out_dir, runs[-1], missed_only=True)
    return asked_dates(spark, out_dir, runs)
