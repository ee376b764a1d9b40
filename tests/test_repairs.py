"""Repeated sales, loads taken back, date ranges, and the check against a full load, on rows with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from nightload.operators.profile import value_patterns
from nightload.plans import quality_jobs, sampling_jobs
from nightload.plans.date_ranges import asked_dates, load_range
from nightload.run import DEFAULT_RUN, RunInfo
from nightload.sources.schemas import SALES_FEED
from tests.oracle import rows_of_spark
from tests.test_versions import line


def run_of(day: int) -> RunInfo:
    return RunInfo("etl", dt.datetime(2021, 1, day), dt.date(2021, 1, day))


def test_overlapping_ranges_load_no_day_twice(spark, scratch):
    feed = spark.createDataFrame([line(k, f"2020-01-0{day}") for k, day in enumerate([1, 2, 2, 3, 5, 5, 9])] + [line(None, "2020-01-03")] * 2, SALES_FEED)
    calendar = spark.createDataFrame([(dt.date(2020, 1, d),) for d in range(1, 8)], "fecha date")

    def day(d: int) -> dt.date:
        return dt.date(2020, 1, d)
    for _ in range(2):  # repeating the runs adds nothing
        assert load_range(feed, calendar, day(1), day(3), scratch, run_of(1)).count() == 6
        assert load_range(feed, calendar, day(3), day(4), scratch, run_of(2)).count() == 0
        assert load_range(feed, calendar, day(1), day(9), scratch, run_of(3), missed_only=True).count() == 2
    found = {r.fecha.day: (r.requests, r.run, r.lines) for r in asked_dates(spark, scratch, [run_of(n) for n in (1, 2, 3)]).collect()}
    assert found == {1: (1, 1, 1), 2: (1, 1, 2), 3: (2, 1, 3), 4: (1, 2, 0), 5: (0, 3, 2), 6: (0, 3, 0), 7: (0, 3, 0)}


def test_patterns_ignore_case_accents_and_composition(spark):
    # Made-up phone numbers and names.
    values = ["(341) 555-0199", "Río Cuarto ", "RÍO cuarto ", "4O", "", None, "٣x\t"]
    found = value_patterns(spark.createDataFrame([(v, 1) for v in values], "t string, n int")).collect()
    assert {(r.pattern, r.rows, r.example) for r in found} == {
        ("(999) 999-9999", 1, values[0]), ("a a ", 2, values[2]), ("9a", 1, "4O"), ("", 1, ""), (None, 1, None), ("9a\t", 1, values[6])}
    assert sum(r.share for r in found) == 1


def test_sampled_days_differ_unless_seeded(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first, second = (rows_of_spark(sampling_jobs.sample_day_sales(spark, folder)) for _ in range(2))
    assert sum(first.values()) == sum(second.values()) == 30 and first != second


def test_rerunning_an_older_run_keeps_its_event_ids(spark, data_dir):
    folder, user = f"{data_dir}/sf0.001", f"events-{dt.datetime.now():%H%M%S%f}"
    old = RunInfo(user, DEFAULT_RUN.ts, dt.date(1999, 1, 1))  # earlier than all other runs of this folder
    ids = [sorted(r.error_id for r in quality_jobs.error_events(spark, folder, run).collect())
           for run in (old, RunInfo(user, DEFAULT_RUN.ts, dt.date(1999, 1, 2)), old)]
    assert ids[0] == ids[2] == list(range(1, len(ids[0]) + 1)) and ids[1][0] == len(ids[0]) + 1
