"""Date arithmetic helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

from nightload.functions.text import col_of


def whole_months(start, end) -> Column:
    """Whole months from ``start`` to ``end``: 2021-01-31 to 2021-02-28 is 0.

    12 x (year difference) + (month difference), minus 1 when the end's day of month
    is smaller than the start's. Null in, null out.
    """
    s, e = col_of(start), col_of(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def year_range(c, year: int) -> Column:
    """``c`` within calendar year ``year``, written as a range so it reaches the scan."""
    c = col_of(c)
    return (c >= F.lit(_dt.date(year, 1, 1))) & (c < F.lit(_dt.date(year + 1, 1, 1)))


def date_key(c) -> Column:
    """yyyymmdd integer surrogate key of a date."""
    c = col_of(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
