"""Retyping of dirty numeric text (prices, quantities, decimal-comma coordinates)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from nightload.functions.text import (
    COMMA_DECIMAL_PATTERN, PRICE_PATTERN, WHOLE_PATTERN, col_of, is_blank, matches, strip_cr,
)
from nightload.sources.schemas import COORD, MONEY


def price_ok(c) -> Column:
    """Price text that can be loaded: null, blank or a plain number."""
    c = col_of(c)
    return is_blank(c) | matches(c, PRICE_PATTERN)


def parse_price(c) -> Column:
    """Blank or null price is 0; a plain number is read as decimal(15,3); else null."""
    c = col_of(c)
    return (F.when(is_blank(c), F.lit(0).cast(MONEY))
             .when(matches(c, PRICE_PATTERN), c.try_cast(MONEY))
             .otherwise(F.lit(None).cast(MONEY)))


def quantity_ok(c) -> Column:
    """Quantity text (carriage returns removed) that is null, blank or a whole number."""
    s = strip_cr(c)
    return is_blank(s) | matches(s, WHOLE_PATTERN)


def quantity_missing(c) -> Column:
    """Quantity that is null or blank once carriage returns are removed."""
    return is_blank(strip_cr(c))


def parse_quantity(c, default: int = 1) -> Column:
    """Quantity text as int; blank or null becomes ``default``; other text is null."""
    s = strip_cr(c)
    return (F.when(is_blank(s), F.lit(default))
             .when(matches(s, WHOLE_PATTERN), s.try_cast("int"))
             .otherwise(F.lit(None).cast("int")))


def parse_decimal_comma(c, dtype=COORD) -> Column:
    """Text with a decimal comma as a decimal; null or blank gives 0."""
    c = col_of(c)
    return (F.when(is_blank(c), F.lit(0).cast(dtype))
             .otherwise(F.replace(c, F.lit(","), F.lit(".")).try_cast(dtype)))


def decimal_comma_ok(c) -> Column:
    c = col_of(c)
    return is_blank(c) | matches(c, COMMA_DECIMAL_PATTERN)
