"""Text predicates and parsers used when cleaning staged feeds.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Patterns are anchored with ``\\z`` (absolute end of input): Java's ``$`` also matches
before a final line terminator, which would let ``'12\\r'`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A price: optional sign, digits, then optionally '.' and at most three digits.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{0,3})?\z"
# A quantity: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# An age: one to three digits.
AGE_PATTERN = r"^[0-9]{1,3}\z"
# A coordinate written with a decimal comma (or without decimals).
COMMA_DECIMAL_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)?\z"

# Placeholder for missing text in the customer master.
NO_DATA = "Sin Dato"

# Collation used to compare place names and customer text: ignores case, accents and
# trailing spaces, but keeps ñ distinct from n (Spanish alphabet order).
SPANISH_CI_AI = "es_CI_AI_RTRIM"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """Null, empty or only spaces. A tab is not a space."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def fill_blank(c, fill: str = NO_DATA) -> Column:
    """Replace null/blank text with ``fill``; other values stay exactly as they are."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(fill)).otherwise(c)


def strip_cr(c) -> Column:
    """Remove carriage returns left by files with Windows line endings."""
    return F.translate(col_of(c), "\r", "")


def matches(c, pattern: str) -> Column:
    """Null-safe regular-expression test: null text never matches."""
    c = col_of(c)
    return F.coalesce(c.rlike(pattern), F.lit(False))


def folded(c) -> Column:
    """The text under the Spanish case- and accent-insensitive collation."""
    return F.collate(col_of(c), SPANISH_CI_AI)


def differs_folded(a, b) -> Column:
    """``a <> b`` under the collation; a null on either side is never a difference."""
    return F.coalesce(folded(a) != folded(b), F.lit(False))


def differs(a, b) -> Column:
    """``a <> b`` with SQL semantics: a null on either side is never a difference."""
    return F.coalesce(col_of(a) != col_of(b), F.lit(False))


def differs_null_safe(a, b, fold: bool = False) -> Column:
    """``a`` and ``b`` differ, null counting as a value (null vs null is equal)."""
    if fold:
        return ~folded(a).eqNullSafe(folded(b))
    return ~col_of(a).eqNullSafe(col_of(b))
