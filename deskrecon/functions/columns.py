"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zero_if_missing(c: str | Column) -> Column:
    """Null and NaN both count as 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def sum_or_zero(c: str | Column) -> Column:
    """Aggregate sum that is 0 for an empty or all-null group."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives null, not an error, for a zero or null divisor."""
    return F.try_divide(col(a), col(b))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round by scaling, then rounding half to even, then scaling back.

    This is the rounding of ``numpy.round``: the tie is decided on the scaled
    double, not on the decimal text of the value.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero to a whole number; null stays null."""
    return col(c).try_cast("long")


def midnight(d: str | Column) -> Column:
    """A date read as the zone-less timestamp of its midnight."""
    return col(d).cast("timestamp_ntz")


def two_decimals(c: str | Column) -> Column:
    """Fixed two-decimal text, '-' for negatives and no thousands separator.

    The value is first rounded half to even on the value times 100, so the text
    shows the nearest two-decimal number rather than a decimal-digit rounding.
    """
    # Adding 0 turns a negative zero into 0.
    return F.format_string("%.2f", round_half_even(c, 2) + F.lit(0.0))


def parse_zoneless_timestamp(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS' into TIMESTAMP_NTZ.

    Any other text, an impossible date included, gives null instead of an
    error, and no session time zone is involved. One pattern check admits
    exactly the two layouts; Spark's own string-to-timestamp cast (which
    accepts both separators) then reads the fields and rejects impossible
    dates and times.
    """
    pattern = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
    t = col(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))
