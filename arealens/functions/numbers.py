"""Lenient typing of landed text and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What counts as a number in text; Spark's own cast also takes Java suffixes such as "12d".
NUMBER_TEXT = r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*$"


def lenient_double(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Text to a whole number; anything that does not parse becomes NULL."""
    return _col(c).try_cast("bigint")


def lenient_timestamp(c: Column | str) -> Column:
    """Text ("YYYY-MM-DD" or "YYYY-MM-DD HH:MM") to a timestamp without time zone, else NULL."""
    return _col(c).try_cast("timestamp_ntz")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round by scaling, rounding half to even, and unscaling, as NumPy and pandas do.

    Spark's ``round``/``bround`` round the exact decimal value and so disagree with
    binary scaling on values such as 62.75000000000001; ``rint`` on the scaled value does not.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
