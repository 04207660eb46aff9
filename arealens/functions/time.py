"""Calendar helpers: year and month keys, and trailing month lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts: Column) -> tuple[Column, Column]:
    """Calendar year (bigint) and ``YYYY-MM`` text of a timestamp."""
    return F.year(ts).cast("bigint"), F.date_format(ts, "yyyy-MM")


def trailing_months(as_of: Column, n: int = 12, mode: str = "calendar") -> Column:
    """Array of ``YYYY-MM`` keys for the ``n`` months before ``as_of``.

    ``calendar``: the n calendar months before as_of's month.
    ``thirty_day``: the month of as_of − 30·i days for i = 1..n, so a month may repeat
    or be skipped.
    """
    steps = F.sequence(F.lit(1), F.lit(n))
    if mode == "calendar":
        start = F.trunc(as_of, "month")
        return F.transform(steps, lambda i: F.date_format(F.add_months(start, -i), "yyyy-MM"))
    if mode == "thirty_day":
        return F.transform(steps, lambda i: F.date_format(F.date_sub(as_of, i * 30), "yyyy-MM"))
    raise ValueError(f"unknown month mode {mode!r}; use 'calendar' or 'thirty_day'")
