"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null when absent or not such a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, ISO_DATE))


def month_ends_between(start: str | Column, end: str | Column) -> Column:
    """Array of month-ends from the last day of start's month to that of end's month.

    Empty when start's month is after end's month (``sequence`` would fail on
    a reversed range, so it is guarded).
    """
    s = F.trunc(F.col(start) if isinstance(start, str) else start, "month")
    e = F.trunc(F.col(end) if isinstance(end, str) else end, "month")
    months = F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))
    return F.when(s <= e, F.transform(months, lambda d: F.last_day(d))).otherwise(
        F.array().cast("array<date>")
    )
