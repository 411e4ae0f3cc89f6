"""Day ranges, date spines and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Business activity of the platform runs over these days (inclusive).
SPAN_START = "2024-09-01"
SPAN_END = "2024-12-31"


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def day_range(start: str | dt.date, end: str | dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Inclusive whole-day range; ``end`` defaults to ``start`` and may not precede it."""
    first = as_date(start)
    last = as_date(end) if end is not None else first
    if last < first:
        raise ValueError(f"end day {last} is before start day {first}")
    return first, last


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal (folds to a constant, so scans can push it down)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_days(col: str | Column, start: str | dt.date, end: str | dt.date | None = None) -> Column:
    """``col`` falls on a day of the inclusive range.

    Written as ``col >= start AND col < end + 1 day`` on the raw timestamp so that
    both bounds reach the Parquet scan as pushed filters.
    """
    first, last = day_range(start, end)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(first)) & (c < ntz(last + dt.timedelta(days=1)))


def date_between(col: str | Column, start: str | dt.date, end: str | dt.date | None = None) -> Column:
    """Inclusive range test for a ``date`` column."""
    first, last = day_range(start, end)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(first)) & (c <= F.lit(last))


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date | None = None,
               name: str = "date") -> DataFrame:
    """One row per calendar day of the inclusive range, generated on the executors."""
    first, last = day_range(start, end)
    days = (last - first).days + 1
    return spark.range(0, days, 1, numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name)
    )


def weekday(col: str | Column) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(F.col(col) if isinstance(col, str) else col)


def epoch_micros_ntz(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def from_epoch_millis_ntz(col: str | Column) -> Column:
    """Zone-less UTC timestamp from epoch milliseconds, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
