"""Forecasts from each merchant's own past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import SPAN_END, SPAN_START, as_date
from tallyspark.operators.groups import apply_groups
from tallyspark.plans.settlement import HOUSE_ACCOUNT, merchant_order_attribution

#: Days that a series needs, so that each weekday occurs twice.
SHORTEST = 14


def weekly_forecast(series: DataFrame, end: str | dt.date, days: int = 7) -> DataFrame:
    """``merchant``, ``day`` and ``forecast`` for each of the ``days`` after ``end``.

    ``series`` has ``merchant``, ``day`` and ``amount`` for days with sales; the other
    days up to ``end`` count as 0.  Each merchant's model (a line over time plus an effect
    of the weekday) is fitted by least squares.  It needs only sums over the days, which
    are taken as the rows go by.
    """
    last = as_date(end)

    def fit(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, by_weekday, by_time = None, np.zeros(7), 0.0
        for batch in batches:
            for day, amount in zip(batch.column("day").to_pylist(), batch.column("amount").to_pylist()):
                first = first or day
                by_weekday[day.weekday()] += amount
                by_time += (day - first).days * amount
        n = (last - first).days + 1
        if n < SHORTEST:
            return
        # One column per weekday (they hold the constant), then the time from the middle of the series.
        time = np.arange(n) - (n - 1) / 2
        x = np.column_stack([(np.arange(n)[:, None] + first.weekday()) % 7 == np.arange(7), time])
        effects = np.linalg.solve(x.T @ x, np.append(by_weekday, by_time - (n - 1) / 2 * by_weekday.sum()))
        coming = [last + dt.timedelta(days=i + 1) for i in range(days)]
        yield pa.RecordBatch.from_pydict({
            "merchant": pa.array([key[0]] * days, pa.string()), "day": pa.array(coming, pa.date32()),
            "forecast": [effects[d.weekday()] + effects[7] * (time[-1] + i + 1) for i, d in enumerate(coming)]})

    rows = series.select("merchant", "day", F.col("amount").cast("double").alias("amount"))
    return apply_groups(rows, ["merchant"], fit, "merchant string, day date, forecast double", order=["day"])


def merchant_spend_forecast(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Each merchant's expected campus sales on the seven days after the range, to plan payouts."""
    return weekly_forecast(merchant_order_attribution(spark, root, start, end, excluded), end)
