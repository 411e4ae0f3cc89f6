"""Time-series operators over (key, time, value) tables with ``Window`` frames.

Windows partition by the series key, so each task holds whole series; a series
is one value per time step (a day per merchant here), which keeps a partition
bounded by the length of the series rather than by the raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def pct_change(df: DataFrame, key, time: str, value: str, out: str = "pct_change") -> DataFrame:
    """``value / previous value - 1`` per series; null on the first row and after a zero."""
    w = Window.partitionBy(*_keys(key)).orderBy(time)
    prev = F.lag(value).over(w)
    return df.withColumn(out, F.when(prev != 0, F.col(value) / prev - F.lit(1.0)))


def moving_average(df: DataFrame, key, time: str, value: str, n: int = 20, k: float = 2.0) -> DataFrame:
    """Trailing mean over the last ``n`` rows and Bollinger bands at ``k`` sample deviations.

    Null until the frame holds ``n`` rows.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(time).rowsBetween(1 - n, 0)
    full = F.count(value).over(w) == n
    ma = F.when(full, F.avg(value).over(w))
    sd = F.stddev_samp(value).over(w)
    return df.withColumn("ma", ma).withColumn("upper", F.when(full, F.col("ma") + F.lit(k) * sd)).withColumn(
        "lower", F.when(full, F.col("ma") - F.lit(k) * sd))


def volatility(returns: DataFrame, key, value: str = "pct_change", min_count: int = 2) -> DataFrame:
    """Sample standard deviation of non-null returns per series with at least ``min_count`` of them."""
    stats = returns.filter(F.col(value).isNotNull()).groupBy(*_keys(key)).agg(
        F.count(value).alias("returns"), F.stddev_samp(value).alias("volatility"))
    return stats.filter(F.col("returns") >= min_count)


def ohlc(df: DataFrame, key, time: str, value: str, period: str = "week") -> DataFrame:
    """Open, high, low and close per series and period (weeks start on Monday)."""
    start = F.date_trunc(period, F.col(time)).cast("date").alias(f"{period}_start")
    return df.groupBy(*_keys(key), start).agg(
        F.min_by(value, time).alias("open"), F.max(value).alias("high"), F.min(value).alias("low"),
        F.max_by(value, time).alias("close"), F.count(F.lit(1)).alias("days"))


def arg_extremes(df: DataFrame, key, time: str, value: str) -> DataFrame:
    """Time of the smallest and largest value per series; the earliest time on ties."""
    return df.groupBy(*_keys(key)).agg(
        F.min_by(time, F.struct(F.col(value), F.col(time))).alias(f"min_{time}"),
        F.min(value).alias(f"min_{value}"),
        F.min_by(time, F.struct(-F.col(value), F.col(time))).alias(f"max_{time}"),
        F.max(value).alias(f"max_{value}"),
    )


def running_total(df: DataFrame, partition, order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` within each partition up to and including the current row."""
    w = Window.partitionBy(*_keys(partition)).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w))
