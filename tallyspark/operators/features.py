"""Feature preparation: repeatable key splits, scaling and indicator columns.

Column statistics (means, deviations, ranges) are scalar subqueries: Spark
computes them once and folds them into the projection as constants, so scaling
needs neither a join nor a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.hashing import unit_hash


def split_by_key(df: DataFrame, key: str | Column, test_size: float = 0.3, seed: int = 101,
                 out: str = "split") -> DataFrame:
    """Tag each row 'test' when the hash of (seed, key) is below ``test_size``, else 'train'.

    Equal keys always land on the same side and the split is repeatable; the test
    share approaches ``test_size`` as the table grows.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(out, F.when(unit_hash(seed, k) < F.lit(float(test_size)), F.lit("test")).otherwise(F.lit("train")))


def _column_stats(df: DataFrame, columns: list[str], aggs: dict) -> Column:
    """One scalar subquery holding every requested statistic of every column."""
    fields = [fn(F.col(c)).alias(f"{name}_{c}") for c in columns for name, fn in aggs.items()]
    return df.select(F.struct(*fields)).scalar()


def standard_scale(df: DataFrame, columns: list[str], prefix: str = "z_") -> DataFrame:
    """``(x - mean) / population std`` per column, 0 where the deviation is 0."""
    stats = _column_stats(df, columns, {"mean": F.avg, "sd": F.stddev_pop})
    out = df
    for c in columns:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        out = out.withColumn(prefix + c, F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mean) / sd))
    return out


def minmax_scale(df: DataFrame, columns: list[str], prefix: str = "m_") -> DataFrame:
    """``(x - min) / (max - min)`` per column, 0 where the range is 0."""
    stats = _column_stats(df, columns, {"lo": F.min, "hi": F.max})
    out = df
    for c in columns:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        out = out.withColumn(prefix + c, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out


def one_hot(df: DataFrame, column: str, categories: list[str], prefix: str | None = None,
            drop_first: bool = True) -> DataFrame:
    """Indicator columns for ``categories`` (sorted), dropping the first one by default.

    The category list is a bounded parameter; a null or unknown value gives all zeros.
    """
    cats = sorted(categories)[1:] if drop_first else sorted(categories)
    p = prefix if prefix is not None else f"{column}_"
    return df.select(*df.columns, *[(F.col(column) == F.lit(c)).cast("int").alias(p + c) for c in cats]).fillna(
        0, subset=[p + c for c in cats])
