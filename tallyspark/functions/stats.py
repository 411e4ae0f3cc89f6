"""Aggregate expressions that stay defined on constant or short inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values exist; null for a constant side.

    Spark's ``corr`` divides by zero on a constant column under ANSI mode, so the
    ratio of sample covariance and deviations is taken with ``try_divide``.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))


def zero_safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with 0 where the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)
