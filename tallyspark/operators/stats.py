"""Grouped statistics as DataFrame operators: describe, histograms, boxes, densities, trends.

Per-group statistics (one row per group) are computed first and joined back to
the rows where a row-level step needs them; such tables are tiny, so adaptive
execution broadcasts them at run time.  Exact quantiles use Spark's
``percentile``, whose buffer holds one entry per distinct value rather than per
row.  Densities are evaluated on (group, value, count) rows, so repeated values
cost one kernel evaluation per grid point instead of one per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.stats import pearson


def _cols(by):
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


ALL = "_all"


def _grouped(df: DataFrame, by) -> tuple[DataFrame, list[str], list[str]]:
    """Rows with group keys; ungrouped input gets one constant key so joins stay equi-joins."""
    keys = _cols(by)
    if keys:
        return df, keys, keys
    return df.withColumn(ALL, F.lit(0)), [ALL], []


def _value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per group and distinct value ``v``, so that later steps move values instead of rows."""
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    return rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))


def describe_numeric(df: DataFrame, value: str, by=None) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max, per group."""
    keys = _cols(by)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), q.alias("_q"), F.max(value).alias("max"),
    )
    return out.select(*keys, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def histogram(df: DataFrame, value: str, bins: int = 30, by=None, shared_range: bool = False) -> DataFrame:
    """Equal-width bins over each group's [min, max]; lower edge included, last bin closed.

    Every group gets all ``bins`` rows (empty bins count 0).  A constant group puts
    everything in bin 1 with zero-width edges.  Bin numbers agree with the printed
    edges: a value that rounding would push across an edge is moved to the bin
    whose edges contain it.  With ``shared_range`` all groups use the edges of the
    overall [min, max] (taken as scalar subqueries).
    """
    df, keys, shown = _grouped(df, by)
    rows = _value_counts(df, keys, value)
    if shared_range:
        lo = rows.select(F.min("v")).scalar()
        hi = rows.select(F.max("v")).scalar()
        stats = rows.select(*keys).distinct().select(*keys, lo.alias("lo"), hi.alias("hi"))
    else:
        stats = rows.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * width)

    joined = rows.join(stats, keys, "inner")
    raw = F.floor((F.col("v") - F.col("lo")) * F.lit(bins) / (F.col("hi") - F.col("lo")))
    b0 = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
    placed = joined.select(*keys, "v", "n", "lo", "hi", b0.cast("int").alias("b0"))
    down = F.col("v") < edge(F.col("b0"))
    up = (F.col("v") >= edge(F.col("b0") + 1)) & (F.col("b0") < bins - 1) & (F.col("hi") > F.col("lo"))
    fixed = placed.select(*keys, "n", (F.when(down & (F.col("b0") > 0), F.col("b0") - 1)
                                  .when(up, F.col("b0") + 1).otherwise(F.col("b0")) + 1).alias("bin"))
    counts = fixed.groupBy(*keys, "bin").agg(F.sum("n").alias("count"))
    spine = stats.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = spine.join(counts, [*keys, "bin"], "left")
    return out.select(
        *shown, F.col("bin").cast("int"), edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats(df: DataFrame, value: str, by=None, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``whisker`` x IQR inside the data, and outlier counts per group."""
    df, keys, shown = _grouped(df, by)
    rows = _value_counts(df, keys, value)
    q = rows.groupBy(*keys).agg(
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("_q"))
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low = F.col("v") < F.col("q1") - F.lit(whisker) * iqr
    high = F.col("v") > F.col("q3") + F.lit(whisker) * iqr
    result = rows.join(q, keys, "inner").groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(~low, F.col("v"))).alias("whisker_low"), F.max(F.when(~high, F.col("v"))).alias("whisker_high"),
        F.sum(F.when(low | high, F.col("n")).otherwise(0)).alias("outliers"))
    return result.select(*shown, "q1", "median", "q3", "whisker_low", "whisker_high",
                         F.col("outliers").cast("bigint"))


def kernel_density(df: DataFrame, value: str, by=None, points: int = 100, pad: float = 2.0) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - pad to max + pad.

    Bandwidth ``(4 s^5 / (3 n))^0.2`` with the sample deviation ``s``; groups with
    fewer than two values or no spread give no rows.
    """
    df, keys, shown = _grouped(df, by)
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                    F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.pow(F.lit(4.0) * F.pow(F.col("s"), 5) / (F.lit(3.0) * F.col("n")), F.lit(0.2)))
    values = rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    joined = values.join(stats, keys, "inner")
    step = (F.col("hi") - F.col("lo") + F.lit(2 * pad)) / F.lit(points - 1)
    grid = joined.select(*keys, "v", "c", "n", "h", "lo", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
                         step.alias("step"))
    x = F.col("lo") - F.lit(pad) + F.col("i") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    dens = grid.groupBy(*keys, "i").agg(F.first(x).alias("x"), F.sum(kernel).alias("k"), F.first("n").alias("n"),
                                        F.first("h").alias("h"))
    return dens.select(*shown, F.col("i").cast("int"), "x", (F.col("k") / (F.col("n") * F.col("h"))).alias("density"))


def group_estimate(df: DataFrame, value: str, by, z: float = 1.96) -> DataFrame:
    """Mean with a normal-approximation interval per group; population std beside it."""
    keys = _cols(by)
    stats = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"),
        F.stddev_samp(value).alias("_s"))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return stats.select(*keys, "n", "mean", "std", F.when(ok, F.col("mean") - half).alias("low"),
                        F.when(ok, F.col("mean") + half).alias("high"))


def group_trend(df: DataFrame, x: str, y: str, by) -> DataFrame:
    """Least-squares line of y on x per group: n, slope, intercept and r2."""
    keys = _cols(by)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (diagonal included), one pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    agg = df.agg(*[pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}") for a, b in pairs])
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"`{a}|{b}`").alias("r")))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.x", "e.y", "e.r")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequencies of non-null values, largest first, with a flag for values seen once."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("singleton", F.col("count") == 1).orderBy(F.col("count").desc(), column)


def extreme_rows(df: DataFrame, column: str, largest: bool = True) -> DataFrame:
    """All rows whose value equals the column's maximum (or minimum), ties kept.

    The extreme is a scalar subquery, evaluated once and compared as a constant.
    """
    target = df.select(F.max(column) if largest else F.min(column)).scalar()
    return df.filter(F.col(column) == target)


def hexbin(df: DataFrame, x: str, y: str, gridsize: int = 20, by=None) -> DataFrame:
    """Counts on a hexagonal grid: each point goes to the nearer centre of two offset lattices.

    Coordinates are scaled so the x range spans ``gridsize`` cells and the y range
    ``round(gridsize / sqrt(3))`` cells; centres are reported in data units.
    """
    df, keys, shown = _grouped(df, by)
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    nx = float(gridsize)
    ny = float(max(1, round(gridsize / math.sqrt(3))))
    ext = rows.groupBy(*keys).agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                  F.min("y").alias("y0"), F.max("y").alias("y1"))
    if by is None:
        span = ext.select(F.struct("x0", "x1", "y0", "y1")).scalar()
        joined = rows.withColumns({c: span[c] for c in ("x0", "x1", "y0", "y1")})
    else:
        joined = rows.join(ext, keys, "inner")
    sx = F.when(F.col("x1") > F.col("x0"), (F.col("x1") - F.col("x0")) / F.lit(nx)).otherwise(F.lit(1.0))
    sy = F.when(F.col("y1") > F.col("y0"), (F.col("y1") - F.col("y0")) / F.lit(ny)).otherwise(F.lit(1.0))
    scaled = joined.select(*keys, "x0", "y0", sx.alias("sx"), sy.alias("sy"),
                           ((F.col("x") - F.col("x0")) / sx).alias("u"), ((F.col("y") - F.col("y0")) / sy).alias("w"))
    i1, j1 = F.round("u"), F.round("w")
    i2, j2 = F.floor("u"), F.floor("w")
    d1 = F.pow(F.col("u") - i1, 2) + 3 * F.pow(F.col("w") - j1, 2)
    d2 = F.pow(F.col("u") - i2 - 0.5, 2) + 3 * F.pow(F.col("w") - j2 - 0.5, 2)
    first = d1 < d2
    cell = scaled.select(
        *keys, "x0", "y0", "sx", "sy",
        F.when(first, F.lit(0)).otherwise(F.lit(1)).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("int").alias("col"),
        F.when(first, j1).otherwise(j2).cast("int").alias("row"),
    )
    counts = cell.groupBy(*keys, "lattice", "col", "row").agg(
        F.count(F.lit(1)).alias("count"), F.first("x0").alias("x0"), F.first("y0").alias("y0"),
        F.first("sx").alias("sx"), F.first("sy").alias("sy"))
    off = F.col("lattice") * F.lit(0.5)
    return counts.select(*shown, "lattice", "col", "row",
                         (F.col("x0") + (F.col("col") + off) * F.col("sx")).alias("center_x"),
                         (F.col("y0") + (F.col("row") + off) * F.col("sy")).alias("center_y"),
                         F.col("count").cast("bigint"))
