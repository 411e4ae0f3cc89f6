"""Generic relational steps: projection, lookups, masks, conditional updates and missing-value handling.

Statistics used for fills (means, per-group fill values) are computed once: a
global value is a scalar subquery folded into the projection, a per-group value
a one-row-per-group table joined on the key (broadcast by adaptive execution
when small, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.sinks import staged


def project_columns(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
                    casts: dict[str, str] | None = None, derive: dict[str, Column] | None = None,
                    drop: list[str] | None = None) -> DataFrame:
    """Select, rename, cast, derive and drop columns in one projection (bound by name)."""
    out = df.select(*(keep or df.columns))
    if derive:
        out = out.withColumns(derive)
    if casts:
        out = out.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out


def key_lookup(df: DataFrame, column: str, keys: list, keep: bool = True) -> DataFrame:
    """Rows whose key is (or, with ``keep=False``, is not) one of a bounded list of labels."""
    test = F.col(column).isin(*keys)
    return df.filter(test if keep else ~test | F.col(column).isNull())


def mask_cells(df: DataFrame, columns: list[str], predicate: Column) -> DataFrame:
    """Null every cell of ``columns`` in rows where ``predicate`` fails (or is unknown)."""
    ok = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(ok, F.col(c)) for c in columns})


def conditional_update(df: DataFrame, column: str, condition: Column, value: Column) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``condition`` holds."""
    return df.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column)))


def drop_null_rows(df: DataFrame, how: str = "any", thresh: int | None = None, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any null, all nulls, or fewer than ``thresh`` non-null values."""
    return df.dropna(how=how, thresh=thresh, subset=subset)


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain a null, decided by one counting pass."""
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(c).alias(c) for c in df.columns]).first()
    return df.select(*[c for c in df.columns if counts[c] == counts["__n"]])


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls with a constant per column (cast to the column's type)."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()})


def fill_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls with the column mean (a scalar subquery per column set)."""
    means = df.select(F.struct(*[F.avg(c).alias(c) for c in columns])).scalar()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), means[c]) for c in columns})


def fill_by_group(df: DataFrame, column: str, by: list[str], how: str = "mean") -> DataFrame:
    """Replace nulls with the group's mean or exact median of the column.

    The fills are stored first, so that rows are not shuffled to meet a small table.
    """
    stat = F.avg(column) if how == "mean" else F.median(column)
    fills = df.filter(F.col(column).isNotNull()).groupBy(*by).agg(stat.alias("__fill"))
    joined = df.join(staged(fills, "fills"), by, "left")
    return joined.withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("__fill"))).drop("__fill")


def row_at(df: DataFrame, order: list[Column], position: int) -> DataFrame:
    """The row at a 0-based position of an explicit order (``offset`` + ``limit``)."""
    return df.orderBy(*order).offset(position).limit(1)
