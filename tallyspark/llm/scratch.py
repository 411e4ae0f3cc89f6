"""Intermediate tables in the shared work folder, used to compute an expensive step once and cut its lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared work folder and return it read back.

    The table survives the loss of executors, is computed once however often it
    is read, and gives the planner its true size.
    """
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For narrow tables (a few numbers per row) that are cheap to count, such as stored ones.
    """
    return F.broadcast(df) if df.count() <= rows else df
