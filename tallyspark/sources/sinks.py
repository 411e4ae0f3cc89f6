"""Sinks: append-once tables, versioned tables, report bundles, outboxes and text files.

No sink deletes or overwrites anything.  Each write goes to a new folder named
``run=<milliseconds>-<random>`` (or ``v...`` for table versions) under the
target; a folder counts once Spark has committed it (its ``_SUCCESS`` marker),
and the newest committed one is the current output.  A failed or repeated run
therefore never damages what earlier runs wrote.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import work_dir


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call on the Spark driver)."""
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def run_folder(base: str, prefix: str = "run=") -> str:
    """A new, unique output folder under ``base`` whose names sort by creation time."""
    return f"{base.rstrip('/')}/{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, base: str, prefix: str = "run=") -> list[str]:
    """Committed folders under ``base`` with the given name prefix, oldest first."""
    names = [n for n in list_children(spark, base) if n.startswith(prefix)]
    return [p for p in (f"{base.rstrip('/')}/{n}" for n in names) if is_committed(spark, p)]


def latest_run(spark: SparkSession, base: str, prefix: str = "run=") -> str | None:
    """The newest committed folder under ``base``."""
    runs = committed(spark, base, prefix)
    return runs[-1] if runs else None


def append_once(df: DataFrame, target: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose key is not stored in ``target`` yet.

    The stored table holds each key once: a rerun appends nothing for keys already
    there.  Every key lives in a single row, so a failed append leaves each key
    either fully stored or absent and the next run fills in exactly the missing
    ones.  Returns the rows appended by this call, read back from the written files.
    """
    spark = df.sparkSession
    batch = f"{target.rstrip('/')}/_batches/{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    if path_exists(spark, target):
        stored = spark.read.schema(df.schema).parquet(target).select(*keys).distinct()
        fresh = df.join(stored, keys, "left_anti")
    else:
        fresh = df
    # Stage the new rows first so that the appended set is fixed before the target changes.
    fresh.write.parquet(batch)
    staged = df.sparkSession.read.schema(df.schema).parquet(batch)
    staged.write.mode("append").parquet(target)
    return staged


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new version folder under ``folder`` and return it read back.

    Earlier versions stay untouched, so a job never overwrites a table it is reading.
    """
    version = run_folder(folder, "v")
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a table in the shared work folder, and read back.

    Use it for what is read more than once, and for small tables that large ones are
    joined to: the planner then knows their size and sends them to the large table's rows.
    """
    return write_version(df, work_dir(df.sparkSession, "steps", name))


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version folder written by :func:`write_version`."""
    return latest_run(spark, folder, "v")


def write_outbox(df: DataFrame, target: str) -> DataFrame:
    """Write delivery rows as a new run of the outbox ``target`` and return them read back."""
    run = run_folder(target)
    df.write.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def write_report_bundle(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write named report tables, one folder each, as a new run that becomes the current bundle.

    Returns one row per report with the number of rows written, counted from the
    written files (so the count is of what is stored, not of a recomputation).
    """
    spark = next(iter(reports.values())).sparkSession
    run = run_folder(folder)
    counts = None
    for name, df in reports.items():
        path = f"{run}/{name}"
        df.write.parquet(path)
        part = spark.read.schema(df.schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("row_count").cast("bigint")
        )
        counts = part if counts is None else counts.unionByName(part)
    # The bundle is complete once every table is written; the marker makes it the current bundle.
    fs, hpath = _jvm_fs(spark, f"{run}/_SUCCESS")
    fs.create(hpath).close()
    return counts


def read_report(spark: SparkSession, folder: str, report: str) -> DataFrame | None:
    """A table of the current bundle under ``folder``: the newest that was written whole; None if there is none."""
    run = latest_run(spark, folder)
    return None if run is None else spark.read.parquet(f"{run}/{report}")


def write_lines(lines: DataFrame, target: str, column: str = "line") -> DataFrame:
    """Write one text line per row as a new run of plain text files and return the lines read back."""
    run = run_folder(target)
    lines.select(F.col(column).alias("value")).write.text(run)
    return lines.sparkSession.read.text(run).select(F.col("value").alias(column))
