"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written against.  Adaptive execution
# re-plans joins from runtime sizes (broadcast only below the threshold, skew
# splitting above it) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tallyspark") -> SparkSession:
    """A local session with the package's recommended settings (tests and command line)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a shared folder and is only read.  When it is
    unset (a local test session) a fresh local folder is created and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables that jobs write when the caller gives no location.

    It lies under the shared checkpoint folder and is scoped to the running
    application, so default stores start empty in every new application while
    reruns inside one application see what earlier runs stored.  Pass an explicit
    ``store`` to a job to keep its tables across applications.
    """
    base = ensure_checkpoint_dir(spark)
    app = spark.sparkContext.applicationId or uuid.uuid4().hex
    path = "/".join([base, "tallyspark-store", app, *parts])
    return path


def default_store(spark: SparkSession, root: str, *parts: str) -> str:
    """Default location of a job's stored state for the input tables under ``root``.

    Scoped to the application and to the input folder, so jobs over different
    table folders in one application never share a ledger, a settlement table or
    a stream checkpoint.
    """
    digest = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, f"input-{digest}", *parts)


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
