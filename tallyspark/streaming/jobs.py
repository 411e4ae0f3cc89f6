"""Structured Streaming jobs: token table, metric snapshots and once-only scan pairs.

Each job reads its table folder as a file stream with a declared schema, so new
files dropped next to the table (matching ``<name>*.parquet``) are picked up by
later runs.  The token and snapshot jobs reduce each micro-batch to one row a key
and write it as a segment of its own; whole runs of segments are merged into larger
ones from time to time, so a batch costs what it brings and a reader opens few
segments however many batches there were.  Every segment is written in attempt
folders: a batch replayed after a failure writes a new attempt and readers take the
newest committed one, so the sink is exactly-once together with the checkpoint and
nothing is deleted.  The final state equals the batch job over the whole input.

``trigger(availableNow=True)`` processes what is there and stops; the same code
runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import epoch_micros_ntz
from tallyspark.plans.events import parse_archive
from tallyspark.plans.metrics import actuator_metrics, request_rollup
from tallyspark.session import default_store
from tallyspark.sources.sinks import latest_run, list_children, path_exists, run_folder
from tallyspark.sources.tables import SCHEMAS, table_glob


#: Input of a batch. Each batch costs every shuffle partition a task and a report to the Spark driver, however little it brings.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None) -> DataFrame:
    """New files of a table, in batches of ``files_per_batch`` files or of about ``BATCH_BYTES``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).parquet(source)


def _run(query, checkpoint: str, continuous: bool) -> None:
    writer = query.option("checkpointLocation", checkpoint)
    handle = writer.trigger(processingTime="30 seconds").start() if continuous else writer.trigger(availableNow=True).start()
    if not continuous:
        handle.awaitTermination()


#: Segments that are merged into one of the next level.
MERGED = 16


def _segment(folder: str, level: int, number: int) -> str:
    """Folder of what ``MERGED ** level`` batches brought, the ``number``-th of its level."""
    return f"{folder}/batch_id={number}" if level == 0 else f"{folder}/merged={level}-{number}"


def _write_attempt(df: DataFrame, segment: str) -> None:
    df.write.parquet(run_folder(segment, "attempt="))


def _segments(spark: SparkSession, folder: str, level: int | None = None, number: int = 0) -> list[str]:
    """Committed attempts that hold everything stored: few large segments and the small ones since the last merge.

    With ``level`` and ``number`` only of the batches that this segment stands for.
    """
    names = set(list_children(spark, folder))
    last = max((int(n.split("=")[1]) for n in names if n.startswith("batch_id=")), default=-1)

    def held(level: int, number: int) -> list[str]:
        if number * MERGED ** level > last:
            return []
        segment = _segment(folder, level, number)
        attempt = latest_run(spark, segment, "attempt=") if segment.rsplit("/", 1)[1] in names else None
        if attempt or level == 0:
            return [attempt] if attempt else []
        return [a for k in range(MERGED) for a in held(level - 1, number * MERGED + k)]

    top = level
    while top is None or level is None and MERGED ** top <= last:
        top = 0 if top is None else top + 1
    return held(top, number)


def _store_batch(spark: SparkSession, folder: str, batch_id: int, rows: DataFrame, schema: str, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's rows, reduced to one a key by ``latest``, and merge the runs of segments that it completes."""
    _write_attempt(latest(rows), _segment(folder, 0, batch_id))
    level, done = 1, batch_id + 1
    while done % MERGED == 0:
        done //= MERGED
        parts = [a for k in range(MERGED) for a in _segments(spark, folder, level - 1, (done - 1) * MERGED + k)]
        if parts:
            _write_attempt(latest(spark.read.schema(schema).parquet(*parts)), _segment(folder, level, done - 1))
        level += 1


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything stored, read by a single scan."""
    parts = _segments(spark, folder)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- device tokens

TOKEN_STATE_SCHEMA = "login_id string, device_token string, archive_day date, file_name string, line_no int"


def _last_token(rows: DataFrame) -> DataFrame:
    """The last token line per login, in archive order."""
    row = F.struct("device_token", "archive_day", "file_name", "line_no")
    return rows.groupBy("login_id").agg(F.max_by(row, F.struct("archive_day", "file_name", "line_no")).alias("t")).select("login_id", "t.*")


def token_table(spark: SparkSession, store: str) -> DataFrame:
    """Current token table: the last line per login without the deletion markers."""
    last = _last_token(_stored(spark, f"{store}/state", TOKEN_STATE_SCHEMA))
    return last.filter(F.col("device_token") != "").select("login_id", "device_token")


def stream_tokens(spark: SparkSession, source: str, store: str, files_per_batch: int | None = 1,
                  continuous: bool = False) -> DataFrame:
    """Keep the push-token table current as archive files arrive under ``source``.

    Every micro-batch parses its lines, quarantines unreadable ones and stores the
    last token line of each of its users.  The newer line (in archive order) wins, and an
    empty token stays as a deletion marker so an older line arriving later cannot bring
    the user back.  The table of all users is never rewritten for a batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_archive(batch).persist()
        _write_attempt(parsed.filter("rejected").select("archive_day", "file_name", "line_no", "line"), f"{store}/quarantine/batch_id={batch_id}")
        rows = parsed.filter(~F.col("rejected") & F.col("login_id").isNotNull() & F.col("device_token").isNotNull())
        _store_batch(spark, f"{store}/state", batch_id, rows, TOKEN_STATE_SCHEMA, _last_token)
        parsed.unpersist()

    stream = _file_stream(spark, source, "event_archive", files_per_batch)
    _run(stream.writeStream.foreachBatch(handle), f"{store}/checkpoint", continuous)
    return token_table(spark, store)


def stream_latest_token(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Push-token table kept current from the event archive as a stream of files."""
    return stream_tokens(spark, table_glob(root, "event_archive"), store or default_store(spark, root, "streams", "tokens"), None)


# ---------------------------------------------------------------- metric snapshots

SNAPSHOT_COLUMNS = ["service", "host", "window_start", "window_end", "captured_at", "request_count", "total_time",
                    "mean_time", "error_count"]
SNAPSHOT_SCHEMA = (
    "service string, host string, window_start timestamp_ntz, window_end timestamp_ntz, captured_at timestamp_ntz, "
    "capture_id bigint, request_count bigint, total_time double, mean_time double, error_count bigint"
)


def _last_snapshot(rows: DataFrame) -> DataFrame:
    """The latest capture per instance and window."""
    keys = ["service", "host", "window_start"]
    rest = F.struct("window_end", "captured_at", "capture_id", "request_count", "total_time", "mean_time", "error_count")
    return rows.groupBy(*keys).agg(F.max_by(rest, F.struct("captured_at", "capture_id")).alias("s")).select(*keys, "s.*")


def snapshot_table(spark: SparkSession, store: str) -> DataFrame:
    """Latest request snapshot per (service, host, window) across stored batches."""
    return _last_snapshot(_stored(spark, f"{store}/updates", SNAPSHOT_SCHEMA)).select(*SNAPSHOT_COLUMNS)


def stream_snapshots(spark: SparkSession, source: str, store: str, window: str = "1 hour",
                     files_per_batch: int | None = 1, continuous: bool = False) -> DataFrame:
    """Latest request snapshot per instance and tumbling window, as payload files arrive.

    Snapshots are cumulative counters, so a window keeps its latest capture
    (``max_by``) and never sums them.  Every batch is reduced on its own and
    :func:`snapshot_table` takes the latest of all batches, so captures count
    however late their file arrives and the stream itself keeps no state.
    """
    # Zone-less capture times are mapped to the instant with the same UTC wall clock (and back), so the
    # windows are whole hours of the recorded clock whatever the session time zone is.
    rolled = request_rollup(actuator_metrics(_file_stream(spark, source, "captured_payloads", files_per_batch))).withColumn(
        "event_ts", F.timestamp_micros(epoch_micros_ntz("captured_at")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("w", F.window("event_ts", window)).withColumns({
            "window_start": F.timestamp_add("MICROSECOND", F.unix_micros("w.start"), epoch),
            "window_end": F.timestamp_add("MICROSECOND", F.unix_micros("w.end"), epoch)})
        _store_batch(spark, f"{store}/updates", batch_id, rows, SNAPSHOT_SCHEMA, _last_snapshot)

    _run(rolled.writeStream.foreachBatch(handle), f"{store}/checkpoint", continuous)
    return snapshot_table(spark, store)


def stream_metric_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest request snapshot per instance and hourly window from captured payloads as a stream."""
    return stream_snapshots(spark, table_glob(root, "captured_payloads"), store or default_store(spark, root, "streams", "snapshots"),
                            files_per_batch=None)


# ---------------------------------------------------------------- scan pairs


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_pairs(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None,
                 continuous: bool = False) -> DataFrame:
    """Emit each (login_id, facility_code) pair once across batches and restarts.

    Seen pairs are streaming de-duplication state kept in the checkpoint; the
    file sink's commit log makes the emitted files exactly-once.  Without a
    watermark the state grows with the number of distinct pairs, which is the
    ledger's own size, so it is kept by RocksDB on the executors' disks instead of in
    their heaps.  A checkpoint begun with another state store goes on with that.
    """
    stream = _file_stream(spark, source, "scan_ledger", files_per_batch)
    pairs = stream.select("login_id", "facility_code").dropDuplicates(["login_id", "facility_code"])
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        _run(pairs.writeStream.format("parquet").option("path", f"{store}/pairs").outputMode("append"),
             f"{store}/checkpoint", continuous)
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    if not path_exists(spark, f"{store}/pairs"):
        return spark.createDataFrame([], SCHEMAS["scan_ledger"])
    return spark.read.schema(SCHEMAS["scan_ledger"]).parquet(f"{store}/pairs")


def stream_new_pairs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each reported (user, facility) pair of the scan ledger, emitted once as the ledger streams in."""
    return stream_pairs(spark, table_glob(root, "scan_ledger"), store or default_store(spark, root, "streams", "pairs"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

STREAM_NEW_PAIRS_SQL = "SELECT DISTINCT login_id, facility_code FROM scan_ledger"


def _snapshots_sql() -> str:
    from tallyspark.plans.metrics import HTTP_REQUEST_ROLLUP_SQL
    return f"""
WITH r AS ({HTTP_REQUEST_ROLLUP_SQL})
SELECT service, host, time_bucket(INTERVAL 1 HOUR, captured_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, captured_at) + INTERVAL 1 HOUR AS window_end,
       arg_max(captured_at, (captured_at, capture_id)) AS captured_at,
       arg_max(request_count, (captured_at, capture_id)) AS request_count,
       arg_max(total_time, (captured_at, capture_id)) AS total_time,
       arg_max(mean_time, (captured_at, capture_id)) AS mean_time,
       arg_max(error_count, (captured_at, capture_id)) AS error_count
FROM r GROUP BY 1, 2, 3, 4
"""


STREAM_METRIC_SNAPSHOTS_SQL = _snapshots_sql()
