"""App-event archive processing and scan-report pairs.

The archive arrives as raw lines of gzipped JSON files under a day prefix.  Lines
are parsed once with a declared schema; unreadable lines are kept aside with
their file name and line number instead of being dropped silently.  Tokens are
reduced per user with ``max_by`` over the archive order, a map-side partial
aggregate that copes with users holding a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import from_epoch_millis_ntz, weekday
from tallyspark.functions.json import single_object
from tallyspark.session import default_store
from tallyspark.sources.files import archive_files, read_archive
from tallyspark.sources.sinks import append_once, latest_run, path_exists, run_folder, write_outbox
from tallyspark.sources.tables import SCHEMAS, read_table

PARSED_COLUMNS = [
    "archive_day", "file_name", "line_no", "login_id", "device_token", "event", "app_version", "event_time",
]
REJECT_COLUMNS = ["archive_day", "file_name", "line_no", "line"]


def parse_archive(lines: DataFrame) -> DataFrame:
    """Parse archive lines; adds ``rejected`` for lines that are not a well-formed JSON object.

    One trailing carriage return is removed and blank lines are skipped.  The
    original text is kept in ``line`` so rejected lines can be stored as they came.
    """
    text = F.regexp_replace("line", "\r$", "")
    kept = lines.select("archive_day", "file_name", "line_no", text.alias("line")).filter(
        ~F.col("line").rlike(r"^\s*$")
    )
    parsed = kept.withColumn("e", single_object(F.col("line")))
    field = lambda name, kind="string": F.try_variant_get("e", f"$.{name}", kind)
    return parsed.select(
        "archive_day", "file_name", "line_no", field("loginId").alias("login_id"), field("deviceToken").alias("device_token"),
        field("event").alias("event"), field("appVersion").alias("app_version"),
        from_epoch_millis_ntz(field("ts", "bigint")).alias("event_time"), F.col("e").isNull().alias("rejected"), "line",
    )


def ingest_archive(lines: DataFrame, store: str) -> DataFrame:
    """Write parsed events and rejected lines in one pass, partitioned by outcome and archive day.

    Each ingest is a new run folder under ``store``; in it ``outcome=parsed``
    holds typed events and ``outcome=rejected`` the unreadable lines with file
    name and line number.  Returns the parsed events read
    back, so later steps start from the stored table instead of re-parsing.
    """
    parsed = parse_archive(lines)
    out = parsed.select(
        *PARSED_COLUMNS[:-1], "event_time",
        F.when(F.col("rejected"), F.col("line")).alias("line"),
        F.when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("parsed")).alias("outcome"),
    )
    run = run_folder(store)
    # Files follow the size of each day, not the number of tasks that parsed it.
    out.hint("rebalance", "outcome", "archive_day").write.partitionBy("outcome", "archive_day").parquet(run)
    spark = lines.sparkSession
    schema = (
        "file_name string, line_no int, login_id string, device_token string, event string, app_version string, "
        "event_time timestamp_ntz, line string, outcome string, archive_day date"
    )
    parsed_path = f"{run}/outcome=parsed"
    if not path_exists(spark, parsed_path):
        return spark.createDataFrame([], schema).select(*PARSED_COLUMNS)
    events = spark.read.schema(schema).option("basePath", run).parquet(parsed_path)
    return events.select(*PARSED_COLUMNS)


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of the newest ingest run stored by :func:`ingest_archive`."""
    schema = (
        "file_name string, line_no int, login_id string, device_token string, event string, app_version string, "
        "event_time timestamp_ntz, line string, outcome string, archive_day date"
    )
    run = latest_run(spark, store)
    path = f"{run}/outcome=rejected" if run else None
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["event_archive"])
    return spark.read.schema(schema).option("basePath", run).parquet(path).select(*REJECT_COLUMNS)


def event_archive_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Parse archived app-event lines into typed events and set aside lines that cannot be read."""
    return ingest_archive(read_table(spark, root, "event_archive"), store or default_store(spark, root, "event_archive"))


def ingest_day(spark: SparkSession, archive: str, day: str, store: str) -> DataFrame:
    """Ingest one day of a gzipped archive and report each of its files.

    Reads only that day's folder under ``archive`` (``archive_day=<day>``), writes typed
    events and rejected lines to ``store`` as :func:`ingest_archive` does, and returns, per
    file, ``lines`` and how many of them are blank, rejected or events.  A file without
    lines or events keeps its row; a day without files gives none.
    """
    if not path_exists(spark, f"{archive.rstrip('/')}/archive_day={day}"):
        return spark.createDataFrame([], "archive_day date, file_name string, lines bigint, blank_lines bigint, rejected bigint, events bigint")
    lines = read_archive(spark, archive, day)
    parsed = ingest_archive(lines, store).groupBy("file_name").agg(F.count(F.lit(1)).alias("events"))
    rejected = rejected_lines(spark, store).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    read = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    files = archive_files(spark, archive, day).join(read, "file_name", "left").join(rejected, "file_name", "left").join(parsed, "file_name", "left")
    files = files.fillna(0, ["lines", "rejected", "events"])
    return files.select(F.lit(day).cast("date").alias("archive_day"), "file_name", "lines",
                        (F.col("lines") - F.col("rejected") - F.col("events")).alias("blank_lines"), "rejected", "events")


def last_tokens(events: DataFrame) -> DataFrame:
    """Last non-null token per user in archive order; users whose last token is '' are dropped."""
    rows = events.filter(F.col("login_id").isNotNull() & F.col("device_token").isNotNull())
    last = rows.groupBy("login_id").agg(
        F.max_by("device_token", F.struct("archive_day", "file_name", "line_no")).alias("device_token")
    )
    return last.filter(F.col("device_token") != "")


def latest_device_token(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current push token per user from the archive, written as a token table for delivery.

    Lines are parsed once (checkpointed); unreadable lines go to ``store/rejected``
    with their file name and line number, and the token table to ``store/tokens``.
    """
    base = store or default_store(spark, root, "device_tokens")
    parsed = parse_archive(read_table(spark, root, "event_archive")).checkpoint()
    parsed.filter(F.col("rejected")).select(*REJECT_COLUMNS).write.parquet(run_folder(f"{base}/rejected"))
    return write_outbox(last_tokens(parsed.filter(~F.col("rejected"))), f"{base}/tokens")


def event_time_profile(spark: SparkSession, root: str, grain: str = "weekday") -> DataFrame:
    """Archived app events counted by event name and weekday (Monday = 0), hour or date."""
    parsed = parse_archive(read_table(spark, root, "event_archive")).filter(
        ~F.col("rejected") & F.col("event").isNotNull() & F.col("event_time").isNotNull()
    )
    if grain == "weekday":
        bucket = weekday("event_time").cast("string")
    elif grain == "hour":
        bucket = F.hour("event_time").cast("string")
    elif grain == "date":
        bucket = F.date_format("event_time", "yyyy-MM-dd")
    else:
        raise ValueError("grain must be 'weekday', 'hour' or 'date'")
    return parsed.groupBy("event", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- scan pairs


def facility_codes(first: int = 1000, step: int = 37, count: int = 40) -> list[str]:
    """Facility codes reported by the scan feed: FAC-1000, FAC-1037, ... (40 codes by default)."""
    return [f"FAC-{first + step * i}" for i in range(count)]


def pending_pairs(users: DataFrame, ledger: DataFrame, facilities: list[str]) -> DataFrame:
    """(user, facility) pairs absent from the ledger, compared as exact strings.

    The facility list is a bounded parameter, so each user is expanded with
    ``explode`` of a literal array (no join); only the anti join shuffles.
    """
    codes = F.array(*[F.lit(c) for c in facilities])
    pairs = users.select("login_id").filter(F.col("login_id").isNotNull()).select(
        "login_id", F.explode(codes).alias("facility_code")
    )
    return pairs.join(ledger.select("login_id", "facility_code"), ["login_id", "facility_code"], "left_anti")


def _ledger(spark: SparkSession, root: str, additions: str) -> DataFrame:
    ledger = read_table(spark, root, "scan_ledger")
    if path_exists(spark, additions):
        ledger = ledger.unionByName(spark.read.schema(SCHEMAS["scan_ledger"]).parquet(additions))
    return ledger


def pending_scan_pairs(spark: SparkSession, root: str, facilities: list[str] | None = None,
                       store: str | None = None) -> DataFrame:
    """All user and facility pairs not yet in the scan ledger, appended to it.

    The given ledger table is read-only input; pairs reported by this job are
    appended to ``store/ledger_additions``, which later runs read together with
    it.  A rerun after success returns nothing; after a failed append it neither
    loses nor doubles pairs.
    """
    base = store or default_store(spark, root, "scan_pairs")
    additions = f"{base}/ledger_additions"
    pending = pending_pairs(read_table(spark, root, "user_profile"), _ledger(spark, root, additions),
                            facilities or facility_codes())
    return append_once(pending, additions, ["login_id", "facility_code"])


def scan_batches(pending: DataFrame, value: int = 1) -> DataFrame:
    """One compact JSON array of scan events per user, ordered by facility code.

    Each user has at most one pair per facility, so a group is bounded by the
    facility list.
    """
    event = F.struct(
        F.col("login_id").alias("@who"), F.lit("smart_school_scan").alias("@name"),
        F.lit(value).alias("@value"), F.col("facility_code").alias("facility_code"),
        F.lit("true").alias("isProfiled"),
    )
    grouped = pending.groupBy("login_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("facility_code").alias("k"), event.alias("e")))).alias("items")
    )
    events = F.transform("items", lambda i: i["e"])
    return grouped.select("login_id", F.to_json(events).alias("events"), F.size("items").cast("int").alias("event_count"))


def scan_event_batches(spark: SparkSession, root: str, facilities: list[str] | None = None, value: int = 1,
                       store: str | None = None) -> DataFrame:
    """Event batches for users with pending pairs, written to an outbox before the ledger is updated."""
    base = store or default_store(spark, root, "scan_batches")
    additions = f"{base}/ledger_additions"
    pending = pending_pairs(read_table(spark, root, "user_profile"), _ledger(spark, root, additions),
                            facilities or facility_codes()).checkpoint()
    batches = write_outbox(scan_batches(pending, value), f"{base}/outbox")
    append_once(pending, additions, ["login_id", "facility_code"])
    return batches


# ---------------------------------------------------------------- the same results as DuckDB SQL

_PARSED = """
SELECT archive_day, file_name, line_no, l,
       json_valid(l) AND json_type(l) = 'OBJECT' AS ok
FROM (SELECT archive_day, file_name, line_no, regexp_replace(line, '\\r$', '') AS l FROM event_archive) t
WHERE NOT regexp_matches(l, '^\\s*$')
"""

EVENT_ARCHIVE_INGEST_SQL = f"""
SELECT archive_day, file_name, line_no,
       json_extract_string(l, '$.loginId') AS login_id,
       json_extract_string(l, '$.deviceToken') AS device_token,
       json_extract_string(l, '$.event') AS event,
       json_extract_string(l, '$.appVersion') AS app_version,
       CAST(make_timestamp(CAST(json_extract(l, '$.ts') AS BIGINT) * 1000) AS TIMESTAMP) AS event_time
FROM ({_PARSED}) p WHERE ok
"""

LATEST_DEVICE_TOKEN_SQL = f"""
WITH e AS ({EVENT_ARCHIVE_INGEST_SQL}),
last AS (
  SELECT login_id, arg_max(device_token, (archive_day, file_name, line_no)) AS device_token
  FROM e WHERE login_id IS NOT NULL AND device_token IS NOT NULL GROUP BY login_id
)
SELECT login_id, device_token FROM last WHERE device_token <> ''
"""

EVENT_TIME_PROFILE_SQL = f"""
SELECT event, CAST(isodow(event_time) - 1 AS VARCHAR) AS bucket, count(*) AS events
FROM ({EVENT_ARCHIVE_INGEST_SQL}) e WHERE event IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""

_FACILITIES = "(SELECT 'FAC-' || CAST(1000 + 37 * i AS VARCHAR) AS facility_code FROM range(40) t(i))"

PENDING_SCAN_PAIRS_SQL = f"""
SELECT u.login_id, f.facility_code
FROM user_profile u, {_FACILITIES} f
WHERE u.login_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM scan_ledger l WHERE l.login_id = u.login_id AND l.facility_code = f.facility_code)
"""

SCAN_EVENT_BATCHES_SQL = f"""
SELECT login_id,
       '[' || string_agg('{{"@who":' || to_json(login_id) || ',"@name":"smart_school_scan","@value":1,"facility_code":'
                         || to_json(facility_code) || ',"isProfiled":"true"}}', ',' ORDER BY facility_code) || ']' AS events,
       CAST(count(*) AS INTEGER) AS event_count
FROM ({PENDING_SCAN_PAIRS_SQL}) p GROUP BY login_id
"""


def token_churn(spark: SparkSession, root: str, before: str = "2024-10-31", after: str = "2024-11-30") -> DataFrame:
    """Users whose push token differs between the archive up to ``before`` and up to ``after``.

    For each user the last non-null token is taken over lines of archive days up
    to each cutoff (an empty token means removed).  One row per user whose state
    changed: ``change`` is 'new' (no token before), 'removed' (token before, none
    after) or 'changed'.  Both states come from one aggregate with conditional
    ``max_by``, a map-side partial aggregate per user.
    """
    parsed = parse_archive(read_table(spark, root, "event_archive")).filter(
        ~F.col("rejected") & F.col("login_id").isNotNull() & F.col("device_token").isNotNull()
        & (F.col("archive_day") <= F.lit(after).cast("date")))
    order = F.struct("archive_day", "file_name", "line_no")
    early = F.col("archive_day") <= F.lit(before).cast("date")
    states = parsed.groupBy("login_id").agg(
        F.max_by(F.when(early, F.col("device_token")), F.when(early, order)).alias("token_before"),
        F.max_by("device_token", order).alias("token_after"))
    had = F.coalesce(F.col("token_before"), F.lit("")) != ""
    has = F.coalesce(F.col("token_after"), F.lit("")) != ""
    change = (F.when(~had & has, F.lit("new")).when(had & ~has, F.lit("removed"))
              .when(had & has & (F.col("token_before") != F.col("token_after")), F.lit("changed")))
    return states.select("login_id", F.when(had, F.col("token_before")).alias("token_before"),
                         F.when(has, F.col("token_after")).alias("token_after"), change.alias("change")).filter(
        F.col("change").isNotNull())


TOKEN_CHURN_SQL = f"""
WITH e AS (SELECT * FROM ({EVENT_ARCHIVE_INGEST_SQL}) x
           WHERE login_id IS NOT NULL AND device_token IS NOT NULL AND archive_day <= DATE '2024-11-30'),
s AS (
  SELECT login_id,
         arg_max(device_token, (archive_day, file_name, line_no)) FILTER (WHERE archive_day <= DATE '2024-10-31')
           AS b,
         arg_max(device_token, (archive_day, file_name, line_no)) AS a
  FROM e GROUP BY login_id
), c AS (
  SELECT login_id, CASE WHEN coalesce(b, '') <> '' THEN b END AS token_before,
         CASE WHEN coalesce(a, '') <> '' THEN a END AS token_after,
         CASE WHEN coalesce(b, '') = '' AND coalesce(a, '') <> '' THEN 'new'
              WHEN coalesce(b, '') <> '' AND coalesce(a, '') = '' THEN 'removed'
              WHEN coalesce(b, '') <> '' AND b <> a THEN 'changed' END AS change
  FROM s
)
SELECT * FROM c WHERE change IS NOT NULL
"""
