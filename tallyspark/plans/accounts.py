"""Accounts: points still unspent, sessions of app use and the export of all records held on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import cents_to_yuan
from tallyspark.plans.campaigns import flatten_entrants
from tallyspark.plans.events import PARSED_COLUMNS, parse_archive
from tallyspark.plans.settlement import HOUSE_ACCOUNT
from tallyspark.sources.sinks import staged
from tallyspark.sources.tables import read_table


def unspent_points(ledger: DataFrame, excluded: str = HOUSE_ACCOUNT) -> DataFrame:
    """Per month: points earned, what of them is still unspent, and how many accounts hold it.

    An account's debits use up its oldest credits first.  Months are in order, so
    only each account's sums by month are needed, not its single bookings.
    """
    rows = ledger.filter(F.col("login_id").isNotNull() & (F.col("login_id") != excluded))
    change = F.col("change")
    months = rows.groupBy("login_id", F.trunc("create_date", "month").alias("month")).agg(
        F.sum(F.greatest(change, F.lit(0))).alias("earned"), F.sum(F.least(change, F.lit(0))).alias("spent"))
    account = Window.partitionBy("login_id")
    balance = F.sum("earned").over(account.orderBy("month")) + F.sum("spent").over(account)
    left = months.select("month", "earned", F.greatest(F.lit(0), F.least("earned", balance)).alias("left"))
    return left.filter("earned > 0").groupBy("month").agg(
        cents_to_yuan(F.sum("earned")).alias("earned"), cents_to_yuan(F.sum("left")).alias("outstanding"), F.count_if(F.col("left") > 0).alias("accounts"))


def points_liability(spark: SparkSession, root: str, excluded: str = HOUSE_ACCOUNT) -> DataFrame:
    """How much of the points earned in each month is still unspent, as the liability to book."""
    return unspent_points(read_table(spark, root, "point_trace"), excluded)


def join_sessions(spans: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Spans of events (``session_start``, ``session_end``, ``events``) of one key, joined where no more than ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("session_start") > before + F.expr(f"INTERVAL {gap}")).cast("int"), F.lit(1))
    numbered = spans.withColumn("begins", begins).withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")).drop("session")


def app_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Sessions of app use per user: events with no more than ``gap`` between them, whatever file they arrived in.

    Each day's events are joined first and the days' sessions after that, so that the
    events of a very busy user are shared out by day.
    """
    events = parse_archive(read_table(spark, root, "event_archive")).filter(
        ~F.col("rejected") & F.col("login_id").isNotNull() & F.col("event_time").isNotNull()).drop("rejected", "line")
    # Lines delivered twice are equal in every column; finding them needs no shuffle of its own.
    once = events.withColumn("day", F.to_date("event_time")).repartition("login_id", "day").distinct()
    spans = once.select("login_id", "day", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"),
                        F.lit(1).cast("bigint").alias("events"))
    return join_sessions(join_sessions(spans, ["login_id", "day"], gap).drop("day"), ["login_id"], gap)


#: Tables whose rows belong to an account, with the columns that name the account and the row's time.
ACCOUNT_TABLES = {
    "point_trace": ("login_id", "create_date"),
    "order_v1": ("flow_number", "created_date"),
    "user_discount": ("login_id", "issued_at"),
    "user_discount_detail": ("login_id", "create_time"),
    "trade_order": ("login_id", "create_date"),
    "signin": ("login_id", "create_date"),
    "user_profile": ("login_id", "updated_at"),
    "profile_extra": ("login_id", "updated_at"),
}


def account_export(spark: SparkSession, root: str, logins: list[str] | None = None) -> DataFrame:
    """Every record held on the accounts ``logins``, by default all registered ones, to answer requests for one's data.

    One row per record, repeated ones included: the account, the ``source`` table,
    when it occurred and the whole record as a JSON object, nulls written out.
    Archived app events and leaderboard entries come parsed; an entry belongs to
    the account by its phone number.  Ledger ids may end in ".0".  Each table is
    filtered before its rows become JSON; the ids asked for are stored first, so
    that the planner knows how many there are.
    """
    asked = read_table(spark, root, "user_profile").select("login_id") if logins is None else spark.createDataFrame(
        [(i,) for i in logins], "login_id string")
    asked = staged(asked.filter("login_id is not null").distinct(), "asked-accounts")

    def held(source: str, rows: DataFrame, login, time, columns=("*",)) -> DataFrame:
        found = rows.select(login.alias("login_id"), time.cast("timestamp_ntz").alias("occurred_at"), F.struct(*columns).alias("record"))
        return found.join(asked, "login_id", "left_semi").select(
            "login_id", F.lit(source).alias("source"), "occurred_at",
            F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))

    events = parse_archive(read_table(spark, root, "event_archive")).filter(~F.col("rejected")).select(*PARSED_COLUMNS)
    entries = flatten_entrants(read_table(spark, root, "captured_payloads"))
    parts = [held(name, read_table(spark, root, name), F.col(login), F.col(time)) for name, (login, time) in ACCOUNT_TABLES.items()] + [
        held("event_archive", events, F.col("login_id"), F.col("event_time")),
        held("captured_payloads", entries, F.col("phone"), F.col("captured_at"),
             [c for c in entries.columns if c != "captured_at"]),
        held("scan_ledger", read_table(spark, root, "scan_ledger"), F.regexp_replace("login_id", r"\.0$", ""), F.lit(None)),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the same results as DuckDB SQL

POINTS_LIABILITY_SQL = f"""
WITH t AS (SELECT * FROM point_trace WHERE login_id <> '{HOUSE_ACCOUNT}'),
c AS (SELECT login_id, create_date, change, sum(change) OVER (PARTITION BY login_id ORDER BY create_date, trace_id) AS so_far
      FROM t WHERE change > 0),
d AS (SELECT login_id, -sum(change) AS spent FROM t WHERE change < 0 GROUP BY login_id),
o AS (SELECT login_id, date_trunc('month', create_date)::DATE AS month, change,
             greatest(0, least(change, so_far - coalesce(spent, 0))) AS unspent FROM c LEFT JOIN d USING (login_id))
SELECT month, (sum(change) / 100)::DECIMAL(18,2) AS earned, (sum(unspent) / 100)::DECIMAL(18,2) AS outstanding,
       count(DISTINCT login_id) FILTER (unspent > 0) AS accounts
FROM o GROUP BY month
"""


def _sessions_sql() -> str:
    from tallyspark.plans.events import EVENT_ARCHIVE_INGEST_SQL
    return f"""
WITH e AS (SELECT DISTINCT * FROM ({EVENT_ARCHIVE_INGEST_SQL}) x WHERE login_id IS NOT NULL AND event_time IS NOT NULL),
b AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true)::INT AS begins FROM e
      WINDOW w AS (PARTITION BY login_id ORDER BY event_time)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY login_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT login_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events FROM s GROUP BY login_id, session
"""


APP_SESSIONS_SQL = _sessions_sql()


def _held_records_sql() -> str:
    from tallyspark.plans.campaigns import _ENTRANTS
    from tallyspark.plans.events import EVENT_ARCHIVE_INGEST_SQL
    tables = "".join(f"SELECT {login} AS login_id, '{name}' AS source, {time} AS occurred_at FROM {name}\nUNION ALL "
                     for name, (login, time) in ACCOUNT_TABLES.items())
    return f"""
WITH r AS ({tables}SELECT login_id, 'event_archive', event_time FROM ({EVENT_ARCHIVE_INGEST_SQL}) e
UNION ALL SELECT e.phone, 'captured_payloads', captured_at FROM ({_ENTRANTS}) x
UNION ALL SELECT regexp_replace(login_id, '\\.0$', ''), 'scan_ledger', NULL FROM scan_ledger)
SELECT login_id, source, occurred_at FROM r WHERE login_id IN (SELECT login_id FROM user_profile)
"""


#: The records of :func:`account_export` without their JSON.
HELD_RECORDS_SQL = _held_records_sql()
