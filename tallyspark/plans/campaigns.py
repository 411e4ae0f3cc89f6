"""Campaign reports: redemptions, attendance, leaderboards, shipment outbox and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import SPAN_END, SPAN_START, date_between, day_range, in_days
from tallyspark.functions.money import YUAN, net_spend_yuan
from tallyspark.plans.settlement import HOUSE_ACCOUNT, campus_orders
from tallyspark.session import default_store
from tallyspark.sources.sinks import write_outbox, write_report_bundle
from tallyspark.sources.tables import read_table

# specific_type of campaign goods orders.
CAMPAIGN = 28
AWAIT_SHIP = "await_ship"


def campaign_redemptions(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
                         sku_names: dict[str, str] | None = None) -> DataFrame:
    """Campaign goods orders in a range with product names and delivery details for fulfilment.

    ``sku_names`` maps SKU codes to display names (a bounded parameter, inlined as a
    map literal); unmapped codes stay as they are and a missing code becomes ''.
    """
    orders = read_table(spark, root, "trade_order").filter(
        (F.col("specific_type") == CAMPAIGN) & in_days("create_date", start, end)
    )
    sku = F.col("sku_no")
    if sku_names:
        names = F.create_map(*[F.lit(x) for kv in sorted(sku_names.items()) for x in kv])
        product = F.coalesce(F.try_element_at(names, sku), sku, F.lit(""))
    else:
        product = F.coalesce(sku, F.lit(""))
    missing = F.col("delivery_name").isNull()

    def delivery(c: str):
        return F.when(missing, F.lit("")).otherwise(F.col(c)).alias(c)

    return orders.select(
        "order_no", "login_id", "status", product.alias("product"), "create_date",
        delivery("delivery_name"), delivery("delivery_phone"), delivery("delivery_address"),
    )


def full_attendance(spark: SparkSession, root: str, start="2024-12-01", end="2024-12-31",
                    distinct_days: bool = False) -> DataFrame:
    """Users whose sign-ins in a period reach the number of days in it.

    By default sign-in rows are counted, so repeats on one day can hide a missed
    day; with ``distinct_days`` the distinct sign-in days are counted instead.
    Both forms aggregate per user with map-side partial counts, so a user with
    a huge share of the rows never lands whole in one task.
    """
    first, last = day_range(start, end)
    n = (last - first).days + 1
    rows = read_table(spark, root, "signin").filter(in_days("create_date", first, last))
    if distinct_days:
        rows = rows.select("login_id", F.to_date("create_date").alias("day")).distinct()
    counted = rows.groupBy("login_id").agg(F.count(F.lit(1)).alias("signins"))
    return counted.filter(F.col("signins") >= n)


def campaign_report(spark: SparkSession, root: str, start="2024-12-01", end="2024-12-31", sku_names: dict[str, str] | None = None,
                    folder: str | None = None) -> DataFrame:
    """Write a campaign's redemptions and full-attendance list for one range as a report bundle; a rerun replaces it.

    ``sources.sinks.read_report`` reads the current ``redemptions`` and ``full_attendance``.
    """
    first, last = day_range(start, end)
    reports = {"redemptions": campaign_redemptions(spark, root, first, last, sku_names), "full_attendance": full_attendance(spark, root, first, last)}
    return write_report_bundle(reports, folder or default_store(spark, root, "reports", f"campaign_{first}_{last}"))


LEADERBOARD_SCHEMA = (
    "struct<code: int, data: array<struct<phone: string, rank: int, entranceYear: string, image: string, "
    "major: string, name: string, school: string, votes: bigint, activityId: bigint, joinDate: string, "
    "userActivityId: bigint>>>"
)


def flatten_entrants(payloads: DataFrame) -> DataFrame:
    """One row per element of a leaderboard body's ``data`` array; unreadable bodies give none."""
    boards = payloads.filter(F.col("kind") == "leaderboard").select(
        "capture_id", "captured_at", F.from_json("body", LEADERBOARD_SCHEMA).alias("doc")
    )
    entries = boards.select("capture_id", "captured_at", F.explode("doc.data").alias("e"))
    return entries.select(
        "capture_id", "captured_at",
        F.col("e.userActivityId").alias("user_activity_id"), F.col("e.activityId").alias("activity_id"),
        F.col("e.phone").alias("phone"), F.col("e.rank").alias("rank"),
        F.col("e.entranceYear").alias("entrance_year"), F.col("e.image").alias("image"),
        F.col("e.major").alias("major"), F.col("e.name").alias("name"), F.col("e.school").alias("school"),
        F.col("e.votes").alias("votes"), F.col("e.joinDate").alias("join_date"),
    )


def leaderboard_entries(spark: SparkSession, root: str) -> DataFrame:
    """Flatten captured leaderboard responses into one row per entrant."""
    return flatten_entrants(read_table(spark, root, "captured_payloads")).drop("captured_at")


def leaderboard_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest ranking per activity without internal fields, plus entrant counts per school.

    The latest capture of each activity is found with ``max_by`` (one small
    aggregate) and joined back; ranks missing from the payload are derived from
    votes within the activity.
    """
    entries = flatten_entrants(read_table(spark, root, "captured_payloads"))
    latest = entries.groupBy("activity_id").agg(
        F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("capture_id")
    )
    kept = entries.join(latest, ["activity_id", "capture_id"], "inner")
    by_votes = F.rank().over(Window.partitionBy("activity_id").orderBy(F.col("votes").desc_nulls_last()))
    entrants = kept.select(
        F.lit("entrant").alias("kind"), "activity_id",
        F.coalesce(F.col("rank"), by_votes).cast("int").alias("rank"),
        "name", "school", "major", "entrance_year", "votes", F.lit(None).cast("bigint").alias("entrants"),
    )
    schools = kept.groupBy("activity_id", "school").agg(F.count(F.lit(1)).alias("entrants")).select(
        F.lit("school").alias("kind"), "activity_id", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("name"), "school", F.lit(None).cast("string").alias("major"),
        F.lit(None).cast("string").alias("entrance_year"), F.lit(None).cast("bigint").alias("votes"), "entrants",
    )
    return entrants.unionByName(schools)


def shipment_requests(orders: DataFrame) -> DataFrame:
    """``{"orderNo": ...}`` request per campaign order awaiting shipment."""
    waiting = orders.filter((F.col("specific_type") == CAMPAIGN) & (F.col("status") == AWAIT_SHIP))
    return waiting.select("order_no", F.to_json(F.struct(F.col("order_no").alias("orderNo"))).alias("request"))


def shipment_queue(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Outbox of shipment requests for campaign orders awaiting shipment."""
    requests = shipment_requests(read_table(spark, root, "trade_order"))
    return write_outbox(requests, outbox or default_store(spark, root, "outbox", "shipment_requests"))


def campaign_audience(spark: SparkSession, root: str) -> DataFrame:
    """Distinct phone numbers on point orders that belong to a registered account.

    Phones are de-duplicated before the semi join so the join shuffles each
    number once rather than once per order.
    """
    phones = read_table(spark, root, "order_v1").select("phone_number").filter(
        F.col("phone_number").isNotNull()).distinct()
    accounts = read_table(spark, root, "user_profile").select(F.col("login_id").alias("phone_number"))
    return phones.join(accounts, "phone_number", "left_semi")


def spend_around_joining(joined: DataFrame, orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Orders of accounts in the ``weeks`` weeks before and after the day they joined, one row per week.

    ``joined`` has ``login_id`` (once each) and ``joined``, a day; ``orders`` has
    ``flow_number``, ``created_date`` and ``point``.  Week 1 holds the seven days
    after the day of joining, week -1 the seven before it; the day itself is in none.
    Every week has a row, and every account counts in each, with or without orders.
    """
    spent = orders.groupBy(F.col("flow_number").alias("login_id"), F.to_date("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("point").alias("point"))
    apart = F.date_diff("day", "joined")
    week = F.signum(apart).cast("int") * F.ceil(F.abs(apart) / 7).cast("int")
    by_week = spent.join(joined, "login_id").filter((apart != 0) & (F.abs(apart) <= 7 * weeks)).groupBy(week.alias("week")).agg(
        F.sum("orders").alias("orders"), net_spend_yuan(F.col("point")).alias("amount"))
    numbers = [n for n in range(-weeks, weeks + 1) if n]
    every = joined.agg(F.count(F.lit(1)).alias("accounts")).select(
        F.explode(F.array(*map(F.lit, numbers))).alias("week"), "accounts")
    amount = F.coalesce("amount", F.lit(0).cast(YUAN))
    return every.join(by_week, "week", "left").select(
        "week", "accounts", F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"), amount.alias("amount"),
        F.when(F.col("accounts") > 0, amount.cast("double") / F.col("accounts")).alias("amount_per_account"))


def campaign_spend_effect(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Campus spending per week before and after an account's first campaign order.

    Only accounts whose four weeks on both sides lie within the range count, so
    every week compares the same accounts.
    """
    first = read_table(spark, root, "trade_order").filter(F.col("specific_type") == CAMPAIGN).groupBy("login_id").agg(
        F.to_date(F.min("create_date")).alias("joined"))
    whole = first.filter((F.col("login_id") != excluded) & date_between(F.date_sub("joined", 28), start, end)
                         & date_between(F.date_add("joined", 28), start, end))
    return spend_around_joining(whole, campus_orders(read_table(spark, root, "order_v1"), start, end, excluded))


# ---------------------------------------------------------------- the same results as DuckDB SQL

CAMPAIGN_REDEMPTIONS_SQL = """
SELECT order_no, login_id, status, coalesce(sku_no, '') AS product, create_date,
       CASE WHEN delivery_name IS NULL THEN '' ELSE delivery_name END AS delivery_name,
       CASE WHEN delivery_name IS NULL THEN '' ELSE delivery_phone END AS delivery_phone,
       CASE WHEN delivery_name IS NULL THEN '' ELSE delivery_address END AS delivery_address
FROM trade_order
WHERE specific_type = 28 AND create_date >= TIMESTAMP '2024-09-01' AND create_date < TIMESTAMP '2025-01-01'
"""

FULL_ATTENDANCE_SQL = """
SELECT login_id, count(*) AS signins FROM signin
WHERE create_date >= TIMESTAMP '2024-12-01' AND create_date < TIMESTAMP '2025-01-01'
GROUP BY login_id HAVING count(*) >= 31
"""

_ENTRANTS = """
SELECT capture_id, captured_at, unnest(from_json(json_extract(body, '$.data'),
  '[{"phone":"VARCHAR","rank":"INTEGER","entranceYear":"VARCHAR","image":"VARCHAR","major":"VARCHAR",
     "name":"VARCHAR","school":"VARCHAR","votes":"BIGINT","activityId":"BIGINT","joinDate":"VARCHAR",
     "userActivityId":"BIGINT"}]')) AS e
FROM captured_payloads
WHERE kind = 'leaderboard' AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
"""

LEADERBOARD_ENTRIES_SQL = f"""
SELECT capture_id, e.userActivityId AS user_activity_id, e.activityId AS activity_id, e.phone AS phone,
       e.rank AS rank, e.entranceYear AS entrance_year, e.image AS image, e.major AS major, e.name AS name,
       e.school AS school, e.votes AS votes, e.joinDate AS join_date
FROM ({_ENTRANTS}) x
"""

LEADERBOARD_REPORT_SQL = f"""
WITH e AS (
  SELECT capture_id, captured_at, e.activityId AS activity_id, e.rank AS rank, e.name AS name,
         e.school AS school, e.major AS major, e.entranceYear AS entrance_year, e.votes AS votes
  FROM ({_ENTRANTS}) x
), latest AS (
  SELECT activity_id, arg_max(capture_id, (captured_at, capture_id)) AS capture_id FROM e GROUP BY activity_id
), kept AS (SELECT e.* FROM e JOIN latest USING (activity_id, capture_id))
SELECT 'entrant' AS kind, activity_id,
       CAST(coalesce(rank, rank() OVER (PARTITION BY activity_id ORDER BY votes DESC NULLS LAST)) AS INTEGER) AS rank,
       name, school, major, entrance_year, votes, CAST(NULL AS BIGINT) AS entrants
FROM kept
UNION ALL
SELECT 'school', activity_id, NULL, NULL, school, NULL, NULL, NULL, count(*) FROM kept GROUP BY activity_id, school
"""

SHIPMENT_QUEUE_SQL = """
SELECT order_no, '{"orderNo":' || to_json(order_no) || '}' AS request
FROM trade_order WHERE specific_type = 28 AND status = 'await_ship'
"""

CAMPAIGN_AUDIENCE_SQL = """
SELECT DISTINCT phone_number FROM order_v1
WHERE phone_number IS NOT NULL AND phone_number IN (SELECT login_id FROM user_profile)
"""

CAMPAIGN_SPEND_EFFECT_SQL = f"""
WITH j AS (
  SELECT login_id, CAST(min(create_date) AS DATE) AS joined FROM trade_order WHERE specific_type = 28 GROUP BY 1
  HAVING login_id <> '{HOUSE_ACCOUNT}' AND joined - 28 >= DATE '2024-09-01' AND joined + 28 <= DATE '2024-12-31'
), o AS (
  SELECT flow_number AS login_id, CAST(created_date AS DATE) AS day, point FROM order_v1 WHERE specific_type = 4 AND type = 2
), w AS (SELECT week FROM range(-4, 5) r(week) WHERE week <> 0),
s AS (
  SELECT week, count(*) AS orders, abs(sum(point)) AS cents FROM w, j JOIN o USING (login_id)
  WHERE CASE WHEN week > 0 THEN day - joined BETWEEN 7 * week - 6 AND 7 * week
             ELSE day - joined BETWEEN 7 * week AND 7 * week + 6 END
  GROUP BY week
)
SELECT CAST(week AS INTEGER) AS week, n AS accounts, coalesce(orders, 0) AS orders,
       CAST(coalesce(cents, 0) / 100 AS DECIMAL(18,2)) AS amount,
       CASE WHEN n > 0 THEN coalesce(cents, 0) / 100 / n END AS amount_per_account
FROM w LEFT JOIN s USING (week), (SELECT count(*) AS n FROM j)
"""
