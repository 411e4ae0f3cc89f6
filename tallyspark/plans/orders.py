"""Order and ledger views built from the generic relational steps.

Global order figures, a weekday x hour grid, outlier capping, masked phone
numbers, filled ratings and typed consumer-group listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType

from tallyspark.functions.dates import weekday
from tallyspark.operators import relational, stats
from tallyspark.plans.analytics import order_amounts
from tallyspark.sources.files import parse_columns
from tallyspark.sources.sinks import staged
from tallyspark.sources.tables import read_table


def order_overview(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table order figures: count, sum, mean, range and deviation of amounts, spend orders."""
    orders = order_amounts(spark, root)
    return orders.agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"), F.avg("amount").alias("mean_amount"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.stddev_pop("amount").alias("std_amount"), F.count_if(F.col("type") == 2).alias("spend_orders"))


def order_weekday_hour_grid(spark: SparkSession, root: str) -> DataFrame:
    """Orders per weekday (rows, Monday = 0) and hour of day (columns h00..h23), zeros where none."""
    orders = read_table(spark, root, "order_v1").select(
        weekday("created_date").cast("int").alias("weekday"), F.hour("created_date").alias("hour"))
    grid = orders.groupBy("weekday").pivot("hour", list(range(24))).agg(F.count(F.lit(1)))
    return grid.select("weekday", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}")
                                    for h in range(24)])


def capped_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts with values above their type's upper whisker capped at the whisker."""
    orders = order_amounts(spark, root).select("id", "specific_type", "amount")
    box = stats.box_stats(orders, "amount", "specific_type").select("specific_type", "whisker_high")
    box = staged(box, "whiskers")  # a few rows: the orders stay where they are
    joined = orders.join(box, "specific_type", "left")
    capped = relational.conditional_update(joined.withColumn("capped", F.col("amount")), "capped",
                                           F.col("amount") > F.col("whisker_high"), F.col("whisker_high"))
    return capped.select("id", "specific_type", "amount", "capped", (F.col("capped") != F.col("amount")).alias("was_capped"))


def order_phone_check(spark: SparkSession, root: str) -> DataFrame:
    """Point orders with the phone number kept only when it is the payer's own login."""
    orders = read_table(spark, root, "order_v1").select("id", "flow_number", "phone_number")
    return relational.mask_cells(orders, ["phone_number"], F.col("phone_number") == F.col("flow_number"))


def rating_filled(spark: SparkSession, root: str) -> DataFrame:
    """Campaign order ratings with gaps filled by the product's mean rating, else the overall mean."""
    orders = read_table(spark, root, "trade_order").select("order_no", "sku_no", "rating")
    by_product = relational.fill_by_group(orders.withColumn("filled", F.col("rating")), "filled", ["sku_no"])
    overall = relational.fill_mean(by_product, ["filled"])
    return overall.select("order_no", "sku_no", "rating", "filled", (F.col("rating").isNull()).alias("was_filled"))


CONSUMER_LISTING = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("current_offset", LongType()), StructField("log_end_offset", LongType()),
    StructField("lag", LongType()), StructField("consumer_id", StringType()), StructField("host", StringType()),
    StructField("client_id", StringType()),
])


def consumer_group_table(spark: SparkSession, root: str) -> DataFrame:
    """Captured consumer-group listings as a typed table with the listing's own columns."""
    groups = read_table(spark, root, "captured_payloads").filter(F.col("kind") == "consumer_groups")
    lines = groups.select("capture_id", F.col("service").alias("consumer_group"),
                          F.explode(F.split("body", "\n")).alias("line"))
    return parse_columns(lines, "line", CONSUMER_LISTING, header_first="TOPIC")


# ---------------------------------------------------------------- the same results as DuckDB SQL

ORDER_OVERVIEW_SQL = """
SELECT count(*) AS orders, sum(a) AS total_amount, avg(a) AS mean_amount, min(a) AS min_amount, max(a) AS max_amount,
       stddev_pop(a) AS std_amount, count(*) FILTER (WHERE type = 2) AS spend_orders
FROM (SELECT type, CAST(abs(point) AS DOUBLE) / 100 AS a FROM order_v1) o
"""

ORDER_WEEKDAY_HOUR_GRID_SQL = "SELECT CAST(isodow(created_date) - 1 AS INTEGER) AS weekday, " + ", ".join(
    f"count(*) FILTER (WHERE hour(created_date) = {h}) AS h{h:02d}" for h in range(24)) + " FROM order_v1 GROUP BY 1"

ORDER_PHONE_CHECK_SQL = """
SELECT id, flow_number, CASE WHEN phone_number = flow_number THEN phone_number END AS phone_number FROM order_v1
"""

RATING_FILLED_SQL = """
WITH p AS (SELECT sku_no, avg(rating) AS m FROM trade_order WHERE rating IS NOT NULL GROUP BY sku_no),
f AS (SELECT t.order_no, t.sku_no, t.rating, coalesce(CAST(t.rating AS DOUBLE), p.m) AS filled
      FROM trade_order t LEFT JOIN p ON p.sku_no = t.sku_no)
SELECT order_no, sku_no, rating, coalesce(filled, (SELECT avg(filled) FROM f)) AS filled, rating IS NULL AS was_filled FROM f
"""
