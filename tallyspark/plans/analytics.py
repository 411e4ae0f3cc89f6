"""Analytical reports over orders, ledgers, sign-ins and ratings.

Distribution reports (describe, histogram, box, density, hexbin), calendar
counts, merchant spend series (trend, returns, moving averages, volatility,
weekly bars, extremes), rankings, samples and correlation of the daily
settlement figures.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import SPAN_END, SPAN_START, date_between, in_days, weekday
from tallyspark.functions.hashing import unit_hash
from tallyspark.functions.money import YUAN, net_spend_yuan
from tallyspark.operators import stats, timeseries
from tallyspark.plans.settlement import (
    CAMPUS_PURCHASE, HOUSE_ACCOUNT, SPEND, coupon_facts_by_day, merchant_orders_by_day, point_spend_by_day,
    settlement_rows,
)
from tallyspark.sources.tables import read_table


def order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """All point orders with ``amount = abs(point) / 100`` as double."""
    orders = read_table(spark, root, "order_v1")
    return orders.withColumn("amount", F.abs(F.col("point")).cast("double") / F.lit(100.0))


def campus_orders(spark: SparkSession, root: str, excluded=HOUSE_ACCOUNT) -> DataFrame:
    """Campus purchase spend orders over the business span, house account excluded."""
    orders = read_table(spark, root, "order_v1")
    return orders.filter(
        (F.col("specific_type") == CAMPUS_PURCHASE) & (F.col("type") == SPEND) & F.col("flow_number").isNotNull()
        & (F.col("flow_number") != F.lit(excluded)) & in_days("created_date", SPAN_START, SPAN_END)
    )


# ---------------------------------------------------------------- distributions


def order_amount_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of order amounts per specific type."""
    return stats.describe_numeric(order_amounts(spark, root), "amount", "specific_type")


def largest_orders(spark: SparkSession, root: str) -> DataFrame:
    """All spend orders whose point equals the largest spend (the minimum point), ties kept."""
    spends = read_table(spark, root, "order_v1").filter(F.col("type") == SPEND)
    return stats.extreme_rows(spends, "point", largest=False).select("id", "flow_number", "created_date", "point")


def order_amount_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of order amounts per specific type."""
    return stats.histogram(order_amounts(spark, root), "amount", bins, "specific_type")


def order_hexbin(spark: SparkSession, root: str, gridsize: int = 20) -> DataFrame:
    """Hexagonal two-dimensional counts of order hour (x) against amount (y)."""
    orders = order_amounts(spark, root).withColumn("hour", F.hour("created_date"))
    return stats.hexbin(orders, "hour", "amount", gridsize)


def order_amount_box(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of order amount by specific type."""
    return stats.box_stats(order_amounts(spark, root), "amount", "specific_type")


def order_amount_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of order amounts on a 100-point grid, per specific type."""
    return stats.kernel_density(order_amounts(spark, root), "amount", "specific_type", points)


def sku_rating_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per product with a 95% normal interval."""
    rated = read_table(spark, root, "trade_order").filter(F.col("rating").isNotNull() & F.col("sku_no").isNotNull())
    return stats.group_estimate(rated, "rating", "sku_no")


# ---------------------------------------------------------------- calendar and regional counts


def order_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders counted by weekday (Monday = 0) and hour of day."""
    orders = read_table(spark, root, "order_v1")
    return orders.groupBy(weekday("created_date").cast("int").alias("weekday"),
                          F.hour("created_date").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))


def school_spend(spark: SparkSession, root: str) -> DataFrame:
    """Campus spending per school for a map-style regional report.

    Orders are first reduced to one row per payer (map-side partial sums), so the
    join to profiles moves one row per user instead of one per order, and users
    are counted without a distinct aggregate.
    """
    per_user = campus_orders(spark, root).groupBy("flow_number").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("point").alias("point"))
    profiles = read_table(spark, root, "user_profile").select(F.col("login_id").alias("flow_number"), "school_name")
    joined = per_user.join(profiles, "flow_number", "left")
    return joined.groupBy("school_name").agg(
        F.sum("orders").cast("bigint").alias("orders"), net_spend_yuan(F.col("point")).alias("amount"),
        F.count(F.lit(1)).alias("users"))


def school_sku_rating_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per school and product: a row per school with a map from each of its rated products, in order.

    A map holds any number of products, where columns would end at Spark's limit for a pivot.
    """
    rated = read_table(spark, root, "trade_order").filter(
        F.col("rating").isNotNull() & F.col("sku_no").isNotNull() & F.col("login_id").isNotNull())
    profiles = read_table(spark, root, "user_profile").select("login_id", "school_name")
    joined = rated.join(profiles, "login_id", "left")
    means = joined.groupBy("school_name", "sku_no").agg(F.avg("rating").alias("mean"))
    entries = F.sort_array(F.collect_list(F.struct("sku_no", "mean")))
    return means.groupBy("school_name").agg(F.map_from_entries(entries).alias("ratings"))


def daily_metric_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlation of the daily settlement figures over the business span."""
    names = ["consumption_number", "consumption_amount", "top_up_amount", "deduction_amount"]
    daily = settlement_rows(spark, root, SPAN_START, SPAN_END)
    return stats.correlation_matrix(daily.select(*[F.col(n).cast("double").alias(n) for n in names]), names)


def signin_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in table without exact repeated rows."""
    return read_table(spark, root, "signin").distinct()


def order_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Repeatable sample of point orders: kept when the hash of (seed, id) is below ``fraction``."""
    orders = read_table(spark, root, "order_v1")
    return orders.filter(unit_hash(seed, F.col("id")) < F.lit(float(fraction)))


def order_replacement_sample(spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Repeatable sample of point orders drawn with replacement, for resampling estimates.

    Each order appears a Poisson number of times with mean ``fraction``, which a hash
    of (seed, id) decides; that is how drawing with replacement looks from one row when
    there are many, and it needs neither a count nor a shuffle.
    """
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    # Chance of at most 0, 1, 2 ... draws; an order is drawn once for each that its hash exceeds.
    chance = total = math.exp(-fraction)
    up_to = [total]
    while len(up_to) < fraction or chance > 1e-12:
        chance *= fraction / len(up_to)
        total += chance
        up_to.append(total)
    orders = read_table(spark, root, "order_v1")
    u = unit_hash(f"draws {seed}", F.col("id"))
    draws = F.size(F.filter(F.array(*[F.lit(c) for c in up_to]), lambda c: c <= u))
    return orders.withColumn("draw", F.explode(F.array_repeat(F.lit(0), draws))).drop("draw")


def order_fixed_sample(spark: SparkSession, root: str, size: int = 1000, seed: int = 7) -> DataFrame:
    """Repeatable sample of exactly ``size`` point orders (all if there are fewer): those with the smallest hashes."""
    return read_table(spark, root, "order_v1").orderBy(F.xxhash64(F.lit(f"sample {seed}"), "id"), "id").limit(size)


def signin_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first sign-in and number of weeks since: users who sign in again, and their share of the cohort.

    A user's sign-ins shrink to one row per week before anything is joined or counted.
    """
    week = F.date_trunc("week", "create_date").cast("date")
    weeks = read_table(spark, root, "signin").select("login_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("login_id"))
    counted = weeks.select("week", first.alias("cohort_week")).groupBy(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("weeks_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_users", cohort).select(
        "cohort_week", "weeks_since", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention"))


SIGNIN_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT login_id, CAST(date_trunc('week', create_date) AS DATE) AS week FROM signin),
first AS (SELECT login_id, min(week) AS cohort_week FROM weeks GROUP BY login_id),
size AS (SELECT cohort_week, count(*) AS cohort_users FROM first GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_since, cohort_users, count(*) AS users,
  count(*) / cohort_users AS retention
FROM weeks JOIN first USING (login_id) JOIN size USING (cohort_week) GROUP BY 1, 2, 3
"""


def double_postings(spark: SparkSession, root: str, window: str = "5 seconds") -> DataFrame:
    """Points postings that repeat an equal posting at most ``window`` before, with the posting they repeat."""
    alike = ["login_id", "change", "type", "specific_type", "long_describe", "short_describe"]
    order = Window.partitionBy(*alike).orderBy("create_date", "trace_id")
    posted = read_table(spark, root, "point_trace").filter(F.col("login_id").isNotNull())
    again = F.col("create_date") <= F.lag("create_date").over(order) + F.expr(f"INTERVAL {window}")
    marked = posted.withColumn("again", F.coalesce(again, F.lit(False)))
    original = F.last(F.when(~F.col("again"), F.col("trace_id")), ignorenulls=True).over(order)
    return marked.withColumn("original_id", original).filter("again").select(
        "trace_id", "original_id", "login_id", "create_date", "change")


DOUBLE_POSTINGS_SQL = """
WITH marked AS (
  SELECT *, coalesce(create_date - lag(create_date) OVER w <= INTERVAL 5 SECONDS, false) AS again FROM point_trace
  WHERE login_id IS NOT NULL
  WINDOW w AS (PARTITION BY login_id, change, type, specific_type, long_describe, short_describe ORDER BY create_date, trace_id)),
named AS (
  SELECT *, last_value(CASE WHEN NOT again THEN trace_id END IGNORE NULLS) OVER (
    PARTITION BY login_id, change, type, specific_type, long_describe, short_describe ORDER BY create_date, trace_id) AS original_id
  FROM marked)
SELECT trace_id, original_id, login_id, create_date, change FROM named WHERE again
"""


def top_spenders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k users with the largest campus spend (ties to the smaller id), ranked 1..k.

    Spend per user is a partial aggregate; the top k is a bounded
    ``TakeOrderedAndProject``, and the rank is numbered over those k rows only.
    """
    spend = campus_orders(spark, root).groupBy("flow_number").agg(net_spend_yuan(F.col("point")).alias("amount"))
    top = spend.orderBy(F.col("amount").desc(), F.col("flow_number").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("amount").desc(), F.col("flow_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "flow_number", "amount")


# ---------------------------------------------------------------- merchant spend series


def merchant_series(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """One row per merchant and day with campus orders: (merchant, day, amount as double)."""
    daily = merchant_orders_by_day(read_table(spark, root, "order_v1"), SPAN_START, SPAN_END)
    return daily.filter(date_between("day", start, end)).select(
        "merchant", "day", F.col("amount").cast("double").alias("amount"))


def merchant_spend_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of daily spend per merchant (x = days since the span start)."""
    series = merchant_series(spark, root).withColumn("x", F.datediff("day", F.lit(SPAN_START).cast("date")).cast("double"))
    trend = stats.group_trend(series, "x", "amount", "merchant")
    return trend.filter(F.col("n") >= 2).select("merchant", F.col("n").cast("bigint"), "slope", "intercept", "r2")


def merchant_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day relative change of each merchant's spend."""
    return timeseries.pct_change(merchant_series(spark, root), "merchant", "day", "amount")


def merchant_moving_average(spark: SparkSession, root: str, n: int = 20, k: float = 2.0,
                            start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Trailing moving averages and Bollinger bands of each merchant's daily spend."""
    return timeseries.moving_average(merchant_series(spark, root, start, end), "merchant", "day", "amount", n, k)


def merchant_volatility(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Standard deviation of each merchant's daily returns."""
    returns = timeseries.pct_change(merchant_series(spark, root), "merchant", "day", "amount")
    return timeseries.volatility(returns.filter(date_between("day", start, end)), "merchant")


def merchant_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Weekly open, high, low and close of each merchant's daily spend (weeks start Monday)."""
    return timeseries.ohlc(merchant_series(spark, root), "merchant", "day", "amount")


def merchant_spend_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Day of the lowest and highest spend for each merchant (earliest on ties)."""
    return timeseries.arg_extremes(merchant_series(spark, root), "merchant", "day", "amount")


def spend_coupon_spread(spark: SparkSession, root: str) -> DataFrame:
    """Daily difference between points spent and coupon deductions."""
    points = point_spend_by_day(read_table(spark, root, "point_trace")).select(
        "day", "points_spent", F.lit(0).cast(YUAN).alias("coupon_deduction"))
    coupons = coupon_facts_by_day(read_table(spark, root, "user_discount_detail"),
                                  read_table(spark, root, "user_discount")).filter(F.col("coupon_rows") > 0).select(
        "day", F.lit(0).cast(YUAN).alias("points_spent"), "coupon_deduction")
    days = points.unionByName(coupons).groupBy("day").agg(
        F.sum("points_spent").cast(YUAN).alias("points_spent"), F.sum("coupon_deduction").cast(YUAN).alias("coupon_deduction"))
    return days.withColumn("spread", (F.col("points_spent") - F.col("coupon_deduction")).cast(YUAN))


def stacked_points_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Daily net points per specific type with the running total across types of the day."""
    daily = read_table(spark, root, "point_trace").groupBy(
        F.to_date("create_date").alias("day"), "specific_type").agg(F.sum("change").cast("bigint").alias("net"))
    out = timeseries.running_total(daily, "day", "specific_type", "net", "stacked")
    return out.withColumn("stacked", F.col("stacked").cast("bigint"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_AMOUNTS = "(SELECT *, CAST(abs(point) AS DOUBLE) / 100 AS amount FROM order_v1)"

ORDER_AMOUNT_DESCRIBE_SQL = f"""
SELECT specific_type, count(amount) AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q75,
       max(amount) AS max
FROM {_AMOUNTS} o GROUP BY specific_type
"""

LARGEST_ORDERS_SQL = """
SELECT id, flow_number, created_date, point FROM order_v1
WHERE type = 2 AND point = (SELECT min(point) FROM order_v1 WHERE type = 2)
"""

ORDER_AMOUNT_BOX_SQL = f"""
WITH q AS (
  SELECT specific_type, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
         quantile_cont(amount, 0.75) AS q3 FROM {_AMOUNTS} o GROUP BY specific_type
), w AS (
  SELECT q.specific_type, q1, median, q3,
         min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM {_AMOUNTS} o JOIN q USING (specific_type) GROUP BY ALL
)
SELECT w.specific_type, q1, median, q3, whisker_low, whisker_high,
       CAST(count(*) FILTER (WHERE amount < whisker_low OR amount > whisker_high) AS BIGINT) AS outliers
FROM w JOIN {_AMOUNTS} o USING (specific_type) GROUP BY ALL
"""

SKU_RATING_ESTIMATE_SQL = """
SELECT sku_no, count(rating) AS n, avg(rating) AS mean, stddev_pop(rating) AS std,
       CASE WHEN count(rating) >= 2 THEN avg(rating) - 1.96 * stddev_samp(rating) / sqrt(count(rating)) END AS low,
       CASE WHEN count(rating) >= 2 THEN avg(rating) + 1.96 * stddev_samp(rating) / sqrt(count(rating)) END AS high
FROM trade_order WHERE rating IS NOT NULL AND sku_no IS NOT NULL GROUP BY sku_no
"""

ORDER_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(created_date) - 1 AS INTEGER) AS weekday, CAST(hour(created_date) AS INTEGER) AS hour,
       count(*) AS orders
FROM order_v1 GROUP BY 1, 2
"""

_CAMPUS = """
(SELECT * FROM order_v1 WHERE specific_type = 4 AND type = 2 AND flow_number IS NOT NULL
   AND flow_number <> '19990000001'
   AND created_date >= TIMESTAMP '2024-09-01' AND created_date < TIMESTAMP '2025-01-01')
"""

SCHOOL_SPEND_SQL = f"""
SELECT p.school_name, count(*) AS orders, CAST(abs(sum(o.point)) / 100 AS DECIMAL(18,2)) AS amount,
       count(DISTINCT o.flow_number) AS users
FROM {_CAMPUS} o LEFT JOIN user_profile p ON o.flow_number = p.login_id
GROUP BY p.school_name
"""

SIGNIN_DEDUP_SQL = "SELECT DISTINCT login_id, create_date FROM signin"

ORDER_SAMPLE_SQL = """
SELECT * FROM order_v1
WHERE CAST(('0x' || substr(md5('7|' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.01
"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, flow_number) AS INTEGER) AS rank, flow_number, amount
FROM (SELECT flow_number, CAST(abs(sum(point)) / 100 AS DECIMAL(18,2)) AS amount FROM {_CAMPUS} o GROUP BY 1) s
ORDER BY amount DESC, flow_number LIMIT 20
"""

_SERIES = """
(SELECT CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT'
                  AND json_type(content, '$.deviceMerchant') = 'VARCHAR'
             THEN json_extract_string(content, '$.deviceMerchant') ELSE 'other' END AS merchant,
        CAST(created_date AS DATE) AS day, CAST(CAST(sum(abs(point)) / 100 AS DECIMAL(18,2)) AS DOUBLE) AS amount
 FROM order_v1
 WHERE specific_type = 4 AND type = 2 AND flow_number IS NOT NULL AND flow_number <> '19990000001'
   AND created_date >= TIMESTAMP '2024-09-01' AND created_date < TIMESTAMP '2025-01-01'
 GROUP BY 1, 2)
"""

MERCHANT_SPEND_TREND_SQL = f"""
SELECT merchant, count(*) AS n, regr_slope(amount, x) AS slope, regr_intercept(amount, x) AS intercept,
       regr_r2(amount, x) AS r2
FROM (SELECT *, CAST(day - DATE '2024-09-01' AS DOUBLE) AS x FROM {_SERIES} s) t
GROUP BY merchant HAVING count(*) >= 2
"""

MERCHANT_DAILY_RETURNS_SQL = f"""
SELECT merchant, day, amount,
       CASE WHEN lag(amount) OVER w <> 0 THEN amount / lag(amount) OVER w - 1 END AS pct_change
FROM {_SERIES} s WINDOW w AS (PARTITION BY merchant ORDER BY day)
"""

MERCHANT_MOVING_AVERAGE_SQL = f"""
SELECT merchant, day, amount, ma,
       CASE WHEN ma IS NOT NULL THEN ma + 2 * sd END AS upper, CASE WHEN ma IS NOT NULL THEN ma - 2 * sd END AS lower
FROM (
  SELECT *, CASE WHEN count(amount) OVER w = 20 THEN avg(amount) OVER w END AS ma, stddev_samp(amount) OVER w AS sd
  FROM {_SERIES} s WINDOW w AS (PARTITION BY merchant ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) t
"""

MERCHANT_VOLATILITY_SQL = f"""
SELECT merchant, count(pct_change) AS returns, stddev_samp(pct_change) AS volatility
FROM ({MERCHANT_DAILY_RETURNS_SQL}) r WHERE pct_change IS NOT NULL
GROUP BY merchant HAVING count(pct_change) >= 2
"""

MERCHANT_OHLC_SQL = f"""
SELECT merchant, CAST(date_trunc('week', day) AS DATE) AS week_start, arg_min(amount, day) AS open,
       max(amount) AS high, min(amount) AS low, arg_max(amount, day) AS close, count(*) AS days
FROM {_SERIES} s GROUP BY 1, 2
"""

MERCHANT_SPEND_EXTREMES_SQL = f"""
SELECT merchant, arg_min(day, (amount, day)) AS min_day, min(amount) AS min_amount,
       arg_min(day, (-amount, day)) AS max_day, max(amount) AS max_amount
FROM {_SERIES} s GROUP BY merchant
"""

STACKED_POINTS_BY_TYPE_SQL = """
SELECT day, specific_type, net,
       CAST(sum(net) OVER (PARTITION BY day ORDER BY specific_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS stacked
FROM (SELECT CAST(create_date AS DATE) AS day, specific_type, CAST(sum(change) AS BIGINT) AS net
      FROM point_trace GROUP BY 1, 2) d
"""

ORDER_AMOUNT_HISTOGRAM_SQL = f"""
WITH a AS (SELECT specific_type, amount AS v FROM {_AMOUNTS} o),
s AS (SELECT specific_type, min(v) AS lo, max(v) AS hi FROM a GROUP BY 1),
p AS (
  SELECT a.specific_type, v, lo, hi,
         CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) * 30 / (hi - lo)), 29) END AS b0
  FROM a JOIN s USING (specific_type)
),
f AS (
  SELECT specific_type,
         CASE WHEN b0 > 0 AND v < lo + b0 * ((hi - lo) / 30) THEN b0 - 1
              WHEN b0 < 29 AND hi > lo
                   AND v >= (CASE WHEN b0 + 1 >= 30 THEN hi ELSE lo + (b0 + 1) * ((hi - lo) / 30) END) THEN b0 + 1
              ELSE b0 END + 1 AS bin
  FROM p
),
c AS (SELECT specific_type, bin, count(*) AS n FROM f GROUP BY ALL),
g AS (SELECT specific_type, lo, hi, unnest(range(1, 31)) AS bin FROM s)
SELECT g.specific_type, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.bin - 1 >= 30 THEN hi ELSE lo + (g.bin - 1) * ((hi - lo) / 30) END AS lower,
       CASE WHEN g.bin >= 30 THEN hi ELSE lo + g.bin * ((hi - lo) / 30) END AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (specific_type, bin)
"""

ORDER_AMOUNT_DENSITY_SQL = f"""
WITH a AS (SELECT specific_type, amount AS v FROM {_AMOUNTS} o),
s AS (
  SELECT specific_type, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM a GROUP BY 1
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
h AS (SELECT *, pow(4.0 * pow(sd, 5) / (3.0 * n), 0.2) AS h FROM s),
vals AS (SELECT specific_type, v, count(*) AS c FROM a GROUP BY ALL),
g AS (SELECT h.*, unnest(range(0, 100)) AS i FROM h),
x AS (SELECT g.*, lo - 2 + i * ((hi - lo + 4) / 99) AS x FROM g)
SELECT x.specific_type, CAST(i AS INTEGER) AS i, x.x,
       sum(c * exp(-((x.x - v) / h) * ((x.x - v) / h) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM x JOIN vals USING (specific_type) GROUP BY x.specific_type, i, x.x, n, h
"""


def merchant_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's share of the day's campus spend, with its rank that day (1 = largest, ties share).

    The day total is a window over the day's merchant rows (one row per merchant
    and day after the spend aggregate), so the window holds one day's merchants.
    """
    series = merchant_series(spark, root)
    day = Window.partitionBy("day")
    ranked = series.withColumn("day_total", F.sum("amount").over(day)).withColumn(
        "rank", F.rank().over(day.orderBy(F.col("amount").desc())).cast("int"))
    return ranked.select("day", "merchant", "amount",
                         F.when(F.col("day_total") != 0, F.col("amount") / F.col("day_total")).alias("share"), "rank")


MERCHANT_DAILY_SHARE_SQL = f"""
SELECT day, merchant, amount, CASE WHEN sum(amount) OVER w <> 0 THEN amount / sum(amount) OVER w END AS share,
       CAST(rank() OVER (PARTITION BY day ORDER BY amount DESC) AS INTEGER) AS rank
FROM {_SERIES} s WINDOW w AS (PARTITION BY day)
"""
