"""Analytical reports against DuckDB SQL, plus statistics edge cases on literal frames."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import stats, timeseries
from tallyspark.plans import analytics as A
from tests.compare import assert_matches_sql, duck_rows

CASES = [
    (A.order_amount_describe, A.ORDER_AMOUNT_DESCRIBE_SQL),
    (A.largest_orders, A.LARGEST_ORDERS_SQL),
    (A.order_amount_box, A.ORDER_AMOUNT_BOX_SQL),
    (A.sku_rating_estimate, A.SKU_RATING_ESTIMATE_SQL),
    (A.order_weekday_hour, A.ORDER_WEEKDAY_HOUR_SQL),
    (A.school_spend, A.SCHOOL_SPEND_SQL),
    (A.signin_dedup, A.SIGNIN_DEDUP_SQL),
    (A.order_sample, A.ORDER_SAMPLE_SQL),
    (A.top_spenders, A.TOP_SPENDERS_SQL),
    (A.merchant_spend_trend, A.MERCHANT_SPEND_TREND_SQL),
    (A.merchant_daily_returns, A.MERCHANT_DAILY_RETURNS_SQL),
    (A.merchant_moving_average, A.MERCHANT_MOVING_AVERAGE_SQL),
    (A.merchant_volatility, A.MERCHANT_VOLATILITY_SQL),
    (A.merchant_ohlc, A.MERCHANT_OHLC_SQL),
    (A.merchant_spend_extremes, A.MERCHANT_SPEND_EXTREMES_SQL),
    (A.stacked_points_by_type, A.STACKED_POINTS_BY_TYPE_SQL),
    (A.order_amount_histogram, A.ORDER_AMOUNT_HISTOGRAM_SQL),
    (A.order_amount_density, A.ORDER_AMOUNT_DENSITY_SQL),
    (A.merchant_daily_share, A.MERCHANT_DAILY_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_histogram_edges_and_constant_group(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 1.0), (1, 10.0), (1, 3.0), (2, 5.0), (2, 5.0)], "g int, v double")
    rows = {(r.g, r.bin): r for r in stats.histogram(df, "v", 10, "g").collect()}
    assert len(rows) == 20
    assert rows[(1, 10)]["count"] == 1 and rows[(1, 10)].upper == 10.0  # the max lands in the closed last bin
    assert rows[(1, 2)]["count"] == 1 and rows[(1, 2)].lower == 1.0     # a value on an inner edge opens the next bin
    assert rows[(2, 1)]["count"] == 2 and rows[(2, 1)].lower == rows[(2, 1)].upper == 5.0
    assert sum(r["count"] for r in rows.values()) == 6


def test_histogram_matches_brute_force(spark, root):
    amounts = A.order_amounts(spark, root).select("specific_type", "amount").collect()
    got = {(r.specific_type, r.bin): r["count"] for r in A.order_amount_histogram(spark, root).collect()}
    groups = {}
    for r in amounts:
        groups.setdefault(r.specific_type, []).append(r.amount)
    for g, values in groups.items():
        lo, hi = min(values), max(values)
        want = [0] * 30
        for v in values:
            b = 0 if hi == lo else min(29, int(math.floor((v - lo) * 30 / (hi - lo))))
            edges = [lo + k * (hi - lo) / 30 for k in range(31)]
            if b > 0 and v < edges[b]:
                b -= 1
            elif b < 29 and v >= edges[b + 1]:
                b += 1
            want[b] += 1
        assert [got[(g, i + 1)] for i in range(30)] == want


def test_density_matches_brute_force(spark, root):
    amounts = A.order_amounts(spark, root).filter("specific_type = 4").select("amount").collect()
    values = [r.amount for r in amounts]
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = (4 * s ** 5 / (3 * n)) ** 0.2
    lo, hi = min(values), max(values)
    got = {r.i: r for r in A.order_amount_density(spark, root).filter("specific_type = 4").collect()}
    for i in (0, 37, 99):
        x = lo - 2 + i * (hi - lo + 4) / 99
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert got[i].x == pytest.approx(x) and got[i].density == pytest.approx(want, rel=1e-9)


def test_density_skips_short_or_constant_groups(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0), (2, 3.0), (3, 1.0), (3, 2.0)], "g int, v double")
    assert {r.g for r in stats.kernel_density(df, "v", "g").select("g").distinct().collect()} == {3}


def test_moving_average_needs_full_frame(spark):
    df = spark.createDataFrame([("m", d, float(d)) for d in range(1, 5)], "k string, t int, v double")
    rows = timeseries.moving_average(df, "k", "t", "v", n=3, k=2).orderBy("t").collect()
    assert [r.ma for r in rows] == [None, None, 2.0, 3.0]
    assert rows[2].upper == pytest.approx(4.0) and rows[2].lower == pytest.approx(0.0)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.1)], "a double, b double, c double")
    got = {(r.x, r.y): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "c")] == pytest.approx(got[("c", "a")]) and got[("a", "a")] == pytest.approx(1.0)


def test_daily_metric_correlation_matches_duckdb(spark, root, duck):
    from tallyspark.plans.settlement import DAILY_SETTLEMENT_SQL
    names = ["consumption_number", "consumption_amount", "top_up_amount", "deduction_amount"]
    got = {(r.x, r.y): r.r for r in A.daily_metric_correlation(spark, root).collect()}
    for a in names:
        for b in names:
            _, rows = duck_rows(duck, f"SELECT corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FROM ({DAILY_SETTLEMENT_SQL}) s")
            assert got[(a, b)] == pytest.approx(rows[0][0], rel=1e-9)


def test_box_whiskers_stay_inside_the_data(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "v double")
    row = stats.box_stats(df, "v").first()
    assert (row.q1, row.median, row.q3) == (3.0, 5.0, 7.0)
    assert row.whisker_low == 1.0 and row.whisker_high == 8.0 and row.outliers == 1


def test_hexbin_counts_every_point(spark, root):
    total = sum(r["count"] for r in A.order_hexbin(spark, root).collect())
    assert total == spark.read.parquet(root + "/order_v1.parquet").count()


def test_school_pivot_holds_the_mean_of_every_rated_sku(spark, root, duck):
    pivot = A.school_sku_rating_pivot(spark, root)
    assert pivot.groupBy("school_name").count().filter("count > 1").count() == 0
    assert_matches_sql(pivot.select("school_name", F.explode("ratings").alias("sku_no", "mean")), duck, """
        SELECT school_name, sku_no, avg(rating) AS mean FROM trade_order LEFT JOIN user_profile USING (login_id)
        WHERE rating IS NOT NULL AND sku_no IS NOT NULL AND login_id IS NOT NULL GROUP BY 1, 2""")


def test_sample_is_repeatable_and_nested(spark, root):
    small = {r.id for r in A.order_sample(spark, root, 0.05).collect()}
    again = {r.id for r in A.order_sample(spark, root, 0.05).collect()}
    large = {r.id for r in A.order_sample(spark, root, 0.2).collect()}
    assert small == again and small <= large
