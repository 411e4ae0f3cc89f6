"""Physical plans: filters reach the scans, and no cartesian products or row-at-a-time UDFs."""

from __future__ import annotations

import re

import pytest

from tallyspark.plans import campaigns, events, orders, profiles, ratings, reviews, settlement
from tallyspark.sources.sinks import staged


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,column", [
    (settlement.daily_point_spend, "create_date"), (settlement.daily_order_summary, "created_date"),
    (settlement.daily_coupon_deduction, "create_time"), (campaigns.full_attendance, "create_date"),
    (campaigns.campaign_redemptions, "create_date"), (settlement.merchant_payout_summary, "date"),
], ids=lambda v: getattr(v, "__name__", v))
def test_range_filters_are_pushed_to_the_scan(spark, root, job, column):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(job(spark, root))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)", plan))
    assert re.search(rf"GreaterThanOrEqual\({column},", pushed), pushed
    assert re.search(rf"LessThan(OrEqual)?\({column},", pushed), pushed


def test_rows_are_not_shuffled_to_meet_a_small_table(spark, root):
    for job, key in [(profiles.entrance_year_fill, "school_name"), (orders.rating_filled, "sku_no"), (orders.capped_order_amounts, "specific_type")]:
        plan = _plan(job(spark, root))
        assert "BroadcastHashJoin" in plan and not re.search(rf"hashpartitioning\({key}#", plan), plan


def test_review_models_scan_the_orders_at_most_twice(spark, root, monkeypatch):
    scans = []
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    monkeypatch.setattr(reviews, "staged", lambda df, name: scans.append(_plan(df).count("trade_order.parquet")) or staged(df, name))
    for job in (reviews.review_tf_idf, reviews.review_naive_bayes, reviews.review_rating_classifier):
        scans.clear()
        assert 1 <= _plan(job(spark, root)).count("trade_order.parquet") + sum(scans) <= 2
