"""Settlement, payout and reconciliation jobs against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import settlement as S
from tests.compare import assert_matches_sql

CASES = [
    (S.daily_point_spend, S.DAILY_POINT_SPEND_SQL),
    (S.daily_order_summary, S.DAILY_ORDER_SUMMARY_SQL),
    (S.daily_coupon_deduction, S.DAILY_COUPON_DEDUCTION_SQL),
    (S.daily_rate_discount, S.DAILY_RATE_DISCOUNT_SQL),
    (S.daily_capped_voucher, S.DAILY_CAPPED_VOUCHER_SQL),
    (S.settlement_reconciliation, S.SETTLEMENT_RECONCILIATION_SQL),
    (S.merchant_payout_summary, S.MERCHANT_PAYOUT_SUMMARY_SQL),
    (S.subsidy_summary, S.SUBSIDY_SUMMARY_SQL),
    (S.report_with_total, S.REPORT_WITH_TOTAL_SQL),
    (S.merchant_order_attribution, S.MERCHANT_ORDER_ATTRIBUTION_SQL),
    (S.points_by_type, S.POINTS_BY_TYPE_SQL),
    (S.payout_retry_report, S.PAYOUT_RETRY_REPORT_SQL),
    (S.merchant_statement, S.MERCHANT_STATEMENT_SQL),
    (S.coupon_reduction_audit, S.COUPON_REDUCTION_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_settlement_matches_sql_and_stores_each_day_once(spark, root, duck, tmp_path):
    store = str(tmp_path / "settlement")
    first = S.daily_settlement(spark, root, store=store)
    assert_matches_sql(first, duck, S.DAILY_SETTLEMENT_SQL)
    again = S.daily_settlement(spark, root, store=store)
    assert again.count() == 122
    stored = spark.read.parquet(store)
    assert stored.count() == 122
    assert stored.groupBy("date").count().filter("count > 1").count() == 0


def test_settle_defaults_end_to_start_and_rejects_reversed(spark, root, tmp_path):
    one = S.settle(spark, root, "2024-09-05", store=str(tmp_path / "one"))
    assert [r.date for r in one.collect()] == [dt.date(2024, 9, 5)]
    with pytest.raises(ValueError):
        S.settle(spark, root, "2024-09-05", "2024-09-01", store=str(tmp_path / "bad"))


def test_settlement_range_with_empty_days_at_both_ends(spark, root, tmp_path):
    rows = S.settle(spark, root, "2024-08-30", "2024-09-02", store=str(tmp_path / "edge")).orderBy("date").collect()
    assert [r.date.isoformat() for r in rows] == ["2024-08-30", "2024-08-31", "2024-09-01", "2024-09-02"]
    assert rows[0].consumption_number == 0 and str(rows[0].elimination_amount) == "0.00"
    assert all(r.elimination_amount == r.top_up_amount + r.deduction_amount for r in rows)


def test_payout_split_matches_sql_and_writes_once(spark, root, duck, tmp_path):
    store = str(tmp_path / "payouts")
    rows = S.payout_split(spark, root, store=store)
    assert_matches_sql(rows, duck, S.PAYOUT_SPLIT_SQL)
    S.payout_split(spark, root, store=store)
    stored = spark.read.parquet(store)
    assert stored.count() == rows.count()


def test_payout_rounding_is_half_even(spark):
    settlement = spark.createDataFrame(
        [(dt.date(2024, 9, 1), "0.05"), (dt.date(2024, 9, 2), "0.00"), (dt.date(2024, 9, 3), "0.01")],
        "date date, elimination_amount string",
    ).withColumn("elimination_amount", F.col("elimination_amount").cast("decimal(18,2)"))
    got = {(r.date.day, r.merchant_name): str(r.amount) for r in S.payout_rows(settlement).collect()}
    # 0.05 * 0.8 = 0.040 and 0.05 * 0.2 = 0.010; 0.01 * 0.8 = 0.008 -> 0.01; 0.01 * 0.2 = 0.002 -> 0.00 (dropped)
    assert got == {(1, "payee_a"): "0.04", (1, "payee_b"): "0.01", (3, "payee_a"): "0.01"}


def test_settlement_report_bundle_and_csv(spark, root, duck, tmp_path):
    folder = str(tmp_path / "bundle")
    counts = {r.report: r.row_count for r in S.settlement_report(spark, root, folder=folder).collect()}
    assert counts["reconciliation"] == 122
    counts2 = {r.report: r.row_count for r in S.settlement_report(spark, root, folder=folder).collect()}
    assert counts2 == counts
    from tallyspark.sources.files import export_paths
    path = str(tmp_path / "csv")
    S.settlement_csv_export(spark, root, path=path)
    S.settlement_csv_export(spark, root, path=path, mode="append")
    assert len(export_paths(spark, path)) == 2
    text = spark.read.text(export_paths(spark, path)).collect()
    header = [r.value for r in text if r.value.startswith("date,")]
    assert len(header) == 2 and header[0] == ",".join(S.SETTLEMENT_COLUMNS)
    body = [r.value for r in text if not r.value.startswith("date,")]
    assert len(body) == 244 and body[0][:4] == "2024" and body[0].count(",") == 7
    S.settlement_csv_export(spark, root, path=path)
    assert len(export_paths(spark, path)) == 1


def test_merchant_attribution_reads_only_string_merchants(spark):
    orders = spark.createDataFrame(
        [
            (1, '{"deviceMerchant": "Shop 1"}'),
            (2, '{"deviceMerchant": null}'),
            (3, '{"deviceId": "D1"}'),
            (4, '{"deviceMerchant": "Shop 1", "remark": "cut'),
            (5, ""),
            (6, None),
            (7, '[{"deviceMerchant": "Shop 2"}]'),
            (8, '{"deviceMerchant": 12}'),
        ],
        "id int, content string",
    )
    parsed = orders.select("id", F.try_parse_json("content").alias("_doc"))
    got = dict(parsed.select("id", S.device_merchant().alias("m")).rdd.map(tuple).collect())
    assert got == {1: "Shop 1", 2: "other", 3: "other", 4: "other", 5: "other", 6: "other", 7: "other", 8: "other"}


def test_point_spend_scan_pushes_date_and_label_filters(spark, root):
    plan = S.daily_point_spend(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "create_date" in plan and "long_describe" in plan


def test_restart_after_partial_store_fills_only_missing_days(spark, root, tmp_path):
    from tallyspark.sources.sinks import append_once
    store = str(tmp_path / "partial")
    rows = S.settlement_rows(spark, root, "2024-09-01", "2024-09-30")
    # a failed earlier run left ten of the days stored
    append_once(rows.filter("day(date) <= 10"), store, ["date"])
    S.settle(spark, root, "2024-09-01", "2024-09-30", store=store)
    stored = spark.read.parquet(store)
    assert stored.count() == 30 and stored.select("date").distinct().count() == 30
