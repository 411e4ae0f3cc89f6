"""Unspent points and app sessions against DuckDB SQL and small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyspark.plans import accounts as A
from tallyspark.plans import campaigns as C
from tallyspark.sources.tables import read_table
from tests.compare import assert_matches_sql

at = lambda day, hour=0, minute=0: dt.datetime(2024, 9, 1) + dt.timedelta(days=day, hours=hour, minutes=minute)


@pytest.mark.parametrize("query,sql", [(A.points_liability, A.POINTS_LIABILITY_SQL), (A.app_sessions, A.APP_SESSIONS_SQL)],
                         ids=["points_liability", "app_sessions"])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_debits_use_up_the_oldest_credits_first(spark):
    rows = [("a", at(40), -250), ("a", at(0), 100), ("a", at(1), 100), ("a", at(31), 100), ("a", at(62), 50),  # 100 used up, then 100, then 50
            ("b", at(5), 10), ("b", at(3), -500), (None, at(0), 7), ("19990000001", at(0), 7)]
    got = {r.month: tuple(r)[1:] for r in A.unspent_points(spark.createDataFrame(rows, "login_id string, create_date timestamp_ntz, change bigint")).collect()}
    money = lambda cents: Decimal(cents) / 100
    assert got == {dt.date(2024, 9, 1): (money(210), 0, 0), dt.date(2024, 10, 1): (money(100), money(50), 1), dt.date(2024, 11, 1): (money(50), money(50), 1)}


def test_sessions_join_across_days_and_split_beyond_the_gap(spark):
    times = [at(0, 23, 40), at(1, 0, 10), at(1, 0, 41), at(1, 0, 41), at(2, 5)]  # exactly 30 minutes, then 31
    rows = spark.createDataFrame([("u", t.date(), t, t, 1) for t in times], "login_id string, day date, session_start timestamp_ntz, session_end timestamp_ntz, events bigint")
    days = A.join_sessions(rows, ["login_id", "day"], "30 minutes").drop("day")
    got = sorted((r.session_start, r.session_end, r.events) for r in A.join_sessions(days, ["login_id"], "30 minutes").collect())
    assert got == [(times[0], times[1], 2), (times[2], times[3], 2), (times[4], times[4], 1)]


def test_export_holds_every_record_of_registered_accounts(spark, root, duck):
    assert_matches_sql(A.account_export(spark, root).drop("record"), duck, A.HELD_RECORDS_SQL)


def test_export_returns_whole_records_of_the_accounts_asked_for(spark, root):
    orders = read_table(spark, root, "order_v1")
    login = orders.groupBy("flow_number").count().filter("count between 5 and 50").orderBy("flow_number").first()[0]
    got = A.account_export(spark, root, [login, login, "nobody"]).collect()
    assert {r.login_id for r in got} == {login}
    records = {r["id"]: r for r in (json.loads(x.record) for x in got if x.source == "order_v1")}
    want = {r.id: r for r in orders.filter(orders.flow_number == login).collect()}
    assert records.keys() == want.keys()
    for i, row in want.items():
        assert set(records[i]) == set(row.asDict())
        assert (records[i]["point"], records[i]["content"], records[i]["phone_number"]) == (row.point, row.content, row.phone_number)


def test_spending_around_joining_matches_duckdb_sql(spark, root, duck):
    assert_matches_sql(C.campaign_spend_effect(spark, root), duck, C.CAMPAIGN_SPEND_EFFECT_SQL)


def test_weeks_around_joining(spark):
    joined = spark.createDataFrame([("a", at(40).date()), ("b", at(50).date())], "login_id string, joined date")
    days = [("a", 40), ("a", 41), ("a", 47), ("a", 48), ("a", 39), ("a", 33), ("a", 32), ("a", 12), ("a", 11), ("b", 78), ("b", 79), ("c", 41)]
    orders = spark.createDataFrame([(who, at(day, 23), -100) for who, day in days], "flow_number string, created_date timestamp_ntz, point bigint")
    got = {r.week: (r.accounts, r.orders, r.amount, r.amount_per_account) for r in C.spend_around_joining(joined, orders).collect()}
    assert {w: r[1] for w, r in got.items()} == {-4: 1, -3: 0, -2: 1, -1: 2, 1: 2, 2: 1, 3: 0, 4: 1}
    assert got[1] == (2, 2, Decimal(2), 1.0) and got[3] == (2, 0, Decimal(0), 0.0)
    nobody = C.spend_around_joining(joined.limit(0), orders).collect()
    assert len(nobody) == 8 and all(tuple(r)[1:] == (0, 0, Decimal(0), None) for r in nobody)
