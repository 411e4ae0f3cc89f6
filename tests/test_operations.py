"""Campaign, metric, event and profile jobs against DuckDB SQL and edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tallyspark.plans import events as E
from tallyspark.plans import profiles as P
from tests.compare import assert_same_rows


def test_scan_pairs_rerun_returns_nothing_and_never_doubles(spark, root, tmp_path):
    store = str(tmp_path / "pairs")
    first = E.pending_scan_pairs(spark, root, store=store).count()
    assert first > 0
    assert E.pending_scan_pairs(spark, root, store=store).count() == 0
    stored = spark.read.parquet(store + "/ledger_additions")
    assert stored.count() == first == stored.distinct().count()


def test_ledger_matching_is_exact(spark):
    users = spark.createDataFrame([("u1",), ("u2",)], "login_id string")
    ledger = spark.createDataFrame(
        [("u1", "F1"), ("u1", "F1"), ("u2.0", "F1"), ("u2", " F2")], "login_id string, facility_code string")
    got = E.pending_pairs(users, ledger, ["F1", "F2"])
    assert_same_rows(got, [("u1", "F2"), ("u2", "F1"), ("u2", "F2")])


def test_latest_token_rules(spark, tmp_path):
    # Made-up archive lines for the test: tokens, an empty token, nulls and a malformed line.
    lines = [
        (1, '{"loginId":"a","deviceToken":"t1","ts":1}\r'),
        (2, '{"loginId":"a","deviceToken":"","ts":2}\r'),
        (3, '{"loginId":"b","deviceToken":"t2","ts":3}\r'),
        (4, '{"loginId":"b","deviceToken":null,"ts":4}'),
        (5, '{"loginId":"c","deviceToken":"t3"'),
        (6, '{"loginId":"d","ts":6}'),
        (7, '   \r'),
        (8, '{"loginId":"e","deviceToken":"t4"}'),
        (9, '{"loginId":"e"}'),
    ]
    df = spark.createDataFrame(
        [(dt.date(2024, 9, 1), "events/2024-09-01/p00-0.json.gz", n, text) for n, text in lines],
        "archive_day date, file_name string, line_no int, line string")
    store = str(tmp_path / "archive")
    events = E.ingest_archive(df, store)
    assert events.count() == 7
    rejects = E.rejected_lines(spark, store).collect()
    assert [r.line_no for r in rejects] == [5]
    tokens = dict(E.last_tokens(events).rdd.map(tuple).collect())
    assert tokens == {"b": "t2", "e": "t4"}


def test_profile_documents_omit_nulls_and_default_phone(spark, root):
    docs = P.profile_documents(spark, root, outbox=None)
    row = docs.first()
    parsed = json.loads(row.document)
    assert parsed["doc_as_upsert"] is True and list(parsed["doc"])[0] == "loginId"
    assert all(v is not None for v in parsed["doc"].values()) and "phoneNo" in parsed["doc"]


def test_partial_upsert_null_never_erases(spark):
    target = spark.createDataFrame([("u1", "img")], "login_id string, image string")
    for f in P.PROFILE_FIELDS:
        if f != "image":
            target = target.withColumn(f, F.lit(None).cast("string"))
    updates = spark.createDataFrame(
        [("u1", "g1", "2020", dt.datetime(2024, 1, 1)), ("u1", None, None, dt.datetime(2024, 2, 1)),
         ("u2", "", None, dt.datetime(2024, 1, 1))],
        "login_id string, game_image string, entrance_year string, updated_at timestamp_ntz")
    got = {r.login_id: (r.image, r.game_image, r.entrance_year) for r in P.merge_updates(target, updates).collect()}
    assert got == {"u1": ("img", "g1", "2020"), "u2": (None, "", None)}


def test_null_profile_counts_add_up(spark, root):
    rows = P.null_profile(spark, root).collect()
    total = spark.read.parquet(root + "/user_profile.parquet").count()
    assert len(rows) == 17 and all(r.non_null + r.nulls == total for r in rows)
