"""Streams equal their batch forms, across several files and a restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyspark.plans import events as E
from tallyspark.streaming import jobs as J
from tests.compare import assert_matches_sql, assert_same_rows


def _split_files(root, name, column, folder, parts=3):
    """Copy a table into several files ordered by ``column`` (the order files would arrive in)."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    table = table.sort_by(column) if column else table
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


@pytest.mark.parametrize("query,sql", [
    (J.stream_latest_token, E.LATEST_DEVICE_TOKEN_SQL),
    (J.stream_new_pairs, J.STREAM_NEW_PAIRS_SQL),
    (J.stream_metric_snapshots, J.STREAM_METRIC_SNAPSHOTS_SQL),
], ids=["tokens", "pairs", "snapshots"])
def test_stream_matches_duckdb_sql(spark, root, duck, query, sql, tmp_path):
    assert_matches_sql(query(spark, root, store=str(tmp_path / "s")), duck, sql)


def test_token_stream_over_files_equals_batch_and_survives_restart(spark, root, tmp_path):
    src = _split_files(root, "event_archive", "archive_day", str(tmp_path / "in"))
    store = str(tmp_path / "store")
    first = J.stream_tokens(spark, src, store).collect()
    batch = E.last_tokens(E.parse_archive(spark.read.parquet(os.path.join(root, "event_archive.parquet")))
                          .filter("NOT rejected")).collect()
    assert_same_rows(spark.createDataFrame(first), [tuple(r) for r in batch])
    again = J.stream_tokens(spark, src, store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    assert len([n for n in os.listdir(os.path.join(store, "state")) if n.startswith("batch_id=")]) >= 3


def test_pair_stream_emits_each_pair_once_across_restarts(spark, root, tmp_path):
    src = str(tmp_path / "in")
    table = pq.read_table(os.path.join(root, "scan_ledger.parquet"))
    os.makedirs(src)
    pq.write_table(table, os.path.join(src, "scan_ledger-000.parquet"))
    store = str(tmp_path / "store")
    J.stream_pairs(spark, src, store)
    # the same rows arrive again in a later file: nothing new is emitted
    pq.write_table(table, os.path.join(src, "scan_ledger-001.parquet"))
    out = J.stream_pairs(spark, src, store)
    assert out.count() == out.distinct().count() == table.select(["login_id", "facility_code"]).group_by(
        ["login_id", "facility_code"]).aggregate([]).num_rows


def test_small_files_share_a_batch(spark, root, tmp_path):
    src = _split_files(root, "scan_ledger", None, str(tmp_path / "in"), parts=4)
    J.stream_pairs(spark, src, str(tmp_path / "store"))
    assert [n for n in os.listdir(tmp_path / "store" / "checkpoint" / "commits") if n.isdigit()] == ["0"]


def test_snapshot_stream_restart_repeats_no_window(spark, root, tmp_path):
    src = _split_files(root, "captured_payloads", "captured_at", str(tmp_path / "in"), parts=3)
    store = str(tmp_path / "store")
    first = sorted(map(tuple, J.stream_snapshots(spark, src, store).collect()))
    second = J.stream_snapshots(spark, src, store)
    assert sorted(map(tuple, second.collect())) == first
    assert second.count() == second.select("service", "host", "window_start").distinct().count()


def test_many_batches_are_read_as_few_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "MERGED", 3)
    folder, last = str(tmp_path / "state"), {}
    schema, plans = J.TOKEN_STATE_SCHEMA, []
    for batch in range(20):
        rows = [(f"u{(batch * 7 + k) % 11}", f"t{batch}-{k}", None, f"f{batch:02}", k) for k in range(3)]
        last.update({r[0]: r[1] for r in rows})
        if batch != 4:  # a batch without a segment of its own
            J._store_batch(spark, folder, batch, spark.createDataFrame(rows, schema), schema, J._last_token)
        else:
            last = {r.login_id: r.device_token for r in J._last_token(J._stored(spark, folder, schema)).collect()}
        assert {r.login_id: r.device_token for r in J._last_token(J._stored(spark, folder, schema)).collect()} == last
        plans.append(len(J._stored(spark, folder, schema)._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    assert len(J._segments(spark, folder)) <= 6 and len(set(plans)) == 1
    # A replayed batch writes its rows again and changes nothing.
    J._store_batch(spark, folder, 19, spark.createDataFrame(rows, schema), schema, J._last_token)
    assert {r.login_id: r.device_token for r in J._last_token(J._stored(spark, folder, schema)).collect()} == last


def test_seen_pairs_are_kept_by_rocksdb(spark, root, tmp_path):
    store = tmp_path / "store"
    before = spark.conf.get(J.STATE_STORE, None)
    J.stream_new_pairs(spark, root, str(store))
    assert spark.conf.get(J.STATE_STORE, None) == before
    assert any(f.suffix == ".zip" for f in (store / "checkpoint" / "state").rglob("*"))  # RocksDB's snapshots
