"""Strict JSON reading, late stream files, and the newer reports; the odd lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import analytics, events, modeling, settlement
from tallyspark.functions.json import single_object
from tallyspark.sources.files import read_archive
from tallyspark.sources.tables import SCHEMAS, read_table
from tallyspark.streaming import jobs
from tests.compare import assert_matches_sql


def test_only_whole_objects_are_parsed(spark, root):
    read_table(spark, root, "event_archive")  # sets how repeated keys are read
    lines = ['{"loginId":"a","ts":"1700000000000"}', '{"loginId":"b","ts":5.5}', '{"loginId":"c"} tail', '{"loginId":"d"}{"loginId":"e"}',
             "{'loginId':'f'}", "[]", "7", '{"loginId":"g"},{"loginId":"h"}', '{"loginId":"i","loginId":"j"}', "{}", '{"loginId":', "   "]
    rows = [(dt.date(2024, 9, 1), "f", i, x + "\r") for i, x in enumerate(lines)]
    got = {r.line_no: r for r in events.parse_archive(spark.createDataFrame(rows, SCHEMAS["event_archive"])).collect()}
    assert sorted(i for i, r in got.items() if not r.rejected) == [0, 1, 8, 9] and 11 not in got
    assert (got[0].login_id, got[8].login_id) == ("a", "j")
    assert got[0].event_time == dt.datetime(2023, 11, 14, 22, 13, 20)
    content = spark.createDataFrame([('{"deviceMerchant":"m"}',), ('{"deviceMerchant":"m"} x',)], "content string")
    named = content.select(single_object(F.col("content")).alias("_doc")).select(settlement.device_merchant().alias("m"))
    assert [r.m for r in named.collect()] == ["m", "other"]


def test_archive_lines_are_numbered_within_each_day(spark, tmp_path):
    for day in ("2024-09-01", "2024-09-02"):
        (tmp_path / f"archive_day={day}").mkdir()
        (tmp_path / f"archive_day={day}" / "p00.json").write_text("{}\n{}\n")
    assert sorted(r.line_no for r in read_archive(spark, str(tmp_path)).collect()) == [1, 1, 2, 2]


def test_late_files_give_the_same_snapshots(spark, root, tmp_path):
    payloads = read_table(spark, root, "captured_payloads").filter("kind = 'actuator'")
    days = sorted(r[0] for r in payloads.select(F.to_date("captured_at")).distinct().collect())
    for i, day in enumerate((days[len(days) // 2], days[-1], days[0])):  # the last file is the oldest
        payloads.filter(F.to_date("captured_at") == day).coalesce(1).write.parquet(str(tmp_path / "in" / f"captured_payloads{i}.parquet"))
    got = jobs.stream_snapshots(spark, str(tmp_path / "in" / "captured_payloads*.parquet"), str(tmp_path / "store"))
    assert got.select(F.to_date("captured_at")).distinct().count() == 3


@pytest.mark.parametrize("name", ["signin_retention", "double_postings"])
def test_report_matches_sql(spark, duck, root, name):
    assert_matches_sql(getattr(analytics, name)(spark, root), duck, getattr(analytics, name.upper() + "_SQL"))


def test_fixed_sample_and_one_hot(spark, root):
    ids = {r.id for r in analytics.order_fixed_sample(spark, root, 50).collect()}
    assert len(ids) == 50 and ids == {r.id for r in analytics.order_fixed_sample(spark, root, 50).collect()}
    assert ids != {r.id for r in analytics.order_fixed_sample(spark, root, 50, seed=8).collect()}
    kinds = modeling.device_type_one_hot(spark, root).select(F.explode("indicators")).groupBy("key").count().collect()
    want = read_table(spark, root, "user_profile").filter("trim(device_type) != ''").groupBy(F.lower(F.trim("device_type"))).count()
    assert sorted(map(tuple, kinds)) == sorted(map(tuple, want.collect()))[1:]


def test_residuals_are_free_of_the_features(spark, root):
    rows = modeling.spend_predictions(spark, root)
    sums = rows.filter("split = 'train'").agg(F.sum("residual"), *[F.sum(F.col("residual") * F.col(t)) for t in modeling.SPEND_TERMS]).first()
    assert all(abs(x) < 1e-3 for x in sums)


def test_cluster_centres_are_a_fixed_point(spark, root):
    import numpy as np

    centres = np.zeros((10, 64))
    members = {}
    for r in modeling.embedding_cluster_centres(spark, root).collect():
        centres[r.cluster, r.dimension], members[r.cluster] = r.centre, r.members
    vectors = np.array([r.embedding for r in read_table(spark, root, "embeddings").collect()])
    nearest = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert {c: int((nearest == c).sum()) for c in range(10)} == members
