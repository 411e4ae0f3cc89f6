"""Loads that bring several steps together: monitoring points, search-index documents, one archive day, samples and bundles."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import analytics as AN
from tallyspark.plans import campaigns as C
from tallyspark.plans import events as E
from tallyspark.plans import profiles as P
from tallyspark.plans import settlement as S
from tallyspark.sources.sinks import read_report
from tallyspark.sources.tables import SCHEMAS, read_table


def test_index_documents_hold_what_three_updates_would_leave(spark, root):
    profiles = spark.createDataFrame([
        {"login_id": "1", "email": "", "nick_name": 'Zoë "Z" / \U0001f600', "device_type": "ios"}, {"login_id": "2", "image": "", "phone_no": "5"},
        {"login_id": None, "email": "no login"}], SCHEMAS["user_profile"])
    updates = spark.createDataFrame([("1", "g1", None, None), ("1", None, " 2022", None), ("2", "g2", None, None), ("3", None, "2021", None)], SCHEMAS["profile_extra"])
    got = {r.login_id: r.document for r in P.index_documents(profiles, updates).collect()}
    assert got == {
        "1": '{"loginId":"1","deviceType":"ios","email":"","image":"g1","nickName":"Zoë \\"Z\\" / \U0001f600","phoneNo":"1","gameImage":"g1","entranceYear":" 2022"}',
        "2": '{"loginId":"2","image":"","phoneNo":"5","gameImage":"g2"}', "3": '{"loginId":"3","entranceYear":"2021"}'}


def test_index_sync_repeats_without_change(spark, root, tmp_path):
    first, again = ({r.login_id: r.document for r in P.profile_index_sync(spark, root, str(tmp_path)).collect()} for _ in range(2))
    assert first == again and len(first) == P.merged_profiles(spark, root).count()
    images = {r.login_id: r.image for r in P.profile_backfill(spark, root).collect()}
    assert all(json.loads(d).get("image") == images[k] for k, d in first.items())


def test_one_archive_day_is_read_alone_and_every_file_reported(spark, tmp_path):
    # Made-up archive files: broken JSON, blank lines, a file of blanks and an empty one.
    files = {"2024-12-30/a.json.gz": '{"loginId":"0"}\n', "2024-12-31/a.json.gz": '{"loginId":"1"}\r\n\r\n{broken\n{"loginId":"1"}\r\n  \n',
             "2024-12-31/blank.json.gz": "\n\n", "2024-12-31/empty.json.gz": ""}
    for name, text in files.items():
        path = tmp_path / "archive" / f"archive_day={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    archive, store = str(tmp_path / "archive"), str(tmp_path / "store")
    got = {r.file_name: tuple(r)[2:] for r in E.ingest_day(spark, archive, "2024-12-31", store).collect()}
    assert got == {"a.json.gz": (5, 2, 1, 2), "blank.json.gz": (2, 2, 0, 0), "empty.json.gz": (0, 0, 0, 0)}
    assert [(r.file_name, r.line_no, r.line) for r in E.rejected_lines(spark, store).collect()] == [("a.json.gz", 3, "{broken")]
    assert {f.split("archive_day=")[1][:10] for f in E.read_archive(spark, archive, "2024-12-31").inputFiles()} == {"2024-12-31"}
    assert E.ingest_day(spark, archive, "2025-01-01", store).count() == 0


@pytest.mark.parametrize("fraction", [0.0, 0.25, 1.0, 3.5])
def test_sample_with_replacement_keeps_its_bounds(spark, root, fraction):
    n = read_table(spark, root, "order_v1").count()
    drawn = AN.order_replacement_sample(spark, root, fraction)
    times = [r["count"] for r in drawn.groupBy("id").count().collect()]
    assert abs(sum(times) - fraction * n) <= 5 * (fraction * n) ** 0.5 + 1
    assert len(times) / n == pytest.approx(1 - 2.718281828 ** -fraction, abs=0.03)
    assert fraction == 0 or max(times) > 1
    assert drawn.exceptAll(AN.order_replacement_sample(spark, root, fraction)).isEmpty()
    assert drawn.distinct().exceptAll(read_table(spark, root, "order_v1")).isEmpty()


def test_a_rerun_replaces_the_report_bundle(spark, root, tmp_path):
    folder = str(tmp_path / "reports")
    assert read_report(spark, folder, "redemptions") is None
    counts = {r.report: r.row_count for r in C.campaign_report(spark, root, folder=folder).collect()}
    assert counts == {"redemptions": C.campaign_redemptions(spark, root, "2024-12-01", "2024-12-31").count(), "full_attendance": C.full_attendance(spark, root).count()}
    empty = {r.report: r.row_count for r in C.campaign_report(spark, root, "2030-01-01", "2030-01-02", folder=folder).collect()}
    assert empty == {"redemptions": 0, "full_attendance": 0}
    current = read_report(spark, folder, "redemptions")
    assert current.count() == 0 and "delivery_name" in current.columns
    S.settlement_report(spark, root, folder=str(tmp_path / "settlement"))
    assert read_report(spark, str(tmp_path / "settlement"), "reconciliation").agg(F.count("date")).first()[0] > 0
