"""Grouped reducers get whole groups batch by batch; forecasts equal a dense least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.groups import apply_groups
from tallyspark.plans import forecasts as FC


@pytest.fixture()
def small_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_groups_larger_than_a_batch_arrive_in_order(spark, small_batches):
    def longest_rise(key, batches):
        """Longest run of rising values; needs the order and keeps three numbers."""
        rows = run = best = most = 0
        last = None
        for batch in batches:
            most = max(most, batch.num_rows)
            for v in batch.column("v").to_pylist():
                run = run + 1 if last is not None and v > last else 1
                last, best, rows = v, max(best, run), rows + 1
        yield pa.RecordBatch.from_pydict({"k": pa.array([key[0]], pa.string()), "rows": [rows], "rise": [best], "most": [most]})

    values = {k: [(i * 37 + i * i) % 101 for i in range(n)] for k, n in (("large", 1234), ("one", 1), (None, 60))}
    rows = spark.createDataFrame([(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)], "k string, i int, v int")
    got = apply_groups(rows.orderBy(F.rand(1)), ["k"], longest_rise, "k string, rows bigint, rise bigint, most bigint", order=["i"]).collect()
    for r in got:
        vs, run, best = values[r.k], 1, 1
        for a, b in zip(vs, vs[1:]):
            run = run + 1 if b > a else 1
            best = max(best, run)
        assert (r.rows, r.rise) == (len(vs), best) and r.most <= 50
    assert len(got) == 3


def test_forecast_equals_dense_least_squares(spark, small_batches):
    end, rng = dt.date(2024, 12, 31), np.random.default_rng(2)
    series = {"steady": 120, "young": 14, "too young": 13, "ends early": 60}
    rows = []
    for name, n in series.items():
        days = [end - dt.timedelta(days=n - 1 - i) for i in range(n)]
        rows += [(name, d, float(rng.integers(1, 900))) for i, d in enumerate(days)
                 if i == 0 or rng.random() < 0.8 and not (name == "ends early" and i > 30)]
    got = {(r.merchant, r.day): r.forecast for r in FC.weekly_forecast(spark.createDataFrame(rows, "merchant string, day date, amount double"), end).collect()}
    assert {m for m, _ in got} == {"steady", "young", "ends early"} and len(got) == 21
    for name, n in series.items():
        if n < 14:
            continue
        first, amounts = end - dt.timedelta(days=n - 1), {d: a for m, d, a in rows if m == name}
        days = [first + dt.timedelta(days=i) for i in range(n + 7)]
        x = np.array([[1, i, *(d.weekday() == w for w in range(1, 7))] for i, d in enumerate(days)], dtype=float)
        fit = np.linalg.lstsq(x[:n], np.array([amounts.get(d, 0) for d in days[:n]]), rcond=None)[0]
        for d, want in zip(days[n:], x[n:] @ fit):
            assert got[name, d] == pytest.approx(want, abs=1e-6)


def test_forecast_covers_every_merchant_with_a_long_series(spark, root):
    got = FC.merchant_spend_forecast(spark, root).groupBy("merchant").count().collect()
    assert got and all(r["count"] == 7 for r in got)
