"""Generic relational steps and the order views built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyspark.operators import relational
from tallyspark.plans import orders as O
from tallyspark.sources.files import parse_columns
from tests.compare import assert_matches_sql, assert_same_rows

CASES = [
    (O.order_overview, O.ORDER_OVERVIEW_SQL),
    (O.order_weekday_hour_grid, O.ORDER_WEEKDAY_HOUR_GRID_SQL),
    (O.order_phone_check, O.ORDER_PHONE_CHECK_SQL),
    (O.rating_filled, O.RATING_FILLED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_capped_amounts_never_exceed_whisker(spark, root):
    rows = O.capped_order_amounts(spark, root).collect()
    assert any(r.was_capped for r in rows)
    assert all(r.capped <= r.amount for r in rows)


def test_missing_value_steps(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, 1.0), (2.0, 5.0, None)], "A double, B double, C double")
    assert relational.drop_null_rows(df).count() == 0
    assert relational.drop_null_rows(df, thresh=2).count() == 2
    assert relational.drop_null_columns(df).columns == []
    filled = relational.fill_mean(df, ["A"]).select("A").collect()
    assert [r.A for r in filled] == [1.0, 1.5, 2.0]
    const = relational.fill_constant(df, {"B": 0}).select("B").collect()
    assert [r.B for r in const] == [0.0, 0.0, 5.0]


def test_mask_update_lookup_and_position(spark):
    df = spark.createDataFrame([("a", 1), ("b", 50), ("c", None)], "k string, v int")
    masked = {r.k: r.v for r in relational.mask_cells(df, ["v"], F.col("v") < 10).collect()}
    assert masked == {"a": 1, "b": None, "c": None}
    capped = {r.k: r.v for r in relational.conditional_update(df, "v", F.col("v") > 10, F.lit(10)).collect()}
    assert capped == {"a": 1, "b": 10, "c": None}
    assert [r.k for r in relational.key_lookup(df, "k", ["a", "c"]).collect()] == ["a", "c"]
    assert relational.row_at(df, [F.col("k").desc()], 1).first().k == "b"
    group = spark.createDataFrame([("x", 1.0), ("x", None), ("y", 4.0), ("y", 2.0), ("y", None)], "g string, v double")
    got = sorted(r.v for r in relational.fill_by_group(group, "v", ["g"]).collect())
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0]


def test_parse_columns_drops_header_and_short_lines(spark):
    # Made-up listing text for the test.
    lines = spark.createDataFrame([("# name  count",), ("alpha 3",), ("beta -",), ("short",)], "line string")
    schema = StructType([StructField("name", StringType()), StructField("count", IntegerType())])
    assert_same_rows(parse_columns(lines, "line", schema, header_first="name"), [("alpha", 3), ("beta", None)])
