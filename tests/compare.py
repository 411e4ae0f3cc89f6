"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalise(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, expected_rows, columns=None, places: int = 6):
    """Spark rows equal the expected rows as a multiset (floats rounded to ``places``)."""
    cols = columns or spark_df.columns
    got = normalise([tuple(r[c] for c in cols) for r in spark_df.collect()], places)
    want = normalise([tuple(r) for r in expected_rows], places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def duck_rows(duck, sql: str):
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches_sql(spark_df, duck, sql: str, places: int = 6):
    names, rows = duck_rows(duck, sql)
    assert list(spark_df.columns) == names, f"{spark_df.columns} != {names}"
    assert_same_rows(spark_df, rows, names, places)
