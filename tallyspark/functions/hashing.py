"""Repeatable pseudo-random numbers from a fixed hash of (seed, key)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int | str, key: Column) -> Column:
    """Map ``(seed, key)`` uniformly to [0, 1).

    The first 32 bits of ``md5(seed || '|' || key)`` divided by 2^32.  The same
    seed and key always give the same number on any engine that has md5, so
    splits and samples are repeatable and can be checked independently.
    """
    text = F.concat(F.lit(f"{seed}|"), key.cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(4294967296.0)


def unit_hash_sql(seed: int | str, key_sql: str) -> str:
    """The same number as :func:`unit_hash`, as DuckDB SQL text over ``key_sql``."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}|' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS UBIGINT)"
        " / 4294967296.0)"
    )
