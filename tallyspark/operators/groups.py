"""Reducers over the rows of each key, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def apply_groups(df: DataFrame, keys: list[str], function: Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 schema: str, order: list[str] | None = None) -> DataFrame:
    """What ``function`` yields for each group of rows with equal ``keys``.

    It gets the key's values and an iterator of Arrow batches, so a group never has
    to fit in memory; it should keep sums or other bounded state and yield batches of
    ``schema``.  With ``order`` the group's rows arrive sorted by those columns.  Null keys
    form groups.  A group is handled by one task: aggregate rows first where they can be.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(tuple(k.as_py() for k in key), batches)

    # The types must be objects, not text: they tell Spark that the function takes batches.
    run.__annotations__ = {"key": tuple[pa.Scalar, ...], "batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    if order:
        # Grouping keeps this distribution and order, as its keys come first.
        df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return df.groupBy(*keys).applyInArrow(run, schema)
