"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every node of ``edges`` (``a``, ``b``).

    Each step hangs every node's neighbours on the least node among them, first
    the larger neighbours, then the smaller ones, until only stars are left.  The
    number of edges never grows.  Nodes that are a component's least are left
    out, and with them loops and nulls; an empty table gives no rows.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.filter("a > b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(rest.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
