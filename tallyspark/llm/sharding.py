"""Place documents in a weighted tree of regions, racks and shards by hashed draws.

At each level every child draws a number from the document's key and its own
name, scaled by its weight, and the smallest draw wins.  A changed weight moves
documents only into or out of that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored
from tallyspark.sources.tables import read_table

#: Parts of each shard that are numbered side by side.
BLOCKS = 1024


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` set) or a group of nodes; a group weighs as much as its children together."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int) -> Node:
    """Two regions of two racks of two shards; each shard from the ninth on is a region of its own.

    A new region draws documents from everywhere and leaves all other draws as
    they were, so growing by one shard moves documents only into that shard.
    Fewer than eight shards are regions of their own as well.
    """
    leaf = lambda i: Node(f"shard{i}", shard=i)
    whole = shards // 8 * 8 and 8
    regions = [Node(f"region{r}", tuple(Node(f"rack{r}{k}", tuple(leaf(4 * r + 2 * k + s) for s in (0, 1))) for k in (0, 1)))
               for r in (0, 1)] if whole else []
    alone = [Node(f"region-of-{i}", (Node(f"rack-of-{i}", (leaf(i),)),)) for i in range(whole, shards)]
    return Node("root", tuple(regions + alone))


def place(key: Column, node: Node) -> Column:
    """Shard of ``key``: descend from ``node``, at each level to the child with the least ``-ln(hash) / weight``."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return place(key, node.children[0])

    def draw(child: Node) -> Column:
        unit = (F.xxhash64(key, F.lit(child.name)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.ln(unit) / F.lit(child.weight)

    return F.array_min(F.array(*[F.struct(draw(c).alias("draw"), place(key, c).alias("shard")) for c in node.children]))["shard"]


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard of every document and its number there.

    ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``law`` (always ``key``: the id and the number of shards decide), ``shard``,
    ``slot`` (0, 1, 2 ... within the shard) and ``grown_shard`` (the shard if there
    were one more).  A null text has size 1 and the checksum of an empty text.
    Rows with equal ids share a shard and get slots of their own; null ids count
    as equal.  Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, shard_tree(shards)).alias("shard"), place(key, shard_tree(shards + 1)).alias("grown_shard"))
    rows = stored(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS)).cast("int")), "placed")
    # Slots are numbered within small blocks; a block starts after all rows of the shard's earlier blocks.
    blocks = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return rows.join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.row_number().over(within) - 1).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the corpus placed in eight shards."""
    return shard_documents(read_table(spark, root, "documents"))
