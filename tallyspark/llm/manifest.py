"""Merkle manifest of a dataset: one root digest that vouches for every row, and a short proof for each of them.

Rows are leaves of one hash tree per group, and the groups' roots are leaves of one
last tree.  The trees are kept as append logs: aligned builders each take the next
``PAGE`` leaves and write nodes in the order in which they are completed.  A node's
place in its log therefore follows from its level, its number and the number of
leaves alone, and a proof finds the siblings it needs by computing their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspark.llm.scratch import stored

#: Children of a node, levels that one builder adds above its leaves, and leaves that it takes.
FAN, LEVELS = 16, 3
PAGE = FAN ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def row_digest(fields: list[Column]) -> Column:
    """Hex SHA-256 of a row: each field as its UTF-8 length, ``:`` and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(children: list[str]) -> str:
    """Hex SHA-256 of the children's hex digests, one after the other."""
    return hashlib.sha256("".join(children).encode("ascii")).hexdigest()


def log_position(level: int, number: int, leaves: int) -> int:
    """Place in the log of the ``number``-th node of a level, in a tree of ``leaves`` leaves; all count from 0.

    A node is written right after its last leaf and the lower nodes that this leaf
    completes; the leaves before have brought one node a level for every full run.
    """
    last, written = min((number + 1) * FAN ** level, leaves) - 1, 0
    while last:
        written, last = written + last, last // FAN
    return written + level


def height(leaves: int) -> int:
    """Levels above the leaves until a single node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number`` (0, 1, ... within ``tree``, in the given order) and ``leaves``, the tree's size.

    Rows are sorted over all tasks at once, so a tree that holds most rows is spread like any other.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    starts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    return ranged.join(starts, ["tree", "part"]).withColumn("number", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one page after the other; the input is sorted by ``tree`` and ``page``."""
    key, rows = None, []
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if (row["tree"], row["page"]) != key:
            if rows:
                yield rows
            key, rows = (row["tree"], row["page"]), []
        rows.append(row)
    if rows:
        yield rows


def _by_page(rows: DataFrame, order: str, answer: Callable[[list[dict]], Iterator[dict]], columns: str) -> DataFrame:
    """What ``answer`` makes of the rows of each page, sorted by ``order``: ``columns``, and ``row`` as it came."""
    out = StructType.fromDDL(columns).add(rows.schema["row"])
    schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = chain.from_iterable(map(answer, _pages(batches)))
        while held := list(islice(found, 2000)):
            yield pa.RecordBatch.from_pylist(held, schema)

    return rows.repartition("tree", "page").sortWithinPartitions("tree", "page", order).mapInArrow(run, out)


def build_log(leaves: DataFrame, base: int = 0) -> DataFrame:
    """Append log of all trees, one builder a page, up to ``LEVELS`` levels above the level ``base`` of ``leaves``.

    One row per node: ``tree``, ``page``, ``position`` (in the tree's log), ``level``,
    ``number`` (in its level), ``leaves`` (of the whole tree), ``digest``, ``top``
    (whether the builder went no higher) and ``row`` of the leaves.
    """

    def build(rows: list[dict]) -> Iterator[dict]:
        tree, page, total = (rows[0][k] for k in ("tree", "page", "leaves"))
        top = min(base + LEVELS, max(height(total), base))
        runs: list[list[str]] = [[] for _ in range(LEVELS + 1)]
        for left, leaf in zip(range(len(rows) - 1, -1, -1), rows):
            number, digest, row = leaf["number"], leaf["digest"], leaf["row"]
            for level in range(base, top + 1):
                yield {"tree": tree, "page": page, "position": log_position(level, number, total), "level": level,
                       "number": number, "leaves": total, "digest": digest, "top": level == top, "row": row}
                run = runs[level - base]
                run.append(digest)
                if len(run) < FAN and left:
                    break
                number, digest, row = number // FAN, node_digest(run), None
                run.clear()

    paged = leaves.select("tree", F.expr(f"number div {PAGE}").alias("page"), "number", "leaves", "digest", "row")
    return stored(_by_page(paged, "number", build, "tree string, page bigint, position bigint, level int, number bigint, "
                                                   "leaves bigint, digest string, top boolean"), "log")


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """The log of the leaves' builders, that of builders who go on from their top nodes, and so on up to every root."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    logs = [build_log(leaves)]
    while len(logs) * LEVELS < height(most):
        logs.append(build_log(logs[-1].filter("top"), len(logs) * LEVELS))
    return logs


def extract_proofs(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``number``, ``digest``, ``subroot``, ``root``, ``proof`` and ``row`` of every leaf.

    ``proof`` lists, from the leaf's level up to the root, the digests of the
    siblings ``before`` and ``after`` the path.  ``above`` says how the proof of each
    tree's own root goes on: ``tree``, ``subroot``, ``root``, ``proof``.
    """

    def prove(rows: list[dict]) -> Iterator[dict]:
        head, log = rows[0], {node["position"]: node for node in rows[1:]}
        base, top, total = rows[1]["level"], rows[-1]["level"], rows[1]["leaves"]
        siblings: dict[tuple[int, int], tuple[str, list]] = {}

        def proof(level: int, number: int) -> list[dict]:
            if level == top:
                return head["proof"]
            parent = number // FAN
            if (level, parent) not in siblings:
                run = range(parent * FAN, min((parent + 1) * FAN, -(-total // FAN ** level)))
                digests = "".join(log[log_position(level, i, total)]["digest"] for i in run)
                siblings[level, parent] = digests, proof(level + 1, parent)
            digests, rest = siblings[level, parent]
            at = 64 * (number % FAN)
            return [{"before": digests[:at], "after": digests[at + 64:]}, *rest]

        for node in rows[1:]:
            if node["level"] == base:
                yield {"tree": node["tree"], "number": node["number"], "digest": node["digest"], "subroot": head["subroot"],
                       "root": head["root"], "proof": proof(base, node["number"]), "row": node["row"]}

    above = above.withColumn("number", F.lit(0).cast("bigint"))
    for log in reversed(logs):
        heads = above.select("tree", F.col("number").alias("page"), F.lit(-1).cast("bigint").alias("position"), "subroot", "root", "proof")
        heads = heads.unionByName(log.drop("top"), allowMissingColumns=True)
        above = _by_page(heads, "position", prove,
                         f"tree string, number bigint, digest string, subroot string, root string, proof {PROOF}")
        # Builders of the log below stand on this log's pages: each one's top node is a leaf here.
    return above


@dataclass(frozen=True)
class Manifest:
    """Logs of the groups' trees, and those of the tree over their roots (``row.group`` names the group)."""

    groups: list[DataFrame]
    whole: list[DataFrame]

    def log(self) -> DataFrame:
        """Every node of the groups' trees once: ``tree``, ``position``, ``level``, ``number``, ``digest``."""
        parts = [log.filter(F.col("level") > i * LEVELS) if i else log for i, log in enumerate(self.groups)]
        nodes = parts[0]
        for part in parts[1:]:
            nodes = nodes.unionByName(part)
        return nodes.select("tree", "position", "level", "number", "digest")

    def proofs(self) -> DataFrame:
        """Proof of every row, see :func:`extract_proofs`; ``row`` has the columns that the manifest was told to keep."""
        root = self.whole[-1].filter("top").select(
            "tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
        roots = extract_proofs(self.whole, root)
        above = roots.select(F.col("row.group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
        return extract_proofs(self.groups, stored(above, "group-proofs"))


def build_manifest(rows: DataFrame, group: str, key: str, fields: list[str], keep: list[str]) -> Manifest:
    """Hash ``rows`` into one tree per ``group``, ordered by ``key``, and the trees' roots into one more.

    A leaf is the digest of ``fields``; the columns ``keep`` travel with it, all
    others are ignored.  Each row is a leaf of its own: rows with equal keys lie in
    the order of their digests, null keys come first.  A null group is a group and
    comes first among them.  Without rows the logs are empty.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        row_digest([F.col(f) for f in fields]).alias("digest"), F.struct(*keep).alias("row"))
    groups = build_logs(numbered(leaves, "key", "digest").drop("key"))
    roots = groups[-1].filter("top").select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("group")).alias("row"))
    return Manifest(groups, build_logs(numbered(roots, "row")))


def siblings_digest(proof: Column) -> Column:
    """Hex SHA-256 of all digests of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to under its proof: the manifest's root only if the row is as it was."""
    return F.aggregate(proof, digest, lambda below, p: F.sha2(F.concat(p["before"], below, p["after"]), 256))
