"""Documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more, by chosen paths.

Each text's set of shingles has a sketch of minimum hashes; every entry is a token
that similar sets are likely to share.  Sets are split on a few sampled entries,
crowded buckets again on others, until buckets are small enough to compare inside.
Several independent runs bring the recall to its target.  Sets that look alike
are then compared exactly, and links join documents into classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.scratch import small, stored
from tallyspark.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
SKETCH = 64
#: Sketches must agree in this share to count as alike: four standard errors below the similarity sought.
ALIKE = 0.6
#: Sampled entries per split, and the chance that two similar sets stay together through any number of splits.
SPLITS, RECALL = 2, 0.999
SURVIVAL = (2 * SIMILARITY - 1) / SIMILARITY ** 2
#: A bucket above this size is split again, at most so many times; what is left then is compared in parts of this size.
BUCKET, DEPTH = 1000, 6

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Shingler:
    """Distinct shingle hashes of texts; remembers the hashes of the words it has met."""

    def __init__(self, max_words: int = 500_000):
        self.words, self.max_words = {}, max_words

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of all runs of five words, case ignored; of the whole text if it is shorter; none without words."""
        words = (text or "").lower().encode("utf-8", "replace").split()
        if len(self.words) > self.max_words:
            self.words = {}
        known = self.words
        for word in words:
            if word not in known:
                known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        size = min(WORDS, len(words))
        if not size:
            return hashes
        mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Least value of each of ``SKETCH`` hash functions over the shingles."""
    least = np.full(SKETCH, 0xFFFFFFFF, dtype=np.uint64)
    for start in range(0, len(shingles), 20_000):
        part = shingles[start:start + 20_000, None] * _FACTORS
        least = np.minimum(least, (part >> np.uint64(32)).min(axis=0))
    return least.astype(np.uint32).view(np.int32)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` (equal for equal shingle sets) and ``sketch``; texts without words are left out."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = _Shingler()
        for batch in batches:
            rows = [(i.as_py(), s) for i, s in zip(batch.column(0), (shingler.shingles(t.as_py()) for t in batch.column(1))) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in rows], pa.int64()), pa.array([_set_id(s) for _, s in rows], pa.int64()),
                 pa.array([_sketch(s) for _, s in rows], pa.list_(pa.int32()))], names=["doc_id", "set_id", "sketch"])

    rows = documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(sets, "doc_id bigint, set_id bigint, sketch array<int>")


def _split(path: list, sketch: str = "sketch") -> F.Column:
    """Buckets below ``path``: the sketch's values at ``SPLITS`` entries that the path itself chooses."""
    entries = [F.pmod(F.xxhash64(*path, F.lit(k)), F.lit(SKETCH)).cast("int") for k in range(SPLITS)]
    return F.array(*[F.xxhash64(*path, e, F.get(sketch, e)) for e in entries])


def chosen_path_buckets(sets: DataFrame) -> DataFrame:
    """``path``, ``set_id`` and bucket size ``n`` of every final bucket with two sets or more."""
    runs = math.ceil(math.log(1 - RECALL) / math.log(1 - SURVIVAL))
    roots = F.flatten(F.array(*[_split([F.lit(f"run {r}")]) for r in range(runs)]))
    rows, final = sets.select(F.explode(roots).alias("path"), "set_id", F.lit(None).cast("bigint").alias("above")), None
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        rows = stored(rows.join(sizes, "path"), "buckets")
        # A bucket that kept over half of the sets above it holds copies of one text; splitting would only repeat it.
        again = (F.col("n") > BUCKET) & (F.coalesce(2 * F.col("n") <= F.col("above"), F.lit(True))) & F.lit(depth < DEPTH)
        crowded, done = rows.filter(again), rows.filter(~again).select("path", "set_id", "n")
        final = done if final is None else final.unionByName(done)
        if crowded.isEmpty():
            return final
        rows = crowded.join(sets, "set_id").select(
            F.explode(_split([F.col("path")])).alias("path"), "set_id", F.col("n").alias("above")).distinct()


def _compared(rows: DataFrame, group: str, size: str, compare: Callable, returns: str) -> DataFrame:
    """Apply ``compare`` to every pair of parts of every group, so that no task holds a large group.

    A group of ``size`` rows is dealt into parts of about ``BUCKET``; each row meets its
    own part and every other one.  ``rows`` has ``set_id`` and ``data``; ``compare``
    gets their arrays and each row's side (0 or 1, all 0 for a part with itself).
    """
    parts = F.ceil(F.col(size) / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit("part")), parts).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        F.least("own", k).alias("low"), F.greatest("own", k).alias("high"))))
    dealt = rows.withColumns({"parts": parts, "own": own}).select("*", met.alias("tile"))
    dealt = dealt.select(F.xxhash64(group, "tile").alias("tile"), (F.col("own") != F.col("tile.low")).cast("int").alias("side"),
                         "set_id", "data")
    together = dealt.repartition("tile").sortWithinPartitions("tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tiles = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
            for start, end in zip(cuts, cuts[1:]):
                if held and start < end and held[0].column(0)[0].as_py() != tiles[start]:
                    yield from compare(pa.Table.from_batches(held).combine_chunks())
                    held = []
                if start < end:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from compare(pa.Table.from_batches(held).combine_chunks())

    return together.mapInArrow(run, returns)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Least index in each row's component of a symmetric boolean matrix."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _result(ids: np.ndarray, sides: np.ndarray, linked: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    if sides.any():
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    count = linked.sum(axis=1)
    if count.any():
        roots, some = ids[_roots(linked)], count > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(roots[some]), pa.array(count[some])], names=names)


NAMES, TYPES = ["a", "b", "links"], "a bigint, b bigint, links bigint"


def _alike(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sets of a tile whose sketches agree in at least a share of ``ALIKE``."""
    ids, sides = tile.column("set_id").to_numpy(), tile.column("side").to_numpy()
    sketches = tile.column("data").combine_chunks().flatten().to_numpy().reshape(len(ids), SKETCH)
    agree = np.zeros((len(ids), len(ids)), dtype=np.uint8)
    for entry in sketches.T:
        agree += entry[:, None] == entry[None, :]
    yield from _result(ids, sides, agree >= ALIKE * SKETCH, NAMES)


def _similar(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sets of a tile whose exact Jaccard similarity is at least ``SIMILARITY``."""
    ids, sides = tile.column("set_id").to_numpy(), tile.column("side").to_numpy()
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in tile.column("data")]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[row[a:b], column[a:b] - first] = 1
        common += block @ block.T
    together = sizes[:, None] + sizes[None, :] - common
    yield from _result(ids, sides, common >= SIMILARITY * together - 1e-4, NAMES)


def link_near_copies(documents: DataFrame) -> DataFrame:
    """Class and number of links of every document: ``doc_id``, ``class_id``, ``links``.

    Two texts are linked when their sets of five-word shingles (case ignored) have
    a Jaccard similarity of at least 0.8; shorter texts have one shingle.  Linked
    documents form a class, named by its least ``doc_id``.  ``links`` counts the
    other distinct shingle sets a document is linked with; copies with an equal
    set share a class and are not counted.

    One row per row of ``documents``.  Texts without words and rows with a null
    ``doc_id`` are classes of their own, the latter with a null ``class_id``.  Other columns are ignored;
    an empty table gives no rows.
    """
    copies = stored(shingle_sets(documents), "shingles")
    sets = stored(copies.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch")), "sets")
    sketches = sets.select("set_id", F.col("sketch").alias("data"))
    looks = _compared(chosen_path_buckets(sets).join(sketches, "set_id"), "path", "n", _alike, TYPES)
    groups = connected_components(looks.select("a", "b"))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    sized = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
    chosen = stored(sized.join(sets.select("set_id", "doc_id"), F.col("node") == F.col("set_id")).select(
        F.col("doc_id").alias("chosen_id"), F.col("set_id").alias("chosen_set"), "component", "n"), "chosen")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = _Shingler()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [shingler.shingles(t.as_py()) for t in part.column(3)]
                # A repeated id may stand for several texts; only the one the set came from counts.
                right = pa.array([len(s) > 0 and _set_id(s) == i.as_py() for s, i in zip(found, part.column(0))])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(3)), pa.array([s.tobytes() for s in found], pa.binary())],
                    names=["set_id", "component", "n", "data"]).filter(right)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("chosen_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(small(chosen), "chosen_id").select("chosen_set", "component", "n", "text")
    data = texts.mapInArrow(read, "set_id bigint, component bigint, n bigint, data binary").dropDuplicates(["set_id"])
    links = stored(_compared(data, "component", "n", _similar, TYPES), "links")
    classes = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    named = sets.select("set_id", "doc_id").join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").join(
        counted, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"), "links")
    least = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = stored(named.join(least, "component").select("set_id", "class_id", "links"), "classes")
    member = copies.select("doc_id", "set_id").join(named, "set_id").select("doc_id", "class_id", "links")
    wordless = documents.select(F.col("doc_id").cast("bigint"), ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(
        r"[^\x20\x09-\x0D]") | F.col("doc_id").isNull()).toDF("doc_id", "alone").filter("alone")
    alone = wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(None).cast("bigint").alias("links"))
    return member.unionByName(alone).select("doc_id", "class_id", F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each class of :func:`link_near_copies`, the one with the least id.

    Of rows that repeat that id one stays; rows with a null id all stay.
    """
    classes = stored(link_near_copies(documents).filter("doc_id is not null"), "membership")
    ids = classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).alias("n"))
    extra = stored(ids.filter("doc_id != class_id or n > 1").select(
        F.col("doc_id").alias("extra_id"), (F.col("doc_id") == F.col("class_id")).alias("first")), "extra")
    later = small(extra.filter("not first"))
    kept = documents.join(later, documents["doc_id"] == later["extra_id"], "left_anti")
    repeated = extra.filter("first")
    if repeated.isEmpty():
        return kept
    repeated = small(repeated)
    same = kept["doc_id"] == repeated["extra_id"]
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy class and number of links of every document of the corpus."""
    return link_near_copies(read_table(spark, root, "documents"))
