"""Exact top-k search by BM25 over an inverted index kept in shards, skipping blocks that cannot matter.

Every shard lists its words with the documents that have them.  Words that few
pairs of queries and documents share are added up from these lists.  The others are
scored by blocks of neighbouring documents, and a block only for the queries whose bound
there, the sum of the block's largest weights of their words, reaches their k-th best score
so far.  Weights use the statistics of all documents, so the shards' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored
from tallyspark.sources.tables import read_table

K1, B = 1.2, 0.75
#: Documents of a shard (a little more at most) and bytes of text that end one early, documents of a block, and queries answered at a time.
SHARD, SHARD_BYTES, BLOCK, QUERIES = 8192, 32 << 20, 64, 6144
#: Words of a shard that are held as a matrix, those that most pairs of queries and documents share.
DENSE = 512
#: Scores are rounded to four decimals, so one that is lower by less than this can still be equal.
SLACK = 1e-4


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of all runs, end to end."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return at


def _index_shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    document = np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    code = coded.indices.to_numpy()
    if b"" in distinct:  # stands before leading and after trailing white space
        real = code != distinct.index(b"")
        code, document = code[real], document[real]
    lengths, ids = np.bincount(document, minlength=len(ids)), ids.to_numpy()
    order = np.lexsort((ids, lengths))
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    terms, term = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, distinct), dtype=np.uint64, count=len(distinct)), return_inverse=True)
    found = term[code] * len(ids) + place[document]
    found.sort()
    first = np.flatnonzero(np.diff(found, prepend=-1))
    counts, found = np.diff(first, append=len(found)), found[first]
    sizes = np.bincount(found // len(ids), minlength=len(terms))
    data = [terms[sizes > 0], sizes[sizes > 0].astype(np.int32), (found % len(ids)).astype(np.uint16), counts.astype(np.uint32)]
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[order]], pa.list_(pa.int64())), pa.array([lengths[order]], pa.list_(pa.int64())),
         *(pa.array([x.tobytes()], pa.binary()) for x in data)], names=["ids", "lengths", "terms", "sizes", "places", "counts"])


def index_documents(documents: DataFrame) -> DataFrame:
    """Shards of an inverted index of all ``documents`` with an id: ids and lengths, and per word hash the places and counts.

    Documents of a shard are sorted by length, so that the documents of a block have like weights.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, step = [], min(SHARD, 256)
        whole = lambda: _index_shard(*(pa.concat_arrays([r.column(i) for r in rows]) for i in range(2)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows.append(batch.slice(start, step))
                if sum(r.num_rows for r in rows) >= SHARD or sum(r.nbytes for r in rows) >= SHARD_BYTES:
                    yield whole()
                    rows = []
        if rows:
            yield whole()

    return documents.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        index, "ids array<bigint>, lengths array<bigint>, terms binary, sizes binary, places binary, counts binary")


def _term_sizes(shards: DataFrame) -> DataFrame:
    """Word hashes of every shard, as ``term``, and the number ``n`` of its documents that have the word."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, found in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms.as_buffer(), np.int64)),
                                                  pa.array(np.frombuffer(found.as_buffer(), np.int32))], names=["term", "n"])

    return shards.select("terms", "sizes").mapInArrow(sizes, "term bigint, n int")


class _Shard:
    """A shard of the index as arrays; the documents of word ``i`` stand at ``starts[i]``, ``sizes[i]`` of them."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.ids, self.lengths = row["ids"].values.to_numpy(), row["lengths"].values.to_numpy()
        self.terms, self.sizes, self.places, self.counts = (
            np.frombuffer(row[name].as_buffer(), kind)
            for name, kind in (("terms", np.uint64), ("sizes", np.int32), ("places", np.uint16), ("counts", np.uint32)))
        self.sizes = self.sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes


class _Queries:
    """A block of queries: their words with the inverse document frequencies, and pairs of query and word sorted by query."""

    def __init__(self, block: _Shard, terms: np.ndarray, rarity: np.ndarray):
        self.ids = block.ids
        order = np.argsort(terms)
        self.terms, self.rarity = terms[order], rarity[order]
        _, mine, theirs = np.intersect1d(self.terms, block.terms, assume_unique=True, return_indices=True)
        query = block.places[_runs(block.starts[theirs], block.sizes[theirs])]
        order = np.argsort(query, kind="stable")
        self.query, self.term = query[order].astype(np.int32), np.repeat(mine, block.sizes[theirs])[order].astype(np.int32)


def _best_of_blocks(sums: np.ndarray, top: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest of every row's ``sums``, which lies in one of the ``k`` blocks with the largest maxima, ``top``."""
    blocks = np.argpartition(top, -k, axis=1)[:, -k:, None]
    return np.partition(np.take_along_axis(sums, blocks, axis=1).reshape(len(sums), -1), -k, axis=1)[:, -k]


def _search_shard(shard: _Shard, queries: _Queries, average: float, best: np.ndarray, found: np.ndarray) -> None:
    """Bring the best scores of every query and their documents, ``best`` and ``found``, up to date with one shard."""
    k = best.shape[1]
    _, theirs, mine = np.intersect1d(shard.terms, queries.terms, assume_unique=True, return_indices=True)
    number = np.full(len(queries.terms), -1)
    number[mine] = np.arange(len(mine))
    term = number[queries.term]
    query, term = queries.query[term >= 0], term[term >= 0]
    rarity, sizes = queries.rarity[mine], shard.sizes[theirs]
    norm = K1 * (1 - B + B * shard.lengths / average)

    def postings(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = _runs(shard.starts[theirs[some]], sizes[some])
        place, count = shard.places[at].astype(np.int64), shard.counts[at]
        return place, count * (K1 + 1) / (count + norm[place]) * np.repeat(rarity[some], sizes[some])

    shared = np.argsort(-sizes * np.bincount(term, minlength=len(mine)), kind="stable")
    often, seldom = shared[:DENSE], np.sort(shared[DENSE:])
    blocks = -(-len(shard.ids) // BLOCK)
    place, weight = postings(often)
    exact = np.zeros((blocks * BLOCK, len(often)))
    exact[place, np.repeat(np.arange(len(often)), sizes[often])] = weight
    matrix = np.ascontiguousarray(exact.astype(np.float32).reshape(blocks, BLOCK, len(often)).transpose(0, 2, 1))
    bounds = matrix.max(axis=2).T
    # What rounding can take from a sum of 32-bit weights, twice: from a score and from the one it is compared with.
    sure = 1 - (len(often) + 4) * 2.0 ** -23
    place, weight = postings(seldom)
    column, first = np.full(len(mine), -1), np.zeros(len(mine), dtype=np.int64)
    column[often] = np.arange(len(often))
    first[seldom] = np.cumsum(sizes[seldom]) - sizes[seldom]
    column = column[term]
    has_query, has_column = query[column >= 0], column[column >= 0]
    query, term = query[column < 0], term[column < 0]
    first, size = first[term], sizes[term]
    for low in range(0, len(queries.ids), 256):
        n = min(256, len(queries.ids) - low)
        a, b = np.searchsorted(has_query, [low, low + n])
        has = np.zeros((n, len(often)), dtype=np.float32)
        has[has_query[a:b] - low, has_column[a:b]] = 1
        scores = np.zeros((n, blocks * BLOCK))
        ends = np.searchsorted(query, np.arange(low, low + n + 1))
        for i in np.flatnonzero(np.diff(ends)):
            at = _runs(first[ends[i]:ends[i + 1]], size[ends[i]:ends[i + 1]])
            scores[i] = np.bincount(place.take(at), weight.take(at), blocks * BLOCK)
        scores = scores.reshape(n, blocks, BLOCK)
        bound = has @ bounds + scores.max(axis=2)
        sums, top = np.zeros(scores.shape, dtype=np.float32), np.zeros((n, blocks), dtype=np.float32)
        least = np.maximum(best[low:low + n, -1] * sure - SLACK, SLACK / 2)
        for turn, block in enumerate(np.argsort(-bound.mean(axis=0), kind="stable")):
            if turn >= k and turn % 32 == 0:
                least = np.maximum(least, _best_of_blocks(sums, top, k) * sure - SLACK)
            open_ = np.flatnonzero(bound[:, block] >= least)
            if len(open_):
                new = scores[open_, block] + has[open_] @ matrix[block]
                sums[open_, block], top[open_, block] = new, new.max(axis=1)
        if blocks >= k:
            least = np.maximum(least, _best_of_blocks(sums, top, k) * sure - SLACK)
        asked, block = np.nonzero(top >= least[:, None])
        hit, inside = np.nonzero(sums[asked, block] >= least[asked, None])
        asked, block = asked[hit], block[hit]
        score = scores[asked, block, inside] + np.einsum("ij,ij->i", has[asked].astype(np.float64), exact[block * BLOCK + inside])
        # The best so far and the new ones, of equal scores the smaller id first; the first k of each query stay.
        owner = np.concatenate([np.repeat(np.arange(n), k), asked])
        value = np.concatenate([best[low:low + n].ravel(), np.round(score, 4)])
        document = np.concatenate([found[low:low + n].ravel(), shard.ids[block * BLOCK + inside]])
        order = np.lexsort((document, -value, owner))
        order = order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < k]
        best[low:low + n], found[low:low + n] = value[order].reshape(n, k), document[order].reshape(n, k)


@contextmanager
def _single_rows(spark: SparkSession) -> Iterator[None]:
    """Python tasks started inside get one row at a time, as each row is a whole shard."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def search(queries: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every query by BM25: ``query_id``, ``doc_id``, ``score`` and ``rank`` from 1.

    ``queries`` has ``query_id`` and ``text``; all its distinct words count, once
    each, case of A-Z ignored.  Scores are rounded to four decimals; of equal
    scores the smaller ``doc_id`` comes first.  Documents without a common word are no result, so a
    null or empty query has none.  Rows with null ids are passed over; repeated
    documents are results each.  Queries go to the shards in blocks of ``QUERIES`` at most.
    """
    spark = documents.sparkSession
    shards = stored(index_documents(documents), "index")
    size = shards.select(F.size("ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("t"))
    total = size.agg(F.sum("n").alias("n"), F.sum("t").alias("t")).first()
    n, average = total["n"] or 0, max((total["t"] or 0) / max(total["n"] or 1, 1), 1.0)
    asked = queries.select(F.col("query_id").alias("doc_id"), "text")
    asked = index_documents(asked.repartition(asked.count() // QUERIES + 1))
    asked = stored(asked.withColumn("block", F.monotonically_increasing_id()), "queries")
    # Summed up first, so that the join has one row for each word of the queries, not one for each shard that has it.
    frequency = _term_sizes(shards).groupBy("term").agg(F.sum("n").alias("n"))
    frequency = stored(frequency.join(_term_sizes(asked).select("term").distinct(), "term"), "frequency")
    results = None
    for block in [r[0] for r in asked.select("block").collect()]:
        own = asked.filter(F.col("block") == block)
        known, arrays = frequency.join(_term_sizes(own).select("term"), "term").toArrow(), own.drop("block").toArrow()
        rarity = np.log(1 + (n - known["n"].to_numpy() + 0.5) / (known["n"].to_numpy() + 0.5))
        block_queries = spark.sparkContext.broadcast(
            _Queries(_Shard({name: arrays[name][0] for name in arrays.column_names}), known["term"].to_numpy().view(np.uint64), rarity))

        def run(batches: Iterator[pa.RecordBatch], shared=block_queries) -> Iterator[pa.RecordBatch]:
            ids = shared.value.ids
            best, found = np.zeros((len(ids), k)), np.full((len(ids), k), np.iinfo(np.int64).max)
            for batch in batches:
                for i in range(batch.num_rows):
                    _search_shard(_Shard({name: batch[name][i] for name in batch.schema.names}), shared.value, average, best, found)
            hit = best > 0
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(ids, hit.sum(axis=1)), found[hit], best[hit])],
                                             names=["query_id", "doc_id", "score"])

        # One task for each core: it carries the best scores from shard to shard, so the rows found don't multiply with the shards.
        with _single_rows(spark):
            part = stored(shards.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
                run, "query_id bigint, doc_id bigint, score double"), "found")
        results = part if results is None else results.unionByName(part)
    if results is None:
        return spark.createDataFrame([], "query_id bigint, doc_id bigint, score double, rank int")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in the corpus for every fiftieth document's whole text."""
    documents = read_table(spark, root, "documents")
    return search(documents.filter("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"), documents)
