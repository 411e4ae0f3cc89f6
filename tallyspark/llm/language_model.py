"""Code length of documents under prediction by partial matching over their bytes.

Every byte of a text is predicted from the bytes before it, across words.  Where a
context has seen the next byte in training it gives it a share of its counts; else
it escapes to the context one byte shorter, which leaves out the bytes already
offered.  What followed the same context earlier in the text adds to these chances.
The counts of all contexts are kept, spread over the tasks by the two
bytes that end a context: each task prices the places of all texts that fall to it,
and a text's score is the sum of its places.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored
from tallyspark.llm.toxicity import held_out_fold
from tallyspark.sources.tables import read_table

#: Longest context in bytes; a context and its next byte fill seven bytes of a 64-bit key.
ORDER = 6
#: Weight of the training corpus against the text so far, in places of the same context.
MEMORY = 4.0
#: Frequencies of at most so many words, the most frequent ones, travel to the tasks; the others meet theirs in a join.
WORDS_KEPT = 1_000_000
#: Bytes of text that are sorted at once, and bytes of all texts for each part of the counts beyond the least number of parts.
BLOCK, PART, LEAST_PARTS = 4_000_000, 1 << 28, 12
#: An odd factor, and its inverse modulo 65536, that spreads the last two bytes of contexts evenly over the parts.
SPREAD = 40503
GATHER = pow(SPREAD, -1, 1 << 16)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case: runs of bytes other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(documents: DataFrame, once_per_text: bool = False) -> DataFrame:
    """``word`` (binary) and its number ``n`` in all texts, or of texts that have it, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        take = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                counts.update(set(words) if once_per_text else words)
                if len(counts) > 1_000_000:
                    yield take()
                    counts.clear()
        yield take()

    found = documents.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _places(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A key for every byte of the texts, end to end, and the number of bytes of each text.

    A text is its words with single blanks between them and a line end, after line
    ends only.  The key holds, from the top, the spread last two bytes of the
    context, the four before them from last to first, and the byte itself.
    """
    streams = [b"\n" * ORDER + b" ".join(split_words(t)) + b"\n" for t in texts]
    data = np.frombuffer(b"".join(streams), dtype=np.uint8)
    lengths = np.fromiter(map(len, streams), dtype=np.int64, count=len(streams))
    own = np.ones(len(data), dtype=bool)
    own[((np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER)).ravel()] = False
    key = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for back in [*range(1, ORDER + 1), 0]:
        key = (key << np.uint64(8)) | data[ORDER - back:len(data) - back]
        if back == 2:
            key = key * np.uint64(SPREAD) & np.uint64(0xFFFF)
    return key[own[ORDER:]], lengths - ORDER


def _gram(key: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of the context and the next byte, as one number."""
    if order >= 2:
        context = key >> np.uint64(8 * (ORDER + 1 - order))
    else:
        context = ((key >> np.uint64(40)) * np.uint64(GATHER) & np.uint64(0xFFFF)) >> np.uint64(16 - 8 * order)
    return (context << np.uint64(8)) | (key & np.uint64(0xFF))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    found, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_inverse=True)
    return found, np.bincount(which, weights=np.concatenate([np.zeros(0), *counts]), minlength=len(found))


@dataclass
class ByteModel:
    """Per order, sorted grams with their log10 probability, and sorted contexts with the log10 weight of escaping."""

    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> ByteModel:
        """The model of one part, from its distinct keys and, for contexts below two bytes, the counts of all byte pairs.

        Escape estimate: a context seen T times with D different next bytes escapes
        with D / 2T, half an occurrence from each next byte.  The shorter context's
        chances of all bytes not offered are scaled up to sum to one.
        """
        model, seen = cls([], [], [], []), np.flatnonzero(pairs).astype(np.uint64)
        first = (((seen & np.uint64(0xFF00)) * np.uint64(SPREAD) & np.uint64(0xFFFF)) << np.uint64(40)) | (seen & np.uint64(0xFF))
        for order in range(ORDER + 1):
            source, weights = (keys, counts) if order >= 2 else (first, pairs[pairs > 0])
            grams, at, which = np.unique(_gram(source, order), return_index=True, return_inverse=True)
            n = np.bincount(which, weights=weights, minlength=len(grams))
            contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(which, weights=n), np.bincount(which)
            lower = np.full(len(grams), 1 / 256)
            if order:
                lower = 10 ** model.chances[-1][_find(model.grams[-1], _gram(source[at], order - 1))[0]]
            others = np.maximum(1 - np.bincount(which, weights=lower), 1e-9)
            model.grams.append(grams)
            model.chances.append(np.log10((n - 0.5) / total[which]))
            model.contexts.append(contexts)
            model.escapes.append(np.log10(0.5 * kinds / total / others))
        return model

    def score(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of the byte of each key after its context."""
        result, left = np.zeros(len(keys)), np.arange(len(keys))
        for order in range(ORDER, -1, -1):
            grams = _gram(keys[left], order)
            at, hit = _find(self.grams[order], grams)
            result[left[hit]] += self.chances[order][at[hit]]
            left, grams = left[~hit], grams[~hit]
            at, seen = _find(self.contexts[order], grams >> np.uint64(8))
            result[left[seen]] += self.escapes[order][at[seen]]
        result[left] -= math.log10(256)
        return result


def _sum_by_text(keys: np.ndarray, n: np.ndarray, texts: np.ndarray, size: int, chance: np.ndarray) -> np.ndarray:
    """Log10 probability of the places of each of ``size`` texts, which adapts to the text so far.

    ``keys`` are in order, each with its log10 ``chance`` from training and its
    number ``n`` of places, whose texts stand end to end.  A byte that followed its
    context j times in the J earlier places of the text has (m * chance + j) / (m + J),
    with m = ``MEMORY``; the product is the same in any order of the places.
    """
    pairs, times = np.unique(np.repeat(np.arange(len(keys)), n) * size + texts, return_counts=True)
    key, text = np.divmod(pairs, size)
    earlier = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    rises = np.log10(np.repeat(MEMORY * 10 ** chance[key], times) + earlier)
    context = np.cumsum(np.diff(keys >> np.uint64(8), prepend=keys[:1] >> np.uint64(8)) != 0)
    contexts, which = np.unique(context[key] * size + text, return_inverse=True)
    places = np.bincount(which, weights=times).astype(np.int64)
    falls = np.cumsum(np.log10(MEMORY + np.arange(places.max())))[places - 1]
    return np.bincount(np.repeat(text, times), weights=rises, minlength=size) - np.bincount(contexts % size, weights=falls, minlength=size)


def count_pairs(documents: DataFrame) -> np.ndarray:
    """Occurrences of each byte after each byte in all texts, at 256 times the first plus the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                streams = [b"\n" + b" ".join(split_words(t)) for t in batch.column(0).slice(start, 1000).to_pylist()]
                data = np.frombuffer(b"".join(streams) + b"\n", dtype=np.uint8).astype(np.int64)
                total += np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = documents.select(F.col("text").cast("string")).mapInArrow(count, "pair bigint, n bigint")
    table = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 16)
    pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    return pairs


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first."""
    return len(values).to_bytes(8, "little") + pa.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    """Numbers of a type from :func:`_pack`."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(data[8:], n * size, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(flat.reshape(size, n).T).view(kind).ravel()


#: Places of a block of texts in one part: first, for every block, its distinct keys (``learn``: they count as
#: training), then, for those to be scored, the texts that have them.
PLACES = "part int, asked boolean, block bigint, learn boolean, keys binary, counts binary, texts binary, rows binary"
PLACE_TYPES = [pa.int32(), pa.bool_(), pa.int64(), pa.bool_(), *[pa.binary()] * 4]


def _split_places(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from texts (``row``, ``text``, ``learn``, ``ask``) to the places of blocks of them, by part."""
    bounds = np.array([-(-(p << 16) // parts) << 40 for p in range(parts + 1)], dtype=np.uint64)

    def places(number: int, learn: bool, ask: bool, rows: list[int], texts: list[str | None]) -> pa.RecordBatch:
        keys, lengths = _places(texts)
        if ask:
            by = np.argsort(keys, kind="stable")
            keys, text = keys[by], np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[by]
        else:
            keys.sort()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, ends = keys[starts], np.append(starts, len(keys))
        if ask:  # the texts of a key as steps from one to the next, which take less room
            first = text[starts]
            text[1:] -= text[:-1].copy()
            text[starts] = first
        counts, cuts, out = np.diff(ends).astype(np.uint32), np.searchsorted(keys, bounds), []
        own = _pack(np.diff(np.array(rows, dtype=np.int64), prepend=0)) if ask else None
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                out.append((part, False, number if ask else None, learn, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b]), None, None))
                if ask:
                    out.append((part, True, number, None, None, None, _pack(text[ends[a]:ends[b]]), own))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PLACE_TYPES)], names=[f.split()[0] for f in PLACES.split(", ")])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, open_blocks = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for row, text, learn, ask in zip(*(batch.column(i) for i in range(4))):
                # A block has texts of one kind, so that all its counts are training's or none.
                kind = learn.as_py(), ask.as_py()
                rows, texts, size = open_blocks.get(kind, ([], [], 0))
                rows.append(row.as_py())
                texts.append(text.as_py())
                open_blocks[kind] = rows, texts, size + len(texts[-1] or "") + ORDER + 1
                if open_blocks[kind][2] > BLOCK:
                    yield places(number, *kind, *open_blocks.pop(kind)[:2])
                    number += 1
        for kind, (rows, texts, _) in open_blocks.items():
            yield places(number, *kind, rows, texts)
            number += 1

    return split


def score_bytes(documents: DataFrame, training: DataFrame | None) -> DataFrame:
    """Parts of the log10 probability (``score``) of each text of ``documents``, to be summed by its ``row``.

    Learns from the texts with ``learn``, and from those of ``training`` if given.  Each
    text is cut into places once.  A task keeps the compressed keys of its part, a byte or so for each place.
    """
    pairs = count_pairs(documents.filter("learn") if training is None else training)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(LEAST_PARTS + size // PART, 1 << 16)
    texts = documents.select("row", "text", "learn", F.lit(True).alias("ask"))
    if training is not None:
        texts = texts.unionByName(training.select(
            F.lit(0).cast("bigint").alias("row"), F.col("text").cast("string").alias("text"), F.lit(True).alias("learn"), F.lit(False).alias("ask")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, model, keys, counts, waiting, held = None, None, [], [], 0, {}
        for batch in batches:
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if r["part"] != part:
                    part, model, keys, counts, waiting, held = r["part"], None, [], [], 0, {}
                if not r["asked"]:
                    if r["block"] is not None:
                        held[r["block"]] = r["keys"], r["counts"]
                    if r["learn"]:
                        keys.append(np.cumsum(_unpack(r["keys"], np.uint64), dtype=np.uint64))
                        counts.append(_unpack(r["counts"], np.uint32))
                        waiting += len(keys[-1])
                        if waiting > max(BLOCK, len(keys[0])):
                            merged = _merge(keys, counts)
                            keys, counts, waiting = [merged[0]], [merged[1]], 0
                    continue
                if model is None:
                    model = ByteModel.fit(*_merge(keys, counts), pairs)
                    keys, counts = [], []
                packed = held.pop(r["block"])
                own, n = np.cumsum(_unpack(packed[0], np.uint64), dtype=np.uint64), _unpack(packed[1], np.uint32)
                rows, texts = np.cumsum(_unpack(r["rows"], np.int64)), np.cumsum(_unpack(r["texts"], np.uint32), dtype=np.int64)
                starts = np.cumsum(n, dtype=np.int64) - n
                texts -= np.repeat(np.append(0, texts[starts[1:] - 1]), n)
                sums = _sum_by_text(own, n, texts, len(rows), model.score(own))
                there = sums != 0
                yield pa.RecordBatch.from_arrays([pa.array(rows[there]), pa.array(sums[there])], names=["row", "score"])

    places = texts.mapInArrow(_split_places(parts), PLACES)
    return places.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asked").mapInArrow(answer, "row bigint, score double")


def _rare(words: DataFrame) -> int:
    """A number of occurrences, about as small as can be, that at most ``WORDS_KEPT`` words exceed."""
    least, kept = 0, words.count()
    while kept > WORDS_KEPT:
        least = 2 * least + 1
        kept = words.filter(F.col("n") > least).count()
    return least


def score_documents(documents: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Code length of every document under models trained on the texts of ``training``.

    ``training`` is a table, or a condition for those of ``documents`` to learn from; the latter takes less work.

    ``doc_id``; ``n_tokens``, its words and one end; ``n_known``, those that occur
    in training; ``train_tokens``; ``base_score``, the log10 probability under
    smoothed word frequencies; ``score``, that of all its bytes under the context
    model.  Case of A-Z and the kind of white space make no difference.

    A null or empty text is its end alone.  Every row is scored, repeated rows and
    ids each; other columns are ignored.  Without training texts all tokens are new.
    Frequencies of frequent words travel to the tasks, at most ``WORDS_KEPT`` of
    them; rarer words meet theirs in a join.
    """
    apart = None if isinstance(training, Column) else training
    learn = F.coalesce(training, F.lit(False)) if apart is None else F.lit(False)
    documents = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                                        F.col("text").cast("string"), learn.alias("learn")), "texts")
    training = documents.filter("learn") if apart is None else apart
    words = stored(count_words(training), "words")
    ends = training.count()
    totals = words.agg(F.sum("n").alias("n"), F.count("word").alias("v")).first()
    n, v = (totals["n"] or 0) + ends, totals["v"] + (ends > 0)
    table = words.filter(F.col("n") > _rare(words)).toArrow()
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist())) | ({b"": ends} if ends else {})
    shared = documents.sparkSession.sparkContext.broadcast({w: math.log10(c + 0.1) for w, c in counts.items()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                out: list[tuple] = []
                for row, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                    tokens = Counter(split_words(text) + [b""])
                    often, base = 0, 0.0
                    for word, k in tokens.items():
                        if word in known:
                            often += k
                            base += k * known[word]
                        else:
                            out.append((row, None, word, k, None, None))
                    # The document's own row carries a key with a blank, which no word has.
                    out.append((row, doc_id, b" %d" % row, tokens.total(), often, base))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), TYPES)], names=NAMES)

    joined = documents.select("row", "doc_id", "text").mapInArrow(look_up, SCHEMA).join(words, "word", "left")
    own, count, k = F.col("known").isNotNull(), F.coalesce("n", F.lit(0)), F.col("tokens")
    by_word = joined.select(
        "row", "doc_id", F.when(own, k).alias("n_tokens"),
        F.when(own, F.col("known")).when(count > 0, k).otherwise(0).alias("n_known"),
        F.when(own, F.col("frequency")).otherwise(k * F.log10(count + 0.1)).alias("frequency"))
    sums = by_word.unionByName(score_bytes(documents, apart), allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("frequency").alias("frequency"), F.sum("score").alias("score"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"),
                       (F.col("frequency") - F.col("n_tokens") * F.lit(math.log10(n + 0.1 * (v + 1)))).alias("base_score"),
                       "score")


NAMES = ["row", "doc_id", "word", "tokens", "known", "frequency"]
TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64()]
SCHEMA = "row bigint, doc_id bigint, word binary, tokens bigint, known bigint, frequency double"


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by a checksum of the id, is held out of training."""
    documents = read_table(spark, root, "documents")
    held_out = held_out_fold(F.col("doc_id"), 10)
    scored = score_documents(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
