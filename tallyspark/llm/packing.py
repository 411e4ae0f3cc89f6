"""Pack documents into fixed-length training sequences so that neighbours on a space-filling curve share them.

Each document's hashed token vector is projected to a few dimensions and placed
on a Hilbert curve; the corpus is range-sorted along the curve and cut into
sequences.  Documents of like content thus meet in one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.encoding import text_encoder, tokenizer_file
from tallyspark.llm.scratch import stored
from tallyspark.sources.tables import read_table

DIMENSIONS, BITS = 4, 15


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell coordinates (rows x dimensions, below 2^bits each).

    Undoes the rotations and reflections of the curve's sub-cubes from the
    coarsest bit to the finest, Gray-decodes, and interleaves the bits.
    """
    x = cells.astype(np.uint64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q = np.uint64(1 << level)
        low = q - np.uint64(1)
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(level)) & np.uint64(1))
    return key.astype(np.int64)


def _curve_keys(ids: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Curve position of each document, from the direction of its projected bag of tokens."""
    starts = np.cumsum([0] + [len(x) for x in ids[:-1]])
    vectors = np.add.reduceat(table[np.concatenate(ids)], starts, axis=0, dtype=np.float64)
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return hilbert_keys(np.clip((unit + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int, seed: int = 7, max_words: int = 400_000) -> DataFrame:
    """``doc_id``, the ids of the text followed by ``end_id``, their number and the document's curve position."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, max_words)
        size = max(encoder.vocabulary, end_id + 1)
        # Random directions of the tokens: summing them projects the hashed bag of tokens.
        table = np.random.default_rng(seed).standard_normal((size, DIMENSIONS)).astype(np.float32)
        width = "<u2" if size <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(b + end, dtype="<u4") for b in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([x.astype(width).tobytes() for x in ids], pa.binary()),
                     pa.array([len(x) for x in ids], pa.int64()), pa.array(_curve_keys(ids, table), pa.int64())],
                    names=["doc_id", "ids", "doc_tokens", "curve"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids binary, doc_tokens bigint, curve bigint")


class _Packer:
    """Fills one sequence after another; holds only the sequence that is not full yet."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.room = capacity, first_id, capacity
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray, total: int) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.room]
            self.open.append((doc_id, start, piece, total))
            start += len(piece)
            self.room -= len(piece)
            if not self.room:
                self._close(self.open)
                self.open, self.room = [], self.capacity

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        left, pieces = self.capacity - self.room, self.open
        while left:
            size = room = 1 << (left.bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, total = pieces[0]
                taken.append((doc_id, start, ids[:room], total))
                pieces = ([(doc_id, start + room, ids[room:], total)] if len(ids) > room else []) + pieces[1:]
                room -= len(taken[-1][2])
            self._close(taken)
            left -= size
        self.open, self.room = [], self.capacity

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=PIECE_COLUMNS)


PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, max_words: int = 400_000) -> DataFrame:
    """Training sequences of at most ``capacity`` ids that hold every id of every document exactly once.

    One row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (ids of the whole document with its end id), ``sequence_id`` and ``offset``
    (ids of the sequence before the piece).  Every sequence is full, except that
    each partition's last ids form sequences whose lengths are powers of two; no
    sequence needs padding.  ``sequence_id`` is unique but leaves gaps.

    A null or empty text is its end id alone.  Repeated rows, equal or null
    ``doc_id`` are packed row by row.  Other columns are ignored; an empty table
    gives no rows.  Copies lie at one place of the curve and are spread over
    partitions by a hash of their id.  Workers remember the ids of about ``max_words``
    words, which costs memory (some 600 bytes each) and saves time.
    """
    encoded = stored(encode_documents(documents, tokenizer, end_id, max_words=max_words), "encoded")
    width = "<u2" if max(text_encoder(tokenizer).vocabulary, end_id + 1) <= 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, ids, total in zip(*(batch.column(i) for i in range(3))):
                packer.add(doc_id.as_py(), np.frombuffer(ids.as_py(), dtype=width), total.as_py())
                if len(packer.rows) >= 1000:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    order = ["curve", F.xxhash64("doc_id"), "doc_id"]
    ranged = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("doc_id", "ids", "doc_tokens").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
