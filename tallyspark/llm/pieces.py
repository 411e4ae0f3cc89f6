"""SentencePiece encoding and decoding as shortest paths through a weighted finite-state transducer.

A model file compiles into a transducer: the normaliser turns blanks into a mark,
each piece is a chain of character arcs from and to the start state that emits the piece's id, and byte
arcs stand in for characters that no piece covers.  Composed with a text it gives
a lattice whose shortest path in the tropical semiring is the encoding.

For a unigram model an arc costs the piece's negative score.  A merge-built (BPE)
model has no path weights of its own; there the arcs remember the piece before and
a pair costs nothing when merging its joined text gives back just that pair, else infinity.
Exactly one path is then finite, and it is the one that merging finds.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

MARK = "▁"
#: Words with the marks before them, and marks at the end of a text.
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words up to this length take one search for their path.
SHORT_WORD = 32
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialized protocol-buffer message."""
    at, size = 0, len(data)

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < size:
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            length = varint() if kind == 2 else 4 if kind == 5 else 8
            yield tag >> 3, data[at:at + length]
            at += length


class PieceTransducer:
    """Compiled model; ``encode`` and ``decode`` work on whole texts.

    A text is cut where no piece can cross, such as before a mark that follows
    another character, and the paths of recent parts are remembered (about ``max_words``).
    """

    def __init__(self, path: str, max_words: int = 400_000):
        with open(path, "rb") as file:
            model = list(_fields(file.read()))
        trainer = dict(f for n, v in model if n == 2 for f in _fields(v))
        normaliser = dict(f for n, v in model if n == 3 for f in _fields(v))
        if normaliser.get(2):
            raise ValueError("only models whose normaliser rewrites nothing but blanks are supported")
        self.kind = trainer.get(3, UNIGRAM)
        self.prefix, self.squeeze = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self.texts: list[str] = []
        self.kinds: list[int] = []
        self.arcs: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        for number, value in model:
            if number != 1:
                continue
            piece = dict(_fields(value))
            text, kind, index = piece[1].decode("utf-8"), piece.get(3, NORMAL), len(self.texts)
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            self.texts.append(text)
            self.kinds.append(kind)
            if kind in (NORMAL, USER):
                self.arcs[text] = (index, score)
            elif kind == BYTE:
                self.bytes[int(text[3:5], 16)] = index
            elif kind == UNKNOWN:
                self.unknown = index
        #: What each id adds to a decoded text.
        self.raw = [bytes([int(t[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else
                    (" ⁇ " if k == UNKNOWN else t).encode("utf-8") for t, k in zip(self.texts, self.kinds)]
        self.longest = max(map(len, self.arcs), default=1)
        self.scores = {t: s for t, (_, s) in self.arcs.items()}
        #: Length of the longest piece that begins with these three characters.
        self.reach: dict[str, int] = {}
        for text in self.arcs:
            self.reach[text[:3]] = max(self.reach.get(text[:3], 0), len(text))
        self.neighbours = {t[k:k + 2] for t in self.arcs for k in range(len(t) - 1)}
        self.worst = min((s for _, s in self.arcs.values()), default=0.0) - 10
        self.crossing = any(MARK in t.lstrip(MARK) for t in self.arcs)
        self.max_words = max_words
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def normalise(self, text: str) -> str:
        """Blanks become marks; runs of blanks shrink and one leads the text if the model says so."""
        if self.squeeze:
            text = " ".join(filter(None, text.split(" ")))
        return (MARK if self.prefix and text else "") + text.replace(" ", MARK)

    def _merges_to(self, left: str, right: str) -> bool:
        parts, scores, none, border = list(left + right), self.scores, float("-inf"), len(left)
        ranks = [scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = max(ranks)
            if best == none:
                break
            i = ranks.index(best)
            if i == border - 1:
                return False  # a piece across the two
            border -= i < border
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = scores.get(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = scores.get(parts[i] + parts[i + 1], none)
        return parts == ([left, right] if left else [right])

    def _stands(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from single characters ends in just these two pieces (or one, if ``left`` is empty)."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            self.pairs[key] = self._merges_to(left, right)
        return self.pairs[key]

    def _merged_path(self, text: str) -> list[str]:
        """The only finite path of a merge-built model, as pieces.

        All its arcs cost nothing, so the first complete path is the shortest one.
        Longer pieces are tried first; states from which no path leads on are not entered again.
        """
        path, dead = [], set()
        arcs, pairs, stands, reach, end = self.arcs, self.pairs, self._stands, self.reach, len(text)
        at, before, size = 0, "", end
        while at < end:
            size = min(size, reach.get(text[at:at + 3], 2), end - at)
            while size:
                piece = text[at:at + size]
                if piece in arcs and (not dead or (at + size, piece) not in dead):
                    fits = pairs.get((before, piece))
                    if fits is None:
                        fits = stands("", piece) and stands(before, piece)
                    if fits:
                        break
                size -= 1
            if not size and text[at] not in arcs:
                size = 1  # goes out as bytes
            if size:
                before = text[at:at + size]
                path.append(before)
                at, size = at + size, end
            else:
                dead.add((at, before))
                size = len(path.pop()) - 1
                at, before = at - size - 1, path[-1] if path else ""
        return path

    def _lightest_path(self, text: str) -> list[str]:
        """The path of least cost under a unigram model, as pieces."""
        best = [(0.0, 0)] + [(float("inf"), 0)] * len(text)
        for start in range(len(text)):
            cost = best[start][0]
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                arc = self.arcs.get(text[start:end])
                weight = -arc[1] if arc else -self.worst if end == start + 1 else None
                if weight is not None and cost + weight < best[end][0]:
                    best[end] = (cost + weight, start)
        path, end = [], len(text)
        while end:
            path.append(text[best[end][1]:end])
            end = best[end][1]
        return path[::-1]

    def _shortest(self, text: str) -> list[int]:
        """Ids on the shortest path through the lattice of ``text``."""
        ids: list[int] = []
        for piece in self._merged_path(text) if self.kind == BPE else self._lightest_path(text):
            if piece in self.arcs:
                ids.append(self.arcs[piece][0])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            elif not ids or ids[-1] != self.unknown:  # neighbouring unknown characters are one unknown piece
                ids.append(self.unknown)
        return ids

    def _word(self, word: str) -> list[int]:
        """Ids of a word, remembered; a long word is cut wherever no piece has its two neighbouring characters."""
        if word not in self.known:
            if len(word) <= SHORT_WORD:
                self.known[word] = self._shortest(word)
                return self.known[word]
            ids, start = [], 0
            for end in range(1, len(word) + 1):
                if end == len(word) or word[end - 1:end + 1] not in self.neighbours:
                    part = word[start:end]
                    if part not in self.known:
                        self.known[part] = self._shortest(part)
                    ids += self.known[part]
                    start = end
            self.known[word] = ids
        return self.known[word]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        text = self.normalise(text)
        if self.crossing or not text:
            return self._word(text) if text else []
        if len(self.known) > self.max_words:
            self.known = {}
        ids: list[int] = []
        known = self.known
        for word in WORDS.findall(text):
            found = known.get(word)
            ids.extend(self._word(word) if found is None else found)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids: pieces and bytes put together, marks back to blanks, without the leading blank."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """The worker process's transducer for a model file."""
    return PieceTransducer(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text, their number and whether they decode to the text again (``exact``).

    ``exact`` is false where the normaliser loses something, such as doubled blanks
    under a model that squeezes them.  A null text is empty and has no ids.  Every
    row is encoded, repeated ones too; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [fst.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([fst.decode(x) == t for x, t in zip(ids, texts)])], names=["doc_id", "ids", "n_ids", "exact"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids array<int>, n_ids bigint, exact boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = transducer(model)
        for batch in batches:
            texts = [fst.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(decode, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all documents under a 32,000-piece model with byte fallback."""
    return encode_pieces(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
