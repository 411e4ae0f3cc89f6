"""Toxicity of documents and of their sentences, learned from document labels alone.

A document is a bag of sentences and counts as toxic when at least one of them
is.  Sentence probabilities are combined by noisy-or, ``1 - (1 - b) * prod(1 - p)``,
and the sentence model is trained through that formula from document labels, so it
can afterwards point to the sentences that made a document toxic.  The base rate
``b`` counts once a document, and a sentence without telling words has ``p = 0``:
harmless text stays harmless at any length.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
FEATURE_BITS = 22
#: Log-odds of a sentence without any telling word.
INTERCEPT = -8.0
#: Weight that the words of a sentence must exceed to add anything, so that traces of weight don't add up over a long text.
TELLING = 2.0
#: Log probability of being clean at that weight; only what a sentence has beyond it counts.
CLEAN = -math.log1p(math.exp(INTERCEPT + TELLING))
#: Probability that a document with words is toxic though no sentence tells.
BASE_RATE = 0.01
#: Least number of toxic training documents in which a feature must occur.
SUPPORT = 3
ROUNDS = 80


def _features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word itself and its first two to six letters."""
    parts = ["=" + word] + [word[:k] for k in range(2, min(len(word), 7))]
    return [zlib.crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts]


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all sentences end to end, features per sentence and sentences per document."""
    known: dict[str, list[int]] = {}
    features, per_sentence, per_document = array("I"), array("I"), array("I")
    for text in texts:
        sentences = 0
        for sentence in SENTENCE.findall(text.lower()):
            found = set()
            for word in WORD.findall(sentence):
                if word not in known:
                    known[word] = _features(word)
                found.update(known[word])
            if found:
                features.extend(sorted(found))
                per_sentence.append(len(found))
                sentences += 1
        per_document.append(sentences)
    return tuple(np.frombuffer(x, dtype=np.uint32) if x else np.zeros(0, np.uint32) for x in (features, per_sentence, per_document))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def fit_sentences(texts: list[str], toxic: list[int], block: int = 1_000_000) -> dict[int, float]:
    """Feature weights that maximise the documents' likelihood under noisy-or, with an L1 penalty.

    Full-batch ascent with one adaptive step size per feature.  Sentences that add
    nothing yet take part in the slope, else none could become telling.  Without
    toxic documents no feature has support and all weights are zero.  Documents are
    gone through in blocks of about ``block`` features, which bounds the memory needed.
    """
    features, per_sentence, per_document = _bags(texts)
    y = np.array(toxic, dtype=np.float64)[per_document > 0]
    per_document = per_document[per_document > 0]
    if not len(y):
        return {}
    support = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    ends = np.cumsum(np.add.reduceat(per_sentence, _starts(per_document)), dtype=np.int64)
    for end, start in zip(ends[y == 1], np.concatenate([[0], ends[:-1]])[y == 1]):
        support[np.unique(features[start:end])] += 1
    names = np.flatnonzero(support >= SUPPORT)
    # Features without support keep a weight of zero, so they, and sentences and documents with no others, can go.
    kept = support[features] >= SUPPORT
    f = np.searchsorted(names, features[kept]).astype(np.int32)
    penalty = 0.001 * y.sum()
    per_sentence = np.add.reduceat(kept, _starts(per_sentence), dtype=np.int64)
    per_document = np.add.reduceat(per_sentence > 0, _starts(per_document), dtype=np.int64)
    y, per_document, per_sentence = y[per_document > 0], per_document[per_document > 0], per_sentence[per_sentence > 0]
    if not len(y):
        return {}
    ends = np.cumsum(np.add.reduceat(per_sentence, _starts(per_document)))
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(block, ends[-1], block)), len(y)))
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    for _ in range(ROUNDS):
        gradient, document, sentence, feature = np.zeros(len(names)), 0, 0, 0
        for cut in cuts[cuts > 0]:
            documents = per_document[document:cut]
            sentences = per_sentence[sentence:sentence + documents.sum()]
            own = f[feature:feature + sentences.sum()]
            z = INTERCEPT + np.maximum(np.add.reduceat(weights[own], _starts(sentences)), 0)
            clean = np.minimum(-np.logaddexp(0, z) - CLEAN, 0)
            clean = math.log1p(-BASE_RATE) + np.add.reduceat(clean, _starts(documents))  # log of (1 - b) * prod(1 - p)
            p = np.clip(-np.expm1(clean), 1e-9, 1 - 1e-12)
            slope = np.repeat(np.where(y[document:cut] == 1, (1 - p) / p, -1.0), documents) / (1 + np.exp(-z))
            gradient += np.bincount(own, weights=np.repeat(slope, sentences), minlength=len(names))
            document, sentence, feature = cut, sentence + len(sentences), feature + len(own)
        squares += gradient ** 2
        step = 0.5 / np.sqrt(squares)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
    found = weights != 0
    return dict(zip(names[found].tolist(), weights[found].tolist()))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 3000) -> dict[int, float]:
    """Fit the sentence model on at most ``per_label`` toxic and twice as many clean labelled documents.

    The documents are those with the smallest hashes of their ids, so the choice
    is repeatable.  Labels other than 0 and 1 and null texts are passed over.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), "toxic")
    pick = lambda toxic, n: known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("labelled"), "labelled").limit(n)
    chosen = pick(1, per_label).unionByName(pick(0, 2 * per_label)).dropDuplicates(["labelled"])
    texts = documents.select("doc_id", "text")
    rows = texts.join(chosen, F.col("doc_id") == F.col("labelled")).select(
        "doc_id", F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic")).dropna()

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([*batches, pd.DataFrame({"doc_id": [], "text": [], "toxic": []})])
        sample = sample.sort_values(["doc_id", "text"])
        weights = fit_sentences(sample["text"].tolist(), sample["toxic"].tolist())
        yield pd.DataFrame({"feature": list(weights), "weight": list(weights.values())})

    model = rows.repartition(1).mapInPandas(fit, "feature bigint, weight double")
    return {r["feature"]: r["weight"] for r in model.collect()}


class _Scorer:
    """Scores texts with a fitted model; remembers the weights of the words it has met."""

    def __init__(self, model: dict[int, float], max_words: int = 200_000):
        self.model, self.max_words, self.words = model, max_words, {}

    def sentence(self, sentence: str) -> float:
        """Log of the probability that a lower-case sentence is clean; zero without telling words."""
        found = set(WORD.findall(sentence))
        if not found:
            return 0.0
        for word in [w for w in found if w not in self.words]:
            self.words[word] = sum(self.model.get(f, 0.0) for f in _features(word))
        telling = sum(map(self.words.__getitem__, found))
        return -math.log1p(math.exp(min(INTERCEPT + telling, 500.0))) - CLEAN if telling > TELLING else 0.0

    def text(self, text: str | None) -> float:
        if len(self.words) > self.max_words:
            self.words = {}
        text = (text or "").lower()
        if not WORD.search(text):
            return 0.0
        return -math.expm1(math.log1p(-BASE_RATE) + sum(map(self.sentence, SENTENCE.findall(text))))

    def offending(self, text: str) -> list[dict]:
        """Place, length and probability of each sentence that is more likely toxic than not, else of the worst one."""
        spans = [(m.start(), len(m[0]), float(-np.expm1(self.sentence(m[0].lower())))) for m in SENTENCE.finditer(text)]
        worst = max((s[2] for s in spans), default=0)
        return [{"start": a, "length": n, "score": p} for a, n, p in spans if p >= min(0.5, worst)]


def score_toxicity(documents: DataFrame, model: dict[int, float]) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``offending`` sentences (start, length, score) of toxic ones.

    Whole texts are scored; a text without words scores 0.  Every row and column
    is kept, repeated rows included; a column already named ``toxicity`` or
    ``offending`` is replaced.
    """

    @F.pandas_udf("struct<toxicity double, offending array<struct<start int, length int, score double>>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(model)
        for texts in batches:
            scores = [scorer.text(t) for t in texts]
            spans = [scorer.offending(t) if s >= 0.5 else [] for s, t in zip(scores, texts)]
            yield pd.DataFrame({"toxicity": scores, "offending": spans})

    found = documents.select("*", score(F.col("text").cast("string")).alias("__scored"))
    return found.withColumns({"toxicity": F.col("__scored.toxicity"), "offending": F.col("__scored.offending")}).drop("__scored")


def held_out_fold(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the held-out one of ``folds`` folds, by a checksum of its id; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def drop_toxic_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold`` under a model trained on their labels."""
    model = train_toxicity(documents, labels)
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the model never sees the labels of the held-out fifth."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_toxicity(documents, labels.filter(~held_out_fold(F.col("doc_id"), 5)))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out_fold(F.col("doc_id"), 5).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")
