"""Text operators on long (document, term, weight) tables.

Tokenising runs inside the row with built-in regex functions.  Document
frequencies shuffle by term and per-document norms by document; a term common
to most documents is a hot key of the frequency join, which adaptive execution
either broadcasts (the vocabulary table is one row per term) or splits as a
skewed partition.  Naive Bayes scores are a join of the document terms with
the term-class table restricted to pairs that occur, plus per-class constants,
so no document x vocabulary matrix is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed before splitting: all ASCII punctuation.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
# Terms of the default analyser: runs of two or more letters, digits or underscores.
WORD_TERM = r"[\p{L}\p{N}_]{2,}"
DEFAULT_STOP_WORDS = ("the", "a", "an", "and", "is", "it", "was", "to", "for", "my", "this", "with", "not", "very")


def clean_tokens(text: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Delete ASCII punctuation, split on white space, drop empty pieces and stop words (any case).

    Tokens keep their case, accents and emoji.
    """
    stop = F.array(*[F.lit(w.lower()) for w in stop_words])
    pieces = F.split(F.regexp_replace(text, ASCII_PUNCTUATION, ""), r"\s+")
    return F.filter(pieces, lambda t: (t != "") & ~F.array_contains(stop, F.lower(t)))


def word_terms(text: Column) -> Column:
    """Lower-cased terms of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TERM), F.lit(0))


def bag_of_words(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, term, count) for every term occurring in a document."""
    terms = docs.select(doc_id, F.explode(word_terms(F.col(text))).alias("term"))
    return terms.groupBy(doc_id, "term").agg(F.count(F.lit(1)).alias("count"))


def idf_table(bag: DataFrame, doc_id: str, n_docs: Column) -> DataFrame:
    """Smoothed inverse document frequency ``ln((1 + n) / (1 + df)) + 1`` per term."""
    df = bag.groupBy("term").agg(F.count(doc_id).alias("df"))
    return df.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tf_idf(bag: DataFrame, doc_id: str, idf: DataFrame) -> DataFrame:
    """L2-normalised ``count x idf`` per (doc, term); terms without an idf are ignored."""
    raw = bag.join(idf, "term", "inner").select(doc_id, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norms = raw.groupBy(doc_id).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, doc_id, "inner").select(doc_id, "term", (F.col("raw") / F.col("norm")).alias("weight"))


def fit_naive_bayes(features: DataFrame, labels: DataFrame, doc_id: str, label: str, value: str,
                    alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes: returns (term-class table, class table).

    ``features`` is (doc, term, value); ``labels`` is (doc, label) for every
    training document, including those without terms.  The term-class table
    holds ``log(s + alpha) - log(alpha)`` for the (term, class) pairs that occur;
    the class table holds the log prior and ``log(total + alpha * V)``.
    """
    labelled = features.join(labels, doc_id, "inner")
    sums = labelled.groupBy("term", label).agg(F.sum(value).alias("s"))
    vocab = sums.select(F.count_distinct("term")).scalar()
    totals = sums.groupBy(label).agg(F.sum("s").alias("total"))
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    n_docs = labels.select(F.count(F.lit(1))).scalar()
    classes = counts.join(totals, label, "left").select(
        label, (F.log(F.col("n")) - F.log(n_docs.cast("double"))).alias("log_prior"),
        F.log(F.coalesce(F.col("total"), F.lit(0.0)) + F.lit(alpha) * vocab).alias("log_den"),
    )
    terms = sums.select("term", label, (F.log(F.col("s") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("log_num"))
    return terms, classes


def predict_naive_bayes(features: DataFrame, docs: DataFrame, doc_id: str, label: str,
                        model: tuple[DataFrame, DataFrame], value: str, alpha: float = 1.0) -> DataFrame:
    """Most probable class per document (ties to the smaller class); unseen terms are ignored."""
    terms, classes = model
    known = features.join(terms.select("term").distinct(), "term", "left_semi")
    mass = known.groupBy(doc_id).agg(F.sum(value).alias("mass"))
    sparse = known.join(terms, "term", "inner").groupBy(doc_id, label).agg(
        F.sum(F.col(value) * F.col("log_num")).alias("sparse"))
    class_list = classes.select(F.collect_list(F.struct(label, "log_prior", "log_den")).alias("c")).scalar()
    per_class = docs.select(doc_id).join(mass, doc_id, "left").select(
        doc_id, F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass"), F.explode(class_list).alias("c"))
    per_class = per_class.select(doc_id, "mass", F.col(f"c.{label}").alias(label), "c.log_prior", "c.log_den")
    scored = per_class.join(sparse, [doc_id, label], "left").select(
        doc_id, label,
        (F.col("log_prior") + F.col("mass") * F.lit(math.log(alpha)) - F.col("mass") * F.col("log_den")
         + F.coalesce(F.col("sparse"), F.lit(0.0))).alias("score"))
    return scored.groupBy(doc_id).agg(
        F.max_by(label, F.struct(F.col("score"), -F.col(label))).alias("predicted"))
