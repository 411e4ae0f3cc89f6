"""Product review text: tokens, term counts, TF-IDF, naive Bayes rating models and text profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import evaluation, stats, text
from tallyspark.operators.features import split_by_key
from tallyspark.session import default_store
from tallyspark.sources.sinks import staged, write_outbox
from tallyspark.sources.tables import read_table


def reviews(spark: SparkSession, root: str, rated: bool = False) -> DataFrame:
    """Orders with review text (and a rating when ``rated``)."""
    orders = read_table(spark, root, "trade_order").filter(F.col("review_text").isNotNull())
    if rated:
        orders = orders.filter(F.col("rating").isNotNull())
    return orders.select("order_no", "rating", "review_text")


def review_tokens(spark: SparkSession, root: str, stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    """Tokens of each review after removing punctuation and stop words, case kept."""
    docs = reviews(spark, root)
    return docs.select("order_no", F.posexplode(text.clean_tokens(F.col("review_text"), stop_words)).alias("pos", "token")).select(
        "order_no", F.col("pos").cast("int"), "token")


def review_bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per review with the default lower-case word analyser."""
    return text.bag_of_words(reviews(spark, root), "order_no", "review_text")


def review_corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, vocabulary, non-zeros and density of the review term matrix."""
    docs = reviews(spark, root)
    bag = text.bag_of_words(docs, "order_no", "review_text")
    counts = bag.agg(F.count_distinct("term").alias("vocabulary"), F.count(F.lit(1)).alias("nonzeros"))
    n = docs.select(F.count(F.lit(1))).scalar()
    return counts.select(
        n.alias("documents"), "vocabulary", "nonzeros",
        F.when((n > 0) & (F.col("vocabulary") > 0), F.col("nonzeros") / (n * F.col("vocabulary"))).alias("density"))


def _stored_bag(docs: DataFrame) -> DataFrame:
    """Term counts of the reviews, stored: the models read them several times and the texts once."""
    return staged(text.bag_of_words(docs, "order_no", "review_text"), "review-terms")


def review_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed TF-IDF weights per review and term, normalised per review."""
    docs = reviews(spark, root)
    bag = _stored_bag(docs)
    n = docs.select(F.count(F.lit(1))).scalar()
    return text.tf_idf(bag, "order_no", staged(text.idf_table(bag, "order_no", n), "review-idf"))


def review_length_profile(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Review length statistics per rating and a shared-edge histogram of lengths per rating."""
    docs = reviews(spark, root, rated=True).select("rating", F.char_length("review_text").cast("double").alias("length"))
    summary = docs.groupBy("rating").agg(
        F.count(F.lit(1)).alias("count"), F.avg("length").alias("mean"), F.min("length").alias("min"),
        F.max("length").alias("max"))
    stats_rows = summary.select(F.lit("stats").alias("kind"), "rating", F.lit(None).cast("int").alias("bin"),
                                F.col("count").cast("bigint"), "mean", "min", "max")
    hist = stats.histogram(docs, "length", bins, "rating", shared_range=True)
    bin_rows = hist.select(F.lit("bin").alias("kind"), "rating", "bin", "count", F.lit(None).cast("double").alias("mean"),
                           F.col("lower").alias("min"), F.col("upper").alias("max"))
    return stats_rows.unionByName(bin_rows)


def review_text_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count and most frequent review text per rating (ties to the smallest text)."""
    per_text = reviews(spark, root, rated=True).groupBy("rating", "review_text").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("rating").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("review_text", F.struct(-F.col("n"), F.col("review_text"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"))


def review_naive_bayes(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over review term counts, predicting the rating of each training review."""
    docs = reviews(spark, root, rated=True)
    bag, labels = _stored_bag(docs), staged(docs.select("order_no", "rating"), "review-ratings")
    model = text.fit_naive_bayes(bag, labels, "order_no", "rating", "count", alpha)
    pred = text.predict_naive_bayes(bag, labels, "order_no", "rating", model, "count", alpha)
    return labels.join(pred, "order_no", "inner").select("order_no", "rating", F.col("predicted").cast("int"))


def rating_classifier(docs: DataFrame, test_size: float = 0.3, seed: int = 101, alpha: float = 1.0) -> DataFrame:
    """Split reviews, fit term counts -> TF-IDF -> naive Bayes on training rows, predict the test rows.

    Document frequencies, the vocabulary and class statistics come from training
    rows only; test terms outside the training vocabulary are ignored.
    """
    part = lambda rows, side: split_by_key(rows, "order_no", test_size, seed).filter(F.col("split") == side).drop("split")
    bag, ratings = _stored_bag(docs), staged(docs.select("order_no", "rating"), "review-ratings")
    train, test = part(ratings, "train"), part(ratings, "test")
    train_bag = part(bag, "train")
    idf = text.idf_table(train_bag, "order_no", train.select(F.count(F.lit(1))).scalar())
    train_w = text.tf_idf(train_bag, "order_no", idf)
    test_w = text.tf_idf(part(bag, "test"), "order_no", idf)
    labels = train.select("order_no", "rating")
    model = text.fit_naive_bayes(train_w, labels, "order_no", "rating", "weight", alpha)
    pred = text.predict_naive_bayes(test_w, test.select("order_no"), "order_no", "rating", model, "weight", alpha)
    return test.join(pred, "order_no", "inner").select(
        "order_no", F.col("rating").cast("int").alias("actual"), F.col("predicted").cast("int"))


def review_rating_classifier(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Train on part of the reviews, predict the rest, and store the test classification report."""
    pred = rating_classifier(reviews(spark, root, rated=True)).checkpoint()
    write_outbox(evaluation.classification_report(pred), store or default_store(spark, root, "reports", "review_rating_report"))
    return pred


# ---------------------------------------------------------------- the same results as DuckDB SQL

_STOP = ", ".join(f"'{w}'" for w in text.DEFAULT_STOP_WORDS)

REVIEW_TOKENS_SQL = f"""
WITH t AS (
  SELECT order_no,
         list_filter(regexp_split_to_array(regexp_replace(review_text, '[!-/:-@\\[-`{{-~]', '', 'g'), '\\s+'),
                     lambda t: t <> '' AND lower(t) NOT IN ({_STOP})) AS toks
  FROM trade_order WHERE review_text IS NOT NULL
)
SELECT order_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT order_no, toks, unnest(range(1, len(toks) + 1)) AS pos FROM t) x
"""

REVIEW_BAG_OF_WORDS_SQL = """
SELECT order_no, term, count(*) AS count
FROM (SELECT order_no, unnest(regexp_extract_all(lower(review_text), '[\\p{L}\\p{N}_]{2,}')) AS term
      FROM trade_order WHERE review_text IS NOT NULL) t
GROUP BY order_no, term
"""

REVIEW_CORPUS_STATS_SQL = f"""
WITH b AS ({REVIEW_BAG_OF_WORDS_SQL}),
n AS (SELECT count(*) AS documents FROM trade_order WHERE review_text IS NOT NULL)
SELECT documents, (SELECT count(DISTINCT term) FROM b) AS vocabulary, (SELECT count(*) FROM b) AS nonzeros,
       CASE WHEN documents > 0 AND (SELECT count(DISTINCT term) FROM b) > 0
            THEN (SELECT count(*) FROM b) / (documents * (SELECT count(DISTINCT term) FROM b)) END AS density
FROM n
"""

REVIEW_TF_IDF_SQL = f"""
WITH b AS ({REVIEW_BAG_OF_WORDS_SQL}),
n AS (SELECT count(*) AS n FROM trade_order WHERE review_text IS NOT NULL),
d AS (SELECT term, count(*) AS df FROM b GROUP BY term),
r AS (SELECT order_no, term, count * (ln((1 + n) / (1 + df)) + 1) AS raw FROM b JOIN d USING (term), n)
SELECT order_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY order_no)) AS weight FROM r
"""

REVIEW_TEXT_DESCRIBE_SQL = """
WITH t AS (SELECT rating, review_text, count(*) AS n FROM trade_order
           WHERE review_text IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)
SELECT rating, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique, arg_min(review_text, (-n, review_text)) AS top,
       CAST(max(n) AS BIGINT) AS freq
FROM t GROUP BY rating
"""
