"""Review text jobs against DuckDB SQL and brute-force model checks."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import text
from tallyspark.plans import reviews as R
from tests.compare import assert_matches_sql

CASES = [
    (R.review_tokens, R.REVIEW_TOKENS_SQL),
    (R.review_bag_of_words, R.REVIEW_BAG_OF_WORDS_SQL),
    (R.review_corpus_stats, R.REVIEW_CORPUS_STATS_SQL),
    (R.review_tf_idf, R.REVIEW_TF_IDF_SQL),
    (R.review_text_describe, R.REVIEW_TEXT_DESCRIBE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, root, duck, query, sql):
    assert_matches_sql(query(spark, root), duck, sql)


def test_tokens_keep_case_and_drop_stop_words(spark):
    df = spark.createDataFrame([("o1", "The Cat, the HAT!  and  café ❤"), ("o2", "the a AN and")], "id string, t string")
    rows = df.select("id", text.clean_tokens(F.col("t")).alias("k")).collect()
    assert {r.id: r.k for r in rows} == {"o1": ["Cat", "HAT", "café", "❤"], "o2": []}


def test_tf_idf_rows_have_unit_length(spark, root):
    norms = R.review_tf_idf(spark, root).groupBy("order_no").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n"))
    assert all(abs(r.n - 1) < 1e-9 for r in norms.collect())


def _brute_force_nb(docs, alpha=1.0):
    bags = {d: Counter(re.findall(r"(?:[^\W]|_){2,}", t.lower())) for d, t, _ in docs}
    labels = {d: y for d, _, y in docs}
    classes = sorted(set(labels.values()))
    vocab = sorted({w for b in bags.values() for w in b})
    sums = {c: Counter() for c in classes}
    for d, b in bags.items():
        sums[labels[d]].update(b)
    n = len(docs)
    prior = {c: math.log(sum(1 for y in labels.values() if y == c) / n) for c in classes}
    den = {c: math.log(sum(sums[c].values()) + alpha * len(vocab)) for c in classes}
    out = {}
    for d, b in bags.items():
        scores = {c: prior[c] + sum(k * (math.log(sums[c][w] + alpha) - den[c]) for w, k in b.items()) for c in classes}
        best = max(scores.values())
        out[d] = min(c for c in classes if scores[c] >= best - 1e-9)
    return out


def test_naive_bayes_matches_brute_force(spark, root):
    docs = [(r.order_no, r.review_text, r.rating) for r in R.reviews(spark, root, rated=True).collect()]
    want = _brute_force_nb(docs)
    got = {r.order_no: r.predicted for r in R.review_naive_bayes(spark, root).collect()}
    assert got == want


def test_rating_classifier_beats_majority_baseline(spark, root):
    pred = R.rating_classifier(R.reviews(spark, root, rated=True))
    rows = pred.collect()
    accuracy = sum(r.actual == r.predicted for r in rows) / len(rows)
    from tallyspark.operators.features import split_by_key
    split = split_by_key(R.reviews(spark, root, rated=True), "order_no", 0.3, 101)
    train = Counter(r.rating for r in split.filter("split = 'train'").collect())
    majority = train.most_common(1)[0][0]
    baseline = sum(r.actual == majority for r in rows) / len(rows)
    assert accuracy > baseline


def test_length_profile_bins_cover_every_review(spark, root):
    rows = R.review_length_profile(spark, root).collect()
    stats = {r.rating: r["count"] for r in rows if r.kind == "stats"}
    bins = Counter()
    for r in rows:
        if r.kind == "bin":
            bins[r.rating] += r["count"]
    assert stats == dict(bins) and all(sum(1 for r in rows if r.kind == "bin" and r.rating == k) == 50 for k in stats)
