"""Spelling variants against comparing every pair of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import spelling as S


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words, min_length, min_count, factor):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_length).items() if c >= min_count}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) if vs else None for w, vs in beside.items()}
    form = {w: v if v and n[v] >= factor * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(beside[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_forms_equal_comparing_all_pairs(spark, parts):
    rng = random.Random(parts)
    words = [None, "", "\U0001f600\U0001f600é", "a" * 3000, "a" * 2999, "a" * 3000]
    for _ in range(250):
        words += ["".join(rng.choice("aabé") for _ in range(rng.randint(1, 6)))] * rng.choice([1, 1, 2, 5, 30, 400])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that words fall into many ranges
    try:
        rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, id int, n string")
        for settings in [(1, 1, 2), (3, 2, 10)]:
            assert sorted(map(tuple, S.spelling_forms(rows, *settings).collect())) == expected(words, *settings)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equal_beginnings_have_equal_nodes(spark):
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 9)) for i in range(300)})
    rows = spark.createDataFrame(list(enumerate(words)), "id bigint, word string")
    nodes = {r.id: r.nodes for r in S.trie_nodes(rows.repartition(3)).collect()}
    named = {}
    for i, word in enumerate(words):
        assert len(nodes[i]) == len(word) + 1
        for depth, node in enumerate(nodes[i]):
            assert named.setdefault(word[:depth], node) == node
    assert len(set(named.values())) == len(named)


def test_runs_of_letters_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Ça VA, Élan x2Y"), (2, None), (None, "ok"), (3, "")], "doc_id bigint, text string")
    runs = sorted((r.word, r.doc_id) for r in S.letter_runs(docs).collect())
    assert runs == [("ok", None), ("va", 1), ("x", 1), ("y", 1), ("Ça", 1), ("Élan", 1)]
    assert S.spelling_forms(docs.select(F.col("text").alias("word")).filter("false")).count() == 0
    with pytest.raises(ValueError):
        S.spelling_forms(docs.select(F.col("text").alias("word")), factor=1)
