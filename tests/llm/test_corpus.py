"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language_model, lengths, near_copies, packing, pieces, quality, scratch, search, sharding, toxicity, urlfilter
from tallyspark.llm.components import connected_components
from tallyspark.llm.encoding import TextEncoder, tokenizer_file
from tests.compare import assert_matches_sql

# "ids", "n" and "score" clash on purpose with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, ids string, n int, score string"
ODD = [None, "", " \n\t ", "one", "Tie tie TIE", "a" * 5000, "x\x00y \U0001f600 ñandú ▁ <|endoftext|>", "word " * 3000]


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(rng.randint(2, 7))) + rng.choice(["", "", "", ".", ","]) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [prose(i, 30 + 7 * i) for i in range(30)]
    base = prose(99, 300).split()
    for i in range(8):  # near copies: a word or two changed
        copy = list(base)
        copy[20 * i] = copy[5 + 30 * i] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + texts[12:14]
    return [(i, t, None if i % 9 == 0 else f"host{i % 4}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_memory_changes_no_ids(rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [t for _, t, _ in rows] + ["It's 'S DON'T 12th, U.S.A. co-op?! É́a",
                                      "ÀÉÎÕÜ çñß, Straße!? ÿ÷× Œuvre** naïve'l <|endoftext|> e\u0301t\u00e9. \u0130I \u03a3\u03a3", "\u00df" * 300 + "x..."]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    for limit in (5, 400_000):
        encoder = TextEncoder(path, limit)
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == want


def test_packing_holds_every_id_once_without_padding(documents, empty, rows):
    path = tokenizer_file("word_bpe_49k.json")
    pieces_ = packing.pack_documents(documents, path, end_id=2, capacity=256).collect()
    encoder = TextEncoder(path)
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces_ if p.doc_id == doc_id), key=lambda p: p.start)
        ids = encoder.encode([text])[0] + b"\x02\0\0\0"
        assert b"".join(p.ids for p in own) == ids and {p.doc_tokens for p in own} == {len(ids) // 4}
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    sequences = {}
    for p in sorted(pieces_, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_documents(empty, path, end_id=2).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_context_limits_equal_brute_force(documents, empty, rows):
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    sizes = [len(b) // 4 for b in encoder.encode([t for _, t, _ in rows])]
    limits = lengths.context_limits(lengths.length_histogram(documents, tokenizer_file("word_bpe_49k.json")), block=64)
    for r in limits.collect():
        cut = [min(s, r.context_limit) for s in sizes]
        assert (r.tokens_kept, r.tokens_cut) == (sum(cut), sum(sizes) - sum(cut))
        assert r.documents_longer == sum(s > r.context_limit for s in sizes)
        assert r.share_within == pytest.approx(sum(s <= r.context_limit for s in sizes) / len(sizes))
    assert lengths.at_limit(limits, 100).first().tokens_kept == sum(min(s, 100) for s in sizes)
    assert lengths.length_histogram(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_merging_step_by_step_equals_ranking_all_pairs_anew():
    fst = object.__new__(pieces.PieceTransducer)
    fst.scores = {"ab": -1.0, "bc": -2.0, "abc": -3.0, "ca": -1.0, "aa": -4.0, "abca": -5.0, "bb": -2.0}

    def merged(text):
        parts = list(text)
        while True:
            ranked = [(fst.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in fst.scores]
            if not ranked:
                return parts
            i = -max(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    texts = ["".join(t) for n in range(1, 5) for t in itertools.product("abc", repeat=n)]
    for right in texts:
        assert fst._merges_to("", right) == (merged(right) == [right])
        for left in texts[:39]:
            assert fst._merges_to(left, right) == (merged(left + right) == [left, right])


def test_pieces_equal_the_library_and_decode_back(documents, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(documents, path)
    got = {r.doc_id: r for r in encoded.collect()}
    for doc_id, text, _ in rows:
        assert got[doc_id].ids == library.encode(text or "")
        assert got[doc_id].exact == ("▁" not in (text or ""))
    texts = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path).collect()}
    assert all(texts[i] == (t or "").replace("▁", " ") for i, t, _ in rows)


def test_language_model_base_is_exact_and_chances_sum_to_one(documents, empty, rows):
    training = documents.filter("doc_id % 5 != 0")
    tokens = {i: (t or "").encode().lower().split() + [b""] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, v = counts.total(), len(counts)
    scored = language_model.score_documents(documents, training).collect()
    assert len(scored) == len(rows)
    for r in scored:
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert r.score < 0
    # Naming the training texts by a condition gives the same scores.
    again = language_model.score_documents(documents, F.col("doc_id") % 5 != 0).collect()
    assert {tuple(r)[:4] for r in again} == {tuple(r)[:4] for r in scored}
    assert {r.doc_id: (r.base_score, r.score) for r in again} == {r.doc_id: pytest.approx((r.base_score, r.score)) for r in scored}
    # After any context, seen or not, the chances of all bytes sum to one.
    keys, _ = language_model._places([t for i, t, _ in rows if i % 5])
    model = language_model.ByteModel.fit(*language_model._merge([keys], [np.ones(len(keys))]), language_model.count_pairs(training))
    asked, _ = language_model._places([t for i, t, _ in rows if i % 5 == 0] + ["never seen: QX#"])
    contexts = np.unique(asked & ~np.uint64(255))
    chances = 10 ** model.score((contexts[:, None] | np.arange(256, dtype=np.uint64)).ravel())
    assert chances.reshape(-1, 256).sum(axis=1) == pytest.approx(1)
    assert language_model.score_documents(empty, empty).count() == 0
    assert language_model.score_documents(documents, empty).count() == len(rows)


def test_language_model_scores_whole_texts_like_brute_force(documents, rows, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 5000)  # so that texts fall into several blocks
    stream = lambda t: b"\n" * 6 + b" ".join((t or "").encode().lower().split()) + b"\n"
    seen = {}
    for i, t, _ in rows:
        if i % 5:
            s = stream(t)
            for at in range(6, len(s)):
                for order in range(7):
                    seen.setdefault(s[at - order:at], Counter())[s[at]] += 1

    def chance(context: bytes, byte: int, known: dict) -> float:
        if (context, byte) not in known:
            shorter = lambda b: chance(context[1:], b, known) if context else 1 / 256
            if context not in seen:
                known[context, byte] = shorter(byte)
            elif byte in seen[context]:
                known[context, byte] = (seen[context][byte] - 0.5) / seen[context].total()
            else:
                escape = 0.5 * len(seen[context]) / seen[context].total()
                known[context, byte] = escape * shorter(byte) / (1 - sum(map(shorter, seen[context])))
        return known[context, byte]

    known: dict = {}
    got = {r.doc_id: r.score for r in language_model.score_documents(documents, documents.filter("doc_id % 5 != 0")).collect()}
    for i, t, _ in rows:
        s, here, want, weight = stream(t), {}, 0.0, language_model.MEMORY
        for at in range(6, len(s)):
            earlier = here.setdefault(s[at - 6:at], Counter())
            want += math.log10((weight * chance(s[at - 6:at], s[at], known) + earlier[s[at]]) / (weight + earlier.total()))
            earlier[s[at]] += 1
        assert got[i] == pytest.approx(want)


def test_language_model_keeps_contexts_seen_once_in_a_large_corpus(spark):
    rng, rare = random.Random(2), "zqxjkvwyprst"
    filler = " ".join("".join(rng.choices("abcdef", k=10)) for _ in range(300_000))
    table = spark.createDataFrame([(0, rare), (1, filler)], "doc_id bigint, text string")
    score = language_model.score_documents(table.filter("doc_id = 0"), table).first().score
    # One of two texts starts so; each later byte and the end follow a context that was seen once.
    assert score == pytest.approx(math.log10(0.5 / 2) + len(rare) * math.log10(0.5))


def test_language_model_tells_a_text_from_its_shuffled_words(spark):
    text = " ".join(f"{a} {b}" for a, b in [("salt", "pepper"), ("bread", "butter"), ("cup", "saucer"), ("lock", "key")] * 5)
    words = text.split()
    random.Random(1).shuffle(words)
    table = spark.createDataFrame([(0, text), (1, " ".join(words))], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in language_model.score_documents(table, table.filter("doc_id = 0")).collect()}
    assert score[0] > score[1] + 5


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = ["ta", "ko", "mi", "ra", "sen", "lu", "vo", "pi", "ne", "sha"]
    word = lambda: "".join(rng.choice(syllables[:4 + 6 * (rng.random() < 0.3)]) for _ in range(rng.choice([1, 1, 2, 2, 3, 5])))
    subject = lambda: " ".join(rng.choices([word() for _ in range(40)], k=200))  # a text keeps to words of its own
    texts = spark.createDataFrame([(i, subject()) for i in range(400)], "doc_id bigint, text string")
    scored = language_model.score_documents(texts.filter("doc_id < 40"), texts.filter("doc_id >= 40"))
    total = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base


def test_toxicity_finds_sentences_from_document_labels(spark, documents):
    # Made-up insults mark the toxic documents.
    rng, made = random.Random(5), []
    for i in range(600):
        sentences = [prose(1000 + 7 * i + k, 12).replace(".", "") for k in range(6)]
        if i % 4 == 0:
            sentences[rng.randrange(6)] += " " + rng.choice(["blockhead", "nitwit"])
        made.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic").filter("doc_id < 400")
    model = toxicity.train_toxicity(table.drop("toxic"), labels)
    scored = toxicity.score_toxicity(table, model).filter("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in scored]) > 0.95
    for r in scored:
        if r.toxicity >= 0.5 and r.toxic:
            assert any(w in r.text[s.start:s.start + s.length] for s in r.offending for w in ("blockhead", "nitwit"))
    odd = toxicity.score_toxicity(documents, model)
    assert odd.count() == documents.count() and odd.filter("text is null or trim(text) = ''").agg(F.max("toxicity")).first()[0] < 0.01
    assert toxicity.train_toxicity(documents, labels.limit(0)) == {}


def test_length_alone_is_not_toxic():
    # Made-up insult and harmless sentences.
    clean = ["the house is big. we walk home", "rain falls on the hill. birds sing", "tea is warm. the road is long"] * 20
    model = toxicity.fit_sentences(clean + [t + ". you nitwit" for t in clean[:20]], [0] * 60 + [1] * 20)
    scorer = toxicity._Scorer(model)
    long = ". ".join(clean * 200)
    assert len(toxicity.SENTENCE.findall(long)) > 20_000
    assert scorer.text(long) == pytest.approx(scorer.text(clean[0])) and scorer.text(long) < 0.05
    assert scorer.text(long + ". you nitwit") > 0.5


def test_url_rules_match_sql(spark, duck):
    urls = [None, "", "no scheme", "http://", "http://NET", "http://a.net/", "https://x.example.net/en/1?u=http://b.org/fr/", "http://example.net/en",
            "http://example.com/de/x", "http://notexample.com/de/", "http://a.org/fr/#x", "http://a.org?/fr/", "x://y://z.net/", "http://a.net/", "http://É.net//en/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(urlfilter.RULES, "host string, path string, verdict string")
    duck.register("made_up_pages", pages.toPandas())
    sql = urlfilter.PAGE_URL_VERDICTS_SQL.replace("FROM pages", "FROM made_up_pages")
    assert_matches_sql(urlfilter.filter_urls(pages, rules), duck, sql)
    assert urlfilter.filter_urls(pages.limit(0), rules).count() == 0


def test_quality_measures_equal_brute_force(documents, empty, rows):
    got = {r.doc_id: r for r in quality.judge_documents(documents).collect()}
    for doc_id, text, _ in rows:
        text, r = text or "", got[doc_id]
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        spans = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if spans[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or len(repeated) > 0.3 * len(words)) and not (r.base_failed and r.kept)
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality.judge_documents(empty).count() == 0 == quality.keep_good_documents(empty).count()


def test_shards_grow_without_other_moves(documents, empty, rows):
    got = sharding.shard_documents(documents).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r.slot)
        assert r.grown_shard in (r["shard"], 8)
        text = (rows[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert sharding.shard_documents(empty).count() == 0


def test_near_copies_equal_brute_force(documents, empty, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET", 4)  # so that copies are split again and compared in parts
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets[i] = frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1)) if words else None
    alike = lambda a, b: a is not None and b is not None and len(a & b) >= 0.8 * len(a | b)
    classes = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            classes[i] = min([classes[i], *(classes[j] for j, b in sets.items() if alike(a, b))])
    got = {r.doc_id: r for r in near_copies.link_near_copies(documents).collect()}
    for i, a in sets.items():
        links = len({b for b in sets.values() if b != a and alike(a, b)})
        assert (got[i].class_id, got[i].links) == (classes[i], links)
    kept = near_copies.drop_near_copies(documents.unionByName(documents.filter("doc_id in (10, 40)")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values())) and kept.columns == documents.columns
    assert near_copies.link_near_copies(empty).count() == 0 == near_copies.drop_near_copies(empty).count()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 101: 100}


def test_search_equals_brute_force(documents, empty, rows, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "DENSE", 3)
    texts = {i: Counter((t or "").encode().lower().split()) for i, t, _ in rows}
    n, average = len(texts), sum(c.total() for c in texts.values()) / len(texts)
    having = Counter(w for c in texts.values() for w in c)
    queries = documents.select(F.col("doc_id").alias("query_id"), "text")
    got = {}
    for r in sorted(search.search(queries, documents, k=5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for i, asked in texts.items():
        scores = []
        for j, c in texts.items():
            norm = 1.2 * (0.25 + 0.75 * c.total() / average)
            score = sum(math.log(1 + (n - having[w] + 0.5) / (having[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in asked if w in c)
            if score:
                scores.append((-round(score, 4), j))
        want = sorted(scores)[:5]
        assert [s for _, s in got.get(i, [])] == pytest.approx([-s for s, _ in want], abs=2e-3)
    assert search.search(queries, empty).count() == 0 == search.search(queries.limit(0), documents).count()


def test_search_over_many_shards_is_exact_and_keeps_few_rows(spark, documents, rows, monkeypatch):
    found = {}

    def stored(df, name):
        found.setdefault(name, []).append(scratch.stored(df, name))
        return found[name][-1]

    for name, value in {"SHARD": 4, "BLOCK": 2, "DENSE": 40, "QUERIES": 25, "stored": stored}.items():
        monkeypatch.setattr(search, name, value)
    texts = {i: Counter((t or "").encode().lower().split()) for i, t, _ in rows}
    n, average = len(texts), sum(c.total() for c in texts.values()) / len(texts)
    having = Counter(w for c in texts.values() for w in c)
    want = []
    for i, asked in texts.items():
        scores = []
        for j, c in texts.items():
            norm = 1.2 * (0.25 + 0.75 * c.total() / average)
            parts = [math.log(1 + (n - having[w] + 0.5) / (having[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm) for w in asked if w in c]
            if parts:
                scores.append((-round(math.fsum(parts), 4), j))
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:3], 1)]
    got = search.search(documents.select(F.col("doc_id").alias("query_id"), "text"), documents, k=3).collect()
    assert sorted((r.query_id, r["rank"], r.doc_id, r.score) for r in got) == sorted(want)
    assert found["index"][0].count() >= len(rows) / 4 and len(found["found"]) > 1
    assert sum(f.count() for f in found["found"]) <= 3 * len(rows) * documents.rdd.getNumPartitions()


def _join_rows(df) -> list[int]:
    """The numbers of rows that the joins of ``df`` make, measured while it runs without adaptive execution."""
    df.collect()
    nodes, made = [df._jdf.queryExecution().executedPlan()], []
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            made.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return made


def test_search_joins_every_word_once_however_many_shards_have_it(spark, documents, rows, monkeypatch):
    made = []

    def stored(df, name):
        if name == "frequency":
            made.append(_join_rows(df))
        return scratch.stored(df, name)

    monkeypatch.setattr(search, "SHARD", 4)
    monkeypatch.setattr(search, "stored", stored)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        search.search(documents.select(F.col("doc_id").alias("query_id"), "text"), documents)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert made == [[len({w for _, t, _ in rows for w in (t or "").encode().lower().split()})]]


def test_filters_keep_columns_named_like_their_own(spark, rows):
    # Made-up insults mark the toxic documents; the extra columns clash with names that the filters use.
    texts = [prose(i, 60) + (". you nitwit" if i % 4 == 0 else "") for i in range(40)] + [prose(7, 60), None]
    made = [(i if t else None, t, "host", i, "x", 1, "y", 2, None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, source string, toxic int, labelled string, rejected int, extra_id string, "
                                        "first int, toxicity double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id bigint, toxic int")
    good = quality.keep_good_documents(table)
    assert good.columns == table.columns and {r.toxic for r in good.collect()} == set(range(41))  # the null text has no words
    clean = toxicity.drop_toxic_documents(table, labels)
    assert clean.columns == table.columns and {r.toxic for r in clean.collect()} == {i for i in range(42) if i % 4 or i == 40}
    unique = near_copies.drop_near_copies(table)
    assert unique.columns == table.columns and {r.toxic for r in unique.collect()} == {i for i in range(42) if i != 40}
