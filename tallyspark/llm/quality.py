"""Quality rules for documents, with the tolerance of each host set by how often its documents break them.

Every document is measured and checked against fixed rules.  The share of a
host's documents that break rules is shrunk towards the share of all hosts by a
beta prior fitted to the hosts themselves, so a host seen a few times is judged
mostly as an average one.  Hosts whose shrunk share is low are trusted: one broken rule is
forgiven there.  A document that breaks no rule is kept whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.scratch import small, stored
from tallyspark.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: A host is trusted up to this shrunk share of documents that break rules.
TRUSTED_SHARE = 0.02

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _length_without(text: Column, letters: str) -> Column:
    return F.length(F.translate(text, letters, "")).cast("bigint")


def _measured(documents: DataFrame) -> DataFrame:
    """``documents`` as a column ``row``, with a column ``m`` holding the measures of its text.

    Built in steps: each step's arrays are columns of their own, so the lambda
    functions of the next step index them instead of computing them again.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    df = documents.select(F.struct("*").alias("row")).withColumn("text", text)
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select(
        "row", F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.translate("text", WHITE_SPACE, "").alias("solid"))
    count = F.size("words")
    spans = F.when(count >= WINDOW, F.transform(F.sequence(F.lit(1), count - (WINDOW - 1)),
                                                lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    chars = F.length("solid").cast("bigint")
    df = df.select(
        "row", count.cast("bigint").alias("n_words"), chars.alias("word_chars"),
        (chars - _length_without(F.col("solid"), SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), (chars - _length_without(F.col("solid"), CAPITALS)).alias("n_capitals"),
        spans.alias("spans"))
    # Only texts that repeat a span need its places: sort spans with their places, keep those with an equal neighbour.
    placed = F.sort_array(F.transform("spans", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("spans")) < F.size("spans"), placed)).drop("spans")
    same = lambda x, j: F.coalesce(F.get("placed", j)["h"] == x["h"], F.lit(False))
    twice = F.filter("placed", lambda x, j: same(x, j - 1) | same(x, j + 1))
    df = df.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("placed")
    covered = F.transform("places", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("places", j + 1) - p, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint")
    df = df.withColumn("n_repeat_words", repeated)
    n = F.col("n_words")
    base = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    broken = [10 * F.col("n_symbols") > n, 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
              2 * F.col("n_capitals") > F.col("word_chars"), (F.col("word_chars") > 20 * n) | (F.col("word_chars") < 2 * n)]
    return df.select("row", F.struct(*MEASURES, base.alias("base_failed"),
                                     sum((b.cast("int") for b in broken), F.lit(0)).alias("n_broken")).alias("m"))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Per host (``source``): documents, those that break a rule, the shrunk share and whether the host is trusted.

    Expects columns ``source``, ``base_failed`` and ``n_broken``.  The beta prior has the mean and
    variance of the hosts' own shares (each host counts once).  With one host, or hosts that do not differ, the prior
    is worth as many documents as the average host has.  A null host is a host of its own.
    """
    bad = F.sum((F.col("base_failed") | (F.col("n_broken") > 0)).cast("bigint"))
    hosts = measured.groupBy("source").agg(F.count(F.lit(1)).alias("host_documents"), bad.alias("host_broken"))
    share = F.col("host_broken") / F.col("host_documents")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("variance"),
                      F.avg("host_documents").alias("size"))
    weight = F.when(F.col("variance") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1))
    prior = prior.select(F.struct("mean", F.coalesce(weight, "size").alias("weight")).alias("prior"))
    p = prior.scalar()
    shrunk = (F.col("host_broken") + p["mean"] * p["weight"]) / (F.col("host_documents") + p["weight"])
    return hosts.withColumn("host_share", shrunk).withColumn("trusted", F.col("host_share") <= TRUSTED_SHARE)


def _kept(trusted: Column) -> Column:
    return ~F.col("base_failed") & (F.col("n_broken") <= trusted.cast("int"))


def _with_hosts(rows: DataFrame) -> DataFrame:
    """Measured rows with ``host_share`` and ``trusted`` of their host."""
    hosts = stored(host_verdicts(rows), "hosts").select(F.col("source").alias("host"), "host_share", "trusted")
    return rows.join(hosts, F.col("source").eqNullSafe(F.col("host")))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per row of ``documents``.

    ``n_words`` (runs without ASCII white space), ``word_chars``, ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in eight-word spans that occur again in the text),
    ``base_failed`` (under 20 words, or over 30 % repeated), ``kept`` and the
    ``host_share`` behind it.  Needs columns ``doc_id``, ``text`` and ``source``;
    others are ignored.  A null text has no words and fails.  Repeated rows are
    judged each; an empty table gives no rows.
    """
    rows = stored(_measured(documents).select("row.doc_id", "row.source", "m.*"), "measures")
    return _with_hosts(rows).select("doc_id", *MEASURES, "base_failed", _kept(F.col("trusted")).alias("kept"), "host_share")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, with their own columns.

    A verdict depends on the text and the host alone, so rejected rows are found by a hash of both.
    """
    key = lambda prefix="": F.xxhash64(F.col(prefix + "source"), F.col(prefix + "text").cast("string"))
    rows = stored(_measured(documents).select("row.source", "m.*", key("row.").alias("rejected")), "measures")
    judged = _with_hosts(rows).filter(~_kept(F.col("trusted")))
    rejected = small(stored(judged.select("rejected").distinct(), "rejected"))
    return documents.join(rejected, key() == rejected["rejected"], "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    return judge_documents(read_table(spark, root, "documents"))
