"""Exact histogram of encoded document lengths, and what every context limit would keep of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.encoding import text_encoder, tokenizer_file
from tallyspark.llm.scratch import stored
from tallyspark.sources.tables import read_table


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Number of documents per encoded length: ``length``, ``documents``.

    A null or empty text has length 0.  Repeated rows count each time; columns
    other than ``text`` are ignored; an empty table gives no rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids = encoder.encode(batch.column(0).slice(start, 500).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64())], names=["length"])

    encoded = documents.select(F.col("text").cast("string")).mapInArrow(lengths, "length bigint")
    return encoded.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame, block: int = 4096) -> DataFrame:
    """What each context limit that is some document's length would keep of the corpus.

    Per ``context_limit``: ``documents`` of just that length, ``documents_longer``
    and ``tokens_longer`` (suffix sums), ``tokens_kept`` when every document is
    cut at the limit, ``tokens_cut``, and ``share_within``, the share of documents
    that fit (so the q-quantile of the lengths is the least limit whose share
    reaches q).  Between two neighbouring limits the suffix sums do not change,
    see :func:`at_limit`.

    Sums run within blocks of ``block`` lengths, then over the few block totals.
    """
    rows = histogram.select(F.col("length").alias("context_limit"), "documents",
                            (F.col("length") * F.col("documents")).alias("tokens"),
                            F.floor(F.col("length") / block).alias("block"))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    later, every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    zero = F.lit(0).cast("bigint")
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(later), zero).alias("later_n"),
                           F.coalesce(F.sum("t").over(later), zero).alias("later_t"),
                           F.sum("n").over(every).alias("all_n"), F.sum("t").over(every).alias("all_t"))
    above = (Window.partitionBy("block").orderBy(F.desc("context_limit"))
             .rowsBetween(Window.unboundedPreceding, -1))
    longer = F.coalesce(F.sum("documents").over(above), zero) + F.col("later_n")
    tokens = F.coalesce(F.sum("tokens").over(above), zero) + F.col("later_t")
    out = rows.join(blocks, "block").select("context_limit", "documents", longer.alias("documents_longer"),
                                            tokens.alias("tokens_longer"), "all_n", "all_t")
    cut = F.col("tokens_longer") - F.col("context_limit") * F.col("documents_longer")
    return out.select("context_limit", "documents", "documents_longer", "tokens_longer",
                      (F.col("all_t") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
                      (1 - F.col("documents_longer") / F.col("all_n")).alias("share_within"))


def at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """Documents longer than any given ``limit`` and the tokens that cutting them there would keep and lose.

    One row; zeros when the corpus is empty.
    """
    longer = F.sum(F.when(F.col("context_limit") > limit, F.col("documents")))
    tokens = F.sum(F.when(F.col("context_limit") > limit, F.col("documents") * F.col("context_limit")))
    every = F.sum(F.col("documents") * F.col("context_limit"))
    zero = F.lit(0).cast("bigint")
    cut = F.coalesce(tokens - limit * longer, zero)
    return limits.agg(F.coalesce(longer, zero).alias("documents_longer"),
                      (F.coalesce(every, zero) - cut).alias("tokens_kept"), cut.alias("tokens_cut"))


def document_length_limits(spark: SparkSession, root: str) -> DataFrame:
    """Suffix sums over the length histogram of all documents, for every context limit."""
    histogram = length_histogram(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return context_limits(stored(histogram, "lengths"))
