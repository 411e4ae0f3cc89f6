"""From raw documents to packed training sequences: quality, toxicity, near copies, packing.

Each stage takes the documents that the stage before it kept.  ``run`` writes the
result of every stage as a Parquet table in the shared work folder and reads it
back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.encoding import tokenizer_file
from tallyspark.llm.near_copies import drop_near_copies
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.quality import keep_good_documents
from tallyspark.llm.scratch import stored
from tallyspark.llm.toxicity import drop_toxic_documents
from tallyspark.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules under their host's tolerance."""
    return keep_good_documents(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table does not call toxic."""
    return drop_toxic_documents(docs, read_table(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 token ids, like documents together.

    Python workers outlive the stage and would keep what they remember, so they remember fewer words here.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2, max_words=100_000)


STAGES = [("quality rules", quality), ("toxicity", toxicity), ("near copies", near_copies), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
