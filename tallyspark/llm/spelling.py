"""Group spelling variants: words that differ by one character, joined to the far more frequent form among them.

Words are paired by position instead of by comparing them.  All words are put into
a trie, and their reversals into a second one, and the nodes of both are numbered.
A word with one character left out is then two integers: the node of what stands
before the gap and the node of what stands after it.  Words that meet in such a
pair differ in that character alone; a word that meets it without a gap lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored

LETTERS = "[A-Za-zÀ-ÿ]+"


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of every whole text, A to Z in lower case; a null text has none."""
    text = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def trie_nodes(words: DataFrame) -> DataFrame:
    """``id`` and ``nodes`` of each of the distinct ``word``: the trie's nodes from the root to the whole word.

    Equal beginnings have equal nodes.  The words are sorted over all tasks; each
    task numbers the nodes that begin in its range.  A beginning that runs on into
    the next range is the last word's, so knowing every range's first and last word
    (all that the Spark driver gets) is enough to give it one number everywhere.
    """
    ranged = words.repartitionByRange("word").sortWithinPartitions("word")
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "trie")
    ends = [tuple(r) for r in ranged.groupBy("part").agg(F.min("word"), F.max("word")).orderBy("part").collect()]
    place = {part: i for i, (part, _, _) in enumerate(ends)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, path, fresh, onward = None, "", [], 0, ""

        def node(depth: int, word: str) -> int:
            """A new node of this range; one that runs on into the next range is numbered by its depth alone."""
            nonlocal fresh
            if depth <= len(onward) and word.startswith(onward[:depth]):
                return part << 40 | 1 << 39 | depth
            fresh += 1
            return part << 40 | fresh

        def inherited(i: int) -> list[int]:
            """Nodes of what the range's first word shares with the range before, as numbered where they begin."""
            first, nodes = ends[i][1], []
            shared = len(commonprefix([ends[i - 1][2], first])) if i else -1
            for depth in range(shared + 1):
                k = i - 1
                while k and len(commonprefix([ends[k - 1][2], ends[k][1], first])) >= depth and ends[k][2].startswith(first[:depth]):
                    k -= 1
                nodes.append(ends[k][0] << 40 | 1 << 39 | depth)
            return nodes

        for batch in batches:
            found = []
            for own, word in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if own != part:
                    i = place[own]
                    onward = commonprefix([ends[i][2], ends[i + 1][1]]) if i + 1 < len(ends) else ""
                    part, fresh, path, before = own, 0, inherited(i), ends[i][1]
                    if not path:
                        path = [node(0, word)]
                    path += [node(d, word) for d in range(len(path), len(word) + 1)]
                else:
                    shared = len(commonprefix([before, word]))
                    path = path[:shared + 1] + [node(d, word) for d in range(shared + 1, len(word) + 1)]
                before = word
                found.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "nodes"])

    parts = ranged.select("id", "part", "word").repartition("part").sortWithinPartitions("part", "word")
    return parts.mapInArrow(number, "id bigint, nodes array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with a near one: ``id``, ``n_near`` (how many) and ``best`` (their least id).

    Takes distinct ``word`` with unique ``id``.  Words that meet in a pair of nodes
    differ in one character, so there are at most as many as the alphabet has; they
    are counted side by side and never paired up.
    """
    forward = trie_nodes(words).withColumnRenamed("nodes", "f")
    backward = trie_nodes(words.select("id", F.reverse("word").alias("word"))).withColumnRenamed("nodes", "b")
    nodes = words.join(forward, "id").join(backward, "id").select("id", "f", "b", F.split("word", "").alias("c"), (F.size("f") - 1).alias("n"))
    # One character is left out at k, or none between k and k + 1.  Of equal characters in a row, leaving out
    # any gives the same word: only the first (``counts``) meets the shorter word, so none is counted twice.
    gaps = nodes.filter("n > 0").select("id", F.explode(F.expr(
        "transform(sequence(0, n - 1), k -> struct(f[k] as before, b[n - 1 - k] as after, true as gap, "
        "k = 0 or c[k] != c[k - 1] as counts))")).alias("p"))
    whole = nodes.select("id", F.explode(F.expr(
        "transform(sequence(0, n), k -> struct(f[k] as before, b[n - k] as after, false as gap, false as counts))")).alias("p"))
    pairs = gaps.unionByName(whole).select("id", "p.*")

    meet = Window.partitionBy("before", "after")
    ranked = meet.orderBy(F.desc("gap"), "id")
    seen = pairs.select(
        "id", "gap", "counts", F.count_if("gap").over(meet).alias("gaps"), F.count_if("counts").over(meet).alias("longer"),
        F.min(F.when(~F.col("gap"), F.col("id"))).over(meet).alias("shorter"), F.min(F.when(F.col("counts"), F.col("id"))).over(meet).alias("best_longer"),
        F.min(F.when(F.col("gap"), F.col("id"))).over(meet).alias("least"),
        F.lead(F.when(F.col("gap"), F.col("id"))).over(ranked).alias("next"))
    near = seen.select(
        "id",
        F.when(F.col("gap"), F.col("gaps") - 1 + F.when(F.col("counts") & F.col("shorter").isNotNull(), 1).otherwise(0))
         .otherwise(F.col("longer")).alias("n_near"),
        F.when(F.col("gap"), F.least(F.when(F.col("least") != F.col("id"), F.col("least")).otherwise(F.col("next")),
                                     F.when(F.col("counts"), F.col("shorter")))).otherwise(F.col("best_longer")).alias("best"))
    return near.filter("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_forms(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Frequent form of each word that looks like a variant of it.

    Takes one row per occurrence of a ``word``; words count from ``min_length``
    characters and ``min_count`` occurrences.  Two words are near if they differ by one
    inserted, deleted or replaced character.  Returns ``word``, ``form`` (the near
    word with most occurrences, ties to the first by code points, if it has at least
    ``factor`` times as many as the word; else null), ``root`` (where following forms
    ends; the word itself without one), ``n``, ``n_near`` (near words) and ``form_n``.
    Null words are passed over, other columns are ignored, and no occurrences give no rows.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, else forms could lead in a circle")
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Ids in the order in which forms are preferred, so that the best of several words is the least id.
    words = counts.filter(F.col("n") >= min_count).orderBy(F.desc("n"), "word")
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = words.join(near_words(words.select("id", "word")), "id", "left")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near.join(best, "best", "left")
    known = F.col("form_n") >= factor * F.col("n")
    near = stored(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(known, F.col("best")).alias("best"),
                              F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")), "near")
    # Each form has ``factor`` times the count, which bounds the steps to a root; every pass doubles those taken.
    steps = near.filter("form is not null").select("id", F.col("best").alias("root"))
    reach, most = 1, near.agg(F.max("n")).first()[0] or 0
    while factor ** reach <= most:
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root")), "roots")
        reach *= 2
    roots = steps.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return near.join(roots, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
