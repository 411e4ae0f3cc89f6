"""The manifest against a plain recursive hash tree, on made-up rows with nulls, repeated keys and a large group."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest as M

SCHEMA = "doc_id bigint, source string, text string, digest string, tree string, number int"
FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the digests before and after its path, level by level."""
    level, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for proof, k in zip(proofs, at):
            run = runs[k // 16]
            proof.append(("".join(run[:k % 16]), "".join(run[k % 16 + 1:])))
        level, at = [sha("".join(r)) for r in runs], [k // 16 for k in at]
    return level[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf(r[:3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    made = {g: (sorted(groups[g]), *tree([x[2] for x in sorted(groups[g])])) for g in names}
    root, above = tree([made[g][1] for g in names])
    return sorted((have, key, digest, made[g][1], root, tuple(proof + above[i]))
                  for i, g in enumerate(names) for (have, key, digest), proof in zip(*made[g][::2]))


def found(proofs):
    return sorted((r.row.doc_id is not None, r.row.doc_id or 0, r.digest, r.subroot, r.root, tuple((p.before, p.after) for p in r.proof))
                  for r in proofs.collect())


def test_places_in_the_log_are_gapless_for_any_size():
    for leaves in [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4097]:
        places, count, level = [], leaves, 0
        while True:
            places += [M.log_position(level, i, leaves) for i in range(count)]
            if count == 1:
                break
            count, level = -(-count // 16), level + 1
        assert sorted(places) == list(range(len(places)))


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_recursive_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)  # one level a builder: several logs on top of each other
    monkeypatch.setattr(M, "PAGE", 16 ** levels)
    texts = [None, "", "É \U0001f600", "x" * 70_000]
    rows = [(i, "large", f"text {i}", "x", "y", 1) for i in range(600)] + [(i, None, texts[i % 4], None, None, None) for i in range(17)]
    rows += [(None, "odd", "a", "x", "y", 1), (None, "odd", None, "x", "y", 1), (5, "odd", "b", "x", "y", 1), (5, "odd", "b", "x", "y", 1),
             (5, "odd", "a", "x", "y", 1), (7, "", "alone", "x", "y", 1), (8, "É", "alone", "x", "y", 1)]
    made = M.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "source", "doc_id", FIELDS, ["doc_id", "text"])
    proofs = made.proofs()
    assert found(proofs) == expected(rows)
    # A changed row leads elsewhere; every row as it was leads to the root.
    folded = proofs.select((M.fold(F.col("digest"), F.col("proof")) == F.col("root")).alias("same"),
                           (M.fold(F.sha2(F.lit("changed"), 256), F.col("proof")) == F.col("root")).alias("changed")).distinct().collect()
    assert [tuple(r) for r in folded] == [(True, False)]
    places = made.log().groupBy("tree").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert all(r.n == r.d == r.m + 1 for r in places)


def test_no_rows_and_one_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert M.build_manifest(empty, "source", "doc_id", FIELDS, ["doc_id"]).proofs().count() == 0
    one = M.build_manifest(spark.createDataFrame([(1, "s", "t", None, None, None)], SCHEMA), "source", "doc_id", FIELDS, ["doc_id"]).proofs()
    assert found(one) == expected([(1, "s", "t")])
    assert one.select(M.siblings_digest(F.col("proof"))).first()[0] == sha("")
