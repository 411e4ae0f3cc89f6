"""Formatted conversations against walking the reply trees one by one; all messages here are made up."""

from __future__ import annotations

import random

from tallyspark.llm import chats as C

SCHEMA = "message bigint, parent bigint, role string, text string, score double, root string, rank int"
TEXTS = ["hi", None, "", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|x <\\\\| <", "|im_end|>\n", "É\U0001f600 \\ % %0A\n\n", "w " * 5000]


def read(rows):
    columns = [rows.root, rows.rank, rows.turns, C.read_turns(rows.formatted).alias("read"), C.read_loss(rows.formatted, rows.loss).alias("learnt")]
    return {(r.root, r.rank): r for r in rows.select(*columns).collect()}


def test_best_branches_read_back_as_they_were(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        parent = None if i % 60 == 0 else rng.randrange(i // 60 * 60, i) if i < 240 else i - 1  # the last tree is one long chain
        rows.append((i, parent, rng.choice(["user", "assistant", None, "odd\n%0A<|role"]), rng.choice(TEXTS), rng.choice([None, 0.5, 1.0, -2.0]), "x", 7))
    rows.append((900, 12345, "user", "its parent is missing", 1.0, "x", 7))
    by_id, answered = {r[0]: r for r in rows}, {r[1] for r in rows}
    paths = {}
    for r in rows:
        if r[0] not in answered:
            path = [r]
            while path[0][1] in by_id:
                path.insert(0, by_id[path[0][1]])
            paths.setdefault(path[0][0], []).append(path)
    odd = [rows[7], (None, None, "user", "no id", 1.0, "x", 7), (901, 902, "user", "circle", 1.0, "x", 7), (902, 901, "user", "circle", 1.0, "x", 7)]
    got = read(C.format_replies(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), branches=3))
    want = {}
    for root, found in paths.items():
        found.sort(key=lambda p: (-sum(r[4] or 0 for r in p) / len(p), -len(p), p[-1][0]))
        want.update({(root, k + 1): p for k, p in enumerate(found[:3])})
    assert set(got) == set(want)
    for key, path in want.items():
        assert got[key].turns == len(path)
        assert [tuple(t) for t in got[key].read] == [(r[2] or "", r[3] or "") for r in path]
        assert got[key].learnt == [r[3] or "" for r in path if r[2] == "assistant"]


def test_flat_conversations_keep_all_turns_in_order(spark):
    rows = [(1, 3, "assistant", "c"), (1, 1, "user", "a"), (1, 2, None, "b"), (None, 1, "user", "x"), (None, 2, "user", "y"),
            (2, 1, "user", "same"), (2, 1, "user", "same"), (2, None, "system", None)]
    got = read(C.format_replies(C.linear_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))))
    turns = {root.conversation: [tuple(t) for t in r.read] for (root, _), r in got.items()}
    assert turns == {1: [("user", "a"), ("", "b"), ("assistant", "c")], None: [("user", "x"), ("user", "y")],
                     2: [("system", ""), ("user", "same"), ("user", "same")]}


def test_no_messages(spark):
    assert C.format_replies(spark.createDataFrame([], SCHEMA)).count() == 0
