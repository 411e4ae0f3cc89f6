"""Training conversations from reply trees: each path from a first message to a last reply, best branches first.

Messages point to the message they answer.  Joining the table of such steps with
itself doubles the length of every step, so that a path of any length is found in
a few joins; texts are fetched only for the messages of the chosen paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.scratch import stored

#: Marks around a turn: ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break.
START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into ``<|``, and one more where there are some already, so that no mark is left in it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def linear_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of flat conversations, each answering the one before: ``message``, ``parent``, ``role``, ``text``, ``score``.

    Turns may have gaps, repeat or be null (those come first); equal ones follow each
    other by a hash of role and text.  Turns without a conversation form one together.
    """
    order = Window.partitionBy("c").orderBy("t", F.xxhash64("role", "text"))
    rows = turns.select(F.col(conversation).alias("c"), F.col(turn).alias("t"), "role", "text").withColumn("k", F.row_number().over(order))
    name = lambda k: F.struct(F.col("c").alias("conversation"), k.cast("int").alias("place"))
    return rows.select(name(F.col("k")).alias("message"), F.when(F.col("k") > 1, name(F.col("k") - 1)).alias("parent"), "role", "text",
                       F.lit(None).cast("double").alias("score"))


def reply_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The best ``branches`` paths of each tree: ``root``, ``rank`` and, for each of its messages, ``message`` and ``place``.

    A path leads from a tree's first message to one that nobody answered.  Those with
    the highest mean score come first; ties go to the longer path, then to the lesser
    last message.  Places count from 1.
    """
    steps = messages.select("message", F.col("parent").alias("up"), F.col("message").alias("top"), F.lit(1).cast("bigint").alias("length"),
                            F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = messages.select(F.col("message").alias("up"), F.lit(True).alias("known"))
    steps = steps.join(known, "up", "left").withColumn("up", F.when(F.col("known"), F.col("up"))).drop("known")
    steps = stored(steps, "steps")
    # Every pass joins each unfinished step with the one that starts where it ends.  A path has no more
    # messages than there are, so steps that are still unfinished beyond that lead in a circle.
    jumps, most = [], steps.count()
    while (1 << len(jumps)) <= most and not (open_steps := steps.filter("up is not null")).isEmpty():
        jumps.append(open_steps.select("message", "up"))
        onward = steps.select(F.col("message").alias("up"), F.col("up").alias("up2"), F.col("top").alias("top2"),
                              F.col("length").alias("length2"), F.col("total").alias("total2"))
        longer = open_steps.join(onward, "up").select(
            "message", F.col("up2").alias("up"), F.col("top2").alias("top"), (F.col("length") + F.col("length2")).alias("length"),
            (F.col("total") + F.col("total2")).alias("total"))
        steps = stored(steps.filter("up is null").unionByName(longer), "steps")
    answered = messages.select(F.col("parent").alias("message"))
    best = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "message")
    paths = (steps.filter("up is null").join(answered, "message", "left_anti")
             .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches))
    members = paths.select(F.col("top").alias("root"), "rank", "message", F.col("length").alias("place"))
    # Walk back up: each pass adds the messages that lie one jump before those found so far.
    for k in reversed(range(len(jumps))):
        members = stored(members, "members")
        before = members.join(jumps[k], "message").select("root", "rank", F.col("up").alias("message"), (F.col("place") - (1 << k)).alias("place"))
        members = members.unionByName(before)
    return members


def format_replies(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The best ``branches`` conversations of each reply tree as marked-up text.

    Takes ``message`` (an id), ``parent`` (the id it answers), ``role``, ``text`` and
    ``score``.  Returns ``root`` (the tree's first message), ``rank``, ``turns`` (their
    number), ``formatted`` and ``loss``: start and length in ``formatted`` of each text
    whose role is ``learn``, in characters from 0.  :func:`read_turns` reads it back.

    A null role or text is empty, a null score is 0.  A parent that is missing counts as none.
    Of several rows with one id the least (by parent, score, role and text) stays; rows
    without an id, and messages that answer each other in a circle, belong to no tree
    and are left out.  Other columns are ignored; without messages there are no rows.
    """
    one = F.min(F.struct("parent", "score", "role", "text"))
    unique = messages.filter("message is not null").groupBy("message").agg(one.alias("m")).select("message", "m.*")
    unique = stored(unique, "messages")
    members = reply_paths(unique, branches).join(unique.select("message", "role", "text"), "message")
    role = F.regexp_replace(F.regexp_replace(escaped(F.col("role")), r"%", "%25"), "\n", "%0A")  # a role ends at the line break
    turns = members.select("root", "rank", "place", F.col("role").eqNullSafe(learn).alias("learnt"),
                           F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"))
    so_far = Window.partitionBy("root", "rank").orderBy("place")
    head, body = F.length("head"), F.length("body")
    turns = turns.withColumn("start", F.sum(head + body + len(END) + 1).over(so_far) - body - len(END) - 1)
    rows = turns.groupBy("root", "rank").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(END + "\n")).alias("turn"), "learnt", F.col("start").cast("bigint").alias("start"),
        body.cast("bigint").alias("length")))).alias("all"))
    return rows.select(
        "root", "rank", F.size("all").cast("bigint").alias("turns"), F.array_join("all.turn", "").alias("formatted"),
        F.transform(F.filter("all", lambda t: t["learnt"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of every turn in a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        name = F.regexp_replace(F.regexp_replace(F.substr(role, F.lit(len(START) + 1)), "%0A", "\n"), "%25", "%")
        return F.struct(unescaped(name).alias("role"), unescaped(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
