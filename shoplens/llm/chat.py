"""Conversations from reply trees, in one chat template with a loss mask.

A message names the message it answers. Every path from a tree's first message
to a leaf is one possible conversation; the best-scored paths are kept and each
becomes one training text:

    ### user: Hello</turn>
    ### assistant: Hi, how can I help?</turn>

Control strings inside roles and texts are escaped with backslashes, so a text
that contains the template's own markers cannot forge a turn, and
:func:`parse_turns` restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged

TURN_END = "</turn>"
HEADER = r"(?s)^### ((?:[^:\\]|\\.)*+): "


def escape(text: Column) -> Column:
    """Make ``text`` free of template markers; :func:`unescape` undoes it."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    return F.regexp_replace(text, "</turn>", r"<\\/turn>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages`` (tree, message, parent).

    Returns one row per message on a path: ``tree``, ``leaf``, ``message`` and
    ``above`` (its distance from the leaf). Paths grow by doubling: round k adds
    the ancestors 2^k to 2^(k+1)-1 steps up, so a chain of n messages needs
    log2(n) rounds of two joins. A parent that is missing or does not come
    before its reply counts as none, which rules out cycles.
    """
    nodes = messages.select("tree", "message")
    links = staged(
        messages.where("parent < message")
        .select("tree", "message", F.col("parent").alias("up"))
        .join(nodes.withColumnRenamed("message", "up"), ["tree", "up"])
        .select("tree", "message", "up"),
        "reply_links",
    )
    leaves = nodes.join(links.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above"))
    step = 1
    while not links.isEmpty():
        higher = paths.join(links, ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("above") + step).alias("above")
        )
        paths = staged(paths.unionByName(higher), "reply_paths")
        onward = links.select("tree", F.col("message").alias("up"), F.col("up").alias("top"))
        links = staged(
            links.join(onward, ["tree", "up"]).select("tree", "message", F.col("top").alias("up")), "reply_links"
        )
        step *= 2
    return paths


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` conversations of each reply tree, formatted.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; other columns are ignored. A path's score is the
    mean of its messages' scores (null: 0); ties go to the smaller leaf. Null
    roles and texts are empty; rows without ``message_id`` cannot be answered or
    placed and are left out; of several rows with one id the smallest
    (parent, role, text) counts.

    Returns ``tree_id``, ``leaf_id``, ``path_rank``, ``path_score``,
    ``n_turns``, ``formatted`` and ``loss_spans``: the code-point ranges
    (end exclusive) of the assistant texts a trainer computes its loss on.
    """
    rows = staged(
        messages.where("message_id is not null")
        .groupBy(F.coalesce(F.concat(F.lit("="), F.col("tree_id").cast("string")), F.lit("")).alias("tree"),
                 F.col("message_id").alias("message"))
        .agg(F.min("tree_id").alias("tree_id"),
             F.min(F.struct(F.col("parent_id").alias("parent"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), "score")).alias("m"))
        .select("tree", "message", "tree_id", "m.*"),
        "messages",
    )
    paths = reply_paths(rows.select("tree", "message", "parent"))
    ranked = (
        paths.join(rows.select("tree", "message", "score"), ["tree", "message"])
        .groupBy("tree", "leaf")
        .agg(F.avg(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("path_score"))
        .withColumn("path_rank", F.row_number().over(
            Window.partitionBy("tree").orderBy(F.desc("path_score"), "leaf")))
        .where(F.col("path_rank") <= best)
    )
    head = F.concat(F.lit("### "), F.regexp_replace(escape(F.col("role")), ":", r"\\:"), F.lit(": "))
    turn = F.struct(head.alias("head"), escape(F.col("text")).alias("body"))
    down = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    size = F.length("turn.head") + F.length("turn.body") + len(TURN_END) + 1
    start = F.sum(size).over(down) - size + F.length("turn.head")
    return (
        paths.join(ranked, ["tree", "leaf"])
        .join(rows.select("tree", "message", "tree_id", "role", "text"), ["tree", "message"])
        .withColumn("turn", turn)
        .withColumn("start", start)
        .groupBy("tree", "leaf")
        .agg(F.first("tree_id").alias("tree_id"), F.first("path_rank").alias("path_rank"),
             F.first("path_score").alias("path_score"), F.count("*").alias("n_turns"),
             F.sort_array(F.collect_list(F.struct(
                 "start", F.length("turn.body").alias("length"), (F.col("role") == "assistant").alias("learn"),
                 F.concat("turn.head", "turn.body", F.lit(TURN_END + "\n")).alias("line")))).alias("turns"))
        .select("tree_id", F.col("leaf").alias("leaf_id"), "path_rank", "path_score", "n_turns",
                F.array_join(F.col("turns.line"), "").alias("formatted"),
                F.transform(F.filter("turns", lambda t: t.learn),
                            lambda t: F.struct(t.start.alias("start"), (t.start + t.length).alias("end"))
                            ).alias("loss_spans"))
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were."""
    lines = F.filter(F.split(formatted, TURN_END + "\n", -1), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(
        unescape(F.regexp_extract(line, HEADER, 1)).alias("role"),
        unescape(F.regexp_replace(line, HEADER, "")).alias("text")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")


def turns_as_trees(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Turns without a number come first; turns that share one are ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and digest what was read.

    One row per ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text of
    each turn, each ended by a line feed), ``loss_chars`` and ``loss_sha256``
    (the text under the loss mask) and ``formatted_chars``.
    """
    chats = format_trees(turns_as_trees(turns))
    read = chats.select(
        F.col("tree_id").alias("conv_id"), "formatted", parse_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
