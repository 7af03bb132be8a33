"""Turns reply trees into training conversations, one per chosen branch.

Messages point to the message they answer. Self-joins double the reach of that
pointer each round, so the paths of a tree of depth n take about log2(n) joins,
and their rows add up to the lengths of the paths. Branches are ranked by the
mean score of their messages and the chosen ones are written as one text each:

    <turn>role
    text</turn>

A ``<turn`` or ``</turn`` inside a role or text gets a backslash after its
``<``, one more if it has some already, so no text can end a turn or open one,
and every text reads back unchanged. Null roles and texts count as empty. All
steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import stored

OPEN, CLOSE = "<turn>", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def from_one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def branch_paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, message, back)``: every message from each leaf up to its root, ``back`` steps from the leaf.

    A parent that is not in the tree counts as none. Messages under a circle of
    replies have no root and are left out. A null tree is a tree like any other.
    """
    # In a struct a null equals a null, so plain joins keep it.
    nodes = messages.select(F.struct("tree").alias("tree"), "message", "parent")
    known = nodes.select("tree", F.col("message").alias("parent")).distinct()
    jump = stored(nodes.join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up")), "replies")
    jumps = [jump]
    replies = jump.count()
    while not jumps[-1].isEmpty() and 2 ** (len(jumps) - 1) <= replies:
        onward = jumps[-1].select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        jumps.append(stored(jumps[-1].join(onward, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")), "replies"))
    circling = jumps.pop().select("tree", "message")

    answered = jump.select("tree", F.col("up").alias("message"))
    paths = nodes.select("tree", "message").join(answered, ["tree", "message"], "left_anti").join(circling, ["tree", "message"], "left_anti")
    paths = paths.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("back"))
    for level, jump in reversed(list(enumerate(jumps))):
        here = F.struct("message", "back")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("back") + 2**level).alias("back")))
        both = paths.join(jump, ["tree", "message"], "left").select("tree", "leaf", F.explode(F.array_compact(F.array(here, above))).alias("at"))
        paths = both.select("tree", "leaf", "at.message", "at.back")
    return paths.select("tree.tree", "leaf", "message", "back")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree as texts.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    ``score`` (null counts as 0). Of rows that repeat a message of a tree, the
    smallest counts, ordered by these columns. Returns ``tree``,
    ``branch`` (1 is best; ties go to the smaller leaf), ``score``, ``text``
    and ``loss_mask``: for every assistant text its turn, its first character
    in the whole text and in its turn, and its length.
    """
    row = F.min(F.struct("parent", "role", "text", "score")).alias("row")
    messages = stored(messages.groupBy("tree", "message").agg(row).select("tree", "message", "row.*"), "messages")
    paths = stored(branch_paths(messages), "paths").withColumn("tree", F.struct("tree"))
    messages = messages.withColumn("tree", F.struct("tree"))
    scored = paths.join(messages.select("tree", "message", "score"), ["tree", "message"])
    ranked = scored.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = stored(ranked.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches), "branches")
    rows = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"]).join(messages.drop("parent", "score"), ["tree", "message"])

    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(OPEN), escape(one_line(role)), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = rows.select("tree", "leaf", "back", (role == TRAINED_ROLE).alias("trained"), head.alias("head"), body.alias("body"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))
    turns = turns.withColumn("turn", F.row_number().over(before)).withColumn("start", F.sum(size).over(before) - size + F.length("head"))
    span = F.struct("turn", "start", (F.length("head") + 1).alias("in_turn"), F.length("body").alias("chars"))
    texts = turns.groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(CLOSE)).alias("text")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias("loss_mask"),
    )
    text = F.array_join(F.col("turns.text"), "").alias("text")
    return chosen.join(texts, ["tree", "leaf"]).select("tree.tree", "branch", "score", text, "loss_mask")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, the original ``(role, text)`` in order, and ``trained``, the texts under the loss mask."""
    parts = F.split("text", CLOSE)
    formatted = formatted.withColumn("parts", F.slice(parts, F.lit(1), F.size(parts) - 1))

    def turn(part: Column) -> Column:
        plain = F.substr(part, F.lit(len(OPEN) + 1))
        line = F.instr(plain, "\n")
        role = from_one_line(unescape(F.substr(plain, F.lit(1), line - 1)))
        return F.struct(role.alias("role"), unescape(F.substr(plain, line + 1)).alias("text"))

    masked = F.transform("loss_mask", lambda s: unescape(F.substr(F.get("parts", s.turn - 1), s.in_turn, s.chars)))
    return formatted.withColumns({"turns": F.transform("parts", turn), "trained": masked}).drop("parts")


def as_messages(conversations: DataFrame) -> DataFrame:
    """Rows of ``(conv_id, turn, role, text)`` as trees in which each row answers the one before.

    Rows follow ``turn``, nulls first; rows with equal turns all stay, ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), "role", "text", F.lit(0.0).alias("score"))
    return rows.withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and describes what reads back: its turns and the text under the loss mask."""
    rows = read_back(format_branches(as_messages(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return rows.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
