"""Chat formatting of reply trees.

A tree holds messages, each with the message it answers.  Self-joins enumerate
every path from a root to a leaf: first each leaf's parent is added, then the
two ancestors above, then four, so a path of n messages takes log2(n) joins.
Branches are ranked by the mean score of their messages, and each chosen path
becomes one conversation in one string.

A message is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and
texts, each backslash is doubled and each control string of common chat formats
is broken by ``\\:`` after its first character, so that reading back is exact.

NULL roles and texts count as empty.  Ties in score go to the leaf with the
smallest id.  Messages that answer a missing message start a path of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.lake import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings that no role or text may hold as they are: this template's, and those of other chat formats.
CONTROL = r"([<\[])(?=\|\w*\|>|/?s>|/?INST\]|/?SYS>>|</?SYS>>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\"), CONTROL, r"$1\\:")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.replace(F.regexp_replace(text, r"(\\\\)|\\:", "$1"), F.lit("\\\\"), F.lit("\\"))


def conversation_trees(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each message answers the one before.

    Messages of equal turn are ordered by role and text; repeated rows are messages of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("bigint").alias("message_id"),
                        "role", "text").withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn(
                            "score", F.lit(0.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """One row per leaf and message on its path: tree_id, leaf_id, message_id, and ``height`` above the leaf.

    Needs tree_id, message_id and parent_id.  Messages that answer each other in a circle hang on no leaf and are left out.
    """
    tree = F.col("tree_id").eqNullSafe(F.col("t"))
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    up = materialize(nodes.join(known, tree & (F.col("parent_id") == F.col("m"))).select("tree_id", "message_id", F.col("m").alias("above")), "replies")
    answered = up.select(F.col("tree_id").alias("t"), F.col("above").alias("m"))
    paths = materialize(nodes.join(answered, tree & (F.col("message_id") == F.col("m")), "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("height")), "paths")
    step = 1
    while True:
        jump = up.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "above")
        added = materialize(paths.join(jump, tree & (F.col("message_id") == F.col("m"))).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), F.col("height") + step), "paths")
        if added.isEmpty():
            return paths
        paths = paths.union(added)
        up = materialize(up.join(jump.withColumnRenamed("above", "further"), tree & (F.col("above") == F.col("m"))).select(
            "tree_id", "message_id", F.col("further").alias("above")), "replies")
        step *= 2


def best_paths(paths: DataFrame, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the ``per_tree`` paths of each tree with the highest mean score."""
    told = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "role", "text", "score")
    full = paths.join(told, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("m"))).drop("t", "m")
    scores = full.groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id"))
    chosen = scores.withColumn("branch", rank).where(F.col("branch") <= per_tree).select(
        F.col("tree_id").alias("t"), F.col("leaf_id").alias("l"), "branch", "path_score")
    return full.join(chosen, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf_id") == F.col("l"))).drop("t", "l")


def format_chats(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: tree_id, branch, path_score, and the conversation as one string, ``formatted``."""
    chosen = best_paths(reply_paths(messages), messages, per_tree)
    line = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    rows = chosen.groupBy("tree_id", "branch", "path_score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("order"), line.alias("line")))).alias("lines"))
    return rows.select("tree_id", "branch", "path_score", F.array_join(F.transform("lines", lambda r: r["line"]), "").alias("formatted"))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text, start, end).

    ``start`` and ``end`` are the text's place in the string; where the role is
    the one to learn, they are the loss mask.
    """
    lines = F.split(formatted, r"<\|end\|>")
    lines = F.slice(lines, 1, F.size(lines) - 1)
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<role: string, text: string, start: bigint, end: bigint>>").alias("turns"))

    def step(state: Column, line: Column) -> Column:
        role = F.substring_index(line, TEXT, 1)
        start, end = state["at"] + F.length(role) + len(TEXT), state["at"] + F.length(line)
        text = F.substring_index(line, TEXT, -1)
        turn = F.struct(unescape(F.replace(role, F.lit(TURN), F.lit(""))).alias("role"), unescape(text).alias("text"),
                        start.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"), F.concat(state["turns"], F.array(turn)).alias("turns"))

    return F.aggregate(lines, begin, step, lambda state: state["turns"])


def learned_text(formatted: Column, role: str = LEARNED_ROLE) -> Column:
    """The text under the loss mask, cut out of the formatted string by its places and unescaped."""
    masked = F.filter(read_chat(formatted), lambda t: t["role"] == role)
    return F.array_join(F.transform(masked, lambda t: unescape(F.substring(
        formatted, (t["start"] + 1).cast("int"), (t["end"] - t["start"]).cast("int")))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted and read back: counts and digests of their turns and of the text to learn."""
    chats = format_chats(conversation_trees(turns))
    read = chats.select(F.col("tree_id").alias("conv_id"), "formatted", read_chat(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
