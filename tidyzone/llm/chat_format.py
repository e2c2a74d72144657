"""Rebuild conversations from their event log and render them for training.

An event is a whole message, a streamed piece of one, an edit or a request to write the last
answer again.  Events of a conversation are folded in order into its final messages.  The
rendered text marks every turn with control strings and says which parts a model is trained
on; control strings inside messages are escaped, so the messages can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up every ``<|`` with a backslash, adding one where backslashes stand already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def final_messages(events: DataFrame, conversation: str, sequence: str) -> DataFrame:
    """``conversation, turn, role, text``: messages after all events, numbered from 0.

    ``events`` has the columns ``kind``, ``role`` and ``text``.  Kinds: ``message`` starts a
    message; ``delta`` continues the one before it; ``edit`` replaces its text so far;
    ``regenerate`` empties it, and deltas then write it anew.  A NULL or unknown kind counts
    as ``message``, as does any event before a conversation's first message.  NULL texts
    count as empty and NULL roles as "".  Events with equal sequence numbers are ordered by
    role and text; repeated rows are separate events.
    """
    order = [sequence, "role", "text"]
    by_time = Window.partitionBy(conversation).orderBy(*order)
    continues = F.coalesce(F.col("kind").isin("delta", "edit", "regenerate"), F.lit(False))
    placed = events.withColumn("_place", F.row_number().over(by_time))
    placed = placed.withColumn("_starts", ~continues | (F.col("_place") == 1))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_turn", F.sum(F.col("_starts").cast("int")).over(so_far) - 1)
    resets = F.col("_starts") | F.col("kind").isin("edit", "regenerate")
    body = F.when(F.col("kind").eqNullSafe("regenerate") & ~F.col("_starts"), "").otherwise(
        F.coalesce("text", F.lit(""))
    )
    piece = F.struct("_place", resets.alias("resets"), body.alias("body"))
    folded = placed.groupBy(conversation, F.col("_turn").alias("turn")).agg(
        F.min_by(F.coalesce("role", F.lit("")), "_place").alias("role"),
        F.array_sort(F.collect_list(piece)).alias("pieces"),
        F.max(F.when(resets, F.col("_place"))).alias("from_place"),
    )
    kept = F.filter("pieces", lambda p: p["_place"] >= F.col("from_place"))
    text = F.array_join(F.transform(kept, lambda p: p["body"]), "")
    return folded.select(conversation, "turn", "role", text.alias("text"))


def render(messages: DataFrame, conversation: str) -> DataFrame:
    """``conversation, parts``: each conversation as ordered parts of text.

    A part has its ``text`` and ``learn``, true for the messages a model is trained on.  The
    formatted conversation is the parts' texts joined.
    """
    turn = F.struct(
        "turn",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == LEARNT_ROLE).alias("learn"),
    )
    turns = messages.groupBy(conversation).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def part(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    three = F.transform(
        "turns",
        lambda t: F.array(
            part(t["head"], F.lit(False)), part(t["body"], t["learn"]), part(F.lit(END), F.lit(False))
        ),
    )
    return turns.select(conversation, F.flatten(three).alias("parts"))


def formatted(parts: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learnt_text(parts: Column) -> Column:
    """All text a model is trained on, unescaped."""
    learnt = F.filter(parts, lambda p: p["learn"])
    return F.array_join(F.transform(learnt, lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """Messages of a formatted text as an array of ``role`` and ``text``."""
    turns = F.slice(F.split(text, r"<\|turn\|>"), 2, 2_147_483_646)

    def message(turn: Column) -> Column:
        halves = F.split(turn, r"<\|text\|>")
        return F.struct(
            unescape(halves[0]).alias("role"),
            unescape(F.regexp_replace(halves[1], r"<\|end\|>$", "")).alias("text"),
        )

    return F.transform(turns, message)
