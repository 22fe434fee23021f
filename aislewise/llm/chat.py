"""Rebuild conversations from their event logs and render them as training text.

Streaming chat systems log what happened, not the final messages: pieces of an answer as they arrive, edits, and
regenerations that start an answer anew. Each message's events are put in order and folded into its final text, then each
conversation's messages are rendered with a loss mask over the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other chat templates; inside texts a backslash after the first character defuses them.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``role``, ``text`` from ``conv_id``, ``message``, ``seq``, ``kind``, ``role``, ``text``.

    In order of ``seq``, a ``delta`` adds its text to the message, an ``edit`` replaces it by its text and a ``regenerate`` empties
    it before adding its own. A null text is empty, an unknown or null kind a delta; events with equal ``seq`` are in
    order of their texts. The role is that of the first event that has one, else empty.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    fresh = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("fresh")
    log = F.sort_array(F.collect_list(F.struct("seq", fresh, text, "role")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    # Everything before the last fresh start is gone, so only what follows it is joined.
    starts = F.transform(F.col("log"), lambda e, i: F.when(e["fresh"], i + 1).otherwise(1))
    rest = F.slice("log", F.array_max(starts), F.size("log"))
    role = F.get(F.filter(F.col("log")["role"], lambda r: r.isNotNull()), F.lit(0))
    return folded.select("conv_id", "message", F.coalesce(role, F.lit("")).alias("role"), F.array_join(rest["text"], "").alias("text"))


def formatted(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, all its messages in order, and ``loss``, the spans to learn from.

    A span is the ``start`` (from 0) and ``length``, in characters of ``formatted``, of an assistant's text. Messages that share
    a place are all kept, in order of role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("message", "role", "text")))
    by_conversation = messages.groupBy("conv_id").agg(turns.alias("turns"))
    parts = by_conversation.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
            escaped(t["text"]).alias("text"),
            (t["role"] == "assistant").alias("learn"),
        )).alias("parts"),
    )
    size = lambda p: F.length(p["head"]) + F.length(p["text"]) + len(END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    span = lambda state, p: F.struct((state["at"] + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length"))
    walked = F.aggregate(
        "parts",
        start,
        lambda state, p: F.struct(
            (state["at"] + size(p)).alias("at"),
            F.when(p["learn"], F.concat(state["loss"], F.array(span(state, p)))).otherwise(state["loss"]).alias("loss"),
        ),
    )
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return parts.select("conv_id", whole.alias("formatted"), walked["loss"].alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before escaping."""
    whole = F.split(F.substr(text, F.lit(len(TURN) + 1), F.length(text) - len(TURN) - len(END)), r"<\|end\|><\|turn\|>")
    halves = lambda t: F.split(t, r"<\|text\|>")
    return F.transform(whole, lambda t: F.struct(unescaped(halves(t)[0]).alias("role"), unescaped(halves(t)[1]).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """All texts under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["length"]))), "")
