"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to each message: streamed deltas, edits that replace its text, and
regenerations that start it again. The last edit or regeneration of a message and the deltas
after it are its final text. Messages are rendered in order with marked turns; control strings
inside texts are escaped and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, message (its place), role and text.

    `events` has conv_id, seq, message, kind (delta, edit or regenerate), role and text. Null texts
    are empty; a null kind is a delta. Repeated events with the same seq count once. The role is that
    of the last event that names one. Conversations may have null ids, which count as one.
    """
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    live = events.dropDuplicates(["conv_id", "message", "seq"]).withColumn("_from", restart).where("_from IS NULL OR seq >= _from")
    said = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    parts = F.sort_array(F.collect_list(F.struct("seq", said.alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda x: x["text"]), "").alias("text"))


def escape(text: Column, marks: str = "") -> Column:
    """Makes a text free of '<|' (and of the given single characters) in a way that unescape undoes."""
    return F.regexp_replace(text, rf"\\|(?<=<)\||[{marks}]" if marks else r"\\|(?<=<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, and loss, the spans of assistant texts.

    Spans are code point offsets into `formatted`, end exclusive; only they count for training loss.
    """
    turns = F.sort_array(F.collect_list(F.struct("message", "role", "text")))
    rows = messages.groupBy("conv_id").agg(turns.alias("turns"))
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(START), escape(x["role"], "\n"), F.lit("\n")).alias("head"), escape(x["text"]).alias("body"),
        (x["role"] == "assistant").alias("learn")))
    spans = "array<struct<start:bigint,stop:bigint>>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("loss"))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["head"])
        stop = start + F.char_length(x["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + len(END) + 1).alias("at"), F.when(x["learn"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return rows.withColumn("parts", parts).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), "").alias("formatted"),
        F.aggregate("parts", begin, place, lambda x: x["loss"]).alias("loss"))


def read_back(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")
    role = lambda x: F.regexp_extract(x, r"(?s)^((?:[^\\\n]|\\.)*+)\n", 1)
    return F.transform(turns, lambda x: F.struct(
        unescape(role(x)).alias("role"),
        unescape(F.substring(x, F.char_length(role(x)) + 2, F.char_length(x) - F.char_length(role(x)) - len(END) - 2)).alias("text")))


def learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, nothing between."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substring(
        formatted, (x["start"] + 1).cast("int"), (x["stop"] - x["start"]).cast("int")))), "")


def format_chats(events: DataFrame) -> DataFrame:
    """Event logs to rendered conversations: conv_id, n_turns, formatted and loss spans."""
    return render(final_messages(events))
