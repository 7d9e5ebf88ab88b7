"""Training examples from conversations: one per assistant turn.

Every assistant turn becomes an example of its own: the text holds all turns
up to it, and the loss covers that reply alone.  Turns after the last reply
form one more example without loss, so the examples of a conversation always
hold all of it.

A turn is written as ``[TURN]role[TEXT]text</s>``.  Control strings inside a
role or text get a backslash after their first character, and backslashes are
doubled, so texts cannot forge a turn and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that chat templates give a meaning: this one's and the common instruction marks.
CONTROL = r"([<\[])(/?s>|/?INST\]|/?SYS\]|TURN\]|TEXT\])"
END = "</s>"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_length``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row
    per turn; other columns are ignored.  Turns run by ``turn`` (null first),
    then role and text; repeated rows are turns of their own, and a null role
    or text is empty.  The loss covers ``loss_length`` characters of ``text``
    from ``loss_start`` (from 0).  Examples are numbered by the turn they end
    with, from 0.  Each holds its whole context, so their size grows with the
    square of a conversation's number of turns, and one conversation must fit
    in a row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(F.lit("[TURN]"), escape(t["role"]), F.lit("[TEXT]")).alias("head"),
            escape(t["text"]).alias("body"),
        )).alias("turns"),
    )
    last = F.size("turns") - 1
    ends = written.select("conv_id", "turns", F.posexplode("turns").alias("example", "end")).where(
        F.col("end.reply") | (F.col("example") == last)
    )
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("example")), lambda t: F.concat(t["head"], t["body"], F.lit(END))
    ), "")
    start = F.concat(context, F.col("end.head"))
    return ends.select("conv_id", "example", "end", start.alias("start")).select(
        "conv_id", "example", F.concat("start", "end.body", F.lit(END)).alias("text"),
        F.length("start").alias("loss_start"),
        F.when(F.col("end.reply"), F.length("end.body")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of ``role`` and ``text``."""
    parts = F.split(text, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, 7, F.length(t)), "[TEXT]", 1)).alias("role"),
        unescape(F.substring_index(t, "[TEXT]", -1)).alias("text"),
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: turns, trained text and size."""
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    read = reply_examples(conversations).withColumn("loss", loss).groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]
        ), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
