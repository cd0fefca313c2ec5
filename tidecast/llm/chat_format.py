"""Conversations as training text that can be read back exactly.

A turn is written ``### role: text </turn>`` and a line end. What a user typed may look like
these marks, so every turn is parsed again right after it is written. If the parser doesn't
return the turn it came from, the characters that marks are made of are escaped with a
backslash; escaped turns always come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN_END = " </turn>\n"
#: The head of a turn. A role may hold a colon only if it is escaped.
HEAD = r"(?s)^### ((?:[^:\\]|\\.)*+): "


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), role, F.lit(": "), text, F.lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text`` that the formatted text holds, in order."""
    pieces = F.split(formatted, TURN_END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(_unescaped(F.regexp_extract(p, HEAD, 1)).alias("role"), _unescaped(F.regexp_replace(p, HEAD, "")).alias("text")))


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under a loss mask, unescaped, without anything between its parts."""
    return F.array_join(F.transform(spans, lambda s: _unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame, loss_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds ``start`` (from 0) and ``length``, in characters of ``formatted``, of each
    text by ``loss_role``, which is what a model is trained to write. Turns stand in the order of
    ``turn_col``; equal ones by role and text, null first; repeated rows are turns of their own.
    Null roles and texts count as empty. Other columns are left out.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    same = parse_turns(_written(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("plain", same)
    rows = rows.select("conv", "turn", "role", "text",
                       F.when(F.col("plain"), F.col("role")).otherwise(_escaped(F.col("role"))).alias("head"),
                       F.when(F.col("plain"), F.col("text")).otherwise(_escaped(F.col("text"))).alias("body"))
    size = F.char_length("head") + F.char_length("body") + len("### : " + TURN_END)
    before = F.sum(size.cast("long")).over(Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)) - size
    rows = rows.withColumn("at", before)
    # The key of the window is that of the group, so the turns are shuffled once.
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("at", "role", "head", "body"))).alias("turns"))
    answers = F.filter("turns", lambda t: t["role"] == loss_role)
    return whole.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("turns", lambda t: _written(t["head"], t["body"])), "").alias("formatted"),
        F.transform(answers, lambda t: F.struct((t["at"] + F.char_length(t["head"]) + len("### : ")).alias("start"),
                                                F.char_length(t["body"]).alias("length"))).alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line end, text, line end of each
    turn), ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``. Two corpora with equal digests train a model alike.
    """
    read = format_conversations(turns).select(
        "conv_id", parse_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
