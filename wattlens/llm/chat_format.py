"""Conversations as training text in a chat template, with a mark on what a model learns to write.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Adjacent turns of one role share these marks and are parted by ``<|im_next|>``.
Control strings inside texts and roles are escaped, so the turns can be read
back exactly. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: each such pair, also one escaped before, takes one more backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: line breaks are written as in web addresses."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_of(line: Column) -> Column:
    return unescaped(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def format_conversations(turns: DataFrame, learn: str = "assistant", conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, the ``formatted`` text and the ``pieces`` that it consists of.

    Each piece has its ``text`` and ``learn``, which is true for the texts of
    the role ``learn`` alone, so a trainer can mask all other tokens. Turns
    are ordered by ``turn``, nulls first, and by role and text where it
    repeats; repeated rows stay. Null roles and texts are empty. Rows without
    a conversation form one together. No turns, no rows.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.select(F.col(conversation).alias("conversation"), said.alias("said")).groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))

    # Runs of one role: where they begin, then the texts of each.
    said = F.col("said")
    changes = F.filter(F.sequence(F.lit(0), F.size("said") - 1), lambda i: ~F.get(said, i)["role"].eqNullSafe(F.get(said, i - 1)["role"]))
    chats = chats.withColumn("starts", changes)
    upto = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("said")))
    runs = F.zip_with("starts", upto, lambda a, b: F.struct(F.get(said, a)["role"].alias("role"), F.slice(said, a + 1, b - a)["text"].alias("texts")))

    def piece(content: Column, learnt: Column) -> Column:
        return F.struct(content.alias("text"), learnt.alias("learn"))

    def written(run: Column) -> Column:
        head = F.concat(F.lit(START), _role_line(run["role"]), F.lit("\n"))
        texts = F.transform(run["texts"], lambda t, i: F.array(piece(F.when(i == 0, head).otherwise(NEXT), F.lit(False)), piece(escaped(t), run["role"] == learn)))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    chats = chats.select("conversation", runs.alias("runs")).select("conversation", F.flatten(F.transform("runs", written)).alias("pieces"))
    return chats.select(F.col("conversation").alias(conversation), F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of ``role`` and ``text``."""
    runs = F.filter(_split(formatted, END), lambda run: run != "")

    def turns(run: Column) -> Column:
        line = F.substring_index(run, "\n", 1)
        texts = _split(F.substring(run, F.char_length(line) + 2, F.char_length(run)), NEXT)
        role = _role_of(F.substring(line, F.lit(len(START) + 1), F.char_length(line)))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def learnt_texts(pieces: Column) -> Column:
    """The texts that a model learns to write, in order, as they were before formatting."""
    return F.transform(F.filter(pieces, lambda p: p["learn"]), lambda p: unescaped(p["text"]))
