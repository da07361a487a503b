"""Chat formatting: conversations as one training string each, with a loss mask.

Works on Spark expressions only.  The turns of a conversation are collected as
structs and sorted, adjacent turns of one role become one block, and the blocks
are concatenated with control strings between them::

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|>

A text may itself hold such strings.  Every control string starts with ``<|``,
so each ``<|`` in a text gets a backslash in between, and each ``<\\|`` one
more.  That can be undone exactly, and the output reads back turn by turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LOSS_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, control.replace("|", r"\|"))


def _merge(turns: Column) -> Column:
    """Blocks (role, texts) of adjacent turns with one role."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.get(blocks, F.size(blocks) - 1)
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.array_append(F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0))), longer)
                      ).otherwise(F.array_append(blocks, new))
    return F.aggregate(turns, F.array().cast("array<struct<role: string, texts: array<string>>>"), add)


def _parts(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """The output in order: control strings and escaped texts, each marked as in the loss or not."""
    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(b: Column) -> Column:
        texts = F.transform(b["texts"], lambda text, i: F.array(
            part(F.when(i > 0, NEXT).otherwise(""), F.lit(False)),
            part(escape(text), b["role"].isin(*loss_roles))))
        return F.concat(F.array(part(F.concat(F.lit(START), escape(b["role"]), F.lit(ROLE_END)), F.lit(False))),
                        F.flatten(texts), F.array(part(F.lit(END), F.lit(False))))
    return F.flatten(F.transform(blocks, block))


def _loss_spans(parts: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + F.char_length(part["text"])
        span = F.struct(done["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["loss"], F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))
    return F.aggregate(parts, start, step, lambda done: done["spans"])


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", loss_roles: Sequence[str] = LOSS_ROLES) -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``loss_spans``.

    loss_spans are the offsets in code points, end exclusive, of every text of
    a role in ``loss_roles``.  Rows are ordered by turn, null turns first, then
    by role and text.  Repeated rows stay, null roles and texts are empty, and
    no rows give no conversations.  Other columns are ignored.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    parts = chats.select(conversation, _parts(_merge(F.col("turns")), loss_roles).alias("parts"))
    return parts.select(conversation, F.array_join(F.col("parts.text"), "").alias("formatted"),
                        _loss_spans(F.col("parts")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def block(b: Column) -> Column:
        body = _split(_split(b, END)[0], ROLE_END)
        return F.transform(_split(body[1], NEXT), lambda text: F.struct(
            unescape(body[0]).alias("role"), unescape(text).alias("text")))
    blocks = _split(formatted, START)
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), block))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, loss text and lengths of each, as digests."""
    chats = format_chats(turns).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
