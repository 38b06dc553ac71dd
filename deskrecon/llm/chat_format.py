"""Chat transcripts as training text: one marked-up string per conversation with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, MORE, END = "<|turn|>", "<|says|>", "<|more|>", "<|end|>"

# What follows the opening bracket of a control string of this template or of
# common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, segments``.

    Turns are sorted by ``turn``, ties by role and text. Adjacent turns of one
    role share a block ``<|turn|>role<|says|>text<|more|>text<|end|>``. The
    segments, joined, are the formatted string; ``in_loss`` marks those to train
    on, the texts of ``trained_role``. Null roles and texts count as empty,
    repeated rows as turns of their own, and a null ``conv_id`` as one
    conversation. Other columns are ignored.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    sorted_turns = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns")
    )

    def segment(piece: Column, in_loss: Column) -> Column:
        return F.struct(piece.alias("piece"), in_loss.alias("in_loss"))

    def block(turn: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("turns", j)["role"] == turn["role"], F.lit(False))
        opening = F.when(same(i - 1), F.lit(MORE)).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)))
        closing = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(turn["text"]), turn["role"] == trained_role),
            segment(closing, F.lit(False)),
        )

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", block)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The formatted string of a conversation's segments."""
    return F.array_join(F.col(segments)["piece"], "")


def parse(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted string, as they were before formatting."""
    literal = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(text, literal(END)), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, literal(SAYS))
        role = unescape(F.substring(parts[0], len(TURN) + 1, 2**31 - 1))
        return F.transform(
            F.split(parts[1], literal(MORE)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and sums up what can be read back from the result.

    Per conversation: number of turns, SHA-256 over role and text of every
    turn, length and SHA-256 of the text under the loss mask, and length of the
    formatted string.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["piece"])), "")
    read_back = (
        format_conversations(turns)
        .select("conv_id", formatted().alias("formatted"), loss.alias("loss"))
        .select("conv_id", "formatted", "loss", parse(F.col("formatted")).alias("turns"))
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
