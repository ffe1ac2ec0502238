"""Training examples from conversations: one for each assistant reply.

An example holds all turns up to a reply, and only the reply is trainable.
Turns that follow the last reply form an example without a trainable part, so
a conversation can be read back whole from its longest example.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Whatever in a text
or role looks like such a mark gets one more backslash between ``<`` and
``|``; reading takes it away again.  Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_length, is_last``.

    ``turns`` has ``conv_id, turn, role, text``.  ``example`` counts from 0.
    The trainable part starts at code point ``loss_start`` (from 0) of
    ``formatted`` and has ``loss_length`` code points; both are null in an
    example without one.  ``is_last`` marks the example that holds the whole
    conversation.

    Null roles and texts count as empty.  Turns with equal numbers are put in
    the order of role and text; a turn that is there twice stays twice.  Rows
    without ``conv_id`` form one conversation.  Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(TEXT))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            role.alias("role"),
            escaped(text).alias("body"),
            head.alias("head"),
        ).alias("turn"),
    )
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    count = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), count),
        lambda i: (i == F.size(F.col("turns"))) | (F.get(F.col("turns"), i - 1).role == trainable_role),
    )
    examples = grouped.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    target = F.get("turns", F.col("end") - 1)
    before = F.array_join(
        F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""
    )
    has_loss = target["role"] == trainable_role
    return examples.select(
        "conv_id",
        "example",
        F.concat(before, target["head"]).alias("_context"),
        target["body"].alias("_target"),
        has_loss.alias("_trains"),
        (F.col("end") == count).alias("is_last"),
    ).select(
        "conv_id",
        "example",
        F.concat("_context", "_target", F.lit(END)).alias("formatted"),
        F.when(F.col("_trains"), F.length("_context")).alias("loss_start"),
        F.when(F.col("_trains"), F.length("_target")).alias("loss_length"),
        "is_last",
    )


def trainable_text(formatted: Column, start: Column, length: Column) -> Column:
    """The reply under the loss mask as it was before escaping; null without one."""
    return unescaped(F.substring(formatted, start + 1, length))


def turns_of(formatted: Column) -> Column:
    """Array of ``role, text`` read back from an example."""
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def one(piece: Column) -> Column:
        role_length = F.locate(TEXT, piece) - 1
        return F.struct(
            unescaped(F.substring(piece, F.lit(len(TURN) + 1), role_length - len(TURN))).alias("role"),
            unescaped(F.substring(piece, role_length + len(TEXT) + 1, F.length(piece))).alias("text"),
        )

    return F.transform(turns, one)


def conversation_digest(examples: DataFrame) -> DataFrame:
    """Check sums of each conversation, read back from its examples.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` all trainable text in order, with nothing in between;
    ``formatted_chars`` is the length of all examples.
    """
    reply = trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    read = examples.select(
        "conv_id",
        F.struct("example", F.coalesce(reply, F.lit("")).alias("reply")).alias("reply"),
        F.when(F.col("is_last"), turns_of(F.col("formatted"))).alias("turns"),
        F.length("formatted").cast("long").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("reply")).alias("replies"),
        F.first("turns", ignorenulls=True).alias("turns"),
        F.sum("chars").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("_loss"),
        "formatted_chars",
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
