"""Chat conversations as training examples: one example per assistant reply.

Every assistant turn becomes an example of its own.  The turns before it are context
and only the reply is trainable.  Turns that no assistant turn follows would be lost
this way, so they close a last example without a trainable reply.

A turn is written as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline.  A text may itself hold such control strings.  They are made harmless by a
backslash after their first character, and ``read_turns`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# What may follow "<" or "[" in a control string: <|name|>, <s>, </s>, [INST], [/INST].
_CONTROL_TAIL = r"(?=\|\w+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL_TAIL, "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, n_turns (turns in the example), text, and the trainable span of it as
    loss_start (0-based) and loss_length, in code points.

    Turns are ordered by turn number, a missing number first; equal numbers by role, then
    text, so repeated rows stay and always come in the same order.  A missing text or role
    is an empty one.  Rows without a conv_id form one conversation.  Other columns are ignored.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body")))
    # An example ends with every reply, and with the last turn in any case.
    last_turns = F.filter(F.sequence(F.lit(1), F.size("written")),
                          lambda i: F.col("written")[i - 1]["reply"] | (i == F.size("written")))
    examples = (turns.select("conv_id", written.alias("written"))
                .select("conv_id", "written", F.explode(last_turns).alias("n_turns")))
    context = F.concat(
        F.array_join(F.transform(F.slice("written", F.lit(1), F.col("n_turns") - 1),
                                 lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), ""),
        F.col("target.head"))
    return (examples.withColumn("target", F.col("written")[F.col("n_turns") - 1])
            .select("conv_id", "n_turns", "target", context.alias("context"))
            .select("conv_id", "n_turns",
                    F.concat("context", "target.body", F.lit(TURN_END)).alias("text"),
                    F.length("context").cast("long").alias("loss_start"),
                    F.when(F.col("target.reply"), F.length("target.body")).otherwise(0)
                    .cast("long").alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.length(text))
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1,
                          F.length(p) - F.instr(p, "\n") - len(TURN_END))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (over all trainable text in order) and formatted_chars (the
    length of all examples together).
    """
    reply = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("longest"),
        F.sort_array(F.collect_list(F.struct("n_turns", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.transform(read_turns(F.col("longest")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (per_conversation
            .select("conv_id", turns.alias("turns"), "formatted_chars",
                    F.array_join(F.col("replies.reply"), "").alias("loss_text"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"),
                    F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars"))
