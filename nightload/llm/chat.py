"""Conversations as training examples: one for every assistant turn, with all turns before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

HEADER, SEPARATOR, END = "### ", ": ", "</turn>\n"


def escaped(text: Column) -> Column:
    r"""``text`` without control strings: ``###`` and ``</turn>`` get a backslash inside, backslashes are doubled."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Formats conversations and gives every assistant turn an example of its own.

    An example is the conversation from its beginning to the end of the reply, written out; only the
    reply is trainable. Columns: conv_id, text, reply_start and reply_end (the characters of ``text`` to
    train on), and whole (the example holds the whole conversation). A conversation that doesn't end in
    a reply gives one example more, without a reply, so that no turn is lost.

    The examples repeat earlier turns, so they grow with the square of a conversation's length. They are
    written one by one where their conversation was gathered: only the turns themselves are shuffled.

    Turns are ordered by number, then role and text, nulls first. Null texts and roles count as
    empty; rows without a conversation id form one conversation. An empty table gives no rows.
    """
    role = F.regexp_replace(escaped(F.col(role_col)), ":", r"\\:")
    body = escaped(F.col(text_col))
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.concat(F.lit(HEADER), role, F.lit(SEPARATOR), body, F.lit(END)).alias("formatted"),
        F.char_length(body).alias("body"), F.coalesce(F.col(role_col) == "assistant", F.lit(False)).alias("reply"))
    told = (turns.select(F.col(conv_col).alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    ends = (told.select("conv_id", "turns", F.posexplode("turns").alias("at", "end"))
            .withColumn("whole", F.col("at") == F.size("turns") - 1).where(F.col("end.reply") | F.col("whole")))
    text = F.array_join(F.slice(F.col("turns.formatted"), F.lit(1), F.col("at") + 1), "")
    reply_end = F.when(F.col("end.reply"), F.char_length("text") - len(END))
    return (ends.withColumn("text", text)
            .select("conv_id", "text", (reply_end - F.col("end.body")).alias("reply_start"), reply_end.alias("reply_end"), "whole"))


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples to train on, those with a reply: conv_id, text, and the span (reply_start, reply_end)."""
    return examples.where("reply_end is not null").select("conv_id", "reply_start", "reply_end", "text")


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of what the formatted examples say, one row for each conversation.

    Reads roles and texts back from the example that holds the whole conversation: n_turns,
    turns_sha256 (role, newline, text, newline for each turn) and formatted_chars (its length); and the
    trainable text from the example of every reply: loss_chars and loss_sha256.
    """
    parts = r"(?s)^### ((?:[^:\\]++|\\.)*+): (.*)$"
    turns = F.filter(F.split("text", END), lambda t: t != "")
    said = F.transform(turns, lambda t: F.concat(
        unescaped(F.regexp_extract(t, parts, 1)), F.lit("\n"), unescaped(F.regexp_extract(t, parts, 2)), F.lit("\n")))
    whole = F.struct(F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                     F.char_length("text").cast("long").alias("formatted_chars"))
    reply = unescaped(F.expr("substring(text, reply_start + 1, reply_end - reply_start)"))
    read = examples.select("conv_id", F.when(F.col("whole"), whole).alias("whole"),
                           F.when(F.col("reply_end").isNotNull(), F.struct("reply_end", reply.alias("reply"))).alias("loss"))
    found = read.groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("loss")).alias("loss"))
    loss = F.array_join("loss.reply", "")
    return found.select("conv_id", "whole.n_turns", "whole.turns_sha256", F.char_length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "whole.formatted_chars")
