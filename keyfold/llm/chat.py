"""Chat transcripts as training examples, by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
that reply is trained on.  The turns of a conversation are formatted once, one row each, and joined
to one text.  Its examples are cut from that text where they are read, so the contexts of a long
conversation, which repeat its first turns, are neither shuffled nor stored on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A turn reads ``<s>role[INST]text</s>``.
TURN, BODY, END = "<s>", "[INST]", "</s>"

# Control strings in a text get a backslash after their bracket, and one more if they had some.
_CONTROL = r"/?INST\]|/?s>|/?SYS>"
_ESCAPE = rf"([\[<])(\\*(?:{_CONTROL}))"
_UNESCAPE = rf"([\[<])\\(\\*(?:{_CONTROL}))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, place, role, formatted, start``.

    ``place`` counts the turns from 0 and ``start`` is where the turn begins in the conversation's
    text.  Turns with the same number follow each other by role and text; repeated rows are turns
    too.  Null roles and texts count as empty; rows without a ``conv_id`` are one conversation.
    """
    formatted = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY), escaped(F.col("text")), F.lit(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = conversations.select("conv_id", "turn", "role", "text", formatted.alias("formatted"))
    return turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("place"),
        "role",
        "formatted",
        F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0)).alias("start"),
    )


def conversation_texts(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, replies``: all turns of a conversation in one text, which is one row by its purpose.

    ``replies`` lists the assistant turns: their ``place``, and where in the text the words to train on stand.
    """
    parts = F.sort_array(F.collect_list(F.struct("place", "formatted")))
    body = F.length(F.concat(F.lit(TURN), F.lit("assistant"), F.lit(BODY)))
    reply = F.struct(
        "place", (F.col("start") + body).alias("context_chars"), (F.length("formatted") - body - len(END)).alias("target_chars")
    )
    return turns.groupBy("conv_id").agg(
        F.array_join(parts["formatted"], "").alias("formatted"),
        F.collect_list(F.when(F.col("role") == "assistant", reply)).alias("replies"),
    )


def expand_examples(texts: DataFrame) -> DataFrame:
    """One example per assistant turn of :func:`conversation_texts`: ``conv_id, place, context, target``.

    The context is the conversation's text up to the reply, all turns before it included; only
    ``target`` is trained on.
    """
    replies = texts.select("conv_id", "formatted", F.explode("replies").alias("reply"))
    context_chars = F.col("reply.context_chars")
    return replies.select(
        "conv_id",
        "reply.place",
        F.substring("formatted", F.lit(1), context_chars).alias("context"),
        F.substring("formatted", context_chars + 1, F.col("reply.target_chars")).alias("target"),
    )


def full_examples(turns: DataFrame) -> DataFrame:
    """The examples of formatted turns, as :func:`expand_examples` returns them."""
    return expand_examples(conversation_texts(turns))


def read_back(turns: DataFrame) -> DataFrame:
    """What the formatted texts and the examples say about each conversation, read from them alone.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_examples,
    context_turns``; the last counts the finished turns in the contexts of all examples.
    """
    pattern = rf"(?s){TURN}(.*?)\[INST\](.*?){END}"
    roles = F.regexp_extract_all("formatted", F.lit(pattern), F.lit(1))
    texts = F.regexp_extract_all("formatted", F.lit(pattern), F.lit(2))
    line = F.lit("\n")
    said = F.zip_with(roles, texts, lambda role, text: F.concat(unescaped(role), line, unescaped(text), line))
    replies = F.sort_array(F.collect_list(F.struct("place", unescaped(F.col("target")).alias("text"))))
    trained = full_examples(turns).groupBy(F.col("conv_id").alias("of")).agg(
        F.array_join(replies["text"], "").alias("loss"),
        F.count(F.lit(1)).alias("n_examples"),
        F.sum(F.regexp_count("context", F.lit(END))).alias("context_turns"),
    )
    loss = F.coalesce("loss", F.lit(""))
    return (
        conversation_texts(turns)
        .join(trained, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .select(
            "conv_id",
            F.size(roles).cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length(loss).cast("long").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
            F.coalesce("context_turns", F.lit(0)).alias("context_turns"),
        )
    )
