"""Chat formatting by prefix-target expansion.

Every assistant turn becomes one training example: the turns before it are the
context, and only that reply carries loss.  Turns after the last reply, and
conversations without a reply, form one more example without a target, so the
output holds every conversation whole.

A turn is written ``<s>role<|text|>text</s>``.  Control strings inside a role
or a text get a backslash after their first character (one more if they have
some already), which :func:`unescape` takes away again, so no text can forge a
turn or an instruction marker.  All work is built-in functions over one
grouping by conversation; a conversation has to fit into one row.

Defined results for odd input: a null role or text is empty; turns are ordered
by turn number (null first), then role, then text, and repeated rows stay
repeated turns; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<s>", "<|text|>", "</s>"
#: The template's own markers, and instruction markers that chat models obey,
#: split after the first character.
_MASKED = r"([<\[])(\\*)(s>|/s>|\|text\|>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MASKED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(s>|/s>|\|text\|>|INST\]|/INST\])", "$1$2$3")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, target turn (null without one), text, loss span.

    ``loss_start`` and ``loss_end`` are code points of ``text``, end exclusive.
    """
    clean = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.select("conv_id", F.struct("turn", clean("role"), clean("text")).alias("t"))
    one = lambda t: F.concat(F.lit(START), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))
    talks = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
             .withColumn("parts", F.transform("turns", one))
             .withColumn("n", F.size("parts")))
    targets = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: (
        (F.element_at("turns", i).role == "assistant") | (i == F.col("n"))))
    examples = talks.select("conv_id", "turns", "parts", F.explode(targets).alias("last"))
    is_reply = F.element_at("turns", F.col("last")).role == "assistant"
    loss_end = F.char_length("text") - len(END)
    reply = F.char_length(escape(F.element_at("turns", F.col("last")).text))
    return (examples.withColumn("text", F.array_join(F.slice("parts", 1, F.col("last")), ""))
            .select("conv_id", F.when(is_reply, F.col("last") - 1).alias("target"), "text",
                    F.when(is_reply, loss_end - reply).alias("loss_start"),
                    F.when(is_reply, loss_end).alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover turns and trained replies of every conversation from its examples.

    The longest example holds all turns; each reply comes from its own loss span.
    """
    masked = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", F.char_length("text")).alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct(
            "target", unescape(masked).alias("reply"))))).alias("replies"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"))
    turns = F.slice(F.split("whole", END, -1), F.lit(1), F.size(F.split("whole", END, -1)) - 1)
    field = lambda part, k: unescape(F.element_at(F.split(part, r"<\|text\|>", -1), k))
    talks = talks.withColumn("turns", F.transform(turns, lambda p: F.struct(
        F.substring(field(p, 1), len(START) + 1, 2**30).alias("role"), field(p, 2).alias("text"))))
    return talks.select("conv_id", "turns", "replies.reply", "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the examples hold, read back from them."""
    back = read_back(format_examples(conversations))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                F.lit("\n"))), "")
    loss = F.array_join("reply", "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       digest(told).alias("turns_sha256"),
                       F.char_length(loss).cast("long").alias("loss_chars"),
                       digest(loss).alias("loss_sha256"), "formatted_chars")
