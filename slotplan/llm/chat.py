"""Chat formatting: every assistant turn becomes an example with all turns before it.

A turn is written as ``<|role|>text</s>``. Control strings inside texts are escaped with a
backslash, which :func:`unescape` takes out again, so no text can open or close a turn.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
# Control strings of common chat templates: the first character and what follows it.
CONTROL = r"([<\[])(\\*)(\||/s>|s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/s>|s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into each control string, or added where one has some."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn, with all turns before it as context.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``example`` (from
    0), ``text``, ``loss_start`` (characters before the part to train on) and ``loss_length``.
    Only the reply itself is trainable. Turns after the last reply form one more example with
    nothing to train on, so the output holds every turn.

    A missing role or text counts as empty. Turns with the same number are ordered by role and
    text; repeated rows are separate turns; rows without ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = lambda x: F.concat(header(x["role"]), escape(x["text"]), F.lit(END))
    last = F.size("turns") - 1
    replies = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    examples = turns.select("conv_id", F.transform("turns", written).alias("parts"),
                            F.transform("turns", lambda x: x["role"]).alias("roles"), replies.alias("replies"))
    at = F.col("at")
    own = F.get("parts", at)
    start = F.length(header(F.get("roles", at)))
    return (examples.select("conv_id", "parts", "roles", F.posexplode("replies").alias("example", "at"))
            .select("conv_id", "example", F.array_join(F.slice("parts", F.lit(1), at), "").alias("context"),
                    own.alias("reply"), start.alias("start"), (F.get("roles", at) == "assistant").alias("trained"))
            .select("conv_id", "example", F.concat("context", "reply").alias("text"),
                    F.when(F.col("trained"), F.length("context") + F.col("start")).otherwise(0).alias("loss_start"),
                    F.when(F.col("trained"), F.length("reply") - F.col("start") - len(END)).otherwise(0).alias("loss_length")))


def parse_turns(text: Column) -> Column:
    """The turns in a formatted text: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, END), lambda part: part != "")
    head = r"^<\|([^|]*)\|>"
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, head, 1)).alias("role"),
        unescape(F.regexp_replace(part, head, "")).alias("text")))


def describe_chats(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: turns, trainable text and size.

    The last example has every turn. Each example's trainable text is cut out by its mask.
    """
    loss = F.struct("example", unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length"))).alias("text"))
    joined = lambda parts: F.array_join(parts, "")
    return (examples.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(loss)).alias("losses"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", parse_turns(F.col("text")).alias("turns"),
                    joined(F.transform("losses", lambda x: x["text"])).alias("loss"), "formatted_chars")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(joined(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
