"""Chat training texts from logs of conversation events.

A log holds what happened to each message: streamed parts, edits and regenerations.
Events are grouped by message, put in order and folded into the message's final text;
the messages of a conversation are then written one after another with markers around
each, and the assistant's texts are marked for the training loss. All of it is built
from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Characters that control strings begin with, and what stands for them inside texts. The
#: escape character itself comes first, so that every text can be restored.
ESCAPES = (("~", "~0"), ("<", "~1"), ("[", "~2"))


def escaped(text: Column) -> Column:
    """Text in which no control string can occur."""
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of all conversations: conv_id, message, role and text.

    ``events`` has conv_id, message (its place in the conversation), sequence, role,
    action and text. In order of ``sequence``, ``delta`` adds its text, ``edit`` puts its
    text in place of all before, and ``regenerate`` empties the message; other actions
    change nothing. The last role given counts. Repeated events count once, a missing text
    or role is empty, and a missing conversation, message or sequence is a value of its own.
    """
    event = F.struct("sequence", "action", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))
    restarts = F.filter(
        F.transform("events", lambda one, place: F.when(one["action"].isin("edit", "regenerate"), place)), lambda place: place.isNotNull()
    )
    since = F.coalesce(F.array_max(restarts), F.lit(0))
    current = F.filter("events", lambda one, place: (place >= since) & one["action"].isin("delta", "edit"))
    text = F.array_join(F.transform(current, lambda one: one["text"]), "")
    return grouped.select("conv_id", "message", F.element_at("events", -1)["role"].alias("role"), text.alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, ``formatted`` and ``loss_spans``.

    ``messages`` has conv_id, message, role and text. ``loss_spans`` lists where the
    assistant's texts stand in ``formatted``: first character (from 0) and length.
    """
    head = F.concat(F.lit(BEGIN), escaped(F.col("role")), F.lit("\n"))
    written = F.struct("message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    grouped = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(written)).alias("turns"))
    sizes = F.transform("turns", lambda turn: F.length(turn["head"]) + F.length(turn["body"]) + len(END))
    formatted = F.array_join(F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(END))), "")
    # Each assistant text starts after the turns before it and its own head.
    state = "STRUCT<total: INT, spans: ARRAY<STRUCT<start: INT, length: INT>>>"
    nothing = F.struct(F.lit(0).alias("total"), F.array().cast("ARRAY<STRUCT<start: INT, length: INT>>").alias("spans")).cast(state)

    def add(sofar: Column, pair: Column) -> Column:
        turn = pair["turns"]
        span = F.struct((sofar["total"] + F.length(turn["head"])).alias("start"), F.length(turn["body"]).alias("length"))
        spans = F.when(turn["role"] == "assistant", F.concat(sofar["spans"], F.array(span))).otherwise(sofar["spans"])
        return F.struct((sofar["total"] + pair["sizes"]).alias("total"), spans.alias("spans")).cast(state)

    pairs = F.arrays_zip("turns", "sizes")
    return grouped.withColumn("sizes", sizes).select(
        "conv_id", formatted.alias("formatted"), F.aggregate(pairs, nothing, add, lambda total: total["spans"]).alias("loss_spans")
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        return F.struct(
            unescaped(F.substring(part, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1)).alias("role"),
            unescaped(F.substring(part, line + 1, F.length(part))).alias("text"),
        )

    return F.transform(parts, turn)


def read_loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, as the messages had it."""
    parts = F.transform(spans, lambda span: unescaped(F.substring(F.col(formatted), span["start"] + 1, span["length"])))
    return F.array_join(parts, "")
