"""Chat logs to training text.

Chat services log events, not messages: a message arrives as streamed pieces,
may be edited, and may be generated anew. :func:`reconstruct` replays each
message's events, and :func:`render` writes the messages of a conversation as one
text with marked turns. :func:`read_back` is the inverse. All run on SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What follows "<" or "[" in the control strings of common chat formats, this one's
# turn marks ("<|role|>") included. A backslash after the first character keeps such
# a string in a text from acting as control; one that has backslashes gets one more.
CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"
END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{CONTROL}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{CONTROL}))", "$1")


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of an event log.

    events: conv_id, seq (order within the conversation), turn (the message's place in
    it), kind, role, text. A ``delta`` appends its text, an ``edit`` replaces what the
    message holds, and a ``regenerate`` empties it before new deltas. The role is that
    of the latest event that has one. Null texts are empty, unknown kinds count as
    deltas, and events of equal seq apply in order of kind, then text.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"),
                     F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i))
    from_ = F.greatest(F.coalesce(F.array_max(resets), F.lit(0)), F.lit(0))
    live = F.slice("log", from_ + 1, F.greatest(F.size("log") - from_, F.lit(0)))
    roles = F.filter(F.col("log.role"), lambda r: r.isNotNull())
    return log.select(
        "conv_id", "turn", F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(live, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
        .alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``formatted``, its turns in order as
    ``<|role|>text<|end|>``.

    messages: conv_id, turn, role, text; every row is a message. Ties in turn are
    ordered by role, then text. Null roles and texts are empty. A null conv_id is a
    conversation of its own.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), r"\|(?=\\*>)", r"|\\")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                    F.concat(F.lit("<|"), role, F.lit("|>"), escape(F.coalesce("text", F.lit(""))), F.lit(END)).alias("out"))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join("turns.out", "").alias("formatted")))


def read_back(formatted: Column, loss_roles: tuple[str, ...] = ("assistant",)) -> Column:
    """The turns of a rendered conversation: an array of (role, text, loss), where
    ``loss`` says that the text is trained on."""
    pieces = F.split(formatted, r"<\|end\|>", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        at = F.locate("|>", piece, 3)
        role = unescape(F.regexp_replace(F.substring(piece, F.lit(3), at - 3), r"\|\\(?=\\*>)", "|"))
        return F.struct(role.alias("role"), unescape(F.substring(piece, at + 2, F.char_length(piece))).alias("text"),
                        role.isin(*loss_roles).alias("loss"))
    return F.transform(pieces, turn)


def events_of(messages: DataFrame) -> DataFrame:
    """Messages that were logged whole, as events: each is one delta, and rows that share
    a place in the conversation follow each other in order of role and text."""
    place = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    return messages.select("conv_id", place.alias("seq"), place.alias("turn"), F.lit("delta").alias("kind"), "role", "text")
