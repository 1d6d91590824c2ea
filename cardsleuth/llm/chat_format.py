r"""Training texts of chats, rebuilt from the log of what happened in them.

A chat is logged as events: pieces of an answer as they stream in, edits, and answers generated anew.
The log is parted by conversation and sorted by sequence number, folded into the final messages, and each
conversation is rendered as one text in which every turn is marked:

    <turn>assistant<text>The answer.</turn>

A mark inside a role or text gets a backslash after its ``<``, and one more if it has some already, so
``<\turn>`` becomes ``<\\turn>``. No text can then end its turn, and every text can be read back exactly.
All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TURN, TEXT, END = "<turn>", "<text>", "</turn>"
MARK = r"(turn|text|/turn)>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + MARK, r"<\\$1$2>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + MARK, r"<$1$2>")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the messages that remain when all events have been applied.

    ``events`` has conv_id, seq, turn, role, kind and text. A ``delta`` adds its text to the message of its
    turn. An ``edit`` replaces that message's text. ``regenerate`` drops the message and all later turns;
    its own text (mostly null) starts the new message. A message's role is the last that is not null.

    Null texts count as empty. An event delivered twice counts once; events that share a sequence number but
    differ are applied in the order of their texts, and those without one come first. A null turn is the first
    turn, and rows without a conv_id form one conversation. Other columns are ignored.
    """
    events = events.select("conv_id", F.coalesce("seq", F.lit(-1)).cast("long").alias("seq"), "turn", "role", "kind", "text")
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    restart = F.min(F.when(F.col("kind") == REGENERATE, F.col("turn"))).over(later)
    edited = F.max(F.when(F.col("kind") == EDIT, F.col("seq"))).over(Window.partitionBy("conv_id", "turn"))
    alive = events.select("*", restart.alias("restart")).filter("restart is null or turn is null or turn < restart")
    valid = alive.select("*", edited.alias("edited")).filter("edited is null or seq >= edited")
    piece = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    return valid.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.array_sort(F.collect_set(piece))["text"], "").alias("text"),
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, pieces): each conversation as pieces of text, in order, with the loss mask of each.

    The pieces joined are the training text. Only the texts of ``loss_role`` are under the mask, without
    their marks. A conversation is one row, so its text has to fit into an executor's memory.
    """
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(m: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(m["role"]), F.lit(TEXT))
        return F.array(piece(head, F.lit(False)), piece(escaped(m["text"]), m["role"] == loss_role), piece(F.lit(END), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def format_chats(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Training text of every conversation in the log, as pieces with their loss mask."""
    return render(final_messages(events), loss_role)


def training_text(pieces: Column) -> Column:
    return F.array_join(pieces["text"], "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a training text, exactly as they were before it was rendered."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescaped(F.split_part(t, F.lit(TEXT), F.lit(2))).alias("text"),
    ))


def read_loss(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what is read back from formatted conversations."""
    read = formatted.select("conv_id", training_text(F.col("pieces")).alias("formatted"), read_loss(F.col("pieces")).alias("loss"))
    turns = read.select("*", read_turns(F.col("formatted")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
