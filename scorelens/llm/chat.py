"""Rebuild chats from their event log and render them as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is rendered as <turn ROLE>TEXT</turn> and a line break; < and & inside roles and texts are escaped.
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    """The text without '<', so that it cannot open or close a turn; `unescape` gives it back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as events that each post one message.

    Turns order the messages, null first; rows of the same turn are all kept, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    seq = F.row_number().over(order).cast("long")
    return conversations.select(
        "conv_id", seq.alias("seq"), F.lit("post").alias("event"), seq.alias("message_id"), "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation from its log (conv_id, seq, event, message_id, role, text).

    Events apply in the order of seq. `post` starts a message or replaces its text, `edit` replaces it,
    `delta` appends a streamed part, and `regenerate` empties the message and discards every message
    that began after it, up to then; what follows builds the new version. Null texts count as empty.
    Returns conv_id, seq (of the message's first event), role, text.
    """
    conversation = Window.partitionBy("conv_id")
    message = Window.partitionBy("conv_id", "message_id")
    later = conversation.orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    replaces = F.col("event").isin("post", "edit", "regenerate")
    live = (
        events.withColumn("began", F.min("seq").over(message))
        .withColumn("cut", F.min(F.when(F.col("event") == "regenerate", F.col("began"))).over(later))
        .withColumn("dropped", F.max((F.col("seq") == F.col("began")) & (F.coalesce("cut", "seq") < F.col("seq"))).over(message))
        .withColumn("from", F.coalesce(F.max(F.when(replaces, F.col("seq"))).over(message), F.col("began")))
        .where("NOT dropped AND seq >= from")
    )
    parts = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message_id").agg(
        F.min("began").alias("seq"),
        F.max("role").alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
    ).drop("message_id")


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation from its messages (conv_id, seq, role, text).

    Columns: conv_id, formatted, and loss_spans: start and end, in characters of `formatted`, of the
    text of each message by the role `learn`. Null roles and texts count as empty.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(">"), F.lit("&gt;"))
    head = F.concat(F.lit("<turn "), role, F.lit(">"))
    body = escape(F.coalesce("text", F.lit("")))
    so_far = Window.partitionBy("conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    turns = messages.select("conv_id", "seq", "role", head.alias("head"), body.alias("body")).withColumn(
        "end", F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(so_far) - len(CLOSE)
    )
    span = F.when(F.col("role") == learn, F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    piece = F.struct("seq", F.concat("head", "body", F.lit(CLOSE)).alias("piece"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.replace(F.substring(piece, F.lit(7), F.instr(piece, ">") - 7), F.lit("&gt;"), F.lit(">"))
        text = F.substring(piece, F.instr(piece, ">") + 1, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training text and loss spans of every conversation in a table of finished turns."""
    return render(fold_events(message_events(conversations)))


def chat_digest(formatted: DataFrame) -> DataFrame:
    """What rendered conversations hold, read back from their text: turns, loss text and lengths.

    turns_sha256 covers role, line break, text, line break of each turn; loss_sha256 the text under
    the loss mask, unescaped and without separators; loss_chars and formatted_chars count characters.
    """
    turns = parse(F.col("formatted"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(masked, "").alias("loss")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
