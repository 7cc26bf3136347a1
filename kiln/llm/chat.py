"""Chat formatting from event logs.

A conversation is stored as events: messages begun, streamed deltas, edits and
regenerations. Events are partitioned by conversation and message, sorted by
sequence and folded into final messages, which are rendered with a chat
template. The template marks every turn, records which characters are to be
learned, and escapes its control strings inside texts so that formatted
conversations can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.corpus import body

START = "<|im_start|>"
END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"

#: What may follow ``<`` or ``[`` to make a control string of common chat templates:
#: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"

#: Kinds of event. A message opens a turn's text, a delta appends to it, and an
#: edit or a regeneration replaces all that came before it.
APPENDS = "delta"
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Put a backslash into every control string; one more where some are there already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event logs.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``.
    Returns ``conv_id``, ``turn``, ``message``, ``role`` and ``text``, one row per
    message. Events are applied by ``seq``; an unknown or null kind appends, a
    null text is empty. A turn may hold several messages (``message`` numbers
    them). The role is that of the latest event that states one.
    """
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")
    opens = F.when(F.col("kind") == "message", 1).otherwise(0)
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, 0)
    numbered = events.withColumn("message", F.sum(opens).over(so_far)).withColumn(
        "nth", F.row_number().over(in_turn))
    resets = F.col("kind").isin(*RESETS)
    parts = numbered.groupBy("conv_id", "turn", "message").agg(
        F.array_sort(F.collect_list(F.struct("nth", body("text").alias("text")))).alias("parts"),
        F.max(F.when(resets, F.col("nth"))).alias("since"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("nth", "role")))["role"].alias("role"))
    alive = F.filter("parts", lambda p: p["nth"] >= F.coalesce(F.col("since"), F.lit(0)))
    return parts.select("conv_id", "turn", "message", "role",
                        F.array_join(F.transform(alive, lambda p: p["text"]), "").alias("text"))


def format_conversations(messages: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Render messages (``conv_id``, ``turn``, ``message``, ``role``, ``text``) by conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and
    length, in code points of ``formatted``, of every text of ``learned_role``.
    Texts are joined in order of turn and message; a null role or text is empty.
    A conversation is one row of the result, so it has to fit into a task.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "message", "role", "text")
    head = F.concat(F.lit(START), F.url_encode(body("role")), F.lit("\n"))
    turns = messages.select("conv_id", F.row_number().over(in_order).alias("nth"), "role",
                            head.alias("head"), escape(body("text")).alias("said"))
    turns = turns.withColumn("length", F.length("head") + F.length("said") + len(END))
    before = Window.partitionBy("conv_id").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0)) + F.length("head"))
    learned = F.when(F.col("role") == learned_role, F.struct(
        F.col("start"), F.length("said").cast("long").alias("length")))
    return turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", F.concat("head", "said", F.lit(END)).alias("text")))).alias("turns"),
        F.array_sort(F.collect_list(learned)).alias("loss_spans")).select(
        "conv_id", F.array_join(F.col("turns.text"), "").alias("formatted"), "loss_spans")


def read_formatted(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        F.url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def learned_texts(formatted: Column | str, spans: Column | str) -> Column:
    """The unescaped texts under the loss spans, in order."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(spans, lambda s: unescape(F.substring(
        text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format a log of whole messages and digest what is read back from the output.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; every row
    is a message of its own, repeated ones too.
    """
    events = conversations.select(
        "conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    formatted = format_conversations(fold_events(events))
    said = F.array_join(F.transform(read_formatted("formatted"), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(learned_texts("formatted", "loss_spans"), "")
    return formatted.select(
        "conv_id", F.size(read_formatted("formatted")).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
