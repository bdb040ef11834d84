"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: the text holds all
earlier turns as context and ends with that reply, and only the reply is under
the loss mask. Everything is a built-in Spark expression.

The template writes a turn as ``<turn ROLE>TEXT</turn>`` and a newline. A text
that holds such a mark gets one more backslash inside it (``<\\/turn>``), which
``unescape`` takes away again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
_OPEN = "<turn "


def escape(text: Column) -> Column:
    """Put a backslash into every template mark found in ``text``."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", "<$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%"))


def expand_examples(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """One row per example: ``conv_id, example, text, loss_start, loss_chars``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are
    ignored. Turns are ordered by ``turn`` (nulls first), then role and text, so
    repeated turn numbers and repeated rows have a fixed place and are all kept.
    A null role or text counts as empty, and rows with a null ``conv_id`` form
    one conversation. ``text[loss_start : loss_start + loss_chars]`` (0-based,
    code points) is the reply to train on, still escaped.

    Turns after the last reply, or all turns where there is no reply, are kept
    in a closing example without a target (``loss_chars`` null), so the examples
    hold the whole conversation; leave those rows out of training.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    head = F.concat(F.lit(_OPEN), _escape_role(F.col("role")), F.lit(">"))
    placed = (turns
              .withColumn("piece", F.concat(head, F.col("body"), F.lit(TURN_END)))
              .withColumn("position", F.row_number().over(order))
              .withColumn("until", F.sum(F.length("piece").cast("long")).over(
                  order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "position", "piece", "until", F.length("body").cast("long").alias("chars"),
            (F.col("role") == target_role).alias("target")))).alias("turns"))
    cut = (F.col("t.target") | (F.col("t.position") == F.size("turns")))
    loss_start = F.col("t.until") - len(TURN_END) - F.col("t.chars")
    return (whole
            .withColumn("whole", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))
            .select("conv_id", "whole", "turns", F.explode("turns").alias("t"))
            .where(cut)
            .select("conv_id", F.col("t.position").alias("example"),
                    F.substring("whole", F.lit(1), F.col("t.until").cast("int")).alias("text"),
                    F.when(F.col("t.target"), loss_start).alias("loss_start"),
                    F.when(F.col("t.target"), F.col("t.chars")).alias("loss_chars")))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    pieces = F.split(text, TURN_END)
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(whole, lambda p: F.struct(
        _unescape_role(F.substring_index(F.substr(p, F.lit(len(_OPEN) + 1)), ">", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, ">") + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the formatted examples back and digest each conversation.

    The turns come from the longest example, the trained text from under every
    example's loss mask.
    """
    loss = unescape(F.substring("text", (F.col("loss_start") + 1).cast("int"),
                                F.col("loss_chars").cast("int")))
    per = (examples.withColumn("loss", F.when(F.col("loss_chars").isNotNull(), loss))
           .groupBy("conv_id").agg(
               F.max_by("text", "example").alias("text"),
               F.sort_array(F.collect_list(F.when(
                   F.col("loss").isNotNull(), F.struct("example", "loss")))).alias("losses"),
               F.sum(F.length("text").cast("long")).alias("formatted_chars"),
               F.count("loss").alias("n_examples")))
    read = per.select(
        "conv_id", read_turns(F.col("text")).alias("turns"), "formatted_chars", "n_examples",
        F.array_join(F.transform("losses", lambda x: x["loss"]), "").alias("loss"))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
