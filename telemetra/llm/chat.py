"""Formatting conversations as training windows of a bounded number of tokens.

Running sums of the turns' tokens cut a conversation into spans of whole turns. Each
span becomes a window: the conversation's system turn, some turns of the span before
as context, then the span. The loss mask covers each assistant text in the one window
whose span holds it; where it is repeated as context it is masked out.

A turn is written as ``<|turn|>role<|says|>text<|end|>``. Control strings begin with
``<|``, which is escaped inside roles and texts, so the turns can be read back.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.quality import once

#: Tokens of a window's own turns and its system turn, and of the turns repeated before them.
SPAN_TOKENS, HISTORY_TOKENS = 1536, 384
#: Where byte-level tokenizers split a text; no token reaches over such a place.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which ``<|`` never occurs; ``unescaped`` gives the text back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def single_tokens(spark: SparkSession, vocabulary: str) -> DataFrame:
    """The runs of ASCII letters, some after a space, that a byte-level vocabulary (a tokenizer file's JSON) has whole."""
    ids = json.loads(vocabulary)["model"]["vocab"]
    words = [word.replace("\u0120", " ") for word in ids if re.fullmatch("\u0120?[A-Za-z]{2,}", word)]
    return spark.createDataFrame([(word,) for word in words], "word string")


def with_tokens(turns: DataFrame, line: str, words: DataFrame | None) -> DataFrame:
    """``turns`` with ``_tokens``: how many tokens a byte-level tokenizer makes of a line, or more, never fewer.

    Each of ``words`` is one token where the tokenizer splits it off; every other byte counts as one.
    """
    bytes_in = F.octet_length(line).cast("long")
    if words is None:
        return turns.withColumn("_tokens", bytes_in)
    turns = turns.withColumn("_row", F.monotonically_increasing_id())
    found = turns.select("_row", F.explode(F.regexp_extract_all(line, F.lit(WORDS), F.lit(0))).alias("word"))
    saved = (found.join(F.broadcast(words), "word").groupBy("_row")
             .agg(F.sum(F.length("word") - 1).alias("_saved")))
    return turns.join(saved, "_row", "left").withColumn(
        "_tokens", bytes_in - F.coalesce("_saved", F.lit(0))).drop("_row", "_saved")


def format_conversations(turns: DataFrame, span_tokens: int = SPAN_TOKENS, history_tokens: int = HISTORY_TOKENS,
                         words: DataFrame | None = None) -> DataFrame:
    """Windows (conv_id, window, text, repeated, loss) of a table of conv_id, turn, role and text.

    ``repeated`` counts the turns at a window's start that earlier windows hold;
    ``loss`` lists the first character and the length of the texts to learn from. A
    span and the system turn exceed ``span_tokens`` only where that turn and one other do.
    ``words`` are those that the tokenizer makes one token of, see :func:`single_tokens`; without
    them each byte counts as a token. ``turns`` must read the same each time, as files do. An
    empty table gives no windows, and a turn of any length stays whole. Turns are ordered by
    number, equal ones by role and text; repeated rows are turns of their own. Null
    roles and texts are empty, rows with a null conv_id form one conversation, and other
    columns are ignored.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    before_text = F.concat(F.lit(TURN), role, F.lit(SAYS))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("_text"),
                         F.concat(before_text, text, F.lit(END)).alias("_line"),
                         F.length(before_text).alias("_lead"))
    turns = with_tokens(turns, "_line", words)

    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "_text")
    turns = turns.withColumn("_place", F.row_number().over(whole))
    # every window has the system turn, so it takes room in all of them
    is_system = (F.col("_place") == 1) & (F.col("role") == "system")
    system = F.coalesce(F.max(F.when(is_system, F.col("_tokens"))).over(Window.partitionBy("conv_id")), F.lit(0))
    turns = (turns.withColumn("_room", F.greatest(F.lit(span_tokens) - system, F.lit(1)))
             .withColumn("_tokens", F.when(is_system, 0).otherwise(F.col("_tokens")))
             .withColumn("_sum", F.sum("_tokens").over(whole.rowsBetween(Window.unboundedPreceding, 0))))
    # turns whose running sum ends in the same stretch; only the first may reach over its start
    turns = turns.withColumn("_stretch", F.floor(F.greatest(F.col("_sum") - 1, F.lit(0)) / F.col("_room")))
    stretch = Window.partitionBy("conv_id", "_stretch")
    starts = F.col("_place") == F.min("_place").over(stretch)
    fits = F.sum("_tokens").over(stretch) <= F.col("_room")
    turns = turns.withColumn("_part", F.when(starts | fits, 0).otherwise(1))
    turns = turns.withColumn("_span", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("_stretch", "_part")))
    last = F.max("_span").over(Window.partitionBy("conv_id"))
    after = F.max("_sum").over(Window.partitionBy("conv_id", "_span")) - F.col("_sum") + F.col("_tokens")

    # a turn goes to its own window and perhaps, as context, to later ones
    own = F.array(F.col("_span"))
    later = F.when(is_system & (last > F.col("_span")), F.sequence(F.col("_span") + 1, last)).when(
        ~is_system & (after <= history_tokens) & (last > F.col("_span")), F.array(F.col("_span") + 1))
    turns = turns.withColumn("_windows", F.concat(own, F.coalesce(later, F.array().cast("array<int>"))))
    copies = turns.select("conv_id", "_place", "_line", "_lead", "_span", "role", F.length("_text").alias("_length"),
                          F.explode("_windows").alias("window"))
    within = Window.partitionBy("conv_id", "window").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    copies = copies.withColumn("_start", F.coalesce(F.sum(F.length("_line")).over(within), F.lit(0)) + F.col("_lead"))
    learned = (F.col("role") == "assistant") & (F.col("window") == F.col("_span"))
    span = F.struct(F.col("_start").cast("int").alias("start"), F.col("_length").alias("length"))
    return copies.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("_place", "_line"))).alias("_lines"),
        F.sum((F.col("window") > F.col("_span")).cast("int")).alias("repeated"),
        F.array_sort(F.collect_list(F.when(learned, span))).alias("loss"),
    ).select("conv_id", "window", F.array_join("_lines._line", "").alias("text"), "repeated", "loss")


def read_turns(windows: DataFrame) -> DataFrame:
    """Windows with ``turns``, the roles and texts that they add to the conversation, and ``learned``, the masked-in texts."""
    windows = once(windows, "_parts", r"split(text, r'<\|end\|>')")
    parts = F.slice("_parts", F.col("repeated") + 1, F.greatest(F.size("_parts") - 1 - F.col("repeated"), F.lit(0)))
    turn = lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(TURN) + 1, 1 << 30), SAYS, 1)).alias("role"),
        unescaped(F.substring_index(part, SAYS, -1)).alias("text"))
    return windows.withColumn("turns", F.transform(parts, turn)).withColumn("learned", F.transform(
        "loss", lambda span: unescaped(F.substring(F.col("text"), span["start"] + 1, span["length"])))).drop("_parts")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What can be read back from each conversation's windows, as counts and digests."""
    spoken = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    read = read_turns(windows).select(
        "conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.struct("window", F.array_join(spoken, "").alias("turns"), F.array_join("learned", "").alias("loss")).alias("part"))
    parts = F.array_sort(F.collect_list("part"))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        parts.alias("parts"))
    whole = whole.select("conv_id", "n_turns", "formatted_chars", F.array_join("parts.turns", "").alias("turns"),
                         F.array_join("parts.loss", "").alias("loss"))
    return whole.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
