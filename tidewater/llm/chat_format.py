"""Render dialogues for chat training, once from each participant's side.

For every participant the whole dialogue is written out with that speaker as
the assistant and everybody else as a named user. The model is to learn only
what its speaker says, so each rendering comes with the places of those turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

# Turns of these roles frame the dialogue; nobody speaks them.
CONTEXT_ROLES = ("system",)
UNNAMED = "unknown"

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for a turn's marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _name(role: Column) -> Column:
    """The speaker's name as turns show it: letters and digits of any script."""
    return F.regexp_replace(role, r"[^\p{L}\p{M}\p{N}_.-]+", "_")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """``conv_id, speaker, n_turns, text, learn``: one row per dialogue and
    participant with the whole dialogue. ``learn`` holds the start and end
    (characters, end excluded) of what the speaker says.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Turns come
    in order of ``turn`` (null first), then role and text; a repeated turn is
    said twice. Speakers are told apart by their whole role; only the names shown
    in the text are simplified. A null role is a speaker called ``unknown``, a null text says
    nothing. Turns without a ``conv_id`` belong to no dialogue, and a dialogue
    without participants has no renderings."""
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), _plain(F.col("text")).alias("text"))
    speakers = turns.where(~F.col("role").isin(*CONTEXT_ROLES)).select("conv_id", F.col("role").alias("speaker")).distinct()
    shown = (F.when(F.col("role").isin(*CONTEXT_ROLES), F.col("role")).when(F.col("role") == F.col("speaker"), "assistant")
             .otherwise(F.concat(F.lit("user name="), _name(F.col("role")))))
    seen = turns.join(speakers, "conv_id").withColumns({
        "head": F.concat(F.lit(OPEN), shown, F.lit("\n")), "said": F.concat("text", F.lit(CLOSE))})

    dialogue = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "text")
    size = F.char_length("head") + F.char_length("said") + 1
    before = F.coalesce(F.sum(size).over(dialogue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")
    placed = seen.withColumn("start", before)
    said_at = F.col("start") + F.char_length("head")
    own = F.when(F.col("role") == F.col("speaker"), F.struct(said_at.alias("start"), (said_at + F.char_length("said")).alias("end")))
    lines = F.sort_array(F.collect_list(F.struct("start", F.concat("head", "said", F.lit("\n")).alias("line"))))
    return placed.groupBy("conv_id", "speaker").agg(
        F.count("*").cast("int").alias("n_turns"), F.array_join(lines["line"], "").alias("text"),
        F.sort_array(F.collect_list(own)).alias("learn"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render all conversations from each participant's side."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
