"""Chat formatting: every participant of a dialogue in turn becomes the assistant.

For each participant the dialogue is rendered once more, with that speaker's turns
as the assistant's, everyone else as named users, and a loss mask that trains only
on the assistant's words.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.context import shared_root

UNKNOWN = "unknown"
OPEN, CLOSE = "<|", "|>"
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot pass for a mark: a space parts the characters that open one."""
    return F.replace(text, F.lit(OPEN), F.lit(" ".join(OPEN)))


def _rendered(turns: Column, speaker: Column) -> Column:
    """Text of the turns seen by ``speaker``, and the character spans of that speaker's own words."""

    def add(state: Column, turn: Column) -> Column:
        own = turn["speaker"] == speaker
        header = F.concat(F.lit(OPEN), F.when(own, "assistant").when(turn["speaker"] == "system", "system")
                          .otherwise(F.concat(F.lit("user name="), turn["speaker"])), F.lit(CLOSE + "\n"))
        start = state["length"] + F.length(header)
        end = start + F.length(turn["text"]) + len(END)
        return F.struct(
            F.concat(state["parts"], F.array(F.concat(header, turn["text"], F.lit(END)))).alias("parts"),
            end.cast("int").alias("length"),
            F.when(own, F.concat(state["mask"], F.array(F.struct(
                start.cast("int").alias("start"), end.cast("int").alias("end"))))).otherwise(state["mask"]).alias("mask"))

    empty = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("length"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return F.aggregate(turns, empty, add, lambda state: F.struct(
        F.array_join(state["parts"], "").alias("rendered"), state["mask"].alias("mask")))


def _with_other_parts(rows: DataFrame, turns: DataFrame) -> DataFrame:
    """Add what parts of longer conversations need from the others, in rows of their own.

    ``guest`` is one of the conversation's participants, ``opening`` a system turn of an
    earlier part that comes before anyone speaks.
    """
    place, is_system = F.struct("turn", "speaker"), F.col("speaker") == "system"
    longer = turns.groupBy(F.col("conv_id").alias("conv")).agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")).filter(
        "first_part < last_part").select("conv").checkpoint()
    rows = rows.withColumns({"guest": F.lit(None).cast("string"), "opening": F.lit(None).cast(rows.schema["own"].dataType)})
    if longer.isEmpty():
        return rows
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    parts = turns.select("conv_id", "part").distinct().join(longer, same, "left_semi")
    guests = turns.filter(~is_system).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("guest")).distinct()
    first_words = turns.filter(~is_system).join(longer, same, "left_semi").groupBy(F.col("conv_id").alias("conv")).agg(
        F.min(place).alias("first_words"))
    opening = turns.filter(is_system).join(first_words, same).filter(place < F.col("first_words")).select(
        "conv", F.col("part").alias("from_part"), F.struct("turn", "speaker", "text").alias("opening")).distinct()
    return rows.unionByName(
        parts.join(guests, same).select("conv_id", "part", "guest"), allowMissingColumns=True).unionByName(
        parts.join(opening, same & (F.col("part") > F.col("from_part"))).select("conv_id", "part", "opening"),
        allowMissingColumns=True)


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render every conversation once for each participant.

    Returns ``conv_id, part, assistant, n_turns, rendered, mask``: ``mask`` lists the
    character spans (end exclusive) to train on, each the assistant's words and the end
    mark after them.  System turns belong to the setting; they are shown to all and no
    one takes their place, so a conversation of system turns alone gives no row.

    Conversations longer than ``turns_per_part`` turn numbers continue in further
    parts, so no task ever holds an unbounded dialogue.  Every part is rendered for all
    participants of the conversation, so a participant's parts in order are the whole
    dialogue.  Each part begins with the system turns that open the conversation;
    ``n_turns`` counts only the part's own.  Exactly repeated rows count once.  Turns that share
    a number are ordered by speaker and text, unnumbered ones come first.  A null
    speaker is ``unknown``, a null text is empty, ``<|`` in a text becomes ``< |``, and rows without ``conv_id`` form a
    conversation of their own.  Other columns are ignored.
    """
    shared_root(conversations.sparkSession)
    turn = F.col("turn").cast("long")
    turns = conversations.select(
        "conv_id", F.floor(F.coalesce(turn, F.lit(0)) / turns_per_part).alias("part"), turn.alias("turn"),
        _plain(F.coalesce("role", F.lit(UNKNOWN))).alias("speaker"), _plain(F.coalesce("text", F.lit(""))).alias("text"))
    rows = turns.select("conv_id", "part", F.struct("turn", "speaker", "text").alias("own"))
    parts = _with_other_parts(rows, turns).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set("own")).alias("turns"), F.array_sort(F.collect_list("opening")).alias("opening"),
        F.collect_list("guest").alias("guests"))
    # array_sort puts null turn numbers first, as struct fields compare with nulls lowest.
    speakers = F.array_sort(F.array_distinct(F.concat("guests", F.filter(
        F.transform("turns", lambda t: t["speaker"]), lambda s: s != "system"))))
    return (
        parts.withColumn("assistant", F.explode(speakers))
        .withColumn("seen", _rendered(F.concat("opening", "turns"), F.col("assistant")))
        .select("conv_id", "part", "assistant", F.size("turns").alias("n_turns"), "seen.rendered", "seen.mask"))
