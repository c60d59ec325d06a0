"""Training dialogues from every speaker's point of view.

A dialogue of several people is rendered once for each of them: that speaker's turns
become the assistant's, which are to be learned, and all others are users with a name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opens and closes a message; a text that contains the beginning of one is broken up.
OPEN, CLOSE, MARK = "<|im_start|>", "<|im_end|>\n", "<|"
UNKNOWN = "unknown"


def _plain(text: Column) -> Column:
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit(MARK), F.lit("< |"))


def _openings(said: DataFrame, context: Sequence[str]) -> DataFrame:
    """The `context` turns before anyone else speaks, of conversations with several parts."""
    long = said.groupBy("conv_id").agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last")
    of_long = said.join(long.select("conv_id"), "conv_id", "left_semi")
    place, is_context = F.struct("said.turn", "said.speaker"), F.col("said.speaker").isin(*context)
    begins = of_long.where(~is_context).groupBy("conv_id").agg(F.min(place).alias("_begins"))
    before = of_long.where(is_context).join(begins, "conv_id").where(place < F.col("_begins"))
    return before.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "said"))).alias("_opening"))


def rotate_speakers(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    context: Sequence[str] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """One row per conversation, part and speaker.

    Returns conv_id, part, speaker, n_turns; `messages` (role, name, content, learned);
    the rendered `text`; and `spans`, the character ranges of the text to learn from, each
    with its closing mark. Turns of `context` speakers stay as they are and get no rendering
    of their own, so a conversation of these alone gives no row.

    A conversation is cut into parts by turn number, so that one of any length fits: every
    speaker gets every part, also where they are silent, and every part begins with the
    `context` turns that open the conversation. Turns with the same number go by
    speaker and text, and repeated rows are repeated turns. A null or blank speaker is a
    user named `unknown` without a rendering of its own. Rows without a conversation are
    each a dialogue of one turn, with a null conv_id. A null text is an empty turn.
    """
    who = F.trim(F.coalesce(F.col(speaker).cast("string"), F.lit("")))
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.floor(F.coalesce(F.col(order), F.lit(0)) / turns_per_part).cast("long").alias("part"),
        F.struct(
            F.col(order).alias("turn"),
            F.when(who == "", UNKNOWN).otherwise(_plain(who)).alias("speaker"),
            _plain(F.col(text)).alias("content"),
        ).alias("said"),
    )
    silent = [UNKNOWN, *context]
    speakers = said.where("conv_id is not null").select("conv_id", F.col("said.speaker").alias("speaker")).distinct()
    parts = said.where("conv_id is not null").groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    earlier = F.filter("_opening", lambda o: o["part"] < F.col("part"))
    opened = F.concat(F.coalesce(F.transform(earlier, lambda o: o["said"]), F.array()), "turns")
    parts = parts.join(_openings(said.where("conv_id is not null"), context), "conv_id", "left").select("conv_id", "part", opened.alias("turns"))
    several = parts.join(speakers.where(~F.col("speaker").isin(silent)), "conv_id")
    alone = said.where("conv_id is null and not said.speaker in ({})".format(",".join(f"'{s}'" for s in silent)))
    alone = alone.select("conv_id", "part", F.array("said").alias("turns"), F.col("said.speaker").alias("speaker"))

    def message(turn: Column) -> Column:
        own, kept = turn["speaker"] == F.col("speaker"), turn["speaker"].isin(*context)
        return F.struct(
            F.when(own, "assistant").when(kept, turn["speaker"]).otherwise("user").alias("role"),
            F.when(~own & ~kept, turn["speaker"]).alias("name"),
            turn["content"].alias("content"),
            own.alias("learned"),
        )

    def head(m: Column) -> Column:
        return F.concat(F.lit(OPEN), m["role"], F.when(m["name"].isNull(), "").otherwise(F.concat(F.lit(" name="), m["name"])), F.lit("\n"))

    rendered = (
        several.unionByName(alone)
        .withColumn("messages", F.transform("turns", message))
        .withColumn("_heads", F.transform("messages", head))
        .withColumn("_sizes", F.zip_with("messages", "_heads", lambda m, h: F.length(h) + F.length(m["content"]) + len(CLOSE)))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    ends = F.aggregate(
        "_sizes",
        start,
        lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["ends"], F.array(s["at"] + n)).alias("ends")),
        lambda s: s["ends"],
    )
    spans = F.transform(
        "messages",
        lambda m, i: F.struct(
            m["learned"].alias("learned"),
            (F.get("_ends", i) - F.length(m["content"]) - len(CLOSE)).alias("start"),
            F.get("_ends", i).alias("end"),
        ),
    )
    learned = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return rendered.withColumn("_ends", ends).select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").alias("n_turns"),
        "messages",
        F.array_join(F.zip_with("_heads", "messages", lambda h, m: F.concat(h, m["content"], F.lit(CLOSE))), "").alias("text"),
        learned.alias("spans"),
    )
