"""Chat formatting by rotating the perspective of a dialogue with several speakers.

Every participant gets a rendering of the dialogue in which they are the assistant and the
others are named users, so each learns only from their own words. The masks say which
characters those are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.session import checkpoint_dir


#: Messages without a turn number that are rendered together, about.
LOOSE = 64


def _loose_parts(said: DataFrame) -> DataFrame:
    """Messages without a turn number in bounded sets, which checksums deal out; ``part`` is below 0."""
    messages = said.where("turn IS NULL").groupBy("conv_id", "turn", "speaker", "text").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    sets = messages.groupBy(F.col("conv_id").alias("of")).agg(F.ceil(F.count(F.lit(1)) / LOOSE).alias("sets"))
    return (messages.join(sets, F.col("conv_id").eqNullSafe(F.col("of")))
            .groupBy("conv_id", (-1 - F.pmod(F.xxhash64("speaker", "text"), F.col("sets"))).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("messages"), F.sum("copies").alias("turns")))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "speaker", text_col: str = "text", system_speaker: str = "system",
                        turns_per_part: int | None = None) -> DataFrame:
    """``conv_id``, ``perspective``, ``part``, ``turns``, ``text`` and ``trained`` (spans ``start``,
    ``end`` in characters; ``end`` is exclusive) for every participant of every conversation.

    A message is written ``<|role|>`` or ``<|user:name|>``, its text, ``<|end|>``; a trained span
    covers the assistant's text and the end mark. ``<|`` inside a text becomes ``< |``, so that no text can
    pose as a mark. A dialogue is rendered whole, as part 0, and has to fit into one row. With
    ``turns_per_part`` it is cut every so many turn numbers, and later parts lack what was said before.

    The system speaker keeps its role and has no perspective of its own. Messages without a
    speaker are those of an unnamed user; a null text is an empty message. Repeated rows count
    once, and different messages of one turn follow in order of speaker and text. Messages without a
    turn number have no place in the dialogue. They come in sets of about ``LOOSE`` with parts
    below 0, equal ones written once, and ``turns`` counts them all. A conversation without any named
    participant gives no rows."""
    checkpoint_dir(turns.sparkSession)
    said = turns.select(F.col(conversation_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(speaker_col).alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0).cast("long")
    parts = (said.where("turn IS NOT NULL").groupBy("conv_id", part.alias("part"))
             .agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages"))
             .withColumn("turns", F.size("messages").cast("long")).unionByName(_loose_parts(said)).checkpoint())
    # Written first, so that a conversation with very many parts can be split in the join.
    speakers = (said.where(F.col("speaker").isNotNull() & (F.col("speaker") != system_speaker))
                .select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct().checkpoint())
    seen = parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["of"]))

    def rendered(m):
        mine = F.coalesce(m["speaker"] == F.col("perspective"), F.lit(False))
        role = (F.when(mine, F.lit("assistant")).when(m["speaker"] == system_speaker, F.lit("system"))
                .otherwise(F.concat_ws(":", F.lit("user"), F.replace(m["speaker"], F.lit("|"), F.lit("/")))))
        return F.struct(mine.alias("mine"), F.concat(F.lit("<|"), role, F.lit("|>")).alias("head"),
                        F.concat(F.replace(m["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>")).alias("body"))

    def span(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["mine"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (seen.withColumn("shown", F.transform("messages", rendered))
            .select("conv_id", "perspective", "part", "turns",
                    F.array_join(F.transform("shown", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                    F.aggregate("shown", empty, span)["spans"].alias("trained")))
