"""Chat logs as training text, without the snapshots that a longer log contains.

Chat systems often log a conversation again after every turn, so one conversation appears as many
logs of which each prefixes the next. A hash of every turn, added up along the conversation, gives
each prefix a hash. A log whose hash is that of a prefix of a longer log is dropped; of equal logs
the one with the smallest id stays. The rest are rendered with role markers.

Everything is DataFrame operations. Long conversations are handled in parts of bounded length, so no
task needs a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import table

#: Turns in a part of a conversation.
PART_TURNS = 1024


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """One row per distinct turn with two hashes of all that was said in it."""
    said = [F.col(c) for c in ("turn", "role", "text")]
    hashed = turns.select("conv_id", "part", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b")).distinct()
    return hashed.groupBy("conv_id", "part", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n"))


def _prefixes(hashes: DataFrame) -> DataFrame:
    """For every turn the hash and length of the conversation up to it, and the whole length."""
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    parts = hashes.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "conv_id", "part",
        *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")],
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("length"),
    )
    running = hashes.select(
        "conv_id", "part", *[F.bit_xor(c).over(so_far).alias(c) for c in ("a", "b")], F.sum("n").over(so_far).alias("n")
    )
    return running.join(before, ["conv_id", "part"]).select(
        "conv_id", "length", (F.col("n") + F.col("n_before")).alias("n"),
        *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("a", "b")],
    )


def format_chats(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render the conversations of a log (conv_id, turn, role, text) that no other log continues.

    Returns ``conv_id``, ``part`` (from 0; a conversation has one for each ``part_turns`` turn
    numbers in which something was said), ``n_turns`` and the rendered ``text``; the parts of a
    conversation, joined in order, are its whole text. Turns are ordered by turn number (null
    first), then role and text. Exact repeats of a row count once; null roles and texts read as
    empty; rows without a conversation id belong to no conversation and are left out. Role markers
    inside a text are broken up so that nobody can fake a turn.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))).alias("part"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    prefixes = _prefixes(_turn_hashes(turns))
    state = ["n", "a", "b"]
    whole = prefixes.where("n = length").groupBy(*state).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("n < length").select(*state).distinct()
    maximal = whole.join(continued, state, "left_anti").select("conv_id")

    said = turns.join(maximal, "conv_id", "left_semi").groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )
    rendered = F.transform(
        "turns", lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), F.replace(t["text"], F.lit("<|im_"), F.lit("<| im_")), F.lit("<|im_end|>\n"))
    )
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("order")) - 1
    return (
        said.select("conv_id", F.col("part").alias("order"), F.size("turns").alias("n_turns"), F.array_join(rendered, "").alias("text"))
        .select("conv_id", number.alias("part"), "n_turns", "text")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations of the log, each once and in full, as training text."""
    return format_chats(table(spark, data_dir, "conversations"))
