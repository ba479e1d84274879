"""Chat transcripts for training: collapse cumulative snapshots, then render the rest.

Logs often hold a conversation many times, once after every turn. A snapshot is a prefix of a
longer conversation. Every turn carries the hash of all turns before it; a conversation whose own
hash occurs there is continued elsewhere and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Turns are handled in blocks of this many turn numbers, so that no task holds a whole long log.
BLOCK_TURNS = 256
HASHES = ["hash_a", "hash_b"]


def clean_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their block and two 64-bit hashes of number, role and text.

    A null turn number counts as 0, a null role as ``user`` and a null text as empty. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    return turns.select("*", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
                        F.xxhash64("turn", "role", "text").alias("hash_a"),
                        F.xxhash64(F.lit("b"), "text", "role", "turn").alias("hash_b"))


def _combined() -> list[Column]:
    return [F.count("*").alias("turns"), *[F.bit_xor(name).alias(name) for name in HASHES]]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The distinct hashes of all proper prefixes: ``turns`` (their number), ``hash_a``, ``hash_b``.

    The hash of a prefix is the exclusive or of its turns' hashes, which blocks can sum up apart.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def running(turns_so_far: Column, window: WindowSpec, prefix: str) -> list[Column]:
        values = {"turns": turns_so_far} | {name: F.bit_xor(name) for name in HASHES}
        return [F.coalesce(value.over(window), F.lit(0)).alias(prefix + name) for name, value in values.items()]
    rows = turns.select("conv_id", "block", *running(F.count("*"), inside, "inner_"))
    blocks = turns.groupBy("conv_id", "block").agg(*_combined()).select(
        "conv_id", "block", *running(F.sum("turns"), before, "outer_"))
    return rows.join(blocks, ["conv_id", "block"]).select(
        (F.col("inner_turns") + F.col("outer_turns")).alias("turns"),
        *[F.col(f"inner_{name}").bitwiseXOR(F.col(f"outer_{name}")).alias(name) for name in HASHES]
    ).where("turns > 0").distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: ``conv_id`` and ``copies``.

    Of equal conversations the smallest id stands for all; ``copies`` counts them.
    """
    whole = turns.groupBy("conv_id").agg(*_combined()).groupBy("turns", *HASHES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(turn_prefixes(turns), ["turns", *HASHES], "left_anti").select("conv_id", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation as ``<|im_start|>role``, text, ``<|im_end|>``.

    Returns ``conv_id``, ``copies``, ``part``, ``n_turns`` and ``text``. A conversation of up to
    256 turns is one row (part 0); longer ones continue in further parts. Markers inside a
    message are broken up so that a text cannot end its own turn.
    """
    turns = clean_turns(conversations)

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "< |$1| >")

    def line(turn: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), plain(turn["role"]), F.lit("\n"), plain(turn["text"]), F.lit("<|im_end|>\n"))
    parts = turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "copies", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    return parts.select("conv_id", "copies", F.col("block").alias("part"), F.size("said").alias("n_turns"),
                        F.array_join(F.transform("said", line), "").alias("text"))
