"""Shards of equal row counts along a Hilbert curve over several metadata dimensions.

Rows that are close on the curve are close in every dimension, so each shard covers a small box
of the metadata space and a filter on any of the dimensions can skip most files.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows
from tessera.session import local_frame

BITS = 4


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a grid point on the Hilbert curve through a cube with ``2 ** bits`` steps a side."""
    axes = list(point)
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for axis, value in enumerate(axes):
            if axes[axis] & bit:
                axes[0] ^= lower
            else:
                swapped = (axes[0] ^ axes[axis]) & lower
                axes[0] ^= swapped
                axes[axis] ^= swapped
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turned = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            turned ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turned) >> level & 1
    return index


def _with_steps(rows: DataFrame, dimension: str, name: str) -> DataFrame:
    """Add ``name``: the dimension cut into ``2 ** BITS`` steps with about equal row counts.

    Equal values share a step and the order of values is kept; null takes the first step.
    """
    counts = rows.groupBy(F.col(dimension).alias("_value")).agg(F.count("*").alias("_rows"))
    ordered = Window.orderBy(F.col("_value").asc_nulls_first())
    before = F.sum("_rows").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows") / 2
    total = F.sum("_rows").over(Window.partitionBy())
    steps = counts.select("_value", F.floor(before / total * 2 ** BITS).cast("int").alias(name))
    return rows.join(steps, F.col(dimension).eqNullSafe(F.col("_value"))).drop("_value")


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int = 24, ids: str = "doc_id") -> DataFrame:
    """Add ``hilbert``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    Row counts of two shards differ by at most one. ``dimensions`` should have few distinct
    values (round numbers first); nulls are allowed in all columns and repeated rows are placed
    one by one. With fewer rows than shards some shards stay empty.
    """
    steps = [f"_step_{at}" for at in range(len(dimensions))]
    placed = rows
    for dimension, step in zip(dimensions, steps):
        placed = _with_steps(placed, dimension, step)
    cells = [(*point, hilbert_index(point)) for point in product(range(2 ** BITS), repeat=len(dimensions))]
    curve = local_frame(rows.sparkSession, cells, ", ".join(f"{name} int" for name in [*steps, "hilbert"]))
    placed = placed.join(F.broadcast(curve), steps).drop(*steps)
    total, rank = F.lit(rows.count()), F.col("_rank")
    numbered = number_rows(placed, [], ["hilbert"], [ids], "_rank")
    shard = F.floor(rank * shards / total)
    return numbered.withColumn("shard", shard.cast("int")).withColumn(
        "slot", rank - F.ceil(F.col("shard") * total / shards)).drop("_rank")


def write_shards(docs: DataFrame, path: str, dimensions: list[str], shards: int = 24) -> None:
    """Write all columns of ``docs`` as one folder per shard, each sorted along the curve."""
    placed = assign_shards(docs, dimensions, shards)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
