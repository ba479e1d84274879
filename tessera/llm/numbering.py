"""Gapless row numbers over tables of any size, without a sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, within: list[str], order: list[str], ids: list[str], name: str,
                rows_per_block: int = 50_000) -> DataFrame:
    """Add LONG column ``name``: 0, 1, 2, ... in each group of ``within``, following ``order``.

    Rows that are equal in both are divided into blocks by a hash of ``ids``, so a group of any
    size is numbered by many tasks: blocks are counted first, and each row's number is the size
    of all blocks before its own plus its place there. ``within`` and ``order`` must not be null
    and need few distinct values, since one row for each value and block is summed up in order.
    Rows equal in ``ids`` get their numbers in no fixed order.
    """
    blocks = max(1, -(-rows.count() // rows_per_block))
    keys = [*within, *order, "_block"]
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*ids), F.lit(blocks)))
    earlier = Window.partitionBy(*within).orderBy(*order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocked.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*ids))
    return (blocked.withColumn("_place", place).join(before, keys)
            .withColumn(name, F.col("_before") + F.col("_place") - 1).select(*rows.columns, name))
