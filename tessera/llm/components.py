"""Connected components of a link table, computed entirely with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _largest_stars(links: DataFrame) -> DataFrame:
    """Point every neighbour that is larger than a node at the smallest node around that node."""
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return (both.join(lowest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _smallest_stars(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (links.join(lowest, "src").where("dst <> low")
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.union(lowest.withColumnRenamed("low", "dst"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (the smallest node in it).

    ``links`` has two LONG columns, ``src`` and ``dst``; direction, repeats and self-links do
    not matter, and an empty table gives an empty result. Links are rewired towards the
    smallest node nearby until nothing changes, which takes a number of rounds that grows
    with the logarithm of the longest chain. The groups are combined before each shuffle and
    joined back, so the links of a node with very many neighbours are never gathered in one
    place. Each round is checkpointed in the shared folder.
    """
    state = materialize(links.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    mark = None
    while True:
        found = state.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        state = materialize(_smallest_stars(_largest_stars(state).distinct()).distinct())
    return state.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        state.select("dst", "dst").distinct())
