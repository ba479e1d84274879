"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. To find every pair that differs in at most ``r`` bits, each bit
position gets a code of ``r + 1`` binary digits, and there is one hash table for every nonzero
vector ``v`` of that length: the table keeps the bit positions whose code has an odd product
with ``v``. For any ``r`` positions some ``v`` has an even product with all their codes, so that
table ignores exactly the differing bits and the pair meets there. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.session import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15
#: Buckets with more fingerprints than this are divided by a second set of tables.
LARGE_BUCKET = 1024


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the whole text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    count = max(1, len(words) - shingle_words + 1)
    ends = starts[shingle_words:] if len(words) >= shingle_words else starts[-1:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end - 1], HASH_SEED) for start, end in
                           zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column over its word shingles (LONG, never null)."""
    @F.pandas_udf(T.LongType())
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")
    return compute(text)


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """Bit masks (signed) such that two fingerprints within ``radius`` agree under at least one."""
    codes = 2 ** (radius + 1) - 1
    masks = []
    for vector in range(1, codes + 1):
        mask = sum(1 << bit for i, bit in enumerate(range(64) if positions is None else positions)
                   if ((i % codes + 1) & vector).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def bucket_links(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to one of those that it reaches by steps of at most ``radius`` bits."""
    left, sources, targets = np.sort(members).view(np.uint64), [], []
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        at = 0
        while at < len(reached) and len(left):
            for value in reached[at]:
                near = np.bitwise_count(left ^ value) <= radius
                if near.any():
                    reached.append(left[near])
                    left = left[~near]
            at += 1
        found = np.concatenate(reached)
        sources.append(found[1:].view(np.int64))
        targets.append(np.full(len(found) - 1, found[0]).view(np.int64))
    return (np.concatenate(sources), np.concatenate(targets)) if sources else (members[:0], members[:0])


def _keyed(fingerprints: DataFrame, masks: list[int], table: str, key: str) -> DataFrame:
    return fingerprints.select("*", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias(table, key))


def fingerprint_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links that join exactly the fingerprints connected by steps of at most ``radius`` bits.

    ``fingerprints`` has distinct values in LONG column ``fingerprint``. A bucket yields one
    link per member and not its pairs. Members of a bucket agree on half of the bits; a large
    bucket is divided again by covering masks over the other half, after which about 16 bits
    are free and a group cannot exceed some tens of thousands of distinct values, whatever the
    size of the corpus.
    """
    masks = covering_masks(radius)
    shared = (_keyed(fingerprints, masks, "table", "key")
              .withColumn("members", F.count("*").over(Window.partitionBy("table", "key")))
              .where("members > 1"))
    small = (shared.where(F.col("members") <= LARGE_BUCKET).groupBy("table", "key")
             .agg(F.collect_list("fingerprint").alias("members")).select("members"))
    free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in masks]
    inner = F.array(*[F.array(*map(F.lit, covering_masks(radius, bits))) for bits in free])
    large = (shared.where(F.col("members") > LARGE_BUCKET)
             .select("table", "key", "fingerprint", F.posexplode(inner[F.col("table")]).alias("part", "mask"))
             .groupBy("table", "key", "part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("inner_key"))
             .agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                src, dst = bucket_links(np.asarray(members, np.int64), radius)
                yield pd.DataFrame({"src": src, "dst": dst})

    return small.union(large).mapInPandas(link, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``radius`` differing bits.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row:
    ``doc_id``, ``fingerprint`` (LONG) and ``component_id``, the smallest id in the group. A null
    or blank text has fingerprint zero and is linked like any other. Repeated rows stay repeated;
    a row without id keeps a null id and still belongs to a group, whose id is null if no row in
    it has one. Equal fingerprints are combined before the search, so large groups of exact
    copies cost one row there.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    members = linked.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    grouped = members.join(lowest, "component").select("fingerprint", "lowest_id")
    groups = distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    All columns are kept. Rows that share an id and a fingerprint count as copies of one document;
    different texts under one id are judged each by their own group. A row without an id cannot be
    told from others, so it always stays.
    """
    groups = materialize(near_duplicates(docs, shingle_words, radius).where("doc_id is not null"))
    marks = groups.groupBy(F.col("doc_id").alias("marked_id")).agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first_of_group"), F.count("*").alias("rows")).where(
        "not first_of_group or rows > 1")
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_id"), F.col("fingerprint").alias("first_print"))
    same_id = docs["doc_id"] == marks["marked_id"]
    repeated = docs.join(marks.where("first_of_group"), same_id, "left_semi").withColumn(
        "_print", fingerprint(F.col("text"), shingle_words))
    kept = repeated.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("_print") == F.col("first_print")), "left_semi")
    return docs.join(marks, same_id, "left_anti").union(kept.dropDuplicates(["doc_id", "_print"]).drop("_print"))
