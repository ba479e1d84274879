"""Packing token sequences into training batches with little padding.

Sequences of one batch are padded to a common length. The batches of a bucket share that length,
and the boundaries of the buckets are the ones that need the least padding in total, found by
dynamic programming over the histogram of all sequence lengths.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.numbering import number_rows
from tessera.session import materialize

# The split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARACTERS_AT_ONCE = 1 << 20


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(text: Column, vocabulary: str | None = None) -> Column:
    """Number of tokens of the whole text (0 for null) under a ``.tiktoken`` vocabulary file.

    The driver reads ``vocabulary``, by default ``byte_bpe_50k.tiktoken`` in the folder named by
    the environment variable TOKENIZER_DIR, and sends it to the tasks. Texts of more than a
    million characters are encoded in parts that end before a space.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks).encode_ordinary
        return pd.Series([sum(len(encode(part)) for part in _parts(text or "")) for text in texts], dtype="int64")
    return count(text)


def _parts(text: str):
    while len(text) > CHARACTERS_AT_ONCE:
        end = text.rfind(" ", 1, CHARACTERS_AT_ONCE)
        end = end if end > 0 else CHARACTERS_AT_ONCE
        yield text[:end]
        text = text[end:]
    yield text


def choose_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper lengths that minimise the padding of all sequences.

    ``lengths`` are distinct and ascending; the last one is always a boundary.
    """
    upper = np.asarray(lengths, np.int64)
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    tokens = np.concatenate([[0], np.cumsum(upper * np.asarray(counts, np.int64))])
    padding = upper * rows[1:] - tokens[1:]
    origins = [np.zeros(len(upper), np.int64)]
    for _ in range(1, min(buckets, len(upper))):
        before = np.concatenate([[0], padding])
        origin = np.empty(len(upper), np.int64)
        for last in range(len(upper)):
            costs = before[:last + 1] + upper[last] * (rows[last + 1] - rows[:last + 1]) - tokens[last + 1] + tokens[:last + 1]
            origin[last] = costs.argmin()
            padding[last] = costs[origin[last]]
        origins.append(origin)
    chosen, last = [], len(upper) - 1
    for origin in reversed(origins):
        if last < 0:
            break
        chosen.append(int(upper[last]))
        last = int(origin[last]) - 1
    return chosen[::-1]


def pack(docs: DataFrame, max_tokens: int = 2048, buckets: int = 12, batch_tokens: int = 65_536,
         vocabulary: str | None = None) -> DataFrame:
    """Assign every part of every document to a batch.

    A document longer than ``max_tokens`` is cut into sequences of that length. Returns one row
    per sequence: ``doc_id``, ``sequence`` (from 0 in the document), ``first_token``,
    ``n_tokens``, ``padded_tokens`` (the bucket's length), ``batch`` (from 0 in the bucket) and
    ``place`` in the batch. No batch has more than ``batch_tokens`` tokens, padding included,
    unless one sequence alone has more. A document without tokens (null or empty text) keeps one
    row without bucket and batch. Repeated rows are packed as often as they occur.
    """
    lengths = materialize(docs.select("doc_id", count_tokens(F.col("text"), vocabulary).alias("doc_tokens")))
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("doc_tokens") - 1), F.lit(max_tokens)))
    sequences = lengths.select("doc_id", "doc_tokens", first.alias("first_token")).select(
        "doc_id", (F.col("first_token") / max_tokens).cast("int").alias("sequence"), "first_token",
        F.least(F.lit(max_tokens), F.col("doc_tokens") - F.col("first_token")).alias("n_tokens"))
    full = sequences.where("n_tokens > 0")
    histogram = sorted(tuple(row) for row in full.groupBy("n_tokens").count().collect())
    boundaries = choose_boundaries(*zip(*histogram), buckets) if histogram else [max_tokens]
    padded = F.array_min(F.filter(F.array(*map(F.lit, boundaries)), lambda upper: upper >= F.col("n_tokens")))
    numbered = number_rows(full.withColumn("padded_tokens", padded.cast("long")), ["padded_tokens"], [],
                           ["doc_id", "sequence"], "place")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_tokens")))
    return numbered.withColumn("batch", F.floor(F.col("place") / rows)).withColumn("place", F.col("place") % rows).select(
        *sequences.columns, "padded_tokens", "batch", "place").unionByName(
        sequences.where("n_tokens = 0"), allowMissingColumns=True)
