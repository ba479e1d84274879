"""Typed scans of the Parquet tables the jobs read.

Every table is read with an explicit schema, so a changed or widened file fails loudly
instead of silently re-typing a column, and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "movie_ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, seq BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_features": "movie_id BIGINT, feat_idx ARRAY<INT>, feat_val ARRAY<DOUBLE>",
    "target_users": "user_id BIGINT",
    "books": "book_id BIGINT, filename STRING, text STRING",
    "book_meta": "book_id BIGINT, title STRING, author STRING, language STRING",
    "book_requests": "request_id BIGINT, title STRING, author STRING",
    "reader_ratings": "reader_id BIGINT, book_id BIGINT, rating DOUBLE",
    "wiki_dumps": "file_id BIGINT, filename STRING, content STRING",
    "matvec_lines": "line STRING",
    "stop_words": "word STRING",
    "sentiment_lexicon": "word STRING, valence DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Scan a table of large text rows and deal the rows out by ``key``.

    Whole books or dump files are few and long, and a file's row group, which one task reads,
    can hold very many of them. Their processing costs far more than moving them once; adaptive
    execution sets the number of partitions by their size.
    """
    return read_table(spark, data_dir, name).repartition(key)
