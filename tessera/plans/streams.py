"""Streaming queries over the table folder: each run processes the files not yet seen
and returns the maintained result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.books import FILTERED_WORD_COUNT_SQL
from tessera.plans.common import ACCEPTED_LINES_CTE, CLEAN_RATINGS_CTE
from tessera.plans.wiki import LINKS_SQL
from tessera.session import state_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming import jobs


def _folders(spark: SparkSession, data_dir: str, job: str, table: str) -> tuple[str, str]:
    root = state_dir(spark, job, table_path(data_dir, table))
    return f"{root}/out", f"{root}/checkpoint"


def streaming_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table kept by streaming upserts on (user, movie)."""
    out, ckpt = _folders(spark, data_dir, "stream_rating_upsert", "movie_ratings")
    for q in jobs.start_rating_upsert(jobs.read_table_stream(spark, data_dir, "movie_ratings"), out, ckpt):
        jobs.run_until_done(q)
    return jobs.current_ratings_table(spark, out)


def streaming_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum, mean and latest ts of accepted ratings per movie."""
    out, ckpt = _folders(spark, data_dir, "stream_movie_stats", "movie_ratings")
    jobs.run_until_done(jobs.start_movie_stats(jobs.read_table_stream(spark, data_dir, "movie_ratings"), out, ckpt))
    return jobs.movie_stats_table(spark, out)


def streaming_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and mean rating per UTC day, by event time."""
    out, ckpt = _folders(spark, data_dir, "stream_daily_ratings", "movie_ratings")
    jobs.run_until_done(jobs.start_daily_ratings(jobs.read_table_stream(spark, data_dir, "movie_ratings"), out, ckpt))
    return jobs.daily_ratings_table(spark, out)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over book files arriving as a stream."""
    out, ckpt = _folders(spark, data_dir, "stream_word_count", "books")
    stops = read_table(spark, data_dir, "stop_words")
    jobs.run_until_done(jobs.start_word_count(jobs.read_table_stream(spark, data_dir, "books"), stops, out, ckpt))
    return jobs.word_count_table(spark, out)


def streaming_wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table appended from wiki dump files as they arrive."""
    out, ckpt = _folders(spark, data_dir, "stream_wiki_links", "wiki_dumps")
    jobs.run_until_done(jobs.start_wiki_links(jobs.read_table_stream(spark, data_dir, "wiki_dumps"), out, ckpt))
    return spark.read.parquet(f"{out}/edges")


# Streamed results equal these batch statements, whatever the file and batch split.
STREAMING_RATING_UPSERT_SQL = f"WITH {CLEAN_RATINGS_CTE.strip()} SELECT user_id, movie_id, rating, ts, seq FROM clean"

STREAMING_MOVIE_STATS_SQL = f"""
WITH {ACCEPTED_LINES_CTE.strip()}
SELECT movie_id, count(*) AS n_lines, sum(rating) AS sum_rating, sum(rating) / count(*) AS mean_rating,
       max(ts) AS last_ts FROM accepted GROUP BY movie_id"""

STREAMING_DAILY_RATINGS_SQL = f"""
WITH {ACCEPTED_LINES_CTE.strip()}
SELECT ts - ts % 86400 AS day_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       sum(rating) / count(*) AS mean_rating FROM accepted GROUP BY 1"""

STREAMING_WORD_COUNT_SQL = FILTERED_WORD_COUNT_SQL

STREAMING_WIKI_LINKS_SQL = LINKS_SQL
