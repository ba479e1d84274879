"""Streaming jobs equal their batch results for any file split, and restart without double counting."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from tessera.plans import streams
from tessera.session import complete_folders
from tessera.sources.tables import table_path
from tessera.streaming import jobs
from tests.conftest import assert_same_rows


def _split_table(sf_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files of a fresh folder (the folder a stream watches)."""
    table = pq.read_table(table_path(sf_dir, name))
    folder = tempfile.mkdtemp(prefix="tessera-stream-src-")
    staged = tempfile.mkdtemp(prefix="tessera-stream-staged-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{staged}/{name}_{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return folder, files


def _arrive(folder: str, path: str) -> None:
    import shutil
    shutil.copy(path, folder)


def test_rating_upsert_restart(spark, sf_dir, duck):
    folder, files = _split_table(sf_dir, "movie_ratings", 3)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    for f in files[:2]:
        _arrive(folder, f)
    for q in jobs.start_rating_upsert(jobs.read_table_stream(spark, folder, "movie_ratings", 1), out, ckpt):
        jobs.run_until_done(q)
    _arrive(folder, files[2])
    for q in jobs.start_rating_upsert(jobs.read_table_stream(spark, folder, "movie_ratings", 1), out, ckpt):
        jobs.run_until_done(q)
    got = jobs.current_ratings_table(spark, out).toPandas()
    assert_same_rows(got, duck.sql(streams.STREAMING_RATING_UPSERT_SQL).df())
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == rejected.select("seq").distinct().count()
    assert rejected.count() == duck.sql(
        "SELECT count(DISTINCT seq) FROM movie_ratings WHERE movie_id IS NULL OR rating IS NULL OR ts IS NULL "
        "OR rating < 0 OR rating > 5").fetchall()[0][0]


@pytest.mark.parametrize("start,table,sql", [
    (jobs.start_movie_stats, jobs.movie_stats_table, streams.STREAMING_MOVIE_STATS_SQL),
    (jobs.start_daily_ratings, jobs.daily_ratings_table, streams.STREAMING_DAILY_RATINGS_SQL),
], ids=["movie_stats", "daily_ratings"])
def test_rating_streams_split_and_restart(spark, sf_dir, duck, start, table, sql):
    folder, files = _split_table(sf_dir, "movie_ratings", 4)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    _arrive(folder, files[0])
    jobs.run_until_done(start(jobs.read_table_stream(spark, folder, "movie_ratings", 1), out, ckpt))
    for f in files[1:]:
        _arrive(folder, f)
    jobs.run_until_done(start(jobs.read_table_stream(spark, folder, "movie_ratings", 2), out, ckpt))
    assert_same_rows(table(spark, out).toPandas(), duck.sql(sql).df())


def test_changes_are_merged_into_one_row_per_key(spark, sf_dir, duck, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    folder, files = _split_table(sf_dir, "movie_ratings", 5)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    for f in files:
        _arrive(folder, f)
    jobs.run_until_done(jobs.start_movie_stats(jobs.read_table_stream(spark, folder, "movie_ratings", 1), out, ckpt))
    assert complete_folders(spark, f"{out}/stats/merged") == ["epoch=00000001", "epoch=00000003"]
    merged = spark.read.parquet(f"{out}/stats/merged/epoch=00000003")
    assert merged.count() == merged.select("movie_id").distinct().count()
    # Changes from before the last merge are not needed any more.
    for epoch in range(4):
        merged.limit(0).write.mode("overwrite").parquet(f"{out}/stats/updates/epoch={epoch:08d}")
    assert_same_rows(jobs.movie_stats_table(spark, out).toPandas(), duck.sql(streams.STREAMING_MOVIE_STATS_SQL).df())


def test_word_count_and_links_match_batch(spark, sf_dir, compare):
    compare(streams.streaming_word_count(spark, sf_dir), streams.STREAMING_WORD_COUNT_SQL)
    compare(streams.streaming_wiki_links(spark, sf_dir), streams.STREAMING_WIKI_LINKS_SQL)
    # a second run finds no new files and changes nothing
    compare(streams.streaming_wiki_links(spark, sf_dir), streams.STREAMING_WIKI_LINKS_SQL)
