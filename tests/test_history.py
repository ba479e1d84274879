"""Reports over time against their SQL, made-up edge cases and the stated errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.ratings import accepted_lines
from tessera.plans import history
from tessera.plans.ratings import rating_log
from tessera.sources.tables import read_table

CASES = [(history.ratings_beside_published_mean, history.RATINGS_BESIDE_PUBLISHED_MEAN_SQL),
         (history.rating_rushes, history.RATING_RUSHES_SQL),
         (history.genre_year_rating_totals, history.GENRE_YEAR_RATING_TOTALS_SQL)]


@pytest.mark.parametrize("query, sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_sql(spark, sf_dir, compare, query, sql):
    assert len(compare(query(spark, sf_dir), sql))


def test_a_rush_across_a_week_border_is_one(spark):
    week, start = history.WEEK, 100 * history.WEEK
    # made-up lines: a slow movie with one rush around a border between weeks
    slow = [(at, at, 1, 3.0, start + at * 20 * week) for at in range(8)]
    rush = [(100 + at, at % 3, 1, 5.0, start + 30 * week - 4 * 3600 + at * 3600) for at in range(9)]
    other = [(200, 9, 2, 1.0, start + 30 * week), (201, 9, 2, 1.0, start)]
    lines = spark.createDataFrame(slow + rush + other, "seq long, user_id long, movie_id long, rating double, ts long")
    assert [tuple(row) for row in history.find_rushes(lines).collect()] == [
        (1, rush[0][4], rush[-1][4], 9, 3, 5.0, 3.0, 10)]
    assert history.find_rushes(lines.limit(0)).count() == 0


def test_audience_of_any_span_within_the_error(spark, sf_dir, tmp_path):
    lines = accepted_lines(rating_log(spark, sf_dir)).cache()
    movies = read_table(spark, sf_dir, "movies")
    genres = movies.select("movie_id", F.explode(history.genre_names(F.col("genres"))).alias("genre"))
    exact = lines.join(genres, "movie_id").withColumn("day", F.floor(F.col("ts") / history.DAY))
    month = F.unix_timestamp(F.date_trunc("month", F.timestamp_seconds("ts")))
    expected = {(row[0], row[1]): (row[2], row[3]) for row in exact.groupBy("genre", month).agg(
        F.count("*"), F.count_distinct("user_id")).collect()}
    got = {(row["genre"], row["month_start"]): (row["n_lines"], row["raters"])
           for row in history.genre_monthly_audience(spark, sf_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (n_lines, raters) in expected.items():
        assert got[key][0] == n_lines
        assert abs(got[key][1] - raters) <= (2 if raters < 100 else 0.1 * raters)
    history.write_daily_audience(lines, movies, f"{tmp_path}/daily")
    span = F.col("day").between(11_500, 11_777)
    some = {row["genre"]: row["raters"] for row in history.audience(spark.read.parquet(f"{tmp_path}/daily").where(span)).collect()}
    for row in exact.where(span).groupBy("genre").agg(F.count_distinct("user_id").alias("n")).collect():
        assert abs(some[row["genre"]] - row["n"]) <= max(2, 0.1 * row["n"])
