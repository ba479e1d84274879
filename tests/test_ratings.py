"""Rating-log jobs against their SQL statements, plus worked cases for the odd rules."""

from __future__ import annotations

import pytest

from tessera.plans import ratings as plans

ORACLE_CASES = [
    ("positive_ratings", plans.positive_ratings, plans.POSITIVE_RATINGS_SQL),
    ("key_ratings", plans.key_ratings, plans.KEY_RATINGS_SQL),
    ("latest_ratings", plans.latest_ratings, plans.LATEST_RATINGS_SQL),
    ("rating_stats", plans.rating_stats, plans.RATING_STATS_SQL),
    ("ratings_ingest", plans.ratings_ingest, plans.RATINGS_INGEST_SQL),
    ("rating_value_histogram", plans.rating_value_histogram, plans.RATING_VALUE_HISTOGRAM_SQL),
    ("user_activity_summary", plans.user_activity_summary, plans.USER_ACTIVITY_SUMMARY_SQL),
    ("movie_rating_summary", plans.movie_rating_summary, plans.MOVIE_RATING_SUMMARY_SQL),
    ("genre_rating_summary", plans.genre_rating_summary, plans.GENRE_RATING_SUMMARY_SQL),
    ("late_rating_report", plans.late_rating_report, plans.LATE_RATING_REPORT_SQL),
    ("movie_titles", plans.movie_titles, plans.MOVIE_TITLES_SQL),
    ("liked_movies", plans.liked_movies, plans.LIKED_MOVIES_SQL),
    ("holdout_split", plans.holdout_split, plans.HOLDOUT_SPLIT_SQL),
    ("assign_folds", plans.assign_folds, plans.ASSIGN_FOLDS_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_sql(spark, sf_dir, compare, name, query, sql):
    compare(query(spark, sf_dir), sql)
