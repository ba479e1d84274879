"""Pieces of SQL shared by several statements in ``tessera.plans``."""

# The current rating per (user, movie): valid fields, rating in [0.5, 5], highest seq wins.
CLEAN_RATINGS_CTE = """
clean AS (
  SELECT user_id, movie_id, arg_max(rating, seq) AS rating, arg_max(ts, seq) AS ts, max(seq) AS seq
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND rating >= 0.5 AND rating <= 5
  GROUP BY user_id, movie_id)"""

# Each delivered line once, valid fields, rating in [0.5, 5].
ACCEPTED_LINES_CTE = """
accepted AS (
  SELECT DISTINCT seq, user_id, movie_id, rating, ts
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND rating >= 0.5 AND rating <= 5)"""
