"""Rating-log jobs: ingest, current ratings, summaries and reports over the movie log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import ratings as ops
from tessera.plans.common import ACCEPTED_LINES_CTE, CLEAN_RATINGS_CTE
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

DAY = 86400
LINES_PER_RUN = 1_000_000


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered rating log (typed scan; filters and column pruning reach the files)."""
    return read_table(spark, data_dir, "movie_ratings")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings: valid fields, 0.5 <= rating <= 5, the highest ``seq`` per pair."""
    return ops.clean_ratings(rating_log(spark, data_dir))


# --- positive_ratings -------------------------------------------------------------------
def positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose rating is above zero; out-of-range positives are kept."""
    return ops.positive_ratings(rating_log(spark, data_dir))


POSITIVE_RATINGS_SQL = """
SELECT DISTINCT seq, user_id, movie_id, rating, ts FROM movie_ratings WHERE rating > 0
"""


# --- key_ratings ------------------------------------------------------------------------
def key_ratings(spark: SparkSession, data_dir: str, id_offset: int = 1) -> DataFrame:
    """Zero-based vector positions of the current ratings and their ``ts mod 10`` bucket."""
    return ops.key_ratings(current_ratings(spark, data_dir), id_offset)


KEY_RATINGS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id - 1 AS user_idx, movie_id - 1 AS movie_idx, rating, CAST(ts % 10 AS INTEGER) AS bucket FROM clean
"""


# --- latest_ratings ---------------------------------------------------------------------
def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings table: the last delivered rating in (0, 5] per user and movie."""
    r = ops.clean_ratings(rating_log(spark, data_dir), low=0.0, low_inclusive=False)
    return r.select("user_id", "movie_id", "rating", "ts", "seq")


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, seq) AS rating, arg_max(ts, seq) AS ts, max(seq) AS seq
FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND rating > 0 AND rating <= 5
GROUP BY user_id, movie_id
"""


def write_latest_ratings(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Save the current-ratings table, replacing the previous version."""
    write_table(latest_ratings(spark, data_dir), out_path)


# --- rating_stats -----------------------------------------------------------------------
def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, movies, vector width and time range of the clean ratings."""
    return ops.rating_stats(current_ratings(spark, data_dir))


RATING_STATS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       max(movie_id) + 1 AS item_dim, min(ts) AS min_ts, max(ts) AS max_ts FROM clean
"""


# --- ratings_ingest ---------------------------------------------------------------------
def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line with its status and the first failing check."""
    return ops.validate_lines(rating_log(spark, data_dir))


RATINGS_INGEST_SQL = """
SELECT seq, user_id, movie_id, rating, ts,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM (SELECT DISTINCT seq, user_id, movie_id, rating, ts,
             CASE WHEN movie_id IS NULL THEN 'null_movie' WHEN rating IS NULL THEN 'null_rating'
                  WHEN ts IS NULL THEN 'null_ts' WHEN rating < 0 OR rating > 5 THEN 'rating_range' END AS reason
      FROM movie_ratings)
"""


def run_ratings_ingest(spark: SparkSession, log: DataFrame, out_dir: str) -> dict[str, str]:
    """Validate a rating log and write ``ratings`` (accepted) and ``quarantine`` (rejected).

    The validated lines are written once and both tables are split from that copy, so the
    log is read and de-duplicated a single time. Output is replaced on every run.
    """
    staged = f"{out_dir.rstrip('/')}/_validated"
    write_table(ops.validate_lines(log), staged)
    validated = spark.read.parquet(staged)
    paths = {"ratings": f"{out_dir.rstrip('/')}/ratings", "quarantine": f"{out_dir.rstrip('/')}/quarantine"}
    write_table(validated.where("status = 'ok'").select(*ops.LOG_COLUMNS), paths["ratings"])
    write_table(validated.where("status = 'rejected'"), paths["quarantine"])
    return paths


# --- rating_value_histogram -------------------------------------------------------------
def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per rating value, null as its own group, with whether the value is valid."""
    lines = ops.distinct_lines(rating_log(spark, data_dir))
    return (lines.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .select("rating", "n", F.coalesce(ops.in_range(F.col("rating")), F.lit(False)).alias("valid")))


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n, coalesce(rating >= 0.5 AND rating <= 5, false) AS valid
FROM (SELECT DISTINCT seq, user_id, movie_id, rating, ts FROM movie_ratings) GROUP BY rating
"""


# --- user_activity_summary --------------------------------------------------------------
def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: accepted lines, distinct movies, first and last ts, mean rating, re-rated movies."""
    acc = ops.accepted_lines(rating_log(spark, data_dir))
    per_pair = acc.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.count(F.when(F.col("n") > 1, True)).alias("n_rerated"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {ACCEPTED_LINES_CTE},
pairs AS (SELECT user_id, movie_id, count(*) AS n, sum(rating) AS s, min(ts) AS first_ts, max(ts) AS last_ts
          FROM accepted GROUP BY user_id, movie_id)
SELECT user_id, sum(n) AS n_lines, count(*) AS n_movies, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
       sum(s) / sum(n) AS mean_rating, count(*) FILTER (WHERE n > 1) AS n_rerated
FROM pairs GROUP BY user_id
"""


# --- movie_rating_summary ---------------------------------------------------------------
def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: raters, mean rating and five-star count, with title and genres."""
    r = current_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    per_movie = r.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") == 5.0, True)).alias("n_five"))
    return (per_movie.join(movies, "movie_id", "left")
            .select("movie_id", "title", "genres", "n_users", "mean_rating", "n_five"))


MOVIE_RATING_SUMMARY_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
m AS (SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating,
             count(*) FILTER (WHERE rating = 5) AS n_five FROM clean GROUP BY movie_id)
SELECT m.movie_id, movies.title, movies.genres, n_users, mean_rating, n_five
FROM m LEFT JOIN movies ON m.movie_id = movies.movie_id
"""


# --- genre_rating_summary ---------------------------------------------------------------
def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: distinct rated movies, ratings and their mean.

    Ratings are first reduced to one row per movie (count and sum), so the genre fan-out
    multiplies movies, not ratings.
    """
    r = current_ratings(spark, data_dir)
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    movies = read_table(spark, data_dir, "movies").select("movie_id", "genres")
    genres = (movies.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
              .where(F.col("genre") != "(no genres listed)"))
    return (per_movie.join(genres, "movie_id")
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"),
                                  (F.sum("s") / F.sum("n")).alias("mean_rating")))


GENRE_RATING_SUMMARY_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM clean GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT genre, count(*) AS n_movies, sum(n) AS n_ratings, sum(s) / sum(n) AS mean_rating
FROM pm JOIN g ON pm.movie_id = g.movie_id WHERE genre <> '(no genres listed)' GROUP BY genre
"""


# --- late_rating_report -----------------------------------------------------------------
def late_rating_report(spark: SparkSession, data_dir: str, allowance: int = DAY) -> DataFrame:
    """Per UTC day: accepted lines, lines late by more than ``allowance`` seconds, and the largest delay.

    "Late" compares a line's ``ts`` with the maximum over all earlier ``seq``. Lines are cut into runs of
    consecutive ``seq``: each run has its own running maximum, and one row per run carries the maximum
    of all runs before it, so no task sorts the whole log.
    """
    lines = ops.accepted_lines(rating_log(spark, data_dir)).select(
        "seq", "ts", F.floor(F.col("seq") / LINES_PER_RUN).alias("run"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = lines.groupBy("run").agg(F.max("ts").alias("top")).select(
        "run", F.max("top").over(before.orderBy("run")).alias("carried"))
    inside = F.max("ts").over(before.partitionBy("run").orderBy("seq"))
    gap = F.greatest("inside", "carried") - F.col("ts")
    late = F.when(gap > allowance, gap)
    return (lines.withColumn("inside", inside).join(runs, "run")
            .groupBy((F.col("ts") - F.pmod(F.col("ts"), F.lit(DAY))).alias("day_start"))
            .agg(F.count("*").alias("n_lines"), F.count(late).alias("n_late"), F.max(late).alias("max_delay")))


LATE_RATING_REPORT_SQL = f"""
WITH {ACCEPTED_LINES_CTE},
l AS (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM accepted)
SELECT ts - ts % 86400 AS day_start, count(*) AS n_lines,
       count(*) FILTER (WHERE prev - ts > 86400) AS n_late,
       max(prev - ts) FILTER (WHERE prev - ts > 86400) AS max_delay
FROM l GROUP BY 1
"""


# --- movie_titles -----------------------------------------------------------------------
def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(movie_id, title)`` exactly as stored, read with an explicit schema."""
    return read_table(spark, data_dir, "movies").select("movie_id", "title")


MOVIE_TITLES_SQL = "SELECT movie_id, title FROM movies"


# --- liked_movies -----------------------------------------------------------------------
def liked_movies(spark: SparkSession, data_dir: str, value: float = 5.0) -> DataFrame:
    """Each user's current ratings equal to ``value``; the lowest movie id is the seed."""
    liked = current_ratings(spark, data_dir).where(F.col("rating") == value).select("user_id", "movie_id")
    w = Window.partitionBy("user_id")
    return liked.withColumn("is_seed", F.col("movie_id") == F.min("movie_id").over(w))


LIKED_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, movie_id, movie_id = min(movie_id) OVER (PARTITION BY user_id) AS is_seed
FROM clean WHERE rating = 5
"""


# --- holdout_split / assign_folds ------------------------------------------------------
def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: int = 10) -> DataFrame:
    """Seeded 90/10 split of the users of the clean ratings."""
    users = current_ratings(spark, data_dir).select("user_id").distinct()
    return ops.holdout_split(users, "user_id", seed, test_share)


HOLDOUT_SPLIT_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 10
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT user_id FROM clean)
"""


def assign_folds(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Contiguous folds over the training users in user-id order."""
    train = holdout_split(spark, data_dir, seed).where("split = 'train'").select("user_id")
    return ops.assign_folds(train, n_folds, "user_id")


ASSIGN_FOLDS_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
t AS (SELECT user_id FROM (SELECT DISTINCT user_id FROM clean)
      WHERE ('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 10),
i AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS row_index, count(*) OVER () AS n FROM t)
SELECT user_id, row_index,
       CASE WHEN n // 5 = 0 THEN NULL WHEN row_index // (n // 5) < 5 THEN CAST(row_index // (n // 5) AS INTEGER) END AS fold
FROM i
"""
