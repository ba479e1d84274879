"""Reports on how ratings came in over time: published means, rushes, monthly audiences and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ratings import accepted_lines
from tessera.plans.common import ACCEPTED_LINES_CTE, CLEAN_RATINGS_CTE
from tessera.plans.ratings import DAY, current_ratings, rating_log
from tessera.session import materialize, new_state_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

WEEK = 7 * DAY


# --- ratings_beside_published_mean ------------------------------------------------------
def beside_published_mean(lines: DataFrame) -> DataFrame:
    """Each line with its movie's mean as published at the end of the last earlier day with lines.

    Lines are added up per movie and day first, so the running totals of a movie cover one row
    per day, however many ratings it has.
    """
    lines = lines.withColumn("day", F.floor(F.col("ts") / DAY))
    earlier = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("movie_id", "day").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    published = days.select(
        "movie_id", "day", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("published_mean"),
        (F.max("day").over(earlier) * DAY).alias("published_day"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"))
    return lines.join(published, ["movie_id", "day"]).select(
        "seq", "user_id", "movie_id", "rating", "published_mean", "published_day", "n_before")


def ratings_beside_published_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted rating beside the mean that the movie showed on that day."""
    return beside_published_mean(accepted_lines(rating_log(spark, data_dir)))


RATINGS_BESIDE_PUBLISHED_MEAN_SQL = f"""
WITH {ACCEPTED_LINES_CTE}
SELECT a.seq, a.user_id, a.movie_id, a.rating, avg(b.rating) AS published_mean,
       max(b.ts // {DAY}) * {DAY} AS published_day, count(b.seq) AS n_before
FROM accepted a LEFT JOIN accepted b ON a.movie_id = b.movie_id AND b.ts // {DAY} < a.ts // {DAY}
GROUP BY ALL
"""


# --- rating_rushes ----------------------------------------------------------------------
def _bursts(lines: DataFrame, least: int, pace: int) -> DataFrame:
    """Every moment at which a week with ``pace`` times a movie's usual number of lines begins, and the week's last line.

    Lines lie in buckets of one week. The week from a line on covers the rest of its bucket and the
    next one up to the same offset, so both parts are counted inside buckets and no movie's lines
    come together in one task.
    """
    moments = lines.groupBy("movie_id", "ts").agg(F.count("*").alias("n")).withColumn("week", F.floor(F.col("ts") / WEEK))
    bucket = Window.partitionBy("movie_id", "week")
    rest = bucket.orderBy("ts").rowsBetween(0, Window.unboundedFollowing)
    starts = moments.select("movie_id", "week", "ts", F.sum("n").over(rest).alias("here"), F.max("ts").over(rest).alias("last_here"))
    probes = starts.select("movie_id", (F.col("week") + 1).alias("week"), (F.col("ts") + WEEK).alias("ts"),
                           F.lit(0).cast("long").alias("n"), F.struct("here", "last_here").alias("start"))
    until = bucket.orderBy("ts", F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    seen = moments.withColumn("start", F.lit(None)).unionByName(probes).select(
        "movie_id", "ts", "start", F.sum("n").over(until).alias("there"), F.max(F.when(F.col("n") > 0, F.col("ts"))).over(until).alias("last_there"))
    usual = lines.groupBy("movie_id").agg(F.count("*").alias("total"), (F.max("ts") - F.min("ts")).alias("span"))
    count = F.col("start.here") + F.col("there")
    return (seen.where("start is not null").join(usual, "movie_id")
            .where((count >= least) & (count * F.col("span") >= pace * F.col("total") * WEEK))
            .select("movie_id", (F.col("ts") - WEEK).alias("start_ts"), F.coalesce("last_there", "start.last_here").alias("end_ts")))


def _lines_until(lines: DataFrame) -> DataFrame:
    """For every moment, the lines of all movies ``before`` it and ``until`` its end; days are numbered in one small table."""
    moments = lines.groupBy("ts").agg(F.count("*").alias("n")).withColumn("day", F.floor(F.col("ts") / DAY))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("offset"))
    until = F.col("offset") + F.sum("n").over(Window.partitionBy("day").orderBy("ts"))
    return moments.join(days, "day").select("ts", until.alias("until"), "n").withColumn("before", F.col("until") - F.col("n")).drop("n")


def find_rushes(lines: DataFrame, least: int = 4, pace: int = 10) -> DataFrame:
    """Stretches in which a movie got ratings at ``pace`` times its usual rate or more, with their effect."""
    earlier = Window.partitionBy("movie_id").orderBy("start_ts").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start_ts") > F.max("end_ts").over(earlier), F.lit(True)).cast("int")
    number = F.sum("begins").over(Window.partitionBy("movie_id").orderBy("start_ts"))
    rushes = materialize(_bursts(lines, least, pace).withColumn("begins", begins).withColumn("number", number)
                         .groupBy("movie_id", "number").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
                         .drop("number"))
    weeks = F.explode(F.sequence(F.floor(F.col("start_ts") / WEEK), F.floor(F.col("end_ts") / WEEK)))
    inside = (lines.withColumn("week", F.floor(F.col("ts") / WEEK)).join(rushes.withColumn("week", weeks), ["movie_id", "week"])
              .where("ts between start_ts and end_ts").groupBy("movie_id", "start_ts", "end_ts")
              .agg(F.count("*").alias("n_lines"), F.count_distinct("user_id").alias("n_users"), F.sum("rating").alias("total")))
    inside = materialize(inside)
    of_movie = inside.groupBy("movie_id").agg(F.sum("n_lines").alias("rush_lines"), F.sum("total").alias("rush_total"))
    outside = lines.groupBy("movie_id").agg(F.count("*").alias("lines"), F.sum("rating").alias("ratings")).join(of_movie, "movie_id").select(
        "movie_id", F.try_divide(F.col("ratings") - F.col("rush_total"), F.col("lines") - F.col("rush_lines")).alias("mean_outside"))
    site = materialize(_lines_until(lines))
    return (inside.join(outside, "movie_id").join(site.select(F.col("ts").alias("start_ts"), "before"), "start_ts")
            .join(site.select(F.col("ts").alias("end_ts"), "until"), "end_ts")
            .select("movie_id", "start_ts", "end_ts", "n_lines", "n_users", (F.col("total") / F.col("n_lines")).alias("mean_rating"),
                    "mean_outside", (F.col("until") - F.col("before")).alias("n_site")))


def rating_rushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden rushes of ratings on a movie, what they did to its mean, and how busy the site was."""
    return find_rushes(materialize(accepted_lines(rating_log(spark, data_dir))))


RATING_RUSHES_SQL = f"""
WITH {ACCEPTED_LINES_CTE},
usual AS (SELECT movie_id, count(*) AS n, max(ts) - min(ts) AS span FROM accepted GROUP BY movie_id),
weeks AS (SELECT a.movie_id, a.ts AS s, max(b.ts) AS e, count(DISTINCT b.seq) AS c
          FROM accepted a JOIN accepted b ON a.movie_id = b.movie_id AND b.ts BETWEEN a.ts AND a.ts + {WEEK} GROUP BY 1, 2),
bursts AS (SELECT w.* FROM weeks w JOIN usual u USING (movie_id) WHERE c >= 4 AND c * span >= 10 * n * {WEEK}),
marked AS (SELECT *, CASE WHEN s > max(e) OVER (PARTITION BY movie_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 1 ELSE 0 END AS begins FROM bursts),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY movie_id ORDER BY s) AS number FROM marked),
rushes AS (SELECT movie_id, min(s) AS start_ts, max(e) AS end_ts FROM numbered GROUP BY movie_id, number)
SELECT r.movie_id, start_ts, end_ts, count(*) AS n_lines, count(DISTINCT a.user_id) AS n_users, avg(a.rating) AS mean_rating,
       (SELECT avg(o.rating) FROM accepted o WHERE o.movie_id = r.movie_id AND NOT EXISTS (
          SELECT 1 FROM rushes x WHERE x.movie_id = o.movie_id AND o.ts BETWEEN x.start_ts AND x.end_ts)) AS mean_outside,
       (SELECT count(*) FROM accepted o WHERE o.ts BETWEEN r.start_ts AND r.end_ts) AS n_site
FROM rushes r JOIN accepted a ON a.movie_id = r.movie_id AND a.ts BETWEEN start_ts AND end_ts
GROUP BY r.movie_id, start_ts, end_ts
"""


# --- genre_monthly_audience -------------------------------------------------------------
def genre_names(genres: Column) -> Column:
    """The distinct genres of a movie; none for null, empty and ``(no genres listed)``."""
    return F.filter(F.array_distinct(F.split(F.coalesce(genres, F.lit("")), r"\|")),
                    lambda name: ~name.isin("", "(no genres listed)"))


def write_daily_audience(lines: DataFrame, movies: DataFrame, path: str, precision: int = 13) -> None:
    """Save for each genre and day the number of lines and a sketch of who rated (2^``precision`` registers)."""
    genres = movies.select("movie_id", F.explode(genre_names(F.col("genres"))).alias("genre"))
    write_table(lines.join(genres, "movie_id").groupBy("genre", F.floor(F.col("ts") / DAY).alias("day")).agg(
        F.count("*").alias("n_lines"), F.hll_sketch_agg("user_id", precision).alias("sketch")), path)


def audience(daily: DataFrame, *by: Column) -> DataFrame:
    """Lines and estimated raters of each genre over any days, from saved summaries: filter ``daily`` or group it by ``by``."""
    return daily.groupBy("genre", *by).agg(F.sum("n_lines").alias("n_lines"),
                                           F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"))


def genre_monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people rated movies of each genre in each month; the daily summaries stay saved."""
    path = new_state_dir(spark, "daily_audience")
    write_daily_audience(accepted_lines(rating_log(spark, data_dir)), read_table(spark, data_dir, "movies"), path)
    month = F.unix_date(F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")).cast("long") * DAY
    return audience(spark.read.parquet(path), month.alias("month_start"))


# --- genre_year_rating_totals -----------------------------------------------------------
def rating_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Totals by genre and release year, by each of them and overall, from one aggregation.

    Ratings are added up per movie first. A movie then enters each group that it belongs to once.
    """
    year = F.regexp_extract("title", r"\((\d{4})\)\s*\z", 1).try_cast("int")
    groups = F.array_compact(F.flatten(F.array(
        F.array(F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("genre"), F.lit(None).cast("int").alias("year")),
                F.when(F.col("year").isNotNull(), F.struct(F.lit("year").alias("level"), F.lit(None).cast("string").alias("genre"), "year"))),
        F.transform("names", lambda name: F.struct(F.lit("genre").alias("level"), name.alias("genre"), F.lit(None).cast("int").alias("year"))),
        F.transform("names", lambda name: F.when(F.col("year").isNotNull(), F.struct(
            F.lit("genre_year").alias("level"), name.alias("genre"), F.col("year").alias("year")))))))
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    known = movies.select("movie_id", year.alias("year"), genre_names(F.col("genres")).alias("names"))
    return per_movie.join(known, "movie_id").select("n", "total", F.explode(groups).alias("group")).groupBy("group").agg(
        F.count("*").alias("n_movies"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")).select(
        "group.*", "n_movies", "n_ratings", "mean_rating")


def genre_year_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by genre and release year, with subtotals for each genre, each year and all movies."""
    return rating_totals(current_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


GENRE_YEAR_RATING_TOTALS_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
known AS (SELECT c.movie_id, rating, TRY_CAST(regexp_extract(title, '\\((\\d{{4}})\\)\\s*$', 1) AS INTEGER) AS year,
                 list_filter(list_distinct(string_split(coalesce(genres, ''), '|')), lambda g: g NOT IN ('', '(no genres listed)')) AS names
          FROM clean c JOIN movies m ON c.movie_id = m.movie_id),
by_genre AS (SELECT movie_id, rating, year, unnest(names) AS genre FROM known),
levels AS (SELECT 'all' AS level, NULL AS genre, NULL AS year, movie_id, rating FROM known
           UNION ALL SELECT 'year', NULL, year, movie_id, rating FROM known WHERE year IS NOT NULL
           UNION ALL SELECT 'genre', genre, NULL, movie_id, rating FROM by_genre
           UNION ALL SELECT 'genre_year', genre, year, movie_id, rating FROM by_genre WHERE year IS NOT NULL)
SELECT level, genre, year, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM levels GROUP BY level, genre, year
"""
