"""Rating-log hygiene: replays, validity checks, latest-wins de-duplication and splits.

The rating log is delivered line by line. A line may be replayed (same ``seq``), a pair
may be re-rated later in ``seq`` order, ``ts`` may arrive late, and one bulk account can
hold a large share of all lines. Every operator here is a single declarative plan:
aggregations combine map-side before their shuffle, so a hot user or pair is collapsed
in each task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_bucket

LOG_COLUMNS = ["seq", "user_id", "movie_id", "rating", "ts"]


def in_range(rating: Column, low: float = 0.5, high: float = 5.0, low_inclusive: bool = True) -> Column:
    lower = rating >= low if low_inclusive else rating > low
    return lower & (rating <= high)


def fields_present() -> Column:
    return F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("ts").isNotNull()


def distinct_lines(log: DataFrame) -> DataFrame:
    """Each ``seq`` once: replayed lines are exact copies, so any copy represents them."""
    return log.dropDuplicates(["seq"])


def accepted_lines(log: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """Distinct lines with all fields present and ``low <= rating <= high``."""
    return distinct_lines(log.where(fields_present() & in_range(F.col("rating"), low, high)))


def clean_ratings(log: DataFrame, low: float = 0.5, high: float = 5.0,
                  low_inclusive: bool = True) -> DataFrame:
    """One current rating per (user, movie): the valid line with the highest ``seq`` wins.

    Replays need no separate pass: copies share ``seq`` and values, so the arg-max over
    ``seq`` already counts them once. ``max_by`` keeps fixed-width buffers, so Spark plans
    a hash aggregation that runs partially before the shuffle on the pair key.
    """
    valid = log.where(fields_present() & in_range(F.col("rating"), low, high, low_inclusive))
    return (valid.groupBy("user_id", "movie_id")
            .agg(F.max_by("rating", "seq").alias("rating"), F.max_by("ts", "seq").alias("ts"),
                 F.max("seq").alias("seq")))


def positive_ratings(log: DataFrame) -> DataFrame:
    """Distinct lines whose rating is present and above zero; nothing else is dropped."""
    return distinct_lines(log.where(F.col("rating") > 0)).select(*LOG_COLUMNS)


def key_ratings(ratings: DataFrame, id_offset: int = 1) -> DataFrame:
    """Zero-based vector positions and the ``ts mod 10`` bucket of each current rating."""
    return ratings.select(
        (F.col("user_id") - id_offset).alias("user_idx"),
        (F.col("movie_id") - id_offset).alias("movie_idx"),
        "rating",
        F.pmod(F.col("ts"), F.lit(10)).cast("int").alias("bucket"),
    )


def validate_lines(log: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Every distinct line with ``status`` ok/rejected and the first failing check as ``reason``."""
    return with_status(distinct_lines(log), low, high)


def with_status(lines: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Add ``status`` and ``reason`` to every line, replays included."""
    reason = (F.when(F.col("movie_id").isNull(), "null_movie")
              .when(F.col("rating").isNull(), "null_rating")
              .when(F.col("ts").isNull(), "null_ts")
              .when(~in_range(F.col("rating"), low, high), "rating_range"))
    return (lines.select(*LOG_COLUMNS, reason.alias("reason"))
            .select(*LOG_COLUMNS,
                    F.when(F.col("reason").isNull(), "ok").otherwise("rejected").alias("status"),
                    "reason"))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Size figures of a current-ratings table in one aggregation."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        (F.max("movie_id") + 1).alias("item_dim"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def holdout_split(users: DataFrame, key: str = "user_id", seed: int = 42, test_share: int = 10) -> DataFrame:
    """``test`` when ``md5(seed:key) mod 100 < test_share``; stable across runs and layouts."""
    bucket = seeded_bucket(seed, F.col(key), 100)
    return users.select(key, F.when(bucket < test_share, "test").otherwise("train").alias("split"))


def dense_index(df: DataFrame, order_col: str, index_col: str = "row_index") -> DataFrame:
    """Number rows 0..n-1 in ``order_col`` order without a single-task global window.

    Rows are range-partitioned and sorted, each partition numbers its own rows, and the
    small table of per-partition counts gives each partition its offset. The ranged data
    is checkpointed first, because range boundaries come from a sample and must not be
    drawn twice.
    """
    from tessera.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, F.coalesce(F.col("_off"), F.lit(0)) + local)
            .drop("_part", "_mono", "_off"))


def assign_folds(train_users: DataFrame, n_folds: int = 5, key: str = "user_id") -> DataFrame:
    """Contiguous folds of ``floor(n / n_folds)`` rows in key order; leftovers get a null fold."""
    indexed = dense_index(train_users.select(key), key, "row_index")
    n = indexed.count()
    size = n // n_folds
    if size == 0:
        fold = F.lit(None).cast("int")
    else:
        raw = F.floor(F.col("row_index") / F.lit(size)).cast("int")
        fold = F.when(raw < n_folds, raw)
    return indexed.select(key, "row_index", fold.alias("fold"))
