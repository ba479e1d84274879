"""Structured Streaming jobs.

Each job reads its source as a stream of files, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted: the file source remembers which
files it has committed, so a restart never counts a file twice.

Keyed results (current ratings, per-movie statistics, per-word counts) are held in the
streaming state store and emitted in ``update`` mode. Each micro-batch writes the keys it
changed into a folder named after its epoch, and regularly all changes are merged into a
table with one row per key. A retried batch overwrites its own folders, so it counts once.
:func:`latest_per_key` reads the last merged table and the few changes after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import graph
from tessera.operators import ratings as rops
from tessera.operators import text as tops
from tessera.session import complete_folders
from tessera.sources.tables import TABLE_SCHEMAS

EPOCH_FOLDER = "epoch={:08d}"
#: Micro-batches between two merges of a keyed table.
MERGE_EVERY = 16


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive in ``folder``.

    The table may be a single file, several files ``name*.parquet`` or a folder of part files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}*.parquet")


def _upsert_writer(out: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/{EPOCH_FOLDER.format(epoch)}")
        if (epoch + 1) % MERGE_EVERY == 0:
            merged = latest_per_key(batch.sparkSession, out, keys, before=epoch)
            merged.write.mode("overwrite").parquet(f"{out}/merged/{EPOCH_FOLDER.format(epoch)}")
    return write


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_per_key(spark: SparkSession, out: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of every key: the last merged table with all later changes.

    With ``before``, tables merged in that epoch or later are not used. Folders up to the last
    merged epoch are never read again and may be archived.
    """
    rows = spark.read.parquet(f"{out}/updates")
    columns = [name for name in rows.columns if name not in (*keys, "epoch")]
    merged = [name for name in complete_folders(spark, f"{out}/merged")
              if before is None or name < EPOCH_FOLDER.format(before)]
    if merged:
        epoch = int(merged[-1].removeprefix("epoch="))
        base = spark.read.parquet(f"{out}/merged/{merged[-1]}").withColumn("epoch", F.lit(epoch))
        rows = rows.where(F.col("epoch") > epoch).unionByName(base)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "epoch").alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{name}").alias(name) for name in columns])


# --- ratings ----------------------------------------------------------------------------
def start_rating_upsert(lines: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Keep the current-ratings table and the quarantine up to date from a stream of log lines.

    Valid lines (0.5 <= rating <= 5) upsert their (user, movie) key unless the stored line
    has a higher ``seq``, so arrival order does not matter; replays change nothing.
    Lines that fail validation are appended to the quarantine once per ``seq``.
    """
    valid = lines.where(rops.fields_present() & rops.in_range(F.col("rating")))
    current = (valid.groupBy("user_id", "movie_id")
               .agg(F.max_by("rating", "seq").alias("rating"), F.max_by("ts", "seq").alias("ts"),
                    F.max("seq").alias("seq")))
    q1 = (current.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{out}/current", ["user_id", "movie_id"]))
          .option("checkpointLocation", f"{checkpoint}/current").trigger(availableNow=True).start())
    # Only rejected lines are remembered to tell replays, not the whole log.
    rejected = rops.with_status(lines).where("status = 'rejected'").dropDuplicates(["seq"])
    q2 = (rejected.writeStream.outputMode("append").format("parquet")
          .option("path", f"{out}/quarantine").option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start())
    return [q1, q2]


def current_ratings_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/current", ["user_id", "movie_id"])


def start_movie_stats(lines: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running line count, rating sum and latest ``ts`` per movie; each ``seq`` counts once."""
    accepted = lines.where(rops.fields_present() & rops.in_range(F.col("rating"))).dropDuplicates(["seq"])
    stats = accepted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("rating").alias("sum_rating"),
                                             F.max("ts").alias("last_ts"))
    return (stats.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{out}/stats", ["movie_id"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def movie_stats_table(spark: SparkSession, out: str) -> DataFrame:
    t = latest_per_key(spark, f"{out}/stats", ["movie_id"])
    return t.select("movie_id", "n_lines", "sum_rating", (F.col("sum_rating") / F.col("n_lines")).alias("mean_rating"),
                    "last_ts")


def start_daily_ratings(lines: DataFrame, out: str, checkpoint: str, lateness_days: int = 60) -> StreamingQuery:
    """Per UTC day and user: accepted lines and rating sum, by event time with a lateness allowance.

    The watermark trails the newest ``ts`` by ``lateness_days``; a line no older than that
    is still counted, and older state is released. Replays are dropped by ``(seq, ts)``,
    which the watermark also bounds.
    """
    accepted = (lines.where(rops.fields_present() & rops.in_range(F.col("rating")))
                .withColumn("event_time", F.timestamp_seconds("ts"))
                .withWatermark("event_time", f"{lateness_days} days")
                .dropDuplicates(["seq", "event_time"]))
    per_user = (accepted.groupBy(F.window("event_time", "1 day").alias("w"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
                .select(F.unix_timestamp(F.col("w.start")).alias("day_start"), "user_id", "n", "s"))
    return (per_user.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{out}/day_user", ["day_start", "user_id"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_ratings_table(spark: SparkSession, out: str) -> DataFrame:
    per_user = latest_per_key(spark, f"{out}/day_user", ["day_start", "user_id"])
    return per_user.groupBy("day_start").agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
                                             (F.sum("s") / F.sum("n")).alias("mean_rating"))


# --- corpus and wiki --------------------------------------------------------------------
def start_word_count(books: DataFrame, stop_words: DataFrame | None, out: str, checkpoint: str) -> StreamingQuery:
    """Running word counts over book files as they arrive; stop words are a static list."""
    tokens = tops.remove_stop_words(tops.book_tokens(books), stop_words)
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{out}/counts", ["word"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def word_count_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/counts", ["word"])


def start_wiki_links(dumps: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Extract links from dump files as they arrive and append them to an edge table."""
    links = graph.extract_links(graph.parse_pages(graph.page_records(dumps)))
    return (links.writeStream.outputMode("append").format("parquet").option("path", f"{out}/edges")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

