"""Clustering jobs: user rating vectors, movie content vectors, cross-validated k-means
with restartable grids, cluster recommendations and TF-IDF book clusters."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans
from tessera.operators import ratings as rops
from tessera.operators.converging import cluster_rows
from tessera.operators.model_grid import fit_models
from tessera.operators.sparse_grid import ROWS_PER_BLOCK, centres_of, fit_cells
from tessera.plans.books import N_FEATURES, book_tfidf
from tessera.plans.common import CLEAN_RATINGS_CTE
from tessera.plans.ratings import current_ratings, liked_movies
from tessera.session import is_complete, local_frame, materialize, new_state_dir, state_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table, table_path

USER_KS: tuple[int, ...] = tuple(range(80, 141, 10))
MOVIE_KS: tuple[int, ...] = tuple(range(2, 11))
N_MOVIE_FEATURES = 21
# Copies of vector entries that one step of the user grid keeps on disk, if it has more than one model.
COPIES_AT_ONCE = 1 << 30


# --- user vectors -----------------------------------------------------------------------
def user_vectors(ratings: DataFrame) -> DataFrame:
    """One row per user: movie ids and ratings as parallel lists in movie order, count and squared norm.

    ``size`` (the vector width) is added by the caller; it is one scalar over all ratings.
    """
    grouped = ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("_e"),
        F.sum(F.col("rating") * F.col("rating")).alias("norm_sq"))
    return grouped.select("user_id", F.col("_e.movie_id").alias("movie_ids"), F.col("_e.rating").alias("ratings"),
                          F.size("_e").cast("bigint").alias("n_rated"), "norm_sq")


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse rating vector per user over all movie ids."""
    r = current_ratings(spark, data_dir)
    size = r.agg(F.max("movie_id")).first()[0]
    width = 0 if size is None else int(size) + 1
    v = user_vectors(r)
    return v.select("user_id", F.lit(width).cast("bigint").alias("size"), "movie_ids", "ratings", "n_rated", "norm_sq")


USER_RATING_VECTORS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, (SELECT max(movie_id) + 1 FROM clean) AS size, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS ratings, count(*) AS n_rated, sum(rating * rating) AS norm_sq
FROM clean GROUP BY user_id
"""


# --- fixed centres ----------------------------------------------------------------------
def fixed_user_centres(ratings: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Centre ``j`` = mean user vector over users with ``user_id mod k = j``, in long form.

    Returns the centre entries and the (at most ``k``) ids of centres that have members.
    """
    group = F.pmod(F.col("user_id"), F.lit(k)).cast("int")
    members = ratings.select("user_id").distinct().groupBy(group.alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"))
    sums = ratings.groupBy(group.alias("cluster_id"), F.col("movie_id").alias("dim")).agg(
        F.sum("rating").alias("s"))
    centres = sums.join(F.broadcast(members), "cluster_id").select(
        "cluster_id", "dim", (F.col("s") / F.col("n")).alias("value"))
    return centres, members.select("cluster_id")


def rating_entries(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", F.col("movie_id").alias("dim"), F.col("rating").alias("value"))


def assign_fixed(ratings: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """``(assignments, centres)`` of every user to the nearest fixed centre (mod-k group means)."""
    centres, present = fixed_user_centres(ratings, k)
    assigned = kmeans.assign_nearest(rating_entries(ratings), centres, "user_id", "dim", k, present)
    return assigned, centres


def assign_user_clusters(spark: SparkSession, data_dir: str, k: int = 120) -> DataFrame:
    """Nearest fixed centre (mean of users with equal ``user_id mod k``) for every user."""
    return assign_fixed(current_ratings(spark, data_dir), k)[0]


FIXED_CENTRES_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
mem AS (SELECT user_id % 120 AS cluster_id, count(*) AS n FROM (SELECT DISTINCT user_id FROM clean) GROUP BY 1),
cen AS (SELECT c.user_id % 120 AS cluster_id, movie_id, sum(rating) / any_value(mem.n) AS value
        FROM clean c JOIN mem ON c.user_id % 120 = mem.cluster_id GROUP BY 1, 2),
nc AS (SELECT cluster_id, sum(value * value) AS nc FROM cen GROUP BY 1),
nx AS (SELECT user_id, sum(rating * rating) AS nx FROM clean GROUP BY 1),
dot AS (SELECT c.user_id, cen.cluster_id, sum(c.rating * cen.value) AS d
        FROM clean c JOIN cen ON c.movie_id = cen.movie_id GROUP BY 1, 2),
sc AS (SELECT nx.user_id, mem.cluster_id, nx.nx - 2 * coalesce(dot.d, 0) + coalesce(nc.nc, 0) AS sq
       FROM nx CROSS JOIN mem LEFT JOIN dot ON dot.user_id = nx.user_id AND dot.cluster_id = mem.cluster_id
       LEFT JOIN nc ON nc.cluster_id = mem.cluster_id),
best AS (SELECT user_id, CAST(arg_min(cluster_id, (sq, cluster_id)) AS INTEGER) AS cluster_id,
                greatest(min(sq), 0) AS sq_dist FROM sc GROUP BY 1)"""

ASSIGN_USER_CLUSTERS_SQL = f"{FIXED_CENTRES_SQL}\nSELECT user_id, cluster_id, sq_dist FROM best"


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = 120) -> DataFrame:
    """Total squared distance of user vectors to their nearest fixed centre."""
    assigned = assign_user_clusters(spark, data_dir, k)
    return assigned.agg(F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("n_users"),
                        F.sum("sq_dist").alias("cost"))


KMEANS_COST_SQL = f"{FIXED_CENTRES_SQL}\nSELECT 120 AS k, count(*) AS n_users, sum(sq_dist) AS cost FROM best"


def centroid_rating_prediction(spark: SparkSession, data_dir: str, k: int = 120) -> DataFrame:
    """Each rating next to the movie's coordinate in the user's assigned centre (non-raters count as 0)."""
    r = current_ratings(spark, data_dir)
    assigned, centres = assign_fixed(r, k)
    coord = centres.select("cluster_id", F.col("dim").alias("movie_id"), F.col("value").alias("prediction"))
    return (r.select("user_id", "movie_id", "rating").join(assigned.select("user_id", "cluster_id"), "user_id")
            .join(coord, ["cluster_id", "movie_id"], "left")
            .select("user_id", "movie_id", "cluster_id", "rating",
                    F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction")))


CENTROID_RATING_PREDICTION_SQL = f"""{FIXED_CENTRES_SQL}
SELECT c.user_id, c.movie_id, b.cluster_id, c.rating, coalesce(cen.value, 0) AS prediction
FROM clean c JOIN best b ON c.user_id = b.user_id
LEFT JOIN cen ON cen.cluster_id = b.cluster_id AND cen.movie_id = c.movie_id"""


# --- cross-validated grids --------------------------------------------------------------
def _cell_path(state: str, fold: int, k: int) -> str:
    return f"{state}/cells/fold={fold:03d}_k={k:04d}"


def cv_grid(vectors: DataFrame, arrays: DataFrame, folds: DataFrame, id_col: str, ks: Sequence[int],
            n_folds: int, state: str, starts: int = 10, seed: int = 42, max_iter: int = 10) -> DataFrame:
    """Held-out k-means cost for every (fold, k), each cell saved under ``state``.

    ``vectors`` lists all ids, ``arrays`` holds ``(id, idx, val)`` index and value lists and ``folds``
    ``(id, fold)`` with null for rows that always train. As many cells are fitted together as
    the copies of the entries that they need allow. Finished cells are skipped on a rerun.
    """
    spark = vectors.sparkSession
    schema = "fold INT, k INT, n_train BIGINT, n_valid BIGINT, cost DOUBLE"
    cells = [(f, k) for f in range(n_folds) for k in ks]
    todo = [cell for cell in cells if not is_complete(spark, _cell_path(state, *cell))]
    if todo:
        entries = materialize(kmeans.sparse_entries(arrays, id_col, "idx", "val").where("value <> 0").withColumnRenamed(id_col, "id"))
        rows = materialize(vectors.select(id_col).join(folds.select(id_col, "fold"), id_col).toDF("id", "held_out"))
        copies = max(1, entries.count()) * max(1, -(-rows.count() // ROWS_PER_BLOCK))
        together = max(1, COPIES_AT_ONCE // copies)
        for at in range(0, len(todo), together):
            some = todo[at:at + together]
            fits = {(fit.group, fit.k): fit for fit in fit_cells(entries, rows, some, starts, seed, max_iter)}

            def save(cell: tuple[int, int], fits=fits) -> None:
                saved = [(fit.group, fit.k, fit.n_train, fit.n_held_out, fit.held_out_cost) for fit in [fits.get(cell)] if fit]
                local_frame(spark, saved, schema).coalesce(1).write.mode("overwrite").parquet(_cell_path(state, *cell))

            with ThreadPoolExecutor(max_workers=kmeans.PARALLEL_FITS) as pool:
                list(pool.map(save, some))
    return spark.read.schema(schema).parquet(*[_cell_path(state, f, k) for f, k in cells])


def _user_inputs(spark: SparkSession, data_dir: str, n_folds: int, seed: int):
    r = current_ratings(spark, data_dir)
    split = rops.holdout_split(r.select("user_id").distinct(), "user_id", seed)
    folds = rops.assign_folds(split.where("split = 'train'").select("user_id"), n_folds, "user_id")
    return r, split, folds


def user_kmeans_cv_grid(spark: SparkSession, data_dir: str, ks: Sequence[int] = USER_KS, n_folds: int = 5,
                        starts: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated k-means cost of user rating vectors per (fold, k); restartable."""
    state = state_dir(spark, "user_kmeans_grid", table_path(data_dir, "movie_ratings"), tuple(ks), n_folds, starts, seed)
    r, split, folds = _user_inputs(spark, data_dir, n_folds, seed)
    arrays = user_vectors(r).select("user_id", F.col("movie_ids").alias("idx"), F.col("ratings").alias("val"))
    return cv_grid(split, arrays, folds, "user_id", ks, n_folds, state, starts, seed)


def user_kmeans_select_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = USER_KS, n_folds: int = 5,
                         starts: int = 10, seed: int = 42) -> DataFrame:
    """Error curve over k from the user grid, with the chosen k."""
    return kmeans.select_k(user_kmeans_cv_grid(spark, data_dir, ks, n_folds, starts, seed), n_folds)


def _best_k(curve: DataFrame, default: int) -> int:
    row = curve.where("is_best").select("k").first()
    return int(row[0]) if row else default


def save_centres(entries: DataFrame, users: DataFrame, k: int, path: str, starts: int = 10, seed: int = 42) -> DataFrame:
    """Fit ``k`` clusters on the ``users`` whose ``held_out`` is null, save the centres and return the ids of the clusters."""
    entries = entries.withColumnRenamed("user_id", "id")
    fits = fit_cells(entries, users.withColumnRenamed("user_id", "id"), [(0, k)], starts, seed)
    schema = "id BIGINT, cluster_id INT"
    members = materialize(fits[0].members) if fits else local_frame(entries.sparkSession, [], schema)
    centres, present = centres_of(entries, members)
    write_table(centres, path)
    return present


def fit_user_model(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 42,
                   starts: int = 10) -> tuple[DataFrame, DataFrame]:
    """Refit at the chosen k on training users: saved ``(assignments, centres)`` beside the saved test cost."""
    if k is None:
        k = _best_k(user_kmeans_select_k(spark, data_dir, seed=seed, starts=starts), 120)
    r = current_ratings(spark, data_dir)
    split = rops.holdout_split(r.select("user_id").distinct(), "user_id", seed)
    entries = materialize(rating_entries(r))
    state = state_dir(spark, "user_kmeans_model", table_path(data_dir, "movie_ratings"), k, seed, starts)
    present = save_centres(entries, split.select("user_id", F.when(F.col("split") == "test", 0).alias("held_out")), k,
                           f"{state}/centres", starts, seed)
    assigned = kmeans.assign_nearest(entries, spark.read.parquet(f"{state}/centres"), "user_id", "dim", k, present)
    write_table(assigned.join(split, "user_id").select("user_id", "split", "cluster_id", "sq_dist"),
                f"{state}/assignments")
    saved = spark.read.parquet(f"{state}/assignments")
    write_table(saved.where("split = 'test'").agg(F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("test_cost")),
                f"{state}/test_cost")
    return saved, spark.read.parquet(f"{state}/centres")


def user_kmeans_model(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 42,
                      starts: int = 10) -> DataFrame:
    """Every user's cluster in the model refitted at the chosen k, with the distance to its centre."""
    return fit_user_model(spark, data_dir, k, seed, starts)[0]


# --- movie content vectors --------------------------------------------------------------
def dense_from_sparse(idx: str, val: str, width: int):
    """A ``width``-long array with ``val[i]`` at position ``idx[i] - 1`` and 0 elsewhere."""
    pairs = F.arrays_zip(F.col(idx).alias("i"), F.col(val).alias("v"))
    return F.transform(F.sequence(F.lit(1), F.lit(width)),
                       lambda p: F.aggregate(pairs, F.lit(0.0),
                                             lambda acc, e: acc + F.when(e["i"] == p, e["v"]).otherwise(0.0)))


def movie_feature_vectors(spark: SparkSession, data_dir: str, width: int = N_MOVIE_FEATURES) -> DataFrame:
    """Zero-based dense feature vectors of fixed width from the one-based sparse lists."""
    f = read_table(spark, data_dir, "movie_features")
    return f.select("movie_id", dense_from_sparse("feat_idx", "feat_val", width).alias("features"))


MOVIE_FEATURE_VECTORS_SQL = f"""
SELECT movie_id, list_transform(range(1, {N_MOVIE_FEATURES + 1}),
         lambda p: coalesce(list_sum(list_transform(list_zip(feat_idx, feat_val), lambda e: CASE WHEN e[1] = p THEN e[2] ELSE 0.0 END)), 0.0)) AS features
FROM movie_features"""


def scale_unit_variance(vectors: DataFrame, width: int) -> DataFrame:
    """Divide each position by its sample standard deviation (no centring); zero deviation gives 0."""
    stds = vectors.agg(*[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(width)]).first()
    factors = [(1.0 / s) if s else 0.0 for s in stds]
    arr = F.array(*[F.lit(x) for x in factors])
    return vectors.select("movie_id", F.zip_with("features", arr, lambda x, f: x * f).alias("features"))


def scale_movie_features(spark: SparkSession, data_dir: str, width: int = N_MOVIE_FEATURES) -> DataFrame:
    """Movie vectors scaled to unit variance per position without centring."""
    return scale_unit_variance(movie_feature_vectors(spark, data_dir, width), width)


SCALE_MOVIE_FEATURES_SQL = f"""
WITH v AS ({MOVIE_FEATURE_VECTORS_SQL}),
s AS (SELECT {", ".join(f"stddev_samp(features[{i + 1}]) AS s{i}" for i in range(N_MOVIE_FEATURES))} FROM v)
SELECT movie_id, [{", ".join(f"CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE features[{i + 1}] / s{i} END" for i in range(N_MOVIE_FEATURES))}] AS features
FROM v, s"""


def _dense_arrays(vectors: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """``(id, idx, val)`` with every position of a fixed-width ``features`` array."""
    return vectors.select(id_col, F.sequence(F.lit(0), F.size("features") - 1).alias("idx"),
                          F.col("features").alias("val"))


def _movie_inputs(spark: SparkSession, data_dir: str, n_folds: int, seed: int):
    scaled = scale_movie_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    ml = scaled.select("movie_id", array_to_vector("features").alias("features"))
    split = rops.holdout_split(scaled.select("movie_id"), "movie_id", seed)
    folds = rops.assign_folds(split.where("split = 'train'").select("movie_id"), n_folds, "movie_id")
    return scaled, ml, split, folds


def movie_kmeans_cv_grid(spark: SparkSession, data_dir: str, ks: Sequence[int] = MOVIE_KS, n_folds: int = 10,
                         starts: int = 10, seed: int = 42) -> DataFrame:
    """Cross-validated k-means cost of scaled movie vectors per (fold, k).

    All models of the grid are fitted together. The finished grid is saved and read again while the table is unchanged.
    """
    path = state_dir(spark, "movie_kmeans_grid", table_path(data_dir, "movie_features"), tuple(ks), n_folds, starts, seed)
    if not is_complete(spark, path):
        scaled, _, _, folds = _movie_inputs(spark, data_dir, n_folds, seed)
        points = scaled.join(folds, "movie_id").select(F.col("movie_id").alias("id"), F.col("fold").alias("held_out"), "features")
        fits = fit_models(points, ks, range(n_folds), starts, seed)
        scaled.unpersist()
        write_table(local_frame(spark, [(fit.group, fit.k, fit.n_train, fit.n_held_out, fit.held_out_cost) for fit in fits],
                                "fold INT, k INT, n_train BIGINT, n_valid BIGINT, cost DOUBLE"), path)
    return spark.read.parquet(path)


def movie_kmeans_select_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = MOVIE_KS, n_folds: int = 10,
                          starts: int = 10, seed: int = 42) -> DataFrame:
    """Error curve over k from the movie grid, with the chosen k."""
    return kmeans.select_k(movie_kmeans_cv_grid(spark, data_dir, ks, n_folds, starts, seed), n_folds)


def movie_clusters(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 42,
                   starts: int = 10) -> DataFrame:
    """Refit content k-means on training movies and label every movie; centres and test cost are saved."""
    if k is None:
        k = _best_k(movie_kmeans_select_k(spark, data_dir, seed=seed, starts=starts), 7)
    scaled, _, split, _ = _movie_inputs(spark, data_dir, 10, seed)
    held_out = F.when(F.col("split") == "test", 0)
    points = scaled.join(split, "movie_id").select(F.col("movie_id").alias("id"), held_out.alias("held_out"), "features")
    fits = fit_models(points, [k], [0], starts, seed)
    centres = fits[0].centres if fits else np.zeros((k, N_MOVIE_FEATURES))
    cf = kmeans.centres_frame(spark, centres)
    assigned = kmeans.assign(_dense_arrays(scaled), centres, "movie_id", "idx", "val")
    out = assigned.join(split, "movie_id").select("movie_id", "split", "cluster_id", "sq_dist")
    state = state_dir(spark, "movie_clusters", table_path(data_dir, "movie_features"), k, seed, starts)
    write_table(cf, f"{state}/centres")
    write_table(out, f"{state}/assignments")
    saved = spark.read.parquet(f"{state}/assignments")
    write_table(saved.where("split = 'test'").agg(F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("test_cost")),
                f"{state}/test_cost")
    scaled.unpersist()
    return saved


# --- cluster recommendations ------------------------------------------------------------
def seed_clusters(seeds: DataFrame, labels: DataFrame) -> DataFrame:
    """The cluster of each user's seed movie: ``(user_id, seed_id, cluster_id)``."""
    return seeds.join(labels, "movie_id").select("user_id", F.col("movie_id").alias("seed_id"), "cluster_id")


def expand_clusters(users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row for each of ``users`` and each of ``movies`` in the user's cluster, the seed marked by ``is_seed``."""
    return users.join(movies, "cluster_id").withColumn("is_seed", F.col("movie_id") == F.col("seed_id"))


def same_cluster_movies(spark: SparkSession, data_dir: str, n_clusters: int = 7) -> DataFrame:
    """Recommendations from fixed labels ``movie_id mod n_clusters``."""
    seeds = liked_movies(spark, data_dir).where("is_seed").select("user_id", "movie_id")
    labels = read_table(spark, data_dir, "movie_features").select(
        "movie_id", F.pmod(F.col("movie_id"), F.lit(n_clusters)).cast("int").alias("cluster_id"))
    return expand_clusters(seed_clusters(seeds, labels), labels).select("user_id", "movie_id", "cluster_id", "is_seed")


SAME_CLUSTER_MOVIES_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
seeds AS (SELECT user_id, min(movie_id) AS seed FROM clean WHERE rating = 5 GROUP BY user_id),
lab AS (SELECT movie_id, CAST(movie_id % 7 AS INTEGER) AS cluster_id FROM movie_features)
SELECT s.user_id, l2.movie_id, l2.cluster_id, l2.movie_id = s.seed AS is_seed
FROM seeds s JOIN lab l1 ON s.seed = l1.movie_id JOIN lab l2 ON l1.cluster_id = l2.cluster_id"""


def write_content_recommendations(spark: SparkSession, data_dir: str, out_path: str, k: int | None = None) -> None:
    """Scale, cross-validate k, cluster the movies and save what each user's seed movie leads to.

    ``user_clusters`` has one row per user and ``cluster_movies`` one per movie with its title, so
    the output grows with users plus movies; :func:`read_content_recommendations` joins them.
    """
    labels = movie_clusters(spark, data_dir, k).select("movie_id", "cluster_id")
    seeds = liked_movies(spark, data_dir).where("is_seed").select("user_id", "movie_id")
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    write_table(seed_clusters(seeds, labels), f"{out_path}/user_clusters")
    write_table(labels.join(titles, "movie_id", "left"), f"{out_path}/cluster_movies")


def read_content_recommendations(spark: SparkSession, path: str, users: DataFrame | None = None) -> DataFrame:
    """The movies in the cluster of each user's seed, from saved tables, for the ``user_id`` in ``users`` or for all."""
    chosen = spark.read.parquet(f"{path}/user_clusters")
    if users is not None:
        chosen = chosen.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return expand_clusters(chosen, spark.read.parquet(f"{path}/cluster_movies")).select(
        "user_id", "movie_id", "cluster_id", "title")


def content_cluster_recommendations(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """The movies in the cluster of each user's seed movie, with titles; the saved tables stay in the checkpoint folder."""
    path = new_state_dir(spark, "content_recommendations")
    write_content_recommendations(spark, data_dir, path, k)
    return read_content_recommendations(spark, path)


# --- TF-IDF book clusters ---------------------------------------------------------------
BOOK_LEVELS: tuple[tuple[str, int], ...] = (("general", 50), ("medium", 155), ("specific", 480))


def book_tfidf_clusters(spark: SparkSession, data_dir: str, levels: Sequence[tuple[str, int]] = BOOK_LEVELS,
                        max_iter: int = 450, seed: int = 42) -> DataFrame:
    """Cluster books by TF-IDF vectors at several granularities: ``(book_id, level, cluster_id)``."""
    return cluster_weights(book_tfidf(spark, data_dir), levels, max_iter, seed)


def cluster_weights(weights: DataFrame, levels: Sequence[tuple[str, int]] = BOOK_LEVELS, max_iter: int = 450,
                    seed: int = 42) -> DataFrame:
    """Cluster books by their ``(book_id, bucket, weight)`` entries, once per level.

    All levels are fitted together until no book changes its cluster (at most ``max_iter`` steps),
    so every book ends nearest the mean of its own cluster.
    """
    lists = weights.groupBy("book_id").agg(F.sort_array(F.collect_list(F.struct("bucket", "weight"))).alias("e"))
    vectors = lists.select(F.col("book_id").alias("id"), F.col("e.bucket").cast("array<int>").alias("dims"),
                           F.col("e.weight").alias("values"))
    found = materialize(cluster_rows(vectors, N_FEATURES, [k for _, k in levels], max_iter, seed))
    names = F.array(*[F.lit(name) for name, _ in levels])
    return found.select(F.col("id").alias("book_id"), names[F.col("model")].alias("level"), "cluster_id")


def write_book_clusters(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write file name and cluster id per level for every book."""
    names = read_table(spark, data_dir, "books").select("book_id", "filename")
    write_table(book_tfidf_clusters(spark, data_dir).join(names, "book_id"), out_path, partition_by=["level"])

