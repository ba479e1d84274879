"""Clustering jobs: SQL statements for the fixed-centre queries, laws for the fitted ones."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import ratings as rops
from tessera.plans import clusters as plans

ORACLE_CASES = [
    ("user_rating_vectors", plans.user_rating_vectors, plans.USER_RATING_VECTORS_SQL),
    ("assign_user_clusters", plans.assign_user_clusters, plans.ASSIGN_USER_CLUSTERS_SQL),
    ("kmeans_cost", plans.kmeans_cost, plans.KMEANS_COST_SQL),
    ("centroid_rating_prediction", plans.centroid_rating_prediction, plans.CENTROID_RATING_PREDICTION_SQL),
    ("movie_feature_vectors", plans.movie_feature_vectors, plans.MOVIE_FEATURE_VECTORS_SQL),
    ("scale_movie_features", plans.scale_movie_features, plans.SCALE_MOVIE_FEATURES_SQL),
    ("same_cluster_movies", plans.same_cluster_movies, plans.SAME_CLUSTER_MOVIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_sql(spark, sf_dir, compare, name, query, sql):
    compare(query(spark, sf_dir), sql, rel=1e-7)


def test_movie_clusters_laws(spark, sf_dir):
    out = plans.movie_clusters(spark, sf_dir, k=4, starts=2)
    rows = out.collect()
    assert {r.cluster_id for r in rows} <= set(range(4))
    n_feat = plans.movie_feature_vectors(spark, sf_dir).count()
    assert len(rows) == n_feat
    assert all(r.sq_dist >= 0 for r in rows)


def test_folds_are_contiguous(spark, sf_dir):
    users = spark.createDataFrame([(i,) for i in range(11)], "user_id BIGINT")
    got = [r.fold for r in rops.assign_folds(users, 5).orderBy("user_id").collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None]


def test_tfidf_clusters_nearest_own_mean(spark, sf_dir):
    from tessera.plans.books import book_tfidf

    labels = plans.book_tfidf_clusters(spark, sf_dir, levels=[("small", 3)])
    w = book_tfidf(spark, sf_dir).collect()
    lab = {r.book_id: r.cluster_id for r in labels.collect()}
    ids = sorted(lab)
    x = np.zeros((len(ids), 1500))
    for r in w:
        x[ids.index(r.book_id), r.bucket] = r.weight
    groups = {c: [i for i, b in enumerate(ids) if lab[b] == c] for c in set(lab.values())}
    means = {c: x[m].mean(axis=0) for c, m in groups.items()}
    for i, b in enumerate(ids):
        own = ((x[i] - means[lab[b]]) ** 2).sum()
        for c, mu in means.items():
            assert own <= ((x[i] - mu) ** 2).sum() * (1 + 1e-6) + 1e-9


def test_grids_follow_their_table(spark, sf_dir, tmp_path):
    features = spark.read.parquet(f"{sf_dir}/movie_features.parquet").orderBy("movie_id")
    features.limit(40).write.parquet(f"{tmp_path}/movie_features.parquet")
    first = plans.movie_kmeans_cv_grid(spark, str(tmp_path), ks=[2, 3], n_folds=2, starts=2).collect()
    features.limit(80).write.mode("overwrite").parquet(f"{tmp_path}/movie_features.parquet")
    second = plans.movie_kmeans_cv_grid(spark, str(tmp_path), ks=[2, 3], n_folds=2, starts=2).collect()
    assert len(first) == len(second) == 4
    assert sum(r.n_valid for r in second) > 1.5 * sum(r.n_valid for r in first)
    assert all(r.cost > 0 for r in second)


@pytest.fixture
def small_driver(spark, tmp_path):
    """Made-up ratings of 20,000 movies: 40 centres take 6.4 MB, and the driver may receive 1 MB."""
    rated = spark.range(60 * 300).selectExpr("id % 60 as user_id", "(id * 7919) % 20000 as movie_id", "1.0D + id % 5 as rating",
                                             "id as ts", "id as seq")
    rated.write.parquet(f"{tmp_path}/movie_ratings.parquet")
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "1m")
    yield str(tmp_path)
    conf.set("spark.driver.maxResultSize", before)


def test_user_grid_sends_no_centres_to_the_driver(spark, small_driver):
    grid = plans.user_kmeans_cv_grid(spark, small_driver, ks=[30, 40], n_folds=2, starts=1).collect()
    assert sorted((row.fold, row.k, row.n_train, row.n_valid) for row in grid) == [
        (fold, k, grid[0].n_train, grid[0].n_valid) for fold in (0, 1) for k in (30, 40)]


def test_user_model_sends_no_centres_to_the_driver(spark, small_driver):
    model = plans.user_kmeans_model(spark, small_driver, k=40, starts=1).collect()
    assert len(model) == 60
    assert len({row.cluster_id for row in model}) > 20
