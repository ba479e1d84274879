"""Jobs that write tables: outputs are complete, readable and replaced on a rerun."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tessera.plans import books, clusters, matvec, ratings, wiki


def test_ratings_ingest_writes_both_tables_and_reruns(spark, sf_dir, duck):
    out = tempfile.mkdtemp(prefix="tessera-ingest-")
    log = ratings.rating_log(spark, sf_dir)
    paths = ratings.run_ratings_ingest(spark, log, out)
    ok = spark.read.parquet(paths["ratings"])
    bad = spark.read.parquet(paths["quarantine"])
    n_seq = duck.sql("SELECT count(DISTINCT seq) FROM movie_ratings").fetchall()[0][0]
    assert ok.count() + bad.count() == n_seq
    assert ok.join(bad, "seq").count() == 0
    n_ok = ok.count()
    ratings.run_ratings_ingest(spark, log, out)
    assert spark.read.parquet(paths["ratings"]).count() == n_ok


def test_link_graph_job(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="tessera-graph-")
    wiki.write_link_graph(spark, sf_dir, out)
    nodes = spark.read.parquet(f"{out}/nodes")
    edges = spark.read.parquet(f"{out}/edges")
    ids = sorted(r.id for r in nodes.collect())
    assert ids == list(range(len(ids)))
    assert edges.join(nodes.select(F.col("id").alias("src_id"), F.col("title").alias("src")),
                      ["src_id", "src"], "left_anti").count() == 0


def test_matvec_jobs_write_readable_output(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="tessera-matvec-")
    matvec.run_matvec_step(spark, sf_dir, f"{out}/step")
    from tessera.operators import matvec as ops
    back = ops.parse_lines(spark.read.text(f"{out}/step").withColumnRenamed("value", "line"))
    assert back.where("kind <> 'vector'").count() == 0
    assert back.count() == matvec.matvec_step(spark, sf_dir).count()
    matvec.run_matvec_parse(spark, sf_dir, f"{out}/parse")
    parsed = spark.read.parquet(f"{out}/parse/parsed").count()
    rejected = spark.read.parquet(f"{out}/parse/quarantine").count()
    assert parsed + rejected == matvec.parsed(spark, sf_dir).count()


def test_book_cluster_writer(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="tessera-bookclusters-")
    clusters.write_book_clusters(spark, sf_dir, out)
    saved = spark.read.parquet(out)
    assert set(saved.columns) >= {"book_id", "filename", "cluster_id", "level"}
    assert saved.select("level").distinct().count() == 3
    assert saved.count() == 3 * books.books(spark, sf_dir).where("text IS NOT NULL").count()


def test_rank_and_content_writers(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="tessera-writers-")
    wiki.write_pagerank(spark, sf_dir, f"{out}/ranks", iterations=3)
    ranks = spark.read.parquet(f"{out}/ranks")
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1.0) < 1e-9
    clusters.write_content_recommendations(spark, sf_dir, f"{out}/content", k=3)
    movies = spark.read.parquet(f"{out}/content/cluster_movies")
    users = spark.read.parquet(f"{out}/content/user_clusters").limit(5)
    recs = clusters.read_content_recommendations(spark, f"{out}/content", users).cache()
    assert recs.groupBy("user_id").agg(F.countDistinct("cluster_id").alias("c")).where("c > 1").count() == 0
    assert recs.count() == users.join(movies, "cluster_id").count()
    assert recs.join(users, "user_id", "left_anti").count() == 0
