"""Wiki dump extraction, link graphs and iterative ranking.

Extraction is a chain of projections and explodes (no shuffle) from dump files to page
records, pages and links. Graph measures aggregate on the link's source or target with
map-side combining, so the hub pages that receive a large share of links are reduced in
every task before any data moves. PageRank keeps the transition matrix partitioned by
source once and joins each iteration's small rank vector to it, writing every iteration
to the shared checkpoint folder so a stopped run resumes from its last finished step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ratings import dense_index
from tessera.session import is_complete

RECORD_PATTERN = r"(?s)<page>.*?</page>"
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
BODY_PATTERN = r"(?s)<text[^>]*>(.*?)</text>"
LINK_PATTERN = r"\[\[([^\[\]]*)\]\]"
REDIRECT_TAG = "<redirect />"


def page_records(dumps: DataFrame, content_col: str = "content", key: str = "file_id") -> DataFrame:
    """Every ``<page> ... </page>`` block of each file, numbered by position in the file."""
    return (dumps.select(key, F.posexplode(F.regexp_extract_all(F.col(content_col), F.lit(RECORD_PATTERN), 0))
                         .alias("pos", "xml"))
            .select(key, F.col("pos").cast("int"), "xml"))


def parse_pages(records: DataFrame, key: str = "file_id") -> DataFrame:
    """Title (spaces to underscores, '' if absent) and body of non-redirect records with a body."""
    xml = F.col("xml")
    kept = records.where(~F.contains(xml, F.lit(REDIRECT_TAG)) & xml.rlike(BODY_PATTERN))
    return kept.select(key, "pos",
                       F.translate(F.regexp_extract(xml, TITLE_PATTERN, 1), " ", "_").alias("title"),
                       F.regexp_extract(xml, BODY_PATTERN, 1).alias("body"))


def link_targets(body: Column) -> Column:
    """The normalised link targets of a page body, in order.

    Targets starting with ``file:`` or containing ``category:`` (case-sensitive) are
    dropped; the rest are cut at the first ``|`` and spaces become underscores.
    """
    found = F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1)
    kept = F.filter(found, lambda x: ~(x.startswith("file:") | F.contains(x, F.lit("category:"))))
    return F.transform(kept, lambda x: F.translate(F.substring_index(x, "|", 1), " ", "_"))


def page_link_lists(pages: DataFrame, key: str = "file_id") -> DataFrame:
    """Each page's title and its link targets: ``(key, pos, src, links)``.

    Bodies are not carried further, so this compact table is cheap to keep for several uses.
    """
    return pages.select(key, "pos", F.col("title").alias("src"), link_targets(F.col("body")).alias("links"))


def explode_links(lists: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per link occurrence: ``(key, pos, idx, src, dst)``."""
    return (lists.select(key, "pos", "src", F.posexplode("links").alias("idx", "dst"))
            .select(key, "pos", F.col("idx").cast("int"), "src", "dst"))


def extract_links(pages: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per ``[[target]]`` in a body: file and category links are dropped, labels cut."""
    return explode_links(page_link_lists(pages, key), key)


def with_out_degree(links: DataFrame) -> DataFrame:
    """Each link with its source's link count (duplicates included).

    Computed as an aggregate joined back rather than a window, so a source with very many
    links is combined map-side and its join partition can be split by adaptive execution.
    """
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return links.join(degree, "src").select(*links.columns, "out_degree")


def node_ids(pages: DataFrame, title_col: str = "title") -> DataFrame:
    """Distinct non-empty titles numbered 0..n-1 in code-point order: ``(id, title)``."""
    titles = pages.select(F.col(title_col).alias("title")).where(F.col("title") != "").distinct()
    return dense_index(titles, "title", "id").select("id", "title")


def known_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose source and target are both nodes, as ``(src_id, dst_id)``."""
    src = nodes.select(F.col("id").alias("src_id"), F.col("title").alias("src"))
    dst = nodes.select(F.col("id").alias("dst_id"), F.col("title").alias("dst"))
    return links.select("src", "dst").join(src, "src").join(dst, "dst").select("src_id", "dst_id")


def transition_matrix(edges: DataFrame) -> DataFrame:
    """``M[dst, src] = links(src, dst) / out_degree(src)``: ``(row_id, col_id, value)``."""
    pair = edges.groupBy("src_id", "dst_id").agg(F.count(F.lit(1)).alias("n"))
    degree = pair.groupBy("src_id").agg(F.sum("n").alias("deg"))
    return (pair.join(degree, "src_id")
            .select(F.col("dst_id").alias("row_id"), F.col("src_id").alias("col_id"),
                    (F.col("n") / F.col("deg")).alias("value")))


def _iteration_path(state: str, i: int) -> str:
    return f"{state}/iter={i:05d}"


def _last_complete(spark: SparkSession, state: str, limit: int) -> int:
    """The highest finished iteration under ``state`` (0 when none)."""
    done = 0
    for i in range(1, limit + 1):
        if is_complete(spark, _iteration_path(state, i)):
            done = i
        else:
            break
    return done


def pagerank(nodes: DataFrame, matrix: DataFrame, state: str, iterations: int = 10, damping: float = 0.85,
             tol: float | None = None) -> tuple[DataFrame, int]:
    """Damped PageRank ``r' = (1-d)/N + d (M r + D/N)``; ``D`` is the rank held by nodes without out-links.

    Every iteration's ranks are written to ``state`` (a folder in the shared checkpoint
    location); a rerun with the same ``state`` continues from the last finished iteration.
    With ``tol`` the loop stops once the L1 change falls below it. Each iteration is one
    job: the rank held by dangling nodes and the L1 change are observed while the new
    ranks are written, so no separate pass over the ranks is needed. Returns the final
    rank table ``(id, rank)`` and the number of iterations run.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank")), 0
    m = matrix.select("row_id", "col_id", "value").repartition("col_id").persist(StorageLevel.MEMORY_AND_DISK)
    sources = m.select(F.col("col_id").alias("id")).distinct().withColumn("has_out", F.lit(True))
    flagged = (nodes.select("id").join(sources, "id", "left")
               .select("id", F.col("has_out").isNull().alias("dangling")))
    base = (1.0 - damping) / n

    def mass(ranks: DataFrame) -> float:
        return float(ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])

    start = _last_complete(spark, state, iterations if tol is None else 100000)
    if start == 0:
        ranks = flagged.select("id", F.lit(1.0 / n).alias("rank"), "dangling")
        dangling_mass = mass(ranks)
    else:
        ranks = spark.read.parquet(_iteration_path(state, start))
        dangling_mass = mass(ranks)
        if tol is not None and start >= 2:
            before = spark.read.parquet(_iteration_path(state, start - 1)).select("id", F.col("rank").alias("old"))
            change = ranks.join(before, "id").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if change is not None and change < tol:
                iterations = start
    done = start
    while done < iterations:
        contrib = (m.join(ranks.select(F.col("id").alias("col_id"), "rank"), "col_id")
                   .groupBy("row_id").agg(F.sum(F.col("value") * F.col("rank")).alias("c")))
        new = (ranks.select("id", F.col("rank").alias("old"), "dangling")
               .join(contrib.withColumnRenamed("row_id", "id"), "id", "left")
               .select("id", "dangling", "old",
                       (F.lit(base) + F.lit(damping) *
                        (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank")))
        seen = Observation(f"pagerank_{done + 1}")
        path = _iteration_path(state, done + 1)
        (new.observe(seen, F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("mass"),
                     F.coalesce(F.sum(F.abs(F.col("rank") - F.col("old"))), F.lit(0.0)).alias("change"))
         .select("id", "rank", "dangling").write.mode("overwrite").parquet(path))
        metrics = seen.get
        dangling_mass = float(metrics["mass"])
        ranks = spark.read.parquet(path)
        done += 1
        if tol is not None and float(metrics["change"]) < tol:
            break
    m.unpersist()
    return ranks.select("id", "rank"), done
