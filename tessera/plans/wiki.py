"""Wiki dump jobs: page records, pages, links, the link graph, its matrix and PageRank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, redirects
from tessera.session import materialize, state_dir
from tessera.sources.files import read_tagged_records
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_text_table, table_path


def dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "wiki_dumps", "file_id")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.page_records(dumps(spark, data_dir))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.parse_pages(records(spark, data_dir))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.extract_links(pages(spark, data_dir))


# SQL pieces over the wiki_dumps view: records, kept pages and links.
RECORDS_SQL = """
SELECT file_id, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS pos, unnest(r) AS xml
FROM (SELECT file_id, regexp_extract_all(content, '(?s)<page>.*?</page>') AS r FROM wiki_dumps)"""

PAGES_SQL = f"""
SELECT file_id, pos, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title,
       regexp_extract(xml, '(?s)<text[^>]*>(.*?)</text>', 1) AS body
FROM ({RECORDS_SQL}) WHERE NOT contains(xml, '<redirect />') AND regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>')"""

LINKS_SQL = f"""
SELECT file_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS idx, title AS src, unnest(l) AS dst
FROM (SELECT file_id, pos, title,
             list_transform(list_filter(regexp_extract_all(body, '\\[\\[([^\\[\\]]*)\\]\\]', 1),
                                        lambda x: NOT (starts_with(x, 'file:') OR contains(x, 'category:'))),
                            lambda x: replace(split_part(x, '|', 1), ' ', '_')) AS l
      FROM ({PAGES_SQL}))"""

NODES_SQL = f"""
SELECT row_number() OVER (ORDER BY title) - 1 AS id, title
FROM (SELECT DISTINCT title FROM ({PAGES_SQL}) WHERE title <> '')"""


def wiki_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``<page>`` records of every dump file, numbered within the file."""
    return records(spark, data_dir)


WIKI_PAGE_RECORDS_SQL = RECORDS_SQL


def wiki_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body of every non-redirect record that has a body."""
    return pages(spark, data_dir)


WIKI_PAGES_SQL = PAGES_SQL


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per internal link occurrence."""
    return links(spark, data_dir)


WIKI_LINKS_SQL = LINKS_SQL


def link_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with its source page's link count."""
    return graph.with_out_degree(links(spark, data_dir))


LINK_OUT_DEGREE_SQL = f"""
WITH l AS ({LINKS_SQL})
SELECT file_id, pos, idx, src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM l"""


def identified_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links from titled pages with the source's id and out-degree."""
    return (graph.with_out_degree(links.where(F.col("src") != ""))
            .join(nodes.select(F.col("id").alias("src_id"), F.col("title").alias("src")), "src")
            .select("src_id", "src", "dst", "out_degree"))


def link_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: node ids by title, and links from titled pages with ids and out-degrees."""
    ps = pages(spark, data_dir)
    nodes = graph.node_ids(ps)
    return nodes, identified_edges(graph.extract_links(ps), nodes)


def page_graph_from_dumps(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Turn the dump files under ``path`` into the tables ``pages`` and ``edges`` under ``out_dir``.

    Returns the page table, one row per title: ``id``, ``title``, ``n_pages`` (pages of that
    title), ``out_links`` and ``in_links``. Repeated pages and links count each time.
    """
    lists = materialize(graph.page_link_lists(graph.parse_pages(read_tagged_records(spark, path))))
    nodes, found = graph.node_ids(lists, "src"), graph.explode_links(lists)
    own = lists.groupBy(F.col("src").alias("title")).agg(F.count("*").alias("n_pages"),
                                                         F.sum(F.size("links")).alias("out_links"))
    linked = found.groupBy(F.col("dst").alias("title")).agg(F.count("*").alias("in_links"))
    table = nodes.join(own, "title").join(linked, "title", "left").select(
        "id", "title", "n_pages", "out_links", F.coalesce("in_links", F.lit(0)).alias("in_links"))
    write_table(table, f"{out_dir}/pages")
    write_table(identified_edges(found, nodes), f"{out_dir}/edges")
    return spark.read.parquet(f"{out_dir}/pages")


PAGE_GRAPH_SQL = f"""
WITH p AS ({PAGES_SQL}), l AS ({LINKS_SQL}), n AS ({NODES_SQL})
SELECT n.id, n.title, (SELECT count(*) FROM p WHERE p.title = n.title) AS n_pages,
       (SELECT count(*) FROM l WHERE l.src = n.title) AS out_links,
       (SELECT count(*) FROM l WHERE l.dst = n.title) AS in_links
FROM n"""


def wiki_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge table of the link graph: source id and title, target, out-degree."""
    return link_graph(spark, data_dir)[1]


def write_link_graph(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``nodes`` (title, id) and ``edges`` tables under ``out_dir``."""
    nodes, edges = link_graph(spark, data_dir)
    write_table(nodes.select("title", "id"), f"{out_dir.rstrip('/')}/nodes")
    write_table(edges, f"{out_dir.rstrip('/')}/edges")


WIKI_LINK_GRAPH_SQL = f"""
WITH l AS ({LINKS_SQL}), n AS ({NODES_SQL})
SELECT n.id AS src_id, l.src, l.dst, count(*) OVER (PARTITION BY l.src) AS out_degree
FROM l JOIN n ON l.src = n.title"""


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, kept pages and distinct non-empty titles of the extraction."""
    recs = records(spark, data_dir)
    xml = F.col("xml")
    kept = ~F.contains(xml, F.lit(graph.REDIRECT_TAG)) & xml.rlike(graph.BODY_PATTERN)
    title = F.translate(F.regexp_extract(xml, graph.TITLE_PATTERN, 1), " ", "_")
    return recs.agg(F.count(F.lit(1)).alias("n_records"),
                    F.count(F.when(kept, True)).alias("n_pages"),
                    F.count_distinct(F.when(kept & (title != ""), title)).alias("n_titles"))


PAGE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM ({RECORDS_SQL})) AS n_records, count(*) AS n_pages,
       count(DISTINCT title) FILTER (WHERE title <> '') AS n_titles FROM ({PAGES_SQL})"""


def matrix_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Node ids and the transition matrix, from one parse of the dumps.

    Titles and link lists are extracted once and kept (bodies dropped), since both the
    node numbering and the edge list read them.
    """
    lists = graph.page_link_lists(pages(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    nodes = graph.node_ids(lists, "src")
    edges = graph.known_edges(graph.explode_links(lists), nodes)
    return nodes, graph.transition_matrix(edges)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-stochastic link matrix between known pages."""
    return matrix_parts(spark, data_dir)[1]


TRANSITION_MATRIX_SQL = f"""
WITH l AS ({LINKS_SQL}), n AS ({NODES_SQL}),
e AS (SELECT s.id AS src_id, d.id AS dst_id FROM l JOIN n s ON l.src = s.title JOIN n d ON l.dst = d.title),
p AS (SELECT src_id, dst_id, count(*) AS c FROM e GROUP BY 1, 2),
g AS (SELECT src_id, sum(c) AS deg FROM p GROUP BY 1)
SELECT dst_id AS row_id, p.src_id AS col_id, c / deg AS value FROM p JOIN g ON p.src_id = g.src_id"""


def _ranks(spark: SparkSession, data_dir: str, job: str, iterations: int, damping: float,
           tol: float | None) -> tuple[DataFrame, int]:
    nodes, matrix = matrix_parts(spark, data_dir)
    nodes = nodes.persist()
    n_nodes = nodes.count()
    state = state_dir(spark, job, table_path(data_dir, "wiki_dumps"), iterations, damping, tol, n_nodes)
    ranks, done = graph.pagerank(nodes, matrix, state, iterations, damping, tol)
    return nodes.join(ranks, "id").select("id", "title", "rank"), done


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Damped PageRank of wiki pages after a fixed number of iterations."""
    return _ranks(spark, data_dir, "pagerank", iterations, damping, None)[0]


def pagerank_to_convergence(spark: SparkSession, data_dir: str, damping: float = 0.85, tol: float = 1e-8,
                            max_iterations: int = 200) -> DataFrame:
    """PageRank iterated until the L1 change is below ``tol`` (or ``max_iterations``)."""
    ranks, done = _ranks(spark, data_dir, "pagerank_converged", max_iterations, damping, tol)
    return ranks.withColumn("iterations", F.lit(done).cast("int"))


def write_pagerank(spark: SparkSession, data_dir: str, out_path: str, iterations: int = 10,
                   damping: float = 0.85) -> None:
    """Save ``(id, title, rank)`` after the given iterations, replacing earlier output."""
    write_table(pagerank(spark, data_dir, iterations, damping), out_path)


def pagerank_sql(iterations: int = 10, damping: float = 0.85) -> str:
    """PageRank unrolled into ``iterations`` SQL steps."""
    steps = []
    prev = "r0"
    for i in range(1, iterations + 1):
        cur = f"r{i}"
        steps.append(f"""{cur} AS (
  SELECT f.id, {(1 - damping)} / (SELECT count(*) FROM n) + {damping} * (coalesce(c.c, 0)
         + (SELECT coalesce(sum(rank), 0) FROM {prev} JOIN f ON {prev}.id = f.id WHERE f.dangling)
           / (SELECT count(*) FROM n)) AS rank
  FROM f LEFT JOIN (SELECT m.row_id, sum(m.value * {prev}.rank) AS c FROM m JOIN {prev} ON m.col_id = {prev}.id
                    GROUP BY m.row_id) c ON c.row_id = f.id)""")
        prev = cur
    return f"""
WITH m AS ({TRANSITION_MATRIX_SQL}), n AS ({NODES_SQL}),
f AS (SELECT id, id NOT IN (SELECT col_id FROM m) AS dangling FROM n),
r0 AS (SELECT id, 1.0 / (SELECT count(*) FROM n) AS rank FROM n),
{",".join(steps)}
SELECT n.id, n.title, {prev}.rank FROM n JOIN {prev} ON n.id = {prev}.id"""


PAGERANK_SQL = pagerank_sql()


def wiki_in_degree_top(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most-linked pages by incoming link occurrences, ties by title."""
    from pyspark.sql import Window

    ps = pages(spark, data_dir)
    nodes = graph.node_ids(ps)
    counts = (graph.extract_links(ps).groupBy("dst")
              .agg(F.count(F.lit(1)).alias("in_links"), F.count_distinct("src").alias("n_sources")))
    per_node = (nodes.join(counts.withColumnRenamed("dst", "title"), "title", "left")
                .select("title", F.coalesce("in_links", F.lit(0)).alias("in_links"),
                        F.coalesce("n_sources", F.lit(0)).alias("n_sources")))
    w = Window.orderBy(F.col("in_links").desc(), F.col("title"))
    top = per_node.orderBy(F.col("in_links").desc(), F.col("title")).limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "title", "in_links", "n_sources")


WIKI_IN_DEGREE_TOP_SQL = f"""
WITH l AS ({LINKS_SQL}), n AS ({NODES_SQL}),
c AS (SELECT dst, count(*) AS in_links, count(DISTINCT src) AS n_sources FROM l GROUP BY dst),
p AS (SELECT n.title, coalesce(in_links, 0) AS in_links, coalesce(n_sources, 0) AS n_sources
      FROM n LEFT JOIN c ON n.title = c.dst)
SELECT CAST(rank AS INTEGER) AS rank, title, in_links, n_sources FROM (
  SELECT *, row_number() OVER (ORDER BY in_links DESC, title) AS rank FROM p) WHERE rank <= 100"""


def wiki_dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that name no page, with link and distinct-source counts."""
    ps = pages(spark, data_dir)
    titles = ps.select(F.col("title").alias("dst")).where(F.col("dst") != "").distinct()
    return (graph.extract_links(ps).join(titles, "dst", "left_anti")
            .groupBy("dst").agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("src").alias("n_sources")))


WIKI_DANGLING_LINKS_SQL = f"""
WITH l AS ({LINKS_SQL}), n AS ({NODES_SQL})
SELECT dst, count(*) AS n_links, count(DISTINCT src) AS n_sources FROM l
WHERE dst NOT IN (SELECT title FROM n) GROUP BY dst"""


def wiki_redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page to which each redirect finally leads, and the links that the graph loses with it."""
    return redirects.redirect_targets(records(spark, data_dir))


WIKI_REDIRECT_TARGETS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT file_id, pos, contains(xml, '<redirect') AS redirect, regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>') AS has_body,
         replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title,
         list_transform(list_filter(regexp_extract_all(regexp_extract(xml, '(?s)<text[^>]*>(.*?)</text>', 1),
                                                       '\\[\\[([^\\[\\]]*)\\]\\]', 1),
                                    lambda x: NOT (starts_with(x, 'file:') OR contains(x, 'category:'))),
                        lambda x: replace(split_part(x, '|', 1), ' ', '_')) AS links
  FROM ({RECORDS_SQL})),
p AS (SELECT DISTINCT title FROM r WHERE NOT redirect AND has_body AND title <> ''),
d AS (SELECT title, links[1] AS target FROM r WHERE redirect AND title <> '' AND title NOT IN (SELECT title FROM p)
      QUALIFY row_number() OVER (PARTITION BY title ORDER BY file_id, pos) = 1),
w AS (SELECT title, target AS dst, 1 AS hops FROM d
      UNION ALL SELECT w.title, d.target, hops + 1 FROM w JOIN d ON w.dst = d.title WHERE hops <= (SELECT count(*) FROM d)),
l AS (SELECT unnest(links) AS dst FROM r WHERE NOT redirect)
SELECT d.title, d.target, e.dst AS page, CAST(e.hops AS INTEGER) AS hops, (SELECT count(*) FROM l WHERE dst = d.title) AS n_links
FROM d LEFT JOIN (SELECT * FROM w WHERE dst IN (SELECT title FROM p)) e ON d.title = e.title"""
