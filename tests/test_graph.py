"""Wiki graph and matrix-vector jobs against their SQL statements, plus worked cases."""

from __future__ import annotations

import tempfile

import pytest

from tessera.operators import graph, matvec
from tessera.plans import matvec as mplans
from tessera.plans import wiki

ORACLE_CASES = [
    ("wiki_page_records", wiki.wiki_page_records, wiki.WIKI_PAGE_RECORDS_SQL),
    ("wiki_pages", wiki.wiki_pages, wiki.WIKI_PAGES_SQL),
    ("wiki_links", wiki.wiki_links, wiki.WIKI_LINKS_SQL),
    ("link_out_degree", wiki.link_out_degree, wiki.LINK_OUT_DEGREE_SQL),
    ("wiki_link_graph", wiki.wiki_link_graph, wiki.WIKI_LINK_GRAPH_SQL),
    ("page_count", wiki.page_count, wiki.PAGE_COUNT_SQL),
    ("transition_matrix", wiki.transition_matrix, wiki.TRANSITION_MATRIX_SQL),
    ("pagerank", wiki.pagerank, wiki.PAGERANK_SQL),
    ("wiki_in_degree_top", wiki.wiki_in_degree_top, wiki.WIKI_IN_DEGREE_TOP_SQL),
    ("wiki_dangling_links", wiki.wiki_dangling_links, wiki.WIKI_DANGLING_LINKS_SQL),
    ("matvec_parse", mplans.matvec_parse, mplans.MATVEC_PARSE_SQL),
    ("cell_products", mplans.cell_products, mplans.CELL_PRODUCTS_SQL),
    ("matvec_step", mplans.matvec_step, mplans.MATVEC_STEP_SQL),
    ("matrix_power_iterations", mplans.matrix_power_iterations, mplans.MATRIX_POWER_ITERATIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_sql(spark, sf_dir, compare, name, query, sql):
    if name == "matvec_step":
        got = query(spark, sf_dir).drop("line")
        compare(got, f"SELECT id, value FROM ({sql})", rel=1e-9)
    else:
        compare(query(spark, sf_dir), sql, rel=1e-7)


def test_links_worked_case(spark):
    body = "[[B]] [[file:x]] [[File:y]] [[category:z]] [[New York]] [[B]]"
    pages = spark.createDataFrame([(1, 0, "A", body)], "file_id BIGINT, pos INT, title STRING, body STRING")
    links = graph.with_out_degree(graph.extract_links(pages)).orderBy("idx").collect()
    assert [r.dst for r in links] == ["B", "File:y", "New_York", "B"]
    assert {r.out_degree for r in links} == {4}


def test_records_drop_outside_and_unterminated(spark):
    dumps = spark.createDataFrame([(1, "x<page>a</page>y<page>b</page><page>cut")], "file_id BIGINT, content STRING")
    assert [r.xml for r in graph.page_records(dumps).orderBy("pos").collect()] == ["<page>a</page>", "<page>b</page>"]


def test_pagerank_one_iteration(spark):
    nodes = spark.createDataFrame([(0, "A"), (1, "B"), (2, "C")], "id BIGINT, title STRING")
    edges = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "src_id BIGINT, dst_id BIGINT")
    ranks, done = graph.pagerank(nodes, graph.transition_matrix(edges), tempfile.mkdtemp(), iterations=1)
    got = {r.id: r.rank for r in ranks.collect()}
    assert done == 1
    assert [got[0], got[1], got[2]] == pytest.approx([0.144444, 0.286111, 0.569444], abs=1e-6)


def test_pagerank_resumes_and_converges(spark, sf_dir):
    conv = wiki.pagerank_to_convergence(spark, sf_dir).collect()
    assert sum(r.rank for r in conv) == pytest.approx(1.0, abs=1e-9)
    assert len({r.iterations for r in conv}) == 1
    again = {r.id: r.rank for r in wiki.pagerank_to_convergence(spark, sf_dir).collect()}
    assert again == {r.id: r.rank for r in conv}


def test_matvec_worked_case(spark):
    lines = ["M\t0\t0\t0.5", "M\t0\t1\t1", "M\t1\t0\t0.5", "M\t2\t2\t1", "V\t0\t0.4", "V\t1\t0.6",
             " M \t2\t9\t1 ", "M\t1", "", "# comment", "V\t5\tnan?"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    p = matvec.parse_lines(df)
    assert p.where("kind = 'rejected'").count() == 4
    got = {r.id: r.value for r in matvec.matvec(matvec.cells(p), matvec.vector(p)).collect()}
    assert got == pytest.approx({"0": 0.8, "1": 0.2, "2": 0.0})
    back = matvec.parse_lines(matvec.vector_lines(matvec.matvec(matvec.cells(p), matvec.vector(p))).select("line"))
    assert back.where("kind = 'vector'").count() == 3


def test_pagerank_resumes_from_last_iteration(spark, sf_dir):
    nodes, matrix = wiki.matrix_parts(spark, sf_dir)
    state = tempfile.mkdtemp()
    _, first = graph.pagerank(nodes, matrix, state, iterations=3)
    resumed, done = graph.pagerank(nodes, matrix, state, iterations=5)
    fresh, _ = graph.pagerank(nodes, matrix, tempfile.mkdtemp(), iterations=5)
    assert (first, done) == (3, 5)
    a = {r.id: r.rank for r in resumed.collect()}
    b = {r.id: r.rank for r in fresh.collect()}
    assert a.keys() == b.keys()
    assert all(a[i] == pytest.approx(b[i], rel=1e-12) for i in a)


def test_power_iterations_resume(spark, sf_dir):
    p = mplans.parsed(spark, sf_dir)
    state = tempfile.mkdtemp()
    matvec.power_iterations(matvec.cells(p), matvec.vector(p), 2, state)
    resumed = {r.id: r.value for r in matvec.power_iterations(matvec.cells(p), matvec.vector(p), 4, state).collect()}
    fresh = {r.id: r.value for r in
             matvec.power_iterations(matvec.cells(p), matvec.vector(p), 4, tempfile.mkdtemp()).collect()}
    assert resumed.keys() == fresh.keys()
    assert all(resumed[i] == pytest.approx(fresh[i], rel=1e-12, abs=1e-300) for i in resumed)
