"""Redirects between wiki pages."""

from tessera.operators.redirects import follow_redirects
from tessera.plans import wiki
from tests.conftest import assert_same_rows


def test_matches_sql(spark, sf_dir, duck):
    found = wiki.wiki_redirect_targets(spark, sf_dir).toPandas()
    assert_same_rows(found, duck.execute(wiki.WIKI_REDIRECT_TARGETS_SQL).df())
    assert found["page"].notna().any()


def test_long_chains_circles_and_dead_ends(spark):
    chain = [(f"c{at}", f"c{at + 1}") for at in range(99)] + [("c99", "Page")]
    rows = chain + [("a", "b"), ("b", "a"), ("into circle", "a"), ("self", "self"), ("lost", "nowhere"), ("to lost", "lost"), ("none", None)]
    found = follow_redirects(spark.createDataFrame(rows, "title string, target string"),
                             spark.createDataFrame([("Page",)], "title string")).collect()
    assert {row["title"]: (row["page"], row["hops"]) for row in found} == {
        title: ("Page", 100 - int(title[1:])) if title[1:].isdigit() else (None, None) for title, _ in rows}
    assert len(found) == len(rows)


def test_no_redirects(spark):
    none = spark.createDataFrame([], "title string, target string")
    assert follow_redirects(none, none.select("title")).count() == 0
