"""Following redirects between wiki pages to the page where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.session import materialize

ANY_REDIRECT = "<redirect"


def follow_redirects(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """The page at the end of each redirect: ``title``, ``target``, ``page`` and ``hops``.

    ``redirects`` has one row per ``title`` with its ``target``, which may be null; ``pages`` has the
    distinct titles of real pages, none of which is a redirect. ``hops`` counts the redirects on the
    way. Both results are null where the way ends at no page or runs in a circle.

    Every pass doubles the length of the steps, so a chain of a million redirects takes 20 passes. A way
    that is still open when the steps are longer than the number of redirects is a circle.
    """
    target_pages = pages.select(F.col("title").alias("target"), F.lit(True).alias("is_page"))
    ways = materialize(redirects.join(target_pages, "target", "left").select(
        "title", "target", F.col("target").alias("at"), F.lit(1).cast("long").alias("hops"),
        F.coalesce("is_page", F.lit(False)).alias("done")))
    redirect_count, step = ways.count(), 1
    while step <= redirect_count and not ways.where("not done and at is not null").isEmpty():
        steps = ways.select(F.col("title").alias("at"), F.col("at").alias("next"), F.col("hops").alias("more"),
                            F.col("done").alias("next_done"))
        open_ways = ways.where("not done and at is not null").join(steps, "at", "left").select(
            "title", "target", F.col("next").alias("at"), (F.col("hops") + F.col("more")).alias("hops"),
            F.coalesce("next_done", F.lit(False)).alias("done"))
        ways = materialize(ways.where("done or at is null").union(open_ways.select(*ways.columns)))
        step *= 2
    return ways.select("title", "target", F.when(F.col("done"), F.col("at")).alias("page"),
                       F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


def redirect_targets(records: DataFrame) -> DataFrame:
    """Where the redirects among the page records lead, and how many links name them.

    Returns ``title``, ``target`` (the first link in the redirect's body), ``page`` and ``hops`` as in
    ``follow_redirects``, and ``n_links`` from records that are no redirects. If redirects share a
    title, the first one counts; a title that is also a page is no redirect.
    """
    xml = F.col("xml")
    found = materialize(records.select(
        "file_id", "pos", F.translate(F.regexp_extract(xml, graph.TITLE_PATTERN, 1), " ", "_").alias("src"),
        graph.link_targets(F.regexp_extract(xml, graph.BODY_PATTERN, 1)).alias("links"),
        F.contains(xml, F.lit(ANY_REDIRECT)).alias("redirect"), xml.rlike(graph.BODY_PATTERN).alias("has_body")))
    pages = found.where("not redirect and has_body and src <> ''").select(F.col("src").alias("title")).distinct()
    first = F.min(F.struct("file_id", "pos", F.get("links", F.lit(0)).alias("target")))
    redirects = (found.where("redirect and src <> ''").groupBy(F.col("src").alias("title")).agg(first["target"].alias("target"))
                 .join(pages, "title", "left_anti"))
    named = found.where("not redirect").select(F.explode("links").alias("title")).groupBy("title").agg(F.count("*").alias("n_links"))
    return follow_redirects(redirects, pages).join(named, "title", "left").na.fill(0, ["n_links"])
