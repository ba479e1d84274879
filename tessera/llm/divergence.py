"""How far the sources of one language differ in the words they use.

A ``CountVectorizer`` finds the terms of every language and turns each document into a sparse
vector of counts. The vectors are summed up per source, and sources are compared on the terms
that they have; all terms missing on one side or both enter by their number.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, new_state_dir

NOT_IN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Characters that ``lower`` may change and that are to stay; without them it is the faster way.
CAPITALS_BEYOND_ASCII = r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^\x00-\x7F]]"
LARGEST_VOCABULARY = 2 ** 31 - 1
SCALE = 1_000_000_000


def _terms(text: Column) -> Column:
    """Runs of ASCII letters and all characters beyond ASCII, with only A-Z lower-cased."""
    small = F.when(text.rlike(CAPITALS_BEYOND_ASCII), F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))
    return F.filter(F.split(small, NOT_IN_TERMS), lambda term: term != "")


def _count_vectors(docs: DataFrame, min_docs: int) -> tuple[DataFrame, CountVectorizerModel]:
    """Each document's counts as ``lang``, ``source``, ``indices`` and ``values``, and the model behind the indices.

    The language stands before each term, so that one model holds the vocabularies of all languages
    and a term counts only the documents of its own language. Vectors are saved and read back as
    the lists they consist of.
    """
    words = docs.select("lang", "source", F.transform(_terms(F.col("text")), lambda term: F.concat(
        F.col("lang"), F.lit("\0"), term)).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="counts", minDF=float(min_docs),
                            vocabSize=LARGEST_VOCABULARY).fit(words)
    path = new_state_dir(docs.sparkSession, "count_vectors")
    model.transform(words).select("lang", "source", "counts").write.parquet(path)
    saved = docs.sparkSession.read.schema(
        "lang string, source string, counts struct<indices: array<int>, values: array<double>>").parquet(path)
    return saved.select("lang", "source", "counts.indices", "counts.values"), model


def _share(count: Column | int, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, from 1."""
    count = F.lit(count) if isinstance(count, int) else count
    dividend = (count + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", dividend, (F.col(total) + 2 * F.col(terms)).cast("decimal(19,0)"))


def _difference(one: str, other: str) -> Column:
    """(p - q)^2 / (p + q), rounded down."""
    return F.expr(f"(({one} - {other}) * ({one} - {other})) div ({one} + {other})")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare every source with the other sources of its language and with the language as a whole.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` holds
    each other source and the differences of all terms in total; part ``term`` holds the
    ``top_terms`` terms that the source uses most above the language's share. Only terms in at
    least ``min_docs`` documents of the language count. Null text, lang and source are read as
    empty. A source without terms is compared like any other, and an empty table gives no rows.
    Repeated rows count as documents of their own. The vocabulary is held by the driver and every
    executor, as in every use of ``CountVectorizer``.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")
    vectors, model = _count_vectors(docs, min_docs)
    vocabulary = docs.sparkSession.createDataFrame(pd.DataFrame(
        [(at, *word.rsplit("\0", 1)) for at, word in enumerate(model.vocabulary)],
        columns=["at", "lang", "term"]), "at int, lang string, term string")

    entries = vectors.select("lang", "source", "values", F.posexplode("indices").alias("place", "at"))
    counts = materialize(entries.groupBy("lang", "source", "at").agg(
        F.sum(F.col("values")[F.col("place")].cast("long")).alias("count")))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = materialize(vectors.select("lang", "source").distinct()
                         .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                         .join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
                         .withColumn("absent", F.when(F.col("terms") > 0, _share(0, "total", "terms"))))
    shares = materialize(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "at", _share(F.col("count"), "total", "terms").alias("p")))

    pairs = _compare_sources(groups, shares)
    terms = _outstanding_terms(groups, counts, shares).join(vocabulary, ["lang", "at"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def _compare_sources(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The total difference of any two sources of one language.

    It starts as if both lacked all terms. The terms of one source are then compared with a term
    that the other lacks, and terms of both with each other in place of that.
    """
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.join(others, "lang").where("source <> item")
    # Many terms have the same share, so each share is compared once.
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    alone = alike.join(pairs, ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (_difference("p", "other_absent") - _difference("absent", "other_absent"))).alias("alone"))
    second = shares.select("lang", "at", F.col("source").alias("item"), F.col("p").alias("q"))
    absent = groups.select("lang", "source", "absent")
    both = (shares.join(absent, ["lang", "source"])
            .join(second.join(absent.toDF("lang", "item", "other_absent"), ["lang", "item"]), ["lang", "at"])
            .where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum(_difference("p", "q") - _difference("p", "other_absent") - _difference("absent", "q")
                       + _difference("absent", "other_absent")).alias("both")))
    both = both.union(both.select("lang", "item", "source", "both"))
    return (pairs.join(alone, ["lang", "source", "item"], "left")
            .join(alone.toDF("lang", "item", "source", "other_alone"), ["lang", "source", "item"], "left")
            .join(both, ["lang", "source", "item"], "left").na.fill(0, ["alone", "other_alone", "both"])
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    (F.coalesce(F.col("terms") * _difference("absent", "other_absent"), F.lit(0))
                     + F.col("alone") + F.col("other_alone") + F.col("both")).alias("value")))


def _outstanding_terms(groups: DataFrame, counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Terms whose share in a source is above that in its language, with the difference as ``value``."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = counts.groupBy("lang", "at").agg(F.sum("count").alias("count")).join(whole, "lang").select(
        "lang", "at", _share(F.col("count"), "total", "terms").alias("q"))
    return shares.join(usual, ["lang", "at"]).where("p > q").select("lang", "source", "at", _difference("p", "q").alias("value"))
