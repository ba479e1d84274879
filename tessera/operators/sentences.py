"""Sentence splitting that learns from the texts which words are abbreviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx


def abbreviations(texts: DataFrame, least: int = 10, share: float = 0.9) -> DataFrame:
    """Lower-cased words that occur ``least`` times and are followed by a period in ``share`` of these places.

    ``texts`` has a column ``text``; equal texts count once. Words are runs of letters.
    """
    found = texts.where("text is not null").select(F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+\.?"), 0)).alias("word"))
    # The words of all texts are combined before they are compared, so frequent ones do not meet in one task.
    return found.groupBy(F.rtrim("word", F.lit(".")).alias("word")).agg(
        F.count("*").alias("n"), F.count_if(F.endswith("word", F.lit("."))).alias("stops")).where(
        (F.col("n") >= least) & (F.col("stops") >= share * F.col("n"))).select("word")


def split_sentences(books: DataFrame, known: DataFrame) -> DataFrame:
    """``book_id``, ``pos`` and ``sentence``; a single period behind one of the ``known`` words ends no sentence."""
    pieces = books.where("text is not null").select("book_id", F.posexplode(F.regexp_extract_all(
        F.translate("text", "\r\n", "  "), F.lit(tx.SENTENCE_PATTERN), 0)).alias("at", "piece"))
    last = F.lower(F.regexp_extract("piece", r"(\p{L}+)\.\z", 1))
    joined = pieces.withColumn("word", last).join(known.withColumn("goes_on", F.lit(1)), "word", "left")
    before = Window.partitionBy("book_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.coalesce(F.sum(1 - F.coalesce("goes_on", F.lit(0))).over(before), F.lit(0))
    whole = joined.withColumn("number", ends).groupBy("book_id", "number").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "piece"))), lambda part: part["piece"]), "").alias("sentence"))
    place = F.row_number().over(Window.partitionBy("book_id").orderBy("number")) - 1
    return whole.withColumn("sentence", tx.strip_whitespace(F.col("sentence"))).where("sentence <> ''").select(
        "book_id", place.cast("int").alias("pos"), "sentence")
