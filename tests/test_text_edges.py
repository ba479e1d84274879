"""Line ends, word edges, empty files and table folders."""

import re

from pyspark.sql import functions as F

from tessera.functions.text import lines, plain_tokens, sentences, word_tokens
from tessera.operators.text import MARKS_ONLY, punctuation_profile
from tessera.plans import streams, wiki
from tests.conftest import assert_same_rows


def test_only_the_last_line_feed_ends_the_text(spark):
    texts = {"a\n\n": ["a", ""], "a\n\r\n": ["a", "\r"], "a": ["a"], "a\n": ["a"], "": []}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row[0]: row[1] for row in rows.select("text", lines(F.col("text"))).collect()} == texts


def test_words_must_match_fully(spark):
    rows = spark.createDataFrame([("good bad\u2028 worse\u0085 it's",)], "text string")
    assert rows.select(word_tokens(F.col("text"))).first()[0] == ["good", "it's"]


def test_every_kind_of_whitespace_parts_plain_tokens(spark):
    texts = ["", " \t\r\n", "?! ...", "it's\u00a0a\u2003 well-known\x85\x1f\ufffd \u3000Été 漢字.\n", "a\u200bb \x00 😀", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [[], [], [], ["its", "a", "wellknown", "Été", "漢字"], ["a\u200bb", "\x00", "😀"], None]
    assert [row[0] for row in rows.select(plain_tokens(F.col("text"))).collect()] == expected


def test_sentences_lose_whitespace_at_both_ends(spark):
    rows = spark.createDataFrame([("\u2003 One \n two.\u00a0\u2028 Three \x85! \u3000 ",), ("...",), (None,)], "text string")
    assert [row[0] for row in rows.select(sentences(F.col("text"))).collect()] == [["One   two.", "Three \x85!"], [], None]


def test_text_between_marks_is_dropped_in_one_piece(spark):
    assert re.subn(MARKS_ONLY, "", "Two words, one end.") == (",.", 2)
    rows = spark.createDataFrame([(1, "Two words, one end."), (2, "none"), (3, ""), (4, None)], "book_id long, text string")
    found = punctuation_profile(rows).select("book_id", "p_comma", "p_period", "p_excl").collect()
    assert [tuple(row) for row in found] == [(1, 0.5, 0.5, 0.0), (2, 0.0, 0.0, 0.0), (3, 0.0, 0.0, 0.0)]


def test_streams_read_tables_of_part_files(spark, sf_dir, tmp_path):
    spark.read.parquet(f"{sf_dir}/wiki_dumps.parquet").repartition(3).write.parquet(f"{tmp_path}/wiki_dumps.parquet")
    found = streams.streaming_wiki_links(spark, str(tmp_path)).toPandas()
    assert_same_rows(found, wiki.wiki_links(spark, str(tmp_path)).toPandas()[list(found.columns)])


def test_ranks_follow_their_table(spark, sf_dir, tmp_path):
    dumps = spark.read.parquet(f"{sf_dir}/wiki_dumps.parquet").orderBy("file_id")
    path = f"{tmp_path}/wiki_dumps.parquet"
    dumps.limit(1).write.parquet(path)
    first = wiki.pagerank(spark, str(tmp_path), iterations=2).count()
    dumps.limit(2).write.mode("overwrite").parquet(path)
    second = wiki.pagerank(spark, str(tmp_path), iterations=2)
    assert second.count() == wiki.wiki_pages(spark, str(tmp_path)).select("title").distinct().count() > first
