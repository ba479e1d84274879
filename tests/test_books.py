"""Book-corpus jobs against their SQL statements, plus the worked cases for unusual rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import text as ops
from tessera.plans import books as plans

ORACLE_CASES = [
    ("book_lines", plans.book_lines, plans.BOOK_LINES_SQL),
    ("strip_book_boilerplate", plans.strip_book_boilerplate, plans.STRIP_BOOK_BOILERPLATE_SQL),
    ("sentence_stats", plans.sentence_stats, plans.SENTENCE_STATS_SQL),
    ("punctuation_profile", plans.punctuation_profile, plans.PUNCTUATION_PROFILE_SQL),
    ("book_sentences", plans.book_sentences, plans.BOOK_SENTENCES_SQL),
    ("plain_tokens", plans.plain_tokens, plans.PLAIN_TOKENS_SQL),
    ("book_terms", plans.book_terms, plans.BOOK_TERMS_SQL),
    ("book_sentiment", plans.book_sentiment, plans.BOOK_SENTIMENT_SQL),
    ("book_ids", plans.book_ids, plans.BOOK_IDS_SQL),
    ("book_profiles", plans.book_profiles, plans.BOOK_PROFILES_SQL),
    ("find_book", plans.find_book, plans.FIND_BOOK_SQL),
    ("author_style_summary", plans.author_style_summary, plans.AUTHOR_STYLE_SUMMARY_SQL),
    ("clean_stop_words", plans.clean_stop_words, plans.CLEAN_STOP_WORDS_SQL),
    ("filtered_word_count", plans.filtered_word_count, plans.FILTERED_WORD_COUNT_SQL),
    ("book_word_counts", plans.book_word_counts, plans.BOOK_WORD_COUNTS_SQL),
    ("top_words_per_book", plans.top_words_per_book, plans.TOP_WORDS_PER_BOOK_SQL),
    ("corpus_document_frequency", plans.corpus_document_frequency, plans.CORPUS_DOCUMENT_FREQUENCY_SQL),
    ("vocabulary_summary", plans.vocabulary_summary, plans.VOCABULARY_SUMMARY_SQL),
    ("hashed_term_frequencies", plans.hashed_term_frequencies, plans.HASHED_TERM_FREQUENCIES_SQL),
    ("book_tfidf", plans.book_tfidf, plans.BOOK_TFIDF_SQL),
]


@pytest.mark.parametrize("name,query,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_matches_sql(spark, sf_dir, compare, name, query, sql):
    compare(query(spark, sf_dir), sql, rel=1e-7)


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "text STRING").select(expr.alias("v")).first()["v"]


def test_word_tokens_drop_not_trim(spark):
    toks = _one(spark, "The cat, the CAT don't 9lives r2d2 end.", tx.word_tokens(F.col("text")))
    assert toks == ["the", "the", "cat", "don't", "r2d2"]


def test_terms_keep_empty_edges(spark):
    assert _one(spark, "Hi, café x_1.", tx.terms(F.col("text"))) == ["Hi", "caf", "x_1", ""]
    assert _one(spark, "", tx.terms(F.col("text"))) == [""]


def test_strip_with_and_without_markers(spark):
    marked = "\n".join(["h", "*** START OF X", "a", "b", "c", "d", "*** END OF X", "f"])
    assert _one(spark, marked, ops.strip_boilerplate_expr(F.col("text"))) == "a\nb"
    assert _one(spark, "a\nb\nc\nd\n", ops.strip_boilerplate_expr(F.col("text"))) == "b\nc"
    assert _one(spark, "", ops.strip_boilerplate_expr(F.col("text"))) == ""


def test_sentence_stats_and_shares(spark):
    df = spark.createDataFrame([(1, "One two, three. Four five! Six. tail words")], "book_id BIGINT, text STRING")
    st = ops.sentence_stats(df).first()
    assert (st.total_words, st.avg_sentence_size) == (5, 2.5)
    pp = ops.punctuation_profile(df).first()
    assert (pp.p_period, pp.p_comma, pp.p_excl) == (0.5, 0.25, 0.25)
    none = ops.sentence_stats(spark.createDataFrame([(2, "no period here")], "book_id BIGINT, text STRING")).first()
    assert (none.total_words, none.avg_sentence_size) == (0, None)


def test_sentiment_worked_case(spark):
    lex = spark.createDataFrame([("best", 3.0), ("no", -1.0)], "word STRING, valence DOUBLE")
    df = spark.createDataFrame([(1, "best no cat."), (2, "...")], "book_id BIGINT, text STRING")
    got = {r.book_id: r for r in ops.book_sentiment(df, lex).collect()}
    assert (got[1].neg, got[1].neu, got[1].pos, got[1].compound) == pytest.approx(
        (0.285714, 0.142857, 0.571429, 0.458831), abs=1e-6)
    assert got[2].neg is None


def test_book_ids_independent_of_partitioning(spark, sf_dir):
    a = {r.book_id: r.id for r in plans.book_ids(spark, sf_dir).collect()}
    assert sorted(a.values()) == list(range(len(a)))
    b = plans.books(spark, sf_dir).repartition(5)
    from tessera.operators.ratings import dense_index
    again = {r.book_id: r.id for r in dense_index(b.select("book_id", "filename"), "filename", "id").collect()}
    assert a == again
