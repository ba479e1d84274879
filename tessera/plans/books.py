"""Book-corpus jobs: cleaning, style profiles, word counts and hashed term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions.hashing import md5_prefix_int
from tessera.operators import text as ops
from tessera.operators.ratings import dense_index
from tessera.operators.sentences import abbreviations, split_sentences
from tessera.session import materialize
from tessera.sources.files import read_lines
from tessera.sources.sinks import write_corpus, write_delimited, write_pairs, write_table
from tessera.sources.tables import read_table, read_text_table

PROFILE_NUMERIC = (["total_words", "avg_sentence_size"] + [name for _, name in tx.PUNCTUATION_MARKS]
                   + ["neg", "neu", "pos", "compound"])


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "books", "book_id")


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# SQL pieces: the lines of a text (final LF starts no line, empty text has none), the
# whitespace class of the plain tokeniser, and the word-token filter.
LINES_SQL = "CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, '\\n$', ''), chr(10)) END"
WS_SQL = _sql_str(tx.WHITESPACE_CLASS)
PUNCT_SQL = _sql_str("[" + "".join("\\" + c if c in "\\[]^-" else c for c in tx.ASCII_PUNCTUATION)
                     + tx.REPLACEMENT_CHAR + "]")
WORDS_SQL = ("list_filter(regexp_split_to_array(lower(text), '[ \\t\\r\\n\\f]+'), "
             "lambda w: regexp_full_match(w, '[a-z][a-z0-9'']*'))")
STOP_SQL = "(SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE length(trim(word)) > 0)"


# --- book_lines -------------------------------------------------------------------------
def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every book file, numbered from 0."""
    return ops.book_lines(books(spark, data_dir))


BOOK_LINES_SQL = f"""
SELECT book_id, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS line_no, unnest(ls) AS line
FROM (SELECT book_id, {LINES_SQL} AS ls FROM books WHERE text IS NOT NULL)
"""


# --- strip_book_boilerplate -------------------------------------------------------------
def strip_book_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book with its header and footer removed."""
    return ops.strip_boilerplate(books(spark, data_dir))


def write_clean_corpus(spark: SparkSession, data_dir: str, out_path: str, as_text: bool = False) -> None:
    """Save the cleaned corpus keyed by its original file name."""
    write_corpus(strip_book_boilerplate(spark, data_dir), out_path, as_text)


def _strip_sql(text: str = "text") -> str:
    ls = f"(CASE WHEN {text} = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace({text}, '\\n$', ''), chr(10)) END)"
    starts = " OR ".join(f"contains(x, {_sql_str(m)})" for m in ops.START_MARKERS)
    stops = " OR ".join(f"contains(x, {_sql_str(m)})" for m in ops.STOP_MARKERS)
    s = f"coalesce(list_max(list_filter(list_transform({ls}, lambda x, i: CASE WHEN {starts} THEN i - 1 END), lambda y: y IS NOT NULL)), 0)"
    e = f"coalesce(list_max(list_filter(list_transform({ls}, lambda x, i: CASE WHEN {stops} THEN i - 1 END), lambda y: y IS NOT NULL)), len({ls}) + 1)"
    return (f"CASE WHEN {text} IS NULL THEN NULL ELSE "
            f"array_to_string(list_slice({ls}, {s} + 2, {e} - 2), chr(10)) END")


STRIP_BOOK_BOILERPLATE_SQL = f"SELECT book_id, filename, {_strip_sql()} AS text FROM books"


# --- sentence_stats / punctuation_profile ----------------------------------------------
def sentence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spaces before the last period, and that count per period."""
    return ops.sentence_stats(books(spark, data_dir))


def _count_sql(text: str, ch: str) -> str:
    return f"(length({text}) - length(replace({text}, {_sql_str(ch)}, '')))"


def _sentence_stats_sql(text: str) -> str:
    periods = _count_sql(text, ".")
    after = f"split_part({text}, '.', -1)"
    words = f"CASE WHEN {periods} > 0 THEN {_count_sql(text, ' ')} - {_count_sql(after, ' ')} ELSE 0 END"
    return (f"CAST({words} AS BIGINT) AS total_words, "
            f"CASE WHEN {periods} > 0 THEN ({words})::DOUBLE / {periods} END AS avg_sentence_size")


SENTENCE_STATS_SQL = f"SELECT book_id, {_sentence_stats_sql('text')} FROM books WHERE text IS NOT NULL"


def punctuation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each of the 30 punctuation marks among all of them."""
    return ops.punctuation_profile(books(spark, data_dir))


def _punctuation_sql(text: str) -> str:
    total = " + ".join(_count_sql(text, m) for m, _ in tx.PUNCTUATION_MARKS)
    return ", ".join(f"CASE WHEN ({total}) > 0 THEN {_count_sql(text, m)}::DOUBLE / ({total}) ELSE 0.0 END AS {n}"
                     for m, n in tx.PUNCTUATION_MARKS)


PUNCTUATION_PROFILE_SQL = f"SELECT book_id, {_punctuation_sql('text')} FROM books WHERE text IS NOT NULL"


# --- sentences, tokens and sentiment ----------------------------------------------------
def _sentences_sql(text: str) -> str:
    flat = f"translate({text}, chr(13) || chr(10), '  ')"
    trimmed = f"list_transform(regexp_extract_all({flat}, '[^.!?]+[.!?]*'), lambda s: regexp_replace(s, '^' || {WS_SQL} || '+|' || {WS_SQL} || '+$', '', 'g'))"
    return f"list_filter({trimmed}, lambda s: length(s) > 0)"


def _plain_tokens_sql(text: str) -> str:
    cleaned = f"regexp_replace({text}, {PUNCT_SQL}, '', 'g')"
    return f"list_filter(regexp_split_to_array({cleaned}, {WS_SQL} || '+'), lambda t: length(t) > 0)"


def book_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of each book."""
    b = books(spark, data_dir).where(F.col("text").isNotNull())
    return (b.select("book_id", F.posexplode(tx.sentences(F.col("text"))).alias("pos", "sentence"))
            .select("book_id", F.col("pos").cast("int"), "sentence"))


BOOK_SENTENCES_SQL = f"""
SELECT book_id, CAST(generate_subscripts(ss, 1) - 1 AS INTEGER) AS pos, unnest(ss) AS sentence
FROM (SELECT book_id, {_sentences_sql('text')} AS ss FROM books WHERE text IS NOT NULL)
"""


def learned_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of each book that run on behind abbreviations, which all books together teach."""
    known = materialize(abbreviations(strip_book_boilerplate(spark, data_dir).select("text").distinct()))
    return split_sentences(books(spark, data_dir), known)


def plain_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens after deleting ASCII punctuation, split on whitespace."""
    b = books(spark, data_dir).where(F.col("text").isNotNull())
    toks = tx.plain_tokens(F.col("text"))
    return b.select("book_id", toks.alias("tokens"), F.size(toks).cast("bigint").alias("n_tokens"))


PLAIN_TOKENS_SQL = f"""
SELECT book_id, toks AS tokens, CAST(len(toks) AS BIGINT) AS n_tokens
FROM (SELECT book_id, {_plain_tokens_sql('text')} AS toks FROM books WHERE text IS NOT NULL)
"""


def book_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms on non-word ASCII characters, as the TF-IDF job sees them."""
    b = books(spark, data_dir).where(F.col("text").isNotNull())
    t = tx.terms(F.col("text"))
    return b.select("book_id", t.alias("terms"), F.size(t).cast("bigint").alias("n_terms"))


BOOK_TERMS_SQL = """
SELECT book_id, t AS terms, CAST(len(t) AS BIGINT) AS n_terms
FROM (SELECT book_id, regexp_split_to_array(text, '[^A-Za-z0-9_]+') AS t FROM books WHERE text IS NOT NULL)
"""


def book_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence sentiment per book from the word lexicon."""
    docs = books(spark, data_dir).where(F.col("text").isNotNull())
    return ops.book_sentiment(docs, read_table(spark, data_dir, "sentiment_lexicon"))


def _sentiment_sql(source: str) -> str:
    """Per-key mean sentence scores; ``source`` yields ``(key, text)``."""
    return f"""
lex AS (SELECT lower(regexp_replace(word, '^' || {WS_SQL} || '+|' || {WS_SQL} || '+$', '', 'g')) AS token,
               avg(valence) AS valence FROM sentiment_lexicon GROUP BY 1),
src AS ({source}),
sent AS (SELECT key, generate_subscripts(ss, 1) AS pos, unnest(ss) AS sentence
         FROM (SELECT key, {_sentences_sql('text')} AS ss FROM src)),
tok AS (SELECT key, pos, unnest({_plain_tokens_sql('sentence')}) AS tok FROM sent),
sc AS (SELECT s.key, s.pos,
              coalesce(sum(coalesce(l.valence, 0)) FILTER (WHERE t.tok IS NOT NULL), 0) AS s,
              coalesce(sum(l.valence + 1) FILTER (WHERE l.valence > 0), 0) AS p,
              coalesce(sum(1 - l.valence) FILTER (WHERE l.valence < 0), 0) AS n,
              count(t.tok) FILTER (WHERE coalesce(l.valence, 0) = 0) AS z
       FROM sent s LEFT JOIN tok t ON s.key = t.key AND s.pos = t.pos
       LEFT JOIN lex l ON lower(t.tok) = l.token GROUP BY s.key, s.pos),
per AS (SELECT key,
               CASE WHEN p + n + z > 0 THEN n / (p + n + z) ELSE 0.0 END AS neg,
               CASE WHEN p + n + z > 0 THEN z / (p + n + z) ELSE 0.0 END AS neu,
               CASE WHEN p + n + z > 0 THEN p / (p + n + z) ELSE 0.0 END AS pos,
               s / sqrt(s * s + 15) AS compound FROM sc),
senti AS (SELECT src.key, avg(neg) AS neg, avg(neu) AS neu, avg(pos) AS pos, avg(compound) AS compound
          FROM src LEFT JOIN per ON src.key = per.key GROUP BY src.key)"""


BOOK_SENTIMENT_SQL = f"""
WITH {_sentiment_sql("SELECT book_id AS key, text FROM books WHERE text IS NOT NULL").strip()}
SELECT key AS book_id, neg, neu, pos, compound FROM senti
"""


# --- book_ids ---------------------------------------------------------------------------
def book_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 in file-name order, independent of partitioning."""
    b = books(spark, data_dir).select("book_id", "filename")
    return dense_index(b, "filename", "id").select("book_id", "filename", "id")


BOOK_IDS_SQL = "SELECT book_id, filename, row_number() OVER (ORDER BY filename) - 1 AS id FROM books"


# --- book_profiles ----------------------------------------------------------------------
def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38-column style profile of every book with text (see ``book_profiles``)."""
    found = profile_texts(books(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))
    return found.join(book_ids(spark, data_dir).select("book_id", "id"), "book_id")


def profile_texts(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``book_id``, ``book_name`` and the numeric style columns of every ``(book_id, filename, text)`` with text."""
    b = docs.where(F.col("text").isNotNull()).select("book_id", "filename", "text")
    clean = (ops.strip_boilerplate_cols(b)
             .withColumn("text", F.regexp_replace(F.col("text"), "[\r\n]+$", "")))
    measures = ops.with_punctuation_shares(ops.with_sentence_stats(clean)).drop("text")
    return (measures.join(ops.book_sentiment(clean, lexicon), "book_id")
            .select("book_id", F.col("filename").alias("book_name"), *PROFILE_NUMERIC))


def book_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, length measures, punctuation shares, sentiment and id per book."""
    return profiles(spark, data_dir).drop("book_id")


def write_book_profiles(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the profile table as pipe-delimited files with a header in column order."""
    write_delimited(book_profiles(spark, data_dir), out_path, sep="|")


PROFILE_SOURCE_SQL = (f"SELECT book_id AS key, regexp_replace({_strip_sql()}, '[\\r\\n]+$', '') AS text "
                      f"FROM books WHERE text IS NOT NULL")

PROFILES_SQL = f"""
WITH {_sentiment_sql(PROFILE_SOURCE_SQL).strip()},
ids AS (SELECT book_id, row_number() OVER (ORDER BY filename) - 1 AS id FROM books),
m AS (SELECT src.key, b.filename, {_sentence_stats_sql('src.text')}, {_punctuation_sql('src.text')}
      FROM src JOIN books b ON src.key = b.book_id)
SELECT m.key AS book_id, m.filename AS book_name, {", ".join("m." + c if c not in ("neg", "neu", "pos", "compound") else "senti." + c for c in PROFILE_NUMERIC)}, ids.id
FROM m JOIN senti ON m.key = senti.key JOIN ids ON m.key = ids.book_id
"""

BOOK_PROFILES_SQL = f"SELECT * EXCLUDE (book_id) FROM ({PROFILES_SQL})"


# --- find_book / author_style_summary ---------------------------------------------------
def resolve_books(meta: DataFrame, requests: DataFrame) -> DataFrame:
    """For each ``(title, author)`` request: the lowest book id matching both exactly."""
    return (requests.join(meta.select("book_id", "title", "author"), ["title", "author"])
            .groupBy("title", "author").agg(F.min("book_id").alias("book_id")))


def find_book(spark: SparkSession, data_dir: str, title: str | None = None,
              author: str | None = None) -> DataFrame:
    """The lowest book id whose title and author equal the given ones (case and spaces count).

    Without arguments the title and author of the lowest-id catalogued book that has
    both are looked up, which resolves to that book or to an earlier exact twin.
    """
    meta = read_table(spark, data_dir, "book_meta")
    if title is None or author is None:
        first = (meta.where(F.col("title").isNotNull() & F.col("author").isNotNull())
                 .orderBy("book_id").select("title", "author").limit(1).collect())
        if not first:
            return meta.select("book_id").limit(0)
        title, author = first[0]["title"], first[0]["author"]
    hits = meta.where((F.col("title") == F.lit(title)) & (F.col("author") == F.lit(author)))
    return hits.agg(F.min("book_id").alias("book_id")).where(F.col("book_id").isNotNull())


FIND_BOOK_SQL = """
WITH q AS (SELECT title, author FROM book_meta WHERE title IS NOT NULL AND author IS NOT NULL
           ORDER BY book_id LIMIT 1)
SELECT min(m.book_id) AS book_id FROM book_meta m JOIN q ON m.title = q.title AND m.author = q.author
HAVING min(m.book_id) IS NOT NULL
"""


def author_style_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average style figures per author across their profiled books."""
    meta = read_table(spark, data_dir, "book_meta").select("book_id", "author")
    return (profiles(spark, data_dir).join(meta, "book_id").where(F.col("author").isNotNull())
            .groupBy("author").agg(F.count(F.lit(1)).alias("n_books"),
                                   F.avg("total_words").alias("mean_total_words"),
                                   F.avg("avg_sentence_size").alias("mean_sentence_size"),
                                   F.avg("compound").alias("mean_compound"),
                                   F.avg("p_comma").alias("mean_comma_share")))


AUTHOR_STYLE_SUMMARY_SQL = f"""
WITH p AS ({PROFILES_SQL})
SELECT m.author, count(*) AS n_books, avg(total_words) AS mean_total_words,
       avg(avg_sentence_size) AS mean_sentence_size, avg(compound) AS mean_compound, avg(p_comma) AS mean_comma_share
FROM p JOIN book_meta m ON p.book_id = m.book_id WHERE m.author IS NOT NULL GROUP BY m.author
"""


# --- word counts ------------------------------------------------------------------------
def clean_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list trimmed, lower-cased, without empty entries, each word once."""
    return ops.clean_stop_words(read_table(spark, data_dir, "stop_words"))


CLEAN_STOP_WORDS_SQL = STOP_SQL


def kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.remove_stop_words(ops.book_tokens(books(spark, data_dir)), read_table(spark, data_dir, "stop_words"))


def filtered_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide word frequencies without stop words."""
    return ops.word_count(kept_tokens(spark, data_dir))


KEPT_TOKENS_CTE = f"""
tok AS (SELECT book_id, unnest({WORDS_SQL}) AS word FROM books WHERE text IS NOT NULL),
kept AS (SELECT * FROM tok WHERE word NOT IN {STOP_SQL})"""

FILTERED_WORD_COUNT_SQL = f"WITH {KEPT_TOKENS_CTE.strip()} SELECT word, count(*) AS n FROM kept GROUP BY word"


def run_filtered_word_count(spark: SparkSession, text_path: str, out_path: str,
                            stop_words_path: str | None = None) -> None:
    """Word count over text files: read lines, drop stop words, write sorted ``word TAB n``."""
    lines = read_lines(spark, text_path).select(F.monotonically_increasing_id().alias("book_id"),
                                                F.col("line").alias("text"))
    stops = None
    if stop_words_path:
        stops = read_lines(spark, stop_words_path).select(F.col("line").alias("word"))
    counts = ops.word_count(ops.remove_stop_words(ops.book_tokens(lines), stops))
    write_pairs(counts, out_path, "word", "n", sort=True)


def book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book word frequencies after stop-word removal."""
    return ops.book_word_counts(kept_tokens(spark, data_dir))


BOOK_WORD_COUNTS_SQL = f"WITH {KEPT_TOKENS_CTE.strip()} SELECT book_id, word, count(*) AS n FROM kept GROUP BY 1, 2"


def top_words_per_book(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-stop words of each book."""
    return ops.top_words(book_word_counts(spark, data_dir), n)


TOP_WORDS_PER_BOOK_SQL = f"""
WITH {KEPT_TOKENS_CTE.strip()},
c AS (SELECT book_id, word, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank FROM c) WHERE rank <= 10
"""


def _n_books(spark: SparkSession, data_dir: str) -> int:
    return books(spark, data_dir).where(F.col("text").isNotNull()).count()


def corpus_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: books containing it, total count and ``ln((N+1)/(n_books+1))``."""
    n = _n_books(spark, data_dir)
    return (book_word_counts(spark, data_dir).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_books"), F.sum("n").alias("n"))
            .withColumn("idf", F.log(F.lit(float(n + 1)) / (F.col("n_books") + 1))))


CORPUS_DOCUMENT_FREQUENCY_SQL = f"""
WITH {KEPT_TOKENS_CTE.strip()},
c AS (SELECT book_id, word, count(*) AS n FROM kept GROUP BY 1, 2)
SELECT word, count(*) AS n_books, sum(n) AS n,
       ln(((SELECT count(*) FROM books WHERE text IS NOT NULL) + 1)::DOUBLE / (count(*) + 1)) AS idf
FROM c GROUP BY word
"""


def vocabulary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books, tokens and distinct words, before and after stop-word removal."""
    n = _n_books(spark, data_dir)
    counts = ops.word_count(ops.book_tokens(books(spark, data_dir)))
    stops = ops.clean_stop_words(read_table(spark, data_dir, "stop_words")).withColumn("_stop", F.lit(True))
    flagged = counts.join(stops, "word", "left")
    keep = F.col("_stop").isNull()
    return flagged.agg(
        F.lit(n).cast("bigint").alias("n_books"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum(F.when(keep, F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens_kept"),
        F.count(F.when(keep, True)).alias("n_words_kept"))


VOCABULARY_SUMMARY_SQL = f"""
WITH tok AS (SELECT unnest({WORDS_SQL}) AS word FROM books WHERE text IS NOT NULL)
SELECT (SELECT count(*) FROM books WHERE text IS NOT NULL) AS n_books,
       count(*) AS n_tokens, count(DISTINCT word) AS n_words,
       count(*) FILTER (WHERE word NOT IN {STOP_SQL}) AS n_tokens_kept,
       count(DISTINCT word) FILTER (WHERE word NOT IN {STOP_SQL}) AS n_words_kept
FROM tok
"""


# --- hashed term frequencies and TF-IDF -------------------------------------------------
N_FEATURES = 1500


def hashed_tf(docs: DataFrame, n_features: int = N_FEATURES, key: str = "book_id") -> DataFrame:
    """Raw term counts per md5 bucket; colliding terms add, zero counts are absent."""
    terms = docs.where(F.col("text").isNotNull()).select(key, F.explode(tx.terms(F.col("text"))).alias("term"))
    return (terms.groupBy(key, F.pmod(md5_prefix_int(F.col("term")), F.lit(n_features)).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("tf")))


def hashed_term_frequencies(spark: SparkSession, data_dir: str, n_features: int = N_FEATURES) -> DataFrame:
    """Raw term counts per hash bucket for each book."""
    return hashed_tf(books(spark, data_dir), n_features)


HASHED_TERM_FREQUENCIES_SQL = """
WITH t AS (SELECT book_id, unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS term FROM books WHERE text IS NOT NULL)
SELECT book_id, CAST(('0x' || substr(md5(term), 1, 8))::BIGINT % 1500 AS INTEGER) AS bucket, count(*) AS tf
FROM t GROUP BY 1, 2
"""


def tf_idf(tf: DataFrame, n_docs: int, min_doc_freq: int = 2, key: str = "book_id") -> DataFrame:
    """``tf * ln((N+1)/(df+1))`` per bucket, 0 where ``df < min_doc_freq``; no normalisation."""
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.when(F.col("df") >= min_doc_freq,
                 F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return tf.join(df, "bucket").select(key, "bucket", "tf", "df", (F.col("tf") * idf).alias("weight"))


def book_tfidf(spark: SparkSession, data_dir: str, n_features: int = N_FEATURES, min_doc_freq: int = 2) -> DataFrame:
    """TF-IDF weight per book and hash bucket."""
    return tf_idf(hashed_term_frequencies(spark, data_dir, n_features), _n_books(spark, data_dir), min_doc_freq)


BOOK_TFIDF_SQL = f"""
WITH tf AS ({HASHED_TERM_FREQUENCIES_SQL}),
d AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket)
SELECT book_id, tf.bucket, tf, df,
       CASE WHEN df >= 2 THEN tf * ln(((SELECT count(*) FROM books WHERE text IS NOT NULL) + 1)::DOUBLE / (df + 1))
            ELSE 0.0 END AS weight
FROM tf JOIN d ON tf.bucket = d.bucket
"""


def book_stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per book and English stem, without stop words: ``walks`` and ``walking`` count together."""
    return ops.stem_counts(books(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def write_stem_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the tables ``books`` (stems per book) and ``corpus`` (stems of all books) under ``out_dir``."""
    write_table(book_stem_counts(spark, data_dir), f"{out_dir}/books")
    saved = spark.read.parquet(f"{out_dir}/books")
    write_table(saved.groupBy("stem").agg(F.sum("n").alias("n")), f"{out_dir}/corpus")
