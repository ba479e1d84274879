"""Text operators over a books table ``(book_id, filename, text)``.

Per-book measures (lines, stripping, sentence counts, punctuation shares) are pure
projections: no shuffle. Word counts explode tokens and aggregate with map-side
combining; the stop-word list is joined as a left-anti join that Spark broadcasts once
its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions.stems import english_stem

START_MARKERS = ("*** START OF", "***START OF")
STOP_MARKERS = ("*** END OF", "***END OF", "End of the Project")


def book_lines(books: DataFrame) -> DataFrame:
    """One row per line: ``(book_id, line_no, line)``; CR stays at a line's end."""
    return (books.where(F.col("text").isNotNull())
            .select("book_id", F.posexplode(tx.lines(F.col("text"))).alias("line_no", "line"))
            .select("book_id", F.col("line_no").cast("int"), "line"))


def _last_line_with(lines: Column, markers: tuple[str, ...]) -> Column:
    """0-based index of the last line containing any marker, or -1."""
    def hit(line: Column, i: Column) -> Column:
        test = F.contains(line, F.lit(markers[0]))
        for m in markers[1:]:
            test = test | F.contains(line, F.lit(m))
        return F.when(test, i).otherwise(F.lit(-1))

    return F.coalesce(F.array_max(F.transform(lines, hit)), F.lit(-1))


def strip_boilerplate_cols(df: DataFrame, text_col: str = "text", out_col: str = "text",
                           starts: tuple[str, ...] = START_MARKERS,
                           stops: tuple[str, ...] = STOP_MARKERS) -> DataFrame:
    """Replace ``text_col`` by the lines ``s+1 .. e-3`` of the text.

    ``s``/``e`` are the last lines holding a start/stop marker; without a start marker
    ``s = 0``, without a stop marker ``e`` is the line count plus 1. The text is split
    into lines once, in its own projection, and the marker positions are found in one
    pass over the lines array.
    """
    others = [c for c in df.columns if c != text_col]
    staged = df.select(*others, F.col(text_col).isNull().alias("_null"),
                       tx.lines(F.col(text_col)).alias("_lines"))
    marked = staged.select(*others, "_null", "_lines",
                           _last_line_with(F.col("_lines"), starts).alias("_s"),
                           _last_line_with(F.col("_lines"), stops).alias("_e"))
    s = F.when(F.col("_s") >= 0, F.col("_s")).otherwise(F.lit(0))
    e = F.when(F.col("_e") >= 0, F.col("_e")).otherwise(F.size("_lines") + 1)
    kept = F.slice(F.col("_lines"), s + 2, F.greatest(e - 3 - s, F.lit(0)))
    out = F.when(F.col("_null"), F.lit(None).cast("string")).otherwise(F.array_join(kept, "\n"))
    return marked.select(*others, out.alias(out_col))


def strip_boilerplate_expr(text: Column) -> Column:
    """Single-expression form of :func:`strip_boilerplate_cols` for one-off use."""
    ls = tx.lines(text)
    s_found = _last_line_with(ls, START_MARKERS)
    e_found = _last_line_with(ls, STOP_MARKERS)
    s = F.when(s_found >= 0, s_found).otherwise(F.lit(0))
    e = F.when(e_found >= 0, e_found).otherwise(F.size(ls) + 1)
    kept = F.slice(ls, s + 2, F.greatest(e - 3 - s, F.lit(0)))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(kept, "\n"))


def strip_boilerplate(books: DataFrame) -> DataFrame:
    return strip_boilerplate_cols(books.select("book_id", "filename", "text"))


def with_sentence_stats(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``total_words`` (spaces before the last period) and ``avg_sentence_size``."""
    staged = df.withColumns({
        "_periods": tx.count_char(F.col(text_col), "."),
        "_spaces": tx.count_char(F.col(text_col), " "),
        "_tail_spaces": tx.count_char(F.substring_index(F.col(text_col), ".", -1), " "),
    })
    words = F.when(F.col("_periods") > 0, F.col("_spaces") - F.col("_tail_spaces")).otherwise(F.lit(0))
    return (staged.withColumn("total_words", words.cast("bigint"))
            .withColumn("avg_sentence_size",
                        F.try_divide(F.col("total_words").cast("double"),
                                     F.when(F.col("_periods") > 0, F.col("_periods")).cast("double")))
            .drop("_periods", "_spaces", "_tail_spaces"))


def sentence_stats(books: DataFrame) -> DataFrame:
    docs = books.where(F.col("text").isNotNull()).select("book_id", "text")
    return with_sentence_stats(docs).select("book_id", "total_words", "avg_sentence_size")


MARKS_ONLY = "[^" + "".join("\\" + m if m in "\\[]^-" else m for m, _ in tx.PUNCTUATION_MARKS) + "]+"


def with_punctuation_shares(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the 30 ``p_*`` shares: each mark's count over the count of all 30; 0 when none.

    The text is first reduced to its counted marks in one regex pass; the 30 counts run
    over that short string, and the total is computed once before the shares.
    """
    marks = df.withColumn("_marks", F.regexp_replace(F.col(text_col), MARKS_ONLY, ""))
    counts = marks.withColumns({f"_c_{name}": tx.count_char(F.col("_marks"), m)
                                for m, name in tx.PUNCTUATION_MARKS})
    with_total = counts.withColumn("_total", F.length("_marks"))
    shares = {name: F.when(F.col("_total") > 0, F.col(f"_c_{name}").cast("double") / F.col("_total"))
              .otherwise(F.lit(0.0)) for _, name in tx.PUNCTUATION_MARKS}
    return (with_total.withColumns(shares)
            .drop("_marks", "_total", *[f"_c_{name}" for _, name in tx.PUNCTUATION_MARKS]))


def punctuation_profile(books: DataFrame) -> DataFrame:
    docs = books.where(F.col("text").isNotNull()).select("book_id", "text")
    return with_punctuation_shares(docs).select("book_id", *[name for _, name in tx.PUNCTUATION_MARKS])


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Words trimmed and lower-cased; several entries for one word are averaged."""
    return (lexicon.select(F.lower(tx.strip_whitespace(F.col("word"))).alias("token"), "valence")
            .groupBy("token").agg(F.avg("valence").alias("valence")))


def book_sentiment(books: DataFrame, lexicon: DataFrame, key: str = "book_id") -> DataFrame:
    """Mean sentence scores (neg, neu, pos, compound) per book from a word lexicon.

    Sentence score: valences ``v`` of the lower-cased plain tokens (0 if absent),
    ``s = sum v``, ``P = sum(v+1)`` over ``v > 0``, ``N = sum(1-v)`` over ``v < 0``,
    ``Z`` = tokens with ``v = 0``; shares ``P, N, Z / (P+N+Z)``; ``compound = s/sqrt(s^2+15)``.
    A sentence without tokens scores four zeros; a book without sentences gets nulls.
    Callers pass documents whose text is present.

    Tokens are exploded with their sentence position and joined to the cleaned lexicon
    (which adaptive execution broadcasts once it has measured it); sentence and book
    scores are two aggregations that combine map-side.
    """
    return _sentiment_with_join(books, clean_lexicon(lexicon), key)


def _sentiment_with_join(books: DataFrame, lex: DataFrame, key: str) -> DataFrame:
    docs = books.select(key, "text")
    sent = docs.select(key, F.posexplode(tx.sentences(F.col("text"))).alias("pos", "sentence"))
    toks = sent.select(key, "pos", F.explode_outer(tx.plain_tokens(F.col("sentence"))).alias("tok"))
    toks = toks.withColumn("token", F.lower("tok"))
    scored = toks.join(lex, "token", "left")
    v = F.coalesce(F.col("valence"), F.lit(0.0))
    has_tok = F.col("tok").isNotNull()
    per_sentence = scored.groupBy(key, "pos").agg(
        F.sum(F.when(has_tok, v).otherwise(0.0)).alias("s"),
        F.sum(F.when(has_tok & (v > 0), v + 1).otherwise(0.0)).alias("P"),
        F.sum(F.when(has_tok & (v < 0), 1 - v).otherwise(0.0)).alias("N"),
        F.sum(F.when(has_tok & (v == 0), 1.0).otherwise(0.0)).alias("Z"),
    )
    total = F.col("P") + F.col("N") + F.col("Z")

    def share(c: str) -> Column:
        return F.when(total > 0, F.col(c) / total).otherwise(F.lit(0.0))

    scores = per_sentence.select(
        key, share("N").alias("neg"), share("Z").alias("neu"), share("P").alias("pos"),
        (F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(15.0))).alias("compound"))
    means = scores.groupBy(key).agg(*[F.avg(c).alias(c) for c in ("neg", "neu", "pos", "compound")])
    return docs.select(key).join(means, key, "left").select(key, "neg", "neu", "pos", "compound")


def clean_stop_words(stop_words: DataFrame) -> DataFrame:
    """Entries trimmed and lower-cased, empty ones dropped, each word once."""
    return (stop_words.select(F.lower(F.trim(F.col("word"))).alias("word"))
            .where(F.length("word") > 0).distinct())


def book_tokens(books: DataFrame) -> DataFrame:
    """``(book_id, word)`` for every kept word token of every non-null text."""
    return (books.where(F.col("text").isNotNull())
            .select("book_id", F.explode(tx.word_tokens(F.col("text"))).alias("word")))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    if stop_words is None:
        return tokens
    return tokens.join(clean_stop_words(stop_words), "word", "left_anti")


def word_count(tokens: DataFrame) -> DataFrame:
    """Corpus-wide ``(word, n)``; partial counts are combined before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def book_word_counts(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words per book, ties by word."""
    from pyspark.sql import Window

    w = Window.partitionBy("book_id").orderBy(F.col("n").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("book_id", "rank", "word", "n"))


def stem_counts(books: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(book_id, stem, n)``: how often the words of each English stem occur in a book.

    Words are plain tokens in lower case. Stop words are stemmed as well, and every word that shares
    a stem with one of them is left out. Words are counted before they are stemmed. Stop words leave
    by a left join, because an anti join would be moved in front of the count and stem every token.
    """
    def words(table: DataFrame, text: str) -> DataFrame:
        return table.withColumn("word", F.explode(tx.plain_tokens(F.col(text)))).withColumn("word", F.lower("word"))

    stops = words(stop_words, "word").select("word").distinct().select(english_stem(F.col("word")).alias("stem")).distinct()
    counts = words(books, "text").groupBy("book_id", "word").agg(F.count("*").alias("n"))
    return (counts.select("book_id", english_stem(F.col("word")).alias("stem"), "n")
            .join(stops.withColumn("stop", F.lit(True)), "stem", "left").where("stop is null")
            .groupBy("book_id", "stem").agg(F.sum("n").alias("n")))
