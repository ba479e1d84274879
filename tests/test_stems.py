from pyspark.sql import functions as F

from tessera.functions.stems import english_stem
from tessera.operators.text import stem_counts
from tessera.plans import books

STEMS = {
    "consign": "consign consigned consigning consignment", "consist": "consist consisted consistency consistently consists",
    "consol": "consolation consolations consolingly", "conspicu": "conspicuous conspicuously", "knight": "knightly knights",
    "knackeri": "knackeries", "knave": "knaves", "hope": "hope hoped hoping hopeful hopefulness hopefully", "hop": "hop hopped hopping",
    "generous": "generous generously", "general": "general generally", "communic": "communication communicate",
    "sky": "sky skies", "tie": "tie ties tied", "cri": "cry cries cried", "gas": "gas", "this": "this", "gap": "gaps",
    "kiwi": "kiwis", "bus": "bus", "caress": "caresses", "agre": "agreed", "feed": "feed", "luxuri": "luxuriated",
    "size": "sized", "troubl": "troubled", "say": "say", "by": "by", "happi": "happy happiness", "relat": "relational related",
    "condit": "conditional", "ration": "rational", "valenc": "valency", "digit": "digitizer", "oper": "operator operation",
    "sensit": "sensitivity sensitive", "theolog": "theology", "adopt": "adoption",
    "electr": "electrical electricity", "adjust": "adjustment adjustable", "control": "controlling controlled",
    "rate": "rate", "ceas": "cease", "roll": "roll", "herring": "herrings", "proceed": "proceed", "youth": "youth",
    "boy": "boys", "a": "a", "": "", "été": "été", "漢字": "漢字",
}


def test_known_stems(spark):
    pairs = [(word, stem) for stem, words in STEMS.items() for word in words.split(" ")]
    words = spark.createDataFrame([*pairs, (None, None)], "word string, expected string")
    found = words.select("*", english_stem(F.col("word")).alias("stem")).collect()
    assert [tuple(row) for row in found if row["stem"] != row["expected"]] == []


def test_stem_counts(spark):
    texts = spark.createDataFrame([(1, "Walks, walking! The skies; the sky."), (2, "Walked it's"), (3, None), (4, "the"), (5, "Walked it's")],
                                  "book_id long, text string")
    stops = spark.createDataFrame([("The ",), ("",), ("its",)], "word string")
    found = {(row["book_id"], row["stem"]): row["n"] for row in stem_counts(texts, stops).collect()}
    assert found == {(1, "walk"): 2, (1, "sky"): 2, (2, "walk"): 1, (5, "walk"): 1}


def test_words_are_counted_before_stop_words_leave(spark, sf_dir):
    """The plan reads from the result down: a join below the count would stem every token instead of every different word."""
    plan = books.book_stem_counts(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")


def test_written_tables_agree(spark, sf_dir, tmp_path):
    books.write_stem_counts(spark, sf_dir, str(tmp_path))
    per_book, corpus = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("books", "corpus"))
    assert per_book.agg(F.sum("n")).first() == corpus.agg(F.sum("n")).first()
    assert corpus.count() == per_book.select("stem").distinct().count() > 100
