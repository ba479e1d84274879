"""Sentences with learned abbreviations."""

from __future__ import annotations

from tessera.operators.sentences import abbreviations, split_sentences
from tessera.plans.books import book_sentences, learned_sentences


def test_abbreviations_are_learned_from_all_texts(spark):
    texts = [(1, "Mr. Smith left. He ran."), (2, "mr. Jones met MR. Éric... He left early and left by no. 7."),
             *[(at, f"We saw Mr. Number{at} once. No, no one left him.") for at in range(3, 12)], (12, None), (13, "Mr.  "), (14, ". . !")]
    books = spark.createDataFrame(texts, "book_id long, text string")
    known = abbreviations(books)
    assert [row["word"] for row in known.collect()] == ["mr"]
    found = [(row["book_id"], row["pos"], row["sentence"]) for row in split_sentences(books, known).orderBy("book_id", "pos").collect()]
    assert found[:4] == [(1, 0, "Mr. Smith left."), (1, 1, "He ran."), (2, 0, "mr. Jones met MR. Éric..."), (2, 1, "He left early and left by no.")]
    assert [row for row in found if row[0] > 11] == [(13, 0, "Mr."), (14, 0, "."), (14, 1, "!")]


def test_sentences_are_runs_of_plain_sentences(spark, sf_dir):
    plain, learned = {}, {}
    for rows, query in ((plain, book_sentences), (learned, learned_sentences)):
        for row in query(spark, sf_dir).orderBy("book_id", "pos").collect():
            rows.setdefault(row["book_id"], []).append(row["sentence"])
            assert row["pos"] == len(rows[row["book_id"]]) - 1
    assert plain.keys() == learned.keys()
    for book, sentences in learned.items():
        assert "".join("".join(sentences).split()) == "".join("".join(plain[book]).split())
        assert len(sentences) <= len(plain[book])
