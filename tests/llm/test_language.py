from pyspark.sql import functions as F

from tessera.llm.language import identify_languages, keep_identified, letter_triples
from tessera.llm.queries import document_languages


def test_held_out_documents_are_recognised(spark, sf_dir, documents):
    found = document_languages(spark, sf_dir).join(documents.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert len(rows) > 100
    assert sum(row["lang"] == row["lang_pred"] for row in rows) / len(rows) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_texts_without_letters_are_rejected(make_docs):
    docs = make_docs([(1, "the quick brown fox"), (2, None), (3, ""), (4, "12 34 !!"), (1, "the quick brown fox"), (None, "the fox")]).union(
        make_docs([(6, "der schnelle braune Fuchs und"), (7, "das ist nicht der Fuchs")], lang="de")).union(
        make_docs([(8, "nobody knows")], lang=None))
    got = {(row["doc_id"], row["lang_pred"] == "und") for row in identify_languages(docs).collect()}
    assert got == {(1, False), (2, True), (3, True), (4, True), (None, False), (6, False), (7, False), (8, False)}
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 6


def test_nothing_to_learn_from(make_docs):
    docs = make_docs({1: "some words"}, lang=None)
    assert identify_languages(docs).select("lang_pred").first()[0] == "und"
    assert identify_languages(docs.where(F.lit(False))).count() == 0


def test_unlabelled_documents_are_kept(make_docs):
    docs = make_docs([(1, "some words"), (2, None), (3, ""), (4, "12 34 !!"), (5, "日本語"), (None, "more words")], lang=None)
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 5]


def test_number_signs_are_no_letters():
    assert letter_triples("½ ² 12 _ !") is None
    assert letter_triples("½ é") is not None
