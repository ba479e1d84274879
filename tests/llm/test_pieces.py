import random
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from tessera.llm.pieces import PieceEncoder, decode, encode, read_model
from tessera.llm.queries import document_pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def encoded(texts):
    ids, lengths = PieceEncoder(read_model()).encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


def test_all_documents_match_the_library(spark, sf_dir, documents, library):
    got = {row["doc_id"]: row for row in document_pieces(spark, sf_dir).collect()}
    texts = documents.select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for row in texts:
        ids = library.encode(row["text"] or "", add_eos=True)
        found = got[row["doc_id"]]
        assert found["n_tokens"] == len(ids)
        assert found["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found["decoded_sha256"] == sha256(library.decode(ids).encode()).hexdigest()


def test_odd_characters_match_the_library(library):
    some = random.Random(1)
    letters = "abE▁▁   ..\t\n\r\x00\x7f\x85\xa0éß½漢字😀‍the﻿�Å12"
    texts = ["".join(some.choice(letters) for _ in range(some.randrange(60))) for _ in range(5000)]
    texts += ["x" * 5000, " " * 300, "a " * 1000, "▁", " ▁ ", "</s> <0x41>"]
    assert encoded(texts) == library.encode(texts, add_eos=True)


def test_very_long_texts_are_encoded_in_parts(library):
    texts = ["".join(f"word{at % 977}{'  ' * (at % 3)} " for at in range(200_000)), "", "short"]
    assert encoded(texts) == library.encode(texts, add_eos=True)


def test_odd_rows(make_docs, library):
    docs = make_docs([(1, None), (2, ""), (3, "two  words"), (3, "two  words"), (None, "é")])
    model = read_model()
    got = [(row["doc_id"], row["ids"], row["text"]) for row in decode(encode(docs, model), model).collect()]
    end = library.eos_id()
    words = library.encode("two  words", add_eos=True)
    assert got == [(1, [end], ""), (2, [end], ""), (3, words, "two  words"), (3, words, "two  words"),
                   (None, library.encode("é", add_eos=True), "é")]
    assert encode(docs.limit(0), model).count() == 0


def test_repeated_words_are_merged_once(monkeypatch):
    merged, merge = [], PieceEncoder.merge_words

    def count_symbols(self, symbols, words):
        merged.append(len(symbols))
        return merge(self, symbols, words)
    monkeypatch.setattr(PieceEncoder, "merge_words", count_symbols)
    texts = [" ".join(["the same words"] * 500), "words the same"]
    encoder = PieceEncoder(read_model())
    ids, lengths = encoder.encode(texts)
    assert sum(merged) == len("▁the▁same▁words")
    assert encoder.library.decode(np.split(ids, [lengths[0]])[1].tolist()) == texts[1]


def test_decodes_null_and_empty_ids(spark):
    encoded = spark.createDataFrame([(1, None), (2, []), (3, [2])], "doc_id long, ids array<int>").coalesce(1)
    assert sorted(map(tuple, decode(encoded, read_model()).collect())) == [(1, None, ""), (2, [], ""), (3, [2], "")]
