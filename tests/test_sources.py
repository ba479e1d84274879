"""File sources and sinks: write small files, read them back, compare."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.operators import matvec
from tessera.operators.graph import page_records
from tessera.operators.ratings import clean_ratings
from tessera.plans import books as book_plans


def _folder() -> str:
    return tempfile.mkdtemp(prefix="tessera-io-")


def _write(path: str, data: bytes) -> str:
    with open(path, "wb") as fh:
        fh.write(data)
    return path


@pytest.fixture(params=["134217728", "40"], ids=["whole", "split"])
def split_bytes(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_profile_file_header_and_no_trailing_delimiter(spark, sf_dir):
    out = f"{_folder()}/profiles"
    book_plans.write_book_profiles(spark, sf_dir, out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    with open(f"{out}/{part}", encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
        first = fh.readline().rstrip("\n")
    assert header.split("|")[0] == "book_name" and header.split("|")[-1] == "id"
    assert len(header.split("|")) == 38
    assert not first.endswith("|")


def test_corpus_as_text_files(spark, sf_dir):
    out = f"{_folder()}/corpus"
    book_plans.write_clean_corpus(spark, sf_dir, out, as_text=True)
    names = {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("filename=")}
    books = {r.filename for r in book_plans.books(spark, sf_dir).where("text IS NOT NULL").collect()}
    assert names == books
