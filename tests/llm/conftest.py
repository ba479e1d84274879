"""Small document tables with odd rows, and the stored tables."""

import pytest

from tessera.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture
def make_docs(spark):
    """Documents from ``{id: text}`` or pairs, with an extra column whose name clashes with results."""
    def make(texts, lang="en"):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, text, lang, "made up", None, 0.5) for i, text in pairs], SCHEMA)
    return make


@pytest.fixture(scope="session")
def documents(spark, sf_dir):
    return spark.read.parquet(table_path(sf_dir, "documents"))
