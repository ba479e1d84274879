"""The training corpus in five steps: identify, de-duplicate, decontaminate, pseudonymise, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written and read again
before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, language, packing, pii, simhash
from tessera.llm.queries import pseudonym_key
from tessera.session import new_state_dir
from tessera.sources.tables import table_path


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return language.keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return decontamination.keep_uncontaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values in the texts."""
    return pii.pseudonymise(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the token sequences of the documents to training batches."""
    return packing.pack(docs)


STAGES = [
    ("language", identify),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result stays in the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_state_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
