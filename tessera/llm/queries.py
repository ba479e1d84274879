"""The corpus jobs over the tables of one folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chat, collocations, decontamination, divergence, language, packing, pieces, pii, quality,
                         secret_scan, sharding, simhash, toxicity)
from tessera.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole text of every document with personal values replaced by keyed pseudonyms.

    The key comes from the setting ``spark.tessera.pseudonym.key``; set it to a secret in
    production, since a known key makes the pseudonyms reversible for anybody.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.tessera.pseudonym.key", "example key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, question and answer."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every token sequence of every document."""
    return packing.pack(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transcript of every conversation that no longer one contains."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, near in language, source and size."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    magnitude = F.floor(F.log2("size") * 4)
    placed = sharding.assign_shards(docs.withColumn("magnitude", magnitude), ["lang", "source", "magnitude"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    more = [rule.kind for rule in secret_scan.MORE_RULES]
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"), secret_scan.BASE_RULES + secret_scan.MORE_RULES)
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(secret_scan.join_spans(*base), 256).alias("base_sha256"),
                        secret_scan.join_spans(*base, *more).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and checksums of every document's piece ids and of the text decoded from them."""
    model = pieces.read_model()
    decoded = pieces.decode(pieces.encode(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
