"""The operators over the tables of a data folder, with production settings.

Every function takes ``(spark, data_dir)`` and returns one row per document or
conversation of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, chat, fingerprints, jaccard, mixing, pii, quality, repeats, simhash, toxicity, whitening
from ledgerlens.llm.tables import read_table


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id of the documents labelled as good."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.quality_rules(documents, trusted_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and decoded bytes."""
    return byte_bpe.encode_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of the training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    pairs = fingerprints.with_next_text(read_table(spark, data_dir, "documents"))
    return fingerprints.compare_versions(fingerprints.edit_halves(pairs))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no other one continues, as chat text."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 repeated bytes are gone."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of word n-grams, and its group of similar documents."""
    return jaccard.jaccard_groups(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncorrelated components of unit variance of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
