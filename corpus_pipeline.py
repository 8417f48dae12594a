"""A training-data pipeline over the documents of a data folder.

Each stage takes what the stage before kept, and its decisions take effect:
rejected documents and all but one of each near-duplicate group go, personal
data is replaced in the texts, sources are mixed to their target weights (a
document taken twice is two rows), and the last stage encodes the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import byte_bpe, mixing, pii, quality, simhash
from ledgerlens.llm.queries import trusted_documents
from ledgerlens.llm.tables import Scratch, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, trusted_documents(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``data_dir``; each stage's result
    is written to the shared folder and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    scratch = Scratch(spark, "corpus-pipeline")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
