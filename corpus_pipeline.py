"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's full output, and the data directory. Every
stage except the last preserves its input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from loanloom.llm.mixing import mix_sources
from loanloom.llm.near_duplicates import drop_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.queries import (
    BYTE_PAIR_FILE,
    quality_classifier,
    read_corpus,
    tokenizer_file,
)
from loanloom.plans.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the dataset's quality classifier, including null or empty text."""
    return quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID.

    Duplicate rows collapse to one. Rows with no ID or no words are always kept.
    """
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep the original document ID, and null is treated as its own source.
    """
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of every row, including upsampled copies, into 1024-token sequences."""
    packed_df = pack_documents(docs, tokenizer_file(BYTE_PAIR_FILE))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each),
    ("mix_sources", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's corpus, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
