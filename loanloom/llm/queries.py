"""Corpus queries with production settings. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, substring_index, when

from loanloom.llm.mixing import mix_sources
from loanloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.ppm import PpmModel
from loanloom.llm.quality import KnnClassifier
from loanloom.llm.scoring import score_documents
from loanloom.llm.similar_vectors import find_near_duplicate_vectors
from loanloom.llm.token_counts import count_tokens, load_unigram_scores
from loanloom.llm.warc_reader import header_field, read_warc
from loanloom.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from loanloom.llm.word_model import WordModel
from loanloom.plans.workspace import unique_folder
from loanloom.sources.parquet import table_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# DuckDB SQL equivalent of ``warc_round_trip_pages``.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    origins AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM origins
"""


def read_corpus(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold`` (false if null)."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log-probability under PPM and a word-level baseline.

    Both models are trained on 90% of the documents. ``bits_per_byte`` is the PPM code length.
    """
    docs = read_corpus(spark, sf_dir)
    is_held_out = in_fold(0, 10)
    word_model = WordModel.fit(docs.filter(~is_held_out))
    ppm_model = PpmModel.fit(docs.filter(~is_held_out))
    return score_documents(docs, {"words": word_model, "ppm": ppm_model}).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("words.n_keys").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(word_model.n_tokens).cast("long").alias("train_tokens"),
        col("words.log10_prob").alias("base_score"),
        col("ppm.log10_prob").alias("score"),
        (-math.log2(10) * col("ppm.log10_prob") / col("ppm.n_keys")).alias(
            "bits_per_byte"
        ),
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> KnnClassifier:
    """Fit the quality classifier on the labelled documents, holding out 25% of them."""
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    return KnnClassifier.fit(read_corpus(spark, sf_dir), train_labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = quality_classifier(spark, sf_dir).score(read_corpus(spark, sf_dir))
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(
        read_corpus(spark, sf_dir), copy_column="copy_no", order_column="position"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% three-word shingle similarity."""
    return find_near_duplicates(
        read_corpus(spark, sf_dir), SimilarityConfig(width=3, percent=85)
    )


def warc_round_trip_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC, read them back and return each record's metadata.

    Payload size and digest are recomputed for response records. Revisit records have no payload,
    so both values come from their headers.
    """
    warc_dir = unique_folder(spark, "warc")
    write_warc(read_corpus(spark, sf_dir, "pages"), warc_dir)
    is_response = col("record_type") == "response"
    content_length = header_field("http_header", "Content-Length").cast("long")
    digest = substring_index(
        header_field("warc_header", "WARC-Payload-Digest"), ":", -1
    )
    return read_warc(spark, warc_dir).select(
        header_field("warc_header", PAGE_ID).cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(digest)
        .alias("payload_digest"),
        "record_type",
        header_field("warc_header", REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's placement and checksum."""
    pieces = pack_documents(read_corpus(spark, sf_dir), tokenizer_file(BYTE_PAIR_FILE))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words and tokens using a 32,000-piece unigram model."""
    return count_tokens(
        read_corpus(spark, sf_dir), load_unigram_scores(tokenizer_file(PIECE_FILE))
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group at cosine similarity 0.93, per label."""
    return find_near_duplicate_vectors(
        read_corpus(spark, sf_dir, "embeddings"), cosine=0.93
    )
