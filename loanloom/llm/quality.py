"""A k-nearest-neighbours text quality classifier over latent semantic vectors.

Each text is featurized into a fixed set of terms: hashed words, word shapes, word lengths and
repetitions. Latent semantic analysis of the labelled examples reduces the dimensionality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from loanloom.functions.sql_text import quoted
from loanloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_segment_ids,
    splitmix64,
)
from loanloom.llm.tasks import Columns, map_batches, prepare_workers, rebatch_by_size
from loanloom.llm.words import Words, select_text_columns

QUALITY_THRESHOLD = 0.7

# A word's shape is a bitmask of the byte classes it contains, with one extra bit for other bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(128, 256)),
    b".,;:'\"-()",
    b"!?",
    b"|/\\<>=_[]{}",
)
_BYTE_CLASS_BITS = np.array(
    [
        1 << [*(byte in byte_class for byte_class in _BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ],
    dtype=np.uint8,
)
_WORD_BUCKETS, _SHAPES, _LENGTHS = 512, 256, 16
_PHRASE_WORDS = 3

# Quantizing coordinates to this step makes dot products exact, regardless of summation order.
_QUANTIZATION_STEP = 2.0**-24
_BLOCK_ROWS = 128
_EXAMPLE_SCHEMA = "id long, label double, terms binary"


@dataclass(frozen=True, eq=False)
class KnnClassifier:
    """A fitted classifier: the term projection matrix and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = 16_000,
        n_dimensions: int = 48,
        n_neighbours: int = 25,
    ) -> KnnClassifier:
        """Fit on documents joined to ``labels`` on ``doc_id``, where ``label_column`` is 0 or 1.

        At most ``max_examples`` documents are sampled by id hash, which bounds the data collected
        and broadcast. Null ids and labels are dropped. Rows with the same id are deduplicated
        into one example, using the mean label and the lexicographically smallest text.
        """
        texts = select_text_columns(docs)
        doc_labels = labels.selectExpr(
            "bigint(doc_id) AS doc_id", f"double({quoted(label_column)}) AS label"
        )
        doc_labels = (
            doc_labels.dropna().groupBy("doc_id").agg(avg("label").alias("label"))
        )
        matched_labels = doc_labels.join(texts, "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )
        featurized = map_batches(
            examples.agg(F.min("text").alias("text")),
            _featurize_examples,
            _EXAMPLE_SCHEMA,
        )
        sample = featurized.toArrow().sort_by("id")
        if not sample.num_rows:
            return cls(np.empty((0, 0)), np.empty((0, 0)), np.empty(0), n_neighbours)

        terms = get_bytes_and_offsets(sample["terms"].combine_chunks())[0].view(
            np.float16
        )
        terms = terms.reshape(sample.num_rows, -1)
        blocks = np.array_split(terms, len(terms) // 1024 + 1)
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        tfidf_blocks = (_normalize_rows(block * idf) for block in blocks)
        components = np.linalg.eigh(
            sum(block.T @ block for block in tfidf_blocks)
        ).eigenvectors
        projection = idf[:, None] * components[:, -min(n_dimensions, len(terms)) :]
        vectors = np.concatenate(
            [_project_terms(block, projection) for block in blocks]
        )
        return cls(projection, vectors, sample["label"].to_numpy(), n_neighbours)

    def score(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, without a shuffle.

        The score is the mean label of the nearest neighbours, weighted by cosine similarity and
        including all ties for the k-th neighbour. It depends only on the full text. Null or
        wordless text scores 0. If there are no training examples, all other texts score 1.
        Duplicate rows are preserved and other columns are ignored.
        """
        scored = select_text_columns(docs).select(
            "doc_id", self._scores(docs.sparkSession).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns."""
        return docs.where(self._scores(docs.sparkSession) >= threshold)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a block of texts using their cosine similarity to every training example."""
        terms = term_vectors(texts)
        if not len(self.labels):
            return terms.any(axis=1).astype(float)
        similarities = _project_terms(terms, self.projection) @ self.examples.T
        kth = max(0, len(self.labels) - self.n_neighbours)
        rows, neighbours = np.nonzero(
            similarities >= np.partition(similarities, kth)[:, [kth]]
        )
        weights = np.maximum(similarities[rows, neighbours], 0)
        weighted_label_sums = np.bincount(
            rows, weights * self.labels[neighbours], len(texts)
        )
        return weighted_label_sums / np.maximum(
            np.bincount(rows, weights, len(texts)), _QUANTIZATION_STEP**2
        )

    def _scores(self, spark: SparkSession) -> Column:
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def score_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_by_size(
                pa.record_batch([texts], ["text"]) for texts in text_batches
            ):
                for start in range(0, len(batch), _BLOCK_ROWS):
                    yield pa.array(
                        model.value.vote(batch["text"].slice(start, _BLOCK_ROWS))
                    )

        return score_texts(col("text").cast("string"))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the square root of each term's frequency in its feature group."""
    words = Words.of(texts, keep_case=True)
    data, offsets = get_bytes_and_offsets(words.words)
    hashes = words.hashes()
    text_indices = lengths_to_segment_ids(words.sizes)
    repeats_previous_word = (np.diff(hashes, prepend=hashes[:1]) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    shingles = words.shingle_hashes(_PHRASE_WORDS)
    is_duplicate_shingle = pd.Series(
        shingles.values + splitmix64(lengths_to_segment_ids(shingles.sizes))
    ).duplicated()

    def compute_frequencies(
        terms: np.ndarray, n_terms: int, sizes: np.ndarray = words.sizes
    ) -> np.ndarray:
        flat_indices = lengths_to_segment_ids(sizes) * n_terms + terms.astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_terms).reshape(
            -1, n_terms
        )
        return counts / np.maximum(sizes, 1)[:, None]

    feature_groups = [
        compute_frequencies(hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        compute_frequencies(
            np.bitwise_or.reduceat(_BYTE_CLASS_BITS[data], offsets[:-1]), _SHAPES
        ),
        compute_frequencies(np.minimum(np.diff(offsets), _LENGTHS) - 1, _LENGTHS),
        compute_frequencies(repeats_previous_word, 2),
        compute_frequencies(is_duplicate_shingle.to_numpy(), 2, shingles.sizes),
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float16)


def _featurize_examples(rows: pa.RecordBatch) -> Columns:
    terms = term_vectors(rows["text"])
    return (
        rows["doc_id"],
        rows["label"],
        to_binary_array(terms, np.full(len(rows), terms.shape[1])),
    )


def _project_terms(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_normalize_rows(terms.astype(float) @ projection) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), _QUANTIZATION_STEP
    )
