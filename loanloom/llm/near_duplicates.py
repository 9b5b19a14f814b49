"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Sketch every text and deduplicate identical texts, keeping the smallest id.
2. Compare texts that share an LSH band by their 64-byte odd sketches, and group the matches into
   candidate components.
3. Compare full texts only within a candidate component. A pair that passes the sketch filter gets
   an edge if its shingles, compared as words rather than hashes, meet the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length, sha2, unhex

from loanloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from loanloom.llm.components import connected_components
from loanloom.llm.odd_sketch import OddSketcher
from loanloom.llm.spanning import Match, find_spanning_edges
from loanloom.llm.tasks import Columns, map_batches
from loanloom.llm.words import Words, select_text_columns
from loanloom.operators.ordering import first_per_group
from loanloom.plans.sizing import ConfigThreshold, broadcast_if_small
from loanloom.plans.workspace import materialize

# Larger LSH buckets and candidate components are processed in blocks of these sizes.
BLOCK_SKETCHES = ConfigThreshold("spark.loanloom.blockSketches", 1024)
BLOCK_TEXT_BYTES = ConfigThreshold("spark.loanloom.blockTextBytes", 2 << 20)

# Added to each text's size to bound the number of pairs in a block of short texts.
_TEXT_OVERHEAD = 2048
_SKETCH_SCHEMA = (
    "id long, digest binary, n_shingles long, bands array<long>, sketch binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: at least ``percent`` Jaccard similarity over shingles of ``width`` words."""

    width: int = 5
    percent: int = 80

    @cached_property
    def sketcher(self) -> OddSketcher:
        """The sketcher tuned to this similarity threshold."""
        return OddSketcher(self.percent / 100)

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Return each text's id, digest, distinct shingle count, band keys and odd sketch."""
        shingles = Words.of(docs["text"]).shingle_hashes(self.width).distinct()
        signatures = self.sketcher.samples(shingles)
        sketches = self.sketcher.sketches(signatures)
        packed_sketches = to_binary_array(
            sketches, np.full(len(docs), sketches.shape[1])
        )
        bands = to_list_array(self.sketcher.bands(signatures))
        return docs["doc_id"], docs["digest"], shingles.sizes, bands, packed_sketches

    def match_sketches(self, batch: pa.RecordBatch, _tiles: np.ndarray) -> Match:
        """Build a matcher that applies the sketch filter to rows whose payload is an odd sketch."""
        sketches = (
            get_bytes_and_offsets(batch["payload"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        return lambda left, right: self.sketcher.may_match(
            sketches[left], sketches[right]
        )

    def match_texts(self, batch: pa.RecordBatch, tiles: np.ndarray) -> Match:
        """Build a matcher that applies the sketch filter, then checks exact Jaccard similarity.

        Each row's payload must be a text with at least one word.
        """
        words = Words.of(batch["payload"])
        sketches = self.sketcher.sketches(
            self.sketcher.samples(words.shingle_hashes(self.width))
        )
        shingle_sets = words.shingle_codes(self.width, tiles).distinct()
        offsets = lengths_to_offsets(shingle_sets.sizes)
        in_left = np.zeros(len(shingle_sets.values), dtype=bool)

        def get_shingles(rows: np.ndarray) -> np.ndarray:
            return shingle_sets.values[
                concat_ranges(offsets[rows], shingle_sets.sizes[rows])
            ]

        def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = self.sketcher.may_match(sketches[left], sketches[right])
            left, right = left[is_match], right[is_match]
            left_shingles = get_shingles(np.unique(left))
            in_left[left_shingles] = True
            right_offsets = lengths_to_offsets(shingle_sets.sizes[right])[:-1]
            intersection_sizes = np.add.reduceat(
                in_left[get_shingles(right)], right_offsets
            )
            in_left[left_shingles] = False
            union_sizes = (
                shingle_sets.sizes[left]
                + shingle_sets.sizes[right]
                - intersection_sizes
            )
            is_match[np.flatnonzero(is_match)] = (
                100 * intersection_sizes >= self.percent * union_sizes
            )
            return is_match

        return match_pairs


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Each component of near-duplicates is identified by its smallest id, and that document is kept.
    Word comparison is case-insensitive for ASCII letters only. A text shorter than the shingle
    width is a single shingle, and long texts are never truncated. Rows with a null id, a null text
    or no words match nothing and are kept. Rows with the same id count as one document and share
    a component. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_text_columns(docs)
    with_digest = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = materialize(
        map_batches(with_digest, config.sketch, _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(valid_sketches)
    deduplicated = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["id", "digest"], "left_anti"
    )

    candidate_components = _find_candidate_components(deduplicated, config)
    edges = _verify_candidate_edges(texts, candidate_components, config).union(
        exact_duplicates.select("original", "id")
    )
    return sketches.join(
        broadcast_if_small(connected_components(edges)), "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "nvl(component, id) AS component_id",
        "nvl(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns and one row per id."""
    status_counts = (
        find_near_duplicates(docs, config).dropna().groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(
        status_counts.filter("count > 1 OR NOT kept"), "thinned"
    )
    keyed_docs = docs.selectExpr("doc_id", "struct(*) AS doc")
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_docs = keyed_docs.join(
            broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_group(repeated_id_docs, ["doc_id"], ["doc.text"])
        )
    return deduplicated.select("doc.*")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return rows whose text also appears under a smaller id, with the smallest as ``original``."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicate_digests = materialize(
        id_ranges.filter("original < last").drop("last"), "originals"
    )
    duplicates = sketches.join(broadcast_if_small(duplicate_digests), "digest").filter(
        "id != original"
    )
    return materialize(duplicates.select("original", "id", "digest"), "copies")


def _find_candidate_components(
    deduplicated: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the pairs that pass the sketch filter.

    Sketches are joined only to rows in LSH buckets with more than one member.
    """
    sketches = materialize(
        deduplicated.select("id", "bands", "sketch").distinct(), "sketches"
    )
    bucket_assignments = sketches.select("id", explode("bands").alias("group"))
    shared_buckets = materialize(
        bucket_assignments.groupBy("group").count().filter("count > 1").select("group"),
        "buckets",
    )
    payloads = sketches.selectExpr("id", "1 AS weight", "sketch AS payload")
    members = materialize(
        bucket_assignments.join(broadcast_if_small(shared_buckets), "group").join(
            payloads, "id"
        ),
        "members",
    )
    edges = find_spanning_edges(
        members, config.match_sketches, BLOCK_SKETCHES.of(sketches)
    )
    return connected_components(edges)


def _verify_candidate_edges(
    texts: DataFrame, candidate_components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    non_blank_texts = texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]")).toDF(
        "id", "payload"
    )
    members = non_blank_texts.join(
        broadcast_if_small(candidate_components.toDF("id", "group")), "id"
    ).distinct()
    weighted_members = members.withColumn(
        "weight", octet_length("payload") + _TEXT_OVERHEAD
    )
    block_bytes = BLOCK_TEXT_BYTES.of(texts)
    return find_spanning_edges(
        materialize(weighted_members, "members"), config.match_texts, block_bytes
    )
