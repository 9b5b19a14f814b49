"""Byte-level prediction by partial matching, pretrained on a whole corpus (Howard's PPMD, 1993).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model codes an escape, weighted at half a count per distinct successor, and backs off
to the next shorter context, excluding the bytes already ruled out. A shorter context counts a byte
once per distinct longer context that it followed (update exclusion).

Text is normalized to lower-cased words, joined by single spaces and terminated by a line feed.
N-grams are encoded as little-endian integers: oldest byte lowest, predicted byte highest.

The context trie branches on the most recent byte first. Its top levels (``trunk``) hold contexts of
up to two bytes and are broadcast. Each branch below them is built within a task from its leaves,
the materialized n-gram counts. The trunk and each branch have at most 2**24 leaves, regardless of
corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from loanloom.llm.arrays import (
    get_bytes_and_offsets,
    sliding_uint64,
    lengths_to_segment_ids,
    concat_ranges,
)
from loanloom.llm.scoring import KeyCounter, KeyCounts, count_keys
from loanloom.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_partitions,
    rebatch_by_group,
)
from loanloom.llm.words import split_words

_BRANCH_ORDER = 3
_ORDERS = range(_BRANCH_ORDER, 6)
_N_SYMBOLS = 256


@dataclass(frozen=True)
class PpmModel:
    """A fitted PPM model: materialized n-gram counts and the broadcast top levels of the trie."""

    order: int
    counts: DataFrame
    trunk: Broadcast[list[_TrieLevel]]
    n_broadcast: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 5, n_broadcast: int = 1_000_000
    ) -> PpmModel:
        """Fit on all rows, treating null text as empty. ``n_broadcast`` only affects performance.

        With no training text, the model is uniform over all 256 byte values.
        """
        if order not in _ORDERS:
            raise ValueError(f"order must be from {_ORDERS[0]} to {_ORDERS[-1]}")
        counts = count_keys(docs, partial(_count_ngrams, order=order), "long")
        suffix = shiftright("key", 8 * (order - _BRANCH_ORDER))
        distinct_suffixes = counts.select(suffix.alias("key")).distinct()
        leaves = (
            distinct_suffixes.groupBy(shiftright("key", 8).alias("key"))
            .count()
            .toArrow()
        )
        trunk = _build_trie_levels(
            leaves["key"].to_numpy(), leaves["count"].to_numpy(), _BRANCH_ORDER - 1, []
        )
        return cls(
            order, counts, docs.sparkSession.sparkContext.broadcast(trunk), n_broadcast
        )

    @property
    def tally(self) -> KeyCounter:
        """The key counter for this model, which extracts one n-gram per predicted byte."""
        return partial(_count_ngrams, order=self.order)

    def log_probs(self, keys: DataFrame) -> DataFrame:
        """Compute the log-probability of each n-gram's last byte, partitioning by trie branch."""
        branch_key = shiftright("key", 8 * (self.order - _BRANCH_ORDER)) % (
            1 << 8 * _BRANCH_ORDER
        )
        counts_and_queries = self.counts.union(keys.select("key", lit(0))).withColumn(
            "branch", branch_key
        )
        return map_partitions(
            counts_and_queries.repartition("branch").sortWithinPartitions("branch"),
            partial(_predict_in_branches, order=self.order, trunk=self.trunk),
            "key long, log10_prob double, known boolean",
        )


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes at one depth, sorted by context. All weights are in half counts."""

    order: int
    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total weight of each node's successors in its parent, excluded there after an escape.
    excluded: np.ndarray

    def weigh(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the weight of each n-gram, or 0 if it is unseen."""
        return _lookup_sorted(self.grams, ngrams, self.weights)[0]


def _build_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray, order: int, trunk: list[_TrieLevel]
) -> list[_TrieLevel]:
    """Build the levels from the root to the given leaves, reusing the top levels in ``trunk``."""
    if order < len(trunk):
        return trunk
    parent_levels = _build_trie_levels(
        *np.unique(ngrams >> 8, return_counts=True), order - 1, trunk
    )
    parent_weights = parent_levels[-1].weigh(ngrams >> 8) if parent_levels else None
    contexts, node_indices = np.unique(ngrams % (1 << 8 * order), return_inverse=True)
    weights = 2 * counts - 1
    sort_order = np.argsort(ngrams)
    node_sums = (
        np.bincount(node_indices, values) for values in (weights, None, parent_weights)
    )
    return [
        *parent_levels,
        _TrieLevel(
            order, ngrams[sort_order], weights[sort_order], contexts, *node_sums
        ),
    ]


def _log_probs(ngrams: np.ndarray, levels: Sequence[_TrieLevel]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte, backing off to shorter contexts."""
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = np.zeros(len(ngrams))
    for level in reversed(levels):
        contexts = ngrams % (1 << 8 * level.order)
        weight = level.weigh(ngrams)
        total, escape, next_excluded = _lookup_sorted(
            level.contexts, contexts, level.totals, level.escapes, level.excluded
        )
        has_context = total > 0
        probs = (
            np.where(weight > 0, weight, escape)[has_context]
            / (total - excluded + escape)[has_context]
        )
        log_probs[pending[has_context]] += np.log10(probs)
        escaped = weight == 0
        pending = pending[escaped]
        ngrams = ngrams[escaped] >> 8
        excluded = next_excluded[escaped]
    log_probs[pending] -= np.log10(_N_SYMBOLS - excluded)
    return log_probs


def _lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``query_keys`` in sorted ``keys`` and return each column's values (0 if missing)."""
    if not len(keys):
        return [np.zeros(len(query_keys)) for _ in columns]
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return [
        np.where(keys[indices] == query_keys, column[indices], 0) for column in columns
    ]


def _predict_in_branches(
    batches: Batches, order: int, trunk: Broadcast[list[_TrieLevel]]
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "branch"):
        ngrams = batch["key"].to_numpy()
        counts = batch["n"].to_numpy()
        levels = _build_trie_levels(
            ngrams[counts > 0], counts[counts > 0], order, trunk.value
        )
        query_ngrams = ngrams[counts == 0]
        yield query_ngrams, _log_probs(query_ngrams, levels), levels[-1].weigh(
            query_ngrams
        ) > 0


def _count_ngrams(texts: pa.Array, order: int) -> Iterator[KeyCounts]:
    """Count byte n-grams in chunks, left-padding each text with line feeds as initial context."""
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").fill_null("")
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("\n" * order, normalized, "\n", "")
    )
    chunk_size = 2 * BATCH_BYTES
    for chunk_start in range(0, len(data) - order, chunk_size):
        starts = np.clip(offsets[:-1] - chunk_start, 0, chunk_size)
        lengths = np.clip(offsets[1:] - order - chunk_start, 0, chunk_size) - starts
        ngrams = sliding_uint64(data[chunk_start : chunk_start + chunk_size + order])[
            concat_ranges(starts, lengths)
        ]
        yield KeyCounts.of(
            ngrams & (1 << 8 * (order + 1)) - 1, lengths_to_segment_ids(lengths)
        )
