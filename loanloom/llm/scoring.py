"""Distributed counting and scoring for language models too large to fit on one machine.

Each model splits a text into keys, such as words or byte n-grams, and the text's log-probability
is the sum of the per-key values. Values for a fixed number of the most frequent keys are broadcast.
The remaining keys are individually rare, cover little of the text, and are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
)

from loanloom.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, find_runs
from loanloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    rebatch_by_size,
)
from loanloom.llm.words import select_text_columns
from loanloom.plans.workspace import materialize

# Bits reserved for the text index, enough for every text in a size-limited batch.
_TEXT_BITS = 16
# A task merges its buffered counts at this size, and flushes them if they still exceed half of it.
_MAX_BUFFER_BYTES = 32 << 20
_MAX_COMMON_KEY_LENGTH = 32


@dataclass(frozen=True)
class KeyCounts:
    """Sparse key counts per text: distinct ``keys`` and (key index, text index, count) entries."""

    keys: pa.Array
    key_numbers: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, text_indices: np.ndarray) -> KeyCounts:
        """Count occurrences of each (key, text index) pair. Keys must be integers below 2**48."""
        pairs = keys.astype(np.uint64) << _TEXT_BITS | text_indices.astype(np.uint64)
        pairs.sort()
        pair_starts, counts = find_runs(pairs)
        entries = pairs[pair_starts]
        keys = (entries >> _TEXT_BITS).view(np.int64)
        text_indices = entries.astype(np.uint16)
        key_starts, n_entries = find_runs(keys)
        return cls(
            pa.array(keys[key_starts]),
            lengths_to_segment_ids(n_entries),
            text_indices,
            counts,
        )


KeyCounter = Callable[[pa.Array], Iterable[KeyCounts]]


class CountModel(Protocol):
    """The model interface required by ``score_documents``."""

    counts: DataFrame
    n_broadcast: int
    tally: KeyCounter

    def log_probs(self, keys: DataFrame) -> DataFrame:
        """Given distinct keys, return ``key``, ``log10_prob`` and ``known`` (seen in training)."""


def count_keys(docs: DataFrame, tally: KeyCounter, key_type: str) -> DataFrame:
    """Materialize the total count ``n`` of each ``key``, pre-aggregating before the shuffle."""
    partial_counts = map_partitions(
        select_text_columns(docs).select("text"),
        partial(_count_partition_keys, tally=tally),
        f"key {key_type}, n long",
    )
    totals = partial_counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    return materialize(totals, "counts")


def score_documents(docs: DataFrame, models: Mapping[str, CountModel]) -> DataFrame:
    """Return each row's ``doc_id`` and a struct (``n_keys``, ``n_known``, ``log10_prob``) per model.

    Texts are read once, in full, and never shuffled. Null text is treated as empty. Rows with
    null or duplicate ids are scored independently. Other columns are ignored. Empty input gives
    empty output.
    """
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        list(map(_CommonKeys.of, models.values()))
    )

    def score_common_keys(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *(
            table.score(batch["text"]) for table in lookup_tables.value
        )

    score_fields = ", ".join(
        f"common_{i} struct<n_keys: long, n_known: long, log10_prob: double,"
        f" rare: array<struct<key: {dict(model.counts.dtypes)['key']}, n: long>>>"
        for i, model in enumerate(models.values())
    )
    partial_scores = map_batches(
        select_text_columns(docs), score_common_keys, f"doc_id long, {score_fields}"
    )
    scored = partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )

    score_columns = []
    for i, (name, model) in enumerate(models.items()):
        common_column, rare_column = f"common_{i}", f"rare_{i}"
        rare_scores = _score_rare_keys(
            partial_scores.select("row", inline(f"{common_column}.rare")), model
        )
        scored = scored.withColumn(common_column, col(common_column).dropFields("rare"))
        scored = scored.join(rare_scores.toDF("row", rare_column), "row", "left")
        sum_exprs = (
            f"{common_column}.{field} + nvl({rare_column}.{field}, 0) AS {field}"
            for field in ("n_known", "log10_prob")
        )
        score_columns.append(
            expr(
                f"struct({common_column}.n_keys AS n_keys, {', '.join(sum_exprs)})"
            ).alias(name)
        )
    return scored.select("doc_id", *score_columns)


def _score_rare_keys(rare_counts: DataFrame, model: CountModel) -> DataFrame:
    log_probs = materialize(
        model.log_probs(rare_counts.select("key").distinct()), "log_probs"
    )
    agg_expr = (
        "struct(sum(n * int(known)) AS n_known, sum(n * log10_prob) AS log10_prob)"
    )
    return rare_counts.join(log_probs, "key").groupBy("row").agg(expr(agg_expr))


@dataclass(frozen=True)
class _CommonKeys:
    """Broadcast lookup table of log-probabilities for a model's most frequent keys."""

    tally: KeyCounter
    keys: pa.Array
    log_probs: np.ndarray

    @classmethod
    def of(cls, model: CountModel) -> _CommonKeys:
        """Collect short keys above the lowest count threshold that keeps at most ``n_broadcast``."""
        short_keys = model.counts.where(
            f"octet_length(string(key)) <= {_MAX_COMMON_KEY_LENGTH}"
        )
        count_bucket = floor(4 * log2("n"))
        histogram = sorted(
            short_keys.groupBy(count_bucket).count().collect(), reverse=True
        )
        cumulative_counts = np.cumsum([n_keys for _, n_keys in histogram])
        top_buckets = [
            row[0]
            for row, total in zip(histogram, cumulative_counts)
            if total <= model.n_broadcast
        ]
        table = model.log_probs(
            short_keys.where(count_bucket.isin(top_buckets)).select("key")
        ).toArrow()
        return cls(
            model.tally, table["key"].combine_chunks(), table["log10_prob"].to_numpy()
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial score from common keys, plus its rare keys and their counts."""
        sums, rare_tables = np.zeros((3, len(texts))), []
        for key_counts in self.tally(texts):
            indices = self._index.get_indexer(
                key_counts.keys.to_numpy(zero_copy_only=False)
            )
            log_probs = np.zeros(len(indices))
            log_probs[indices >= 0] = self.log_probs[indices[indices >= 0]]
            is_common = (indices >= 0)[key_counts.key_numbers]
            for total, value in zip(
                sums, (1, is_common, log_probs[key_counts.key_numbers])
            ):
                total += np.bincount(
                    key_counts.texts, key_counts.counts * value, len(texts)
                )
            rare_indices = np.flatnonzero(~is_common)
            rare_keys = key_counts.keys.take(key_counts.key_numbers[rare_indices])
            rare_tables.append(
                pa.table(
                    {
                        "text": key_counts.texts[rare_indices],
                        "key": rare_keys,
                        "n": key_counts.counts[rare_indices],
                    }
                )
            )

        rare_counts = pa.concat_tables(rare_tables).sort_by("text")
        rare_counts_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(rare_counts["text"].to_numpy(), minlength=len(texts))
            ),
            rare_counts.drop_columns("text").to_struct_array().combine_chunks(),
        )
        return pa.StructArray.from_arrays(
            [*sums[:2].astype(np.int64), sums[2], rare_counts_by_text],
            ["n_keys", "n_known", "log10_prob", "rare"],
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys.to_numpy(zero_copy_only=False))


def _count_partition_keys(batches: Batches, tally: KeyCounter) -> Iterator[Columns]:
    buffer: list[pa.Table] = []
    for batch in rebatch_by_size(batches):
        for key_counts in tally(batch["text"]):
            counts = np.bincount(key_counts.key_numbers, key_counts.counts).astype(
                np.int64
            )
            buffer.append(pa.table({"key": key_counts.keys, "n": counts}))
            if sum(table.nbytes for table in buffer) > _MAX_BUFFER_BYTES:
                buffer = [_merge_counts(buffer)]
            if buffer[0].nbytes > _MAX_BUFFER_BYTES // 2:
                yield from _columns(buffer.pop(0))
    if buffer:
        yield from _columns(_merge_counts(buffer))


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    pa.default_memory_pool().release_unused()
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"key": totals["key"], "n": totals["n_sum"]})


def _columns(table: pa.Table) -> Iterator[Columns]:
    return (batch.columns for batch in table.to_batches())
