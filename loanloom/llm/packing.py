"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from loanloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from loanloom.llm.byte_pairs import BytePairTokenizer
from loanloom.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from loanloom.llm.words import select_text_columns

_PIECES_SCHEMA = (
    "doc_id long, row_key long, start long, length long, doc_tokens long, ids binary"
)

# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 4 << 20
# Max duplicates of a row forced into separate sequences. Without a cap, padding is unbounded.
_DUPLICATE_SPREAD = 32


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree.

    A leaf is set if some window has exactly that remaining capacity, and an internal node is set
    if any leaf below it is, so the best-fit lookup takes logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.n_opened = 0
        self._n_leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._just_used: list[tuple[int, int]] = []

    def place(self, length: int, apart: bool = False) -> tuple[int, int]:
        """Assign a piece to the best-fit window, or a new one, and return (window id, offset).

        A piece and any consecutive pieces placed after it with ``apart`` get distinct windows.
        """
        while self._just_used and not apart:
            window_id, remaining = self._just_used.pop()
            self._with_room[remaining].append(window_id)
            self._update(remaining)
        remaining = self._least_room(length)
        if remaining is None:
            window_id = self.n_opened
            remaining = self.capacity
            self.n_opened += 1
        else:
            window_id = self._with_room[remaining].pop()
            self._update(remaining)
        if remaining > length:
            self._just_used.append((window_id, remaining - length))
        return window_id, self.capacity - remaining

    def _least_room(self, length: int) -> int | None:
        node = self._n_leaves + length
        while not self._occupied[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._n_leaves

    def _update(self, remaining: int) -> None:
        node = self._n_leaves + remaining
        self._occupied[node] = bool(self._with_room[remaining])
        while node := node >> 1:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    eos_id: int = 0,
    shard_documents: int = 16_384,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``window`` tokens.

    ``eos_id`` is appended to every document, so null or empty text yields only that token.
    Documents are split only when longer than a window, into full windows and one remainder. Each
    piece has ``doc_id``, ``row_key``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian
    uint32), ``sequence_id`` and ``offset``. Rows with null or duplicate ids are also packed, and
    are distinguished by ``row_key``. Other columns are ignored. Empty input gives empty output.

    Pieces are hash-partitioned into shards of about ``shard_documents`` remainders. Each task
    streams one shard by descending length, breaking ties by hash, and tracks only the remaining
    capacity of its windows. Duplicate rows land in the same shard, where up to 32 of them are
    assigned to separate sequences.

    The result is deterministic across clusters unless an id has more rows than a shard. In that
    case keys are salted with the input partition id, so row keys and placements depend on the
    input partitioning, but the pieces themselves do not.
    """
    if window < 1 or shard_documents < 1:
        raise ValueError("window and shard_documents must be positive")
    texts = select_text_columns(docs)
    id_counts = texts.groupBy("doc_id").count()
    n_rows, max_rows_per_id = (
        id_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    salt = [spark_partition_id()] if max_rows_per_id > shard_documents else []
    keyed_texts = texts.withColumn("row_key", xxhash64("doc_id", "text", *salt))

    tokenizer = docs.sparkSession.sparkContext.broadcast(
        BytePairTokenizer.load(tokenizer_file)
    )
    pieces = map_partitions(
        keyed_texts,
        lambda batches: _tokenize_and_split(batches, tokenizer.value, window, eos_id),
        _PIECES_SCHEMA,
    )

    n_shards = max(1, math.ceil(n_rows / shard_documents))
    shard_id = pmod(xxhash64("row_key", "start"), lit(n_shards)).cast("int")
    sharded_pieces = pieces.withColumn("shard", shard_id).repartitionById(
        n_shards, "shard"
    )
    sorted_pieces = sharded_pieces.sortWithinPartitions(
        desc("length"), "row_key", "start"
    )
    pack_shard = partial(_pack_shard, window=window, n_shards=n_shards)
    return map_partitions(
        sorted_pieces, pack_shard, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``window``, plus piece doc ids and lengths."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: BytePairTokenizer, window: int, eos_id: int
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, _ENCODE_BATCH_BYTES):
        row_keys = batch["row_key"].to_numpy()
        token_ids, doc_tokens = tokenizer.encode(batch["text"])
        token_ids = np.insert(token_ids, lengths_to_offsets(doc_tokens)[1:], eos_id)
        doc_tokens = doc_tokens + 1

        n_pieces = -(-doc_tokens // window)
        row_indices = lengths_to_segment_ids(n_pieces)
        starts = window * concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[row_indices] - starts, window)
        token_bytes = to_binary_array(token_ids.astype("<u4", copy=False), lengths)
        yield batch["doc_id"].take(row_indices), row_keys[
            row_indices
        ], starts, lengths, doc_tokens[row_indices], token_bytes


def _pack_shard(batches: Batches, window: int, n_shards: int) -> Iterator[Columns]:
    """Pack one sorted shard. Duplicate pieces are adjacent and get consecutive row keys."""
    windows = OpenWindows(window)
    prev_key = None
    duplicate_index = 0
    for batch in rebatch_by_size(batches):
        doc_ids, row_keys, starts, lengths, doc_tokens, token_bytes, shard_ids = (
            batch.columns
        )
        placements = []
        for *piece_key, length in zip(
            row_keys.to_pylist(), starts.to_pylist(), lengths.to_pylist()
        ):
            duplicate_index = duplicate_index + 1 if piece_key == prev_key else 0
            prev_key = piece_key
            placements.append(
                (
                    duplicate_index,
                    *windows.place(
                        length, apart=duplicate_index % _DUPLICATE_SPREAD > 0
                    ),
                )
            )
        duplicate_indices, window_ids, offsets = np.array(placements).T
        row_keys = row_keys.to_numpy() + duplicate_indices
        sequence_ids = window_ids * n_shards + shard_ids.to_numpy()
        yield doc_ids, row_keys, starts, lengths, doc_tokens, token_bytes, sequence_ids, offsets
