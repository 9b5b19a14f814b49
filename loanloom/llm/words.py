"""Word tokenization and shingling for batches of texts.

Words are delimited by ASCII whitespace (space and control characters 9 to 13). Null text is
treated as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.llm.arrays import (
    get_bytes_and_offsets,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric sequences, stored as flattened values and a size per text."""

    values: np.ndarray
    sizes: np.ndarray

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each text."""
        sorted_values = self.values.copy()
        offsets = lengths_to_offsets(self.sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            sorted_values[start:end].sort()
        is_first = np.ones(len(sorted_values), dtype=bool)
        is_first[1:] = sorted_values[1:] != sorted_values[:-1]
        is_first[offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(
            sorted_values[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
        )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as flattened words and a word count per text."""

    words: pa.Array
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, keep_case: bool = False) -> Words:
        """Tokenize texts, lowercasing ASCII letters unless ``keep_case`` is set."""
        tokens = split_words(texts if keep_case else pc.ascii_lower(texts))
        return cls(
            tokens.flatten(),
            tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        data, offsets = get_bytes_and_offsets(self.words)
        lengths = np.diff(offsets)
        n_chunks = (lengths + 7) // 8
        remaining_bytes = np.repeat(lengths, n_chunks) - 8 * concat_ranges(0, n_chunks)
        chunks = sliding_uint64(data)[
            np.repeat(offsets[1:], n_chunks) - remaining_bytes
        ]
        chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        chunk_hashes = splitmix64(
            splitmix64(chunks) + remaining_bytes.astype(np.uint64)
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])

    def shingle_hashes(self, width: int) -> RaggedArray:
        """Hash each shingle of ``width`` words; a shorter, non-empty text yields one shingle."""
        padded, starts, sizes = self._windows(self.hashes(), width)
        n_windows = len(padded) - width + 1
        combined = padded[:n_windows]
        for step in range(1, width):
            combined = combined * _HASH_MULTIPLIER + padded[step : step + n_windows]
        return RaggedArray(splitmix64(combined[starts]), sizes)

    def shingle_codes(self, width: int, scopes: np.ndarray) -> RaggedArray:
        """Assign a dense, collision-free integer code to each distinct (scope, shingle) pair."""
        word_codes = (
            self.words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        padded, starts, sizes = self._windows(word_codes, width)
        codes = np.repeat(scopes, sizes)
        for step in range(width):
            codes = pd.factorize(codes * (len(word_codes) + 1) + padded[starts + step])[
                0
            ]
        return RaggedArray(codes, sizes)

    def _windows(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return values zero-padded after each text, shingle offsets and shingle counts per text."""
        offsets = lengths_to_offsets(self.sizes + width)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], self.sizes)] = values
        sizes = np.maximum(self.sizes - width + 1, self.sizes > 0)
        return padded, concat_ranges(offsets[:-1], sizes), sizes
