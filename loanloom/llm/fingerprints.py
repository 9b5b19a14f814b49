"""Document fingerprints using densified, b-bit, one-permutation MinHash.

Each shingle is hashed once and binned by that hash (Li, Owen and Zhang, 2012). An empty bin copies
the first non-empty bin in its own random probe sequence (Shrivastava, 2017).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    zip_with,
)

from loanloom.llm.arrays import to_list_array, lengths_to_segment_ids, splitmix64
from loanloom.llm.tasks import prepare_workers, rebatch_by_size
from loanloom.llm.words import RaggedArray, Words

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Builds ``n_bins * n_bits``-bit fingerprints from shingles of ``width`` lowercased words."""

    width: int = 5
    n_bins: int = 256
    n_bits: int = 4

    def __post_init__(self) -> None:
        if self.n_bits not in (1, 2, 4, 8, 16, 32) or self.n_bins * self.n_bits % 64:
            raise ValueError(
                "n_bits must be a power of two below 64, and bins fill whole words"
            )

    def add(
        self, docs: DataFrame, columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add fingerprint columns as arrays of 64-bit words, without a shuffle.

        ``columns`` maps output names to text columns (default: ``fingerprint`` from ``text``).
        Existing columns with an output name are replaced; all others are preserved. A fingerprint
        depends only on the full text, so identical texts and duplicate rows get the same one. Null
        texts and texts without words get all zeros. A text shorter than ``width`` words is treated
        as a single shingle.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf("array<long>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_size([pa.record_batch([texts], ["text"])])
            return to_list_array(
                np.concatenate([self.of(batch["text"]) for batch in batches])
            )

        columns = columns or {"fingerprint": "text"}
        return docs.withColumns(
            {
                name: fingerprint(docs[text_column].cast("string"))
                for name, text_column in columns.items()
            }
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, from two fingerprints.

        The estimate is corrected for random collisions in the low bits of different bin minima.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.n_bits))

        def count_differing_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.n_bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(
                diff_bits if self.n_bits == 1 else diff_bits.bitwiseAND(low_bit_mask)
            )

        diff_counts = zip_with(left, right, count_differing_bins)
        n_differing = aggregate(diff_counts, lit(0), lambda acc, n: acc + n)
        return greatest(
            1 - n_differing / (self.n_bins * (1 - 2.0**-self.n_bits)), lit(0.0)
        )

    def of(self, texts: pa.Array) -> np.ndarray:
        """Compute each text's fingerprint as a row of bit-packed bins."""
        shingles = Words.of(texts).shingle_hashes(self.width)
        bins = self._densified(self._bin_minima(shingles))
        # Rehash with a per-bin salt so that copied values collide independently in each bin.
        low_bits = splitmix64(bins + self._bin_salts) % (1 << self.n_bits)
        low_bits[shingles.sizes == 0] = 0
        shifts = np.arange(0, 64, self.n_bits, dtype=np.uint64)
        return (
            (low_bits.reshape(len(texts), -1, len(shifts)) << shifts)
            .sum(axis=2)
            .view(np.int64)
        )

    def _bin_minima(self, shingles: RaggedArray) -> np.ndarray:
        minima = np.full(len(shingles.sizes) * self.n_bins, _EMPTY)
        values, bins = np.divmod(shingles.values, self.n_bins)
        np.minimum.at(
            minima,
            lengths_to_segment_ids(shingles.sizes) * self.n_bins + bins.astype(int),
            values,
        )
        return minima.reshape(-1, self.n_bins)

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        is_filled = minima != _EMPTY
        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for probe_bins in self._paths:
            if not len(rows):
                break
            found = is_filled[rows, probe_bins[bins]]
            minima[rows[found], bins[found]] = minima[
                rows[found], probe_bins[bins[found]]
            ]
            rows, bins = rows[~found], bins[~found]
        return minima

    @cached_property
    def _bin_salts(self) -> np.ndarray:
        return splitmix64(np.arange(self.n_bins))

    @cached_property
    def _paths(self) -> np.ndarray:
        """Probe sequences, indexed by attempt and bin. No sequence probes the same bin twice."""
        return np.argsort(
            splitmix64(np.arange(self.n_bins**2)).reshape(self.n_bins, -1), axis=0
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda x: lpad(F.hex(x), 16, "0")), "")
    )
