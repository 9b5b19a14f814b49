"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two texts share cancel in the
XOR of their sketches, so its population count depends only on the few samples that differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanloom.llm.arrays import lengths_to_offsets, splitmix64
from loanloom.llm.words import RaggedArray


@dataclass(frozen=True)
class OddSketcher:
    """Builds sketches tuned to find sets with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, the false negative rate is at most ``miss`` for LSH banding
    and ``miss / 100`` for the sketch filter. Both rates fall steeply above the threshold.
    """

    threshold: float
    n_samples: int = 256
    n_bits: int = 512
    miss: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_bits % 64:
            raise ValueError(
                "threshold must lie in (0, 1], and n_bits be a multiple of 64"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width that satisfies ``miss``, which minimizes false positives."""
        widths = np.arange(1, self.n_samples + 1)
        false_negative_rates = (1 - self.threshold**widths) ** (
            self.n_samples // widths
        )
        return int(widths[false_negative_rates <= self.miss].max(initial=1))

    @cached_property
    def most_odd_bits(self) -> int:
        """The maximum accepted XOR popcount, derived from its distribution at the threshold."""
        popcounts = np.arange(self.n_bits + 1)

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            clear_probs = pmf * popcounts / self.n_bits
            return np.roll(clear_probs, -1) + np.roll(pmf - clear_probs, 1)

        pmf = (popcounts == 0).astype(float)
        for _ in range(self.n_samples):
            pmf = self.threshold * pmf + (1 - self.threshold) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss / 100))

    def samples(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each text's MinHash signature, using zero as the minimum for empty texts."""
        has_shingles = shingles.sizes > 0
        values = shingles.values.astype(np.uint32) | 1
        starts = lengths_to_offsets(shingles.sizes)[:-1]
        min_hashes = np.zeros((self.n_samples, len(has_shingles)), np.uint32)
        hash_buffer = np.empty_like(values)
        starts = starts[has_shingles]
        for row, multiplier in zip(min_hashes, self._salts.astype(np.uint32) | 1):
            row[has_shingles] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=hash_buffer), starts
            )
        return splitmix64(np.ascontiguousarray(min_hashes.T) + self._salts)

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each text's LSH bucket keys, one per band."""
        n_bands = self.n_samples // self.band_width
        banded = signatures[:, : n_bands * self.band_width].reshape(
            -1, n_bands, self.band_width
        )
        return banded.sum(axis=2).view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each text's odd sketch: the sample count parity per bit, packed as uint64."""
        bit_indices = (signatures % self.n_bits).astype(np.int64)
        bit_indices += self.n_bits * np.arange(len(signatures))[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=self.n_bits * len(signatures))
            & 1
        )
        return (
            np.packbits(parity.astype(bool))
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of sketches."""
        return self._estimate(np.bitwise_count(left ^ right).sum(axis=1))

    def may_match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check if each estimate is high enough that the true similarity may meet the threshold."""
        return self.similarity(left, right) >= self._estimate(self.most_odd_bits + 0.5)

    def _estimate(self, popcount: np.ndarray | float) -> np.ndarray:
        parity_bias = np.maximum(1 - 2 * popcount / self.n_bits, np.finfo(float).tiny)
        return np.maximum(
            0, 1 + self.n_bits / (4 * self.n_samples) * np.log(parity_bias)
        )

    @cached_property
    def _salts(self) -> np.ndarray:
        return splitmix64(np.arange(self.n_samples))
