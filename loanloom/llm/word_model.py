"""A word unigram model with additive smoothing: the baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from loanloom.llm.arrays import lengths_to_segment_ids
from loanloom.llm.scoring import KeyCounts, count_keys
from loanloom.llm.words import Words

# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = b"\n"


@dataclass(frozen=True)
class WordModel:
    """Unigram counts of a corpus's lowercased words, plus one end token per document."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float
    n_broadcast: int

    @classmethod
    def fit(
        cls, docs: DataFrame, smoothing: float = 0.1, n_broadcast: int = 400_000
    ) -> WordModel:
        """Fit on all rows, treating null text as empty. ``n_broadcast`` only affects performance."""
        counts = count_keys(docs, cls.tally, "binary")
        n_tokens, n_distinct = counts.agg(F.sum("n"), count("n")).first()
        return cls(counts, n_tokens or 0, n_distinct, smoothing, n_broadcast)

    @staticmethod
    def tally(texts: pa.Array) -> Iterator[KeyCounts]:
        """Count the tokens in a batch of texts."""
        words = Words.of(texts)
        end_tokens = pa.repeat(_END_TOKEN, len(texts))
        tokens = pa.concat_arrays(
            [words.words.cast(pa.binary()), end_tokens]
        ).dictionary_encode()
        doc_indices = np.concatenate(
            [lengths_to_segment_ids(words.sizes), np.arange(len(texts))]
        )
        yield replace(
            KeyCounts.of(tokens.indices.to_numpy(), doc_indices), keys=tokens.dictionary
        )

    def log_probs(self, keys: DataFrame) -> DataFrame:
        """Return smoothed log10 probabilities; out-of-vocabulary words share one extra token."""
        total = self.n_tokens + self.smoothing * (self.n_distinct + 1)
        prob = (coalesce("n", lit(0)) + self.smoothing) / total
        return keys.join(self.counts, "key", "left").select(
            "key", log10(prob).alias("log10_prob"), col("n").isNotNull().alias("known")
        )
