"""Count tokens under a unigram vocabulary, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts a
batch's distinct pre-tokens into a trie, computes the forward score once per node, and stores the
token count at each terminal. A document's count is the sum over its pre-tokens' terminals.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loanloom.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from loanloom.llm.tasks import Batches, Columns, map_partitions, rebatch_by_size
from loanloom.llm.words import Words, select_text_columns

# SentencePiece's marker for the start of a word.
WORD_BOUNDARY_MARKER = "▁"

# Larger batches share more prefixes, so the trie needs fewer nodes per byte of text.
_TRIE_TEXT_BYTES = 8 << 20
_FALLBACK_PENALTY = 10.0


def load_unigram_scores(model_file: str) -> dict[str, float]:
    """Load the natural log-probability of each normal piece in a SentencePiece model file.

    BPE models store ranks instead of probabilities, so these are converted using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_prob`` per row, including duplicates.

    A pre-token is a word prefixed with ``WORD_BOUNDARY_MARKER``. It is segmented into the pieces
    with the highest sum of ``scores``, with ties broken by the longer last piece. An
    out-of-vocabulary byte becomes a fallback token less likely than any piece. Texts and words are
    never truncated, and a null or wordless text has no tokens. Other columns are ignored, empty
    input produces empty output, and no shuffle is needed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def count_partition(batches: Batches) -> Iterator[Columns]:
        initial_state = _AutomatonState.empty(vocabulary.value)
        return (
            _count_batch(batch, initial_state)
            for batch in rebatch_by_size(batches, _TRIE_TEXT_BYTES)
        )

    schema = "doc_id long, n_words long, n_tokens long, log_prob double"
    return map_partitions(select_text_columns(docs), count_partition, schema)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored in depth-first order, with the terminal node of each inserted string."""

    labels: np.ndarray
    depths: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> PrefixTrie:
        """Build a trie from distinct, non-empty strings.

        In sorted order, each string adds the bytes after its common prefix with the previous one.
        """
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = get_bytes_and_offsets(strings.take(order))
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (positions >= prev_lengths) | (
            data != data[np.arange(len(data)) - prev_lengths]
        )
        prefix_lengths = np.minimum.reduceat(
            np.where(differs, positions, len(data)), offsets[:-1]
        )

        is_new = positions >= np.repeat(prefix_lengths, lengths)
        terminals = np.empty(len(strings), np.int64)
        terminals[order] = np.cumsum(lengths - prefix_lengths) - 1
        return cls(data[is_new], positions[is_new] + 1, terminals)

    def segment(self, initial_state: _AutomatonState) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count of the best (Viterbi) segmentation at each terminal."""
        n_depths = self.depths.max(initial=0) + 1
        states = [initial_state] * n_depths
        forward = [0.0] * n_depths
        n_tokens = [0] * n_depths
        node_scores, node_tokens = array("d"), array("q")
        for label, depth in zip(self.labels.data, self.depths.data):
            state = states[depth] = states[depth - 1][label]
            best_score, best_start = -math.inf, 0
            for length, score in state.pieces:
                if (total := forward[depth - length] + score) > best_score:
                    best_score, best_start = total, depth - length
            forward[depth], n_tokens[depth] = best_score, n_tokens[best_start] + 1
            node_scores.append(best_score)
            node_tokens.append(n_tokens[depth])
        return (
            np.asarray(node_scores)[self.terminals],
            np.asarray(node_tokens)[self.terminals],
        )


class _AutomatonState(dict):
    """A lazily built Aho-Corasick state that maps the next byte to the next state.

    Each state represents the longest suffix of the input so far that is a prefix of some piece.
    ``pieces`` holds the length and score of every piece that ends here, longest first.
    """

    __slots__ = ("_scores", "_suffixes", "_text", "pieces")

    def __init__(self, text: bytes, scores: dict[bytes, float], states: dict) -> None:
        self._text = text
        self._scores = scores
        self._suffixes = states
        suffixes = (text[start:] for start in range(len(text)))
        self.pieces = [
            (len(suffix), scores[suffix]) for suffix in suffixes if suffix in scores
        ]

    @classmethod
    def empty(cls, vocabulary: Mapping[str, float]) -> _AutomatonState:
        """Build the initial state, used at the root of a trie."""
        fallback = min(vocabulary.values(), default=0.0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {piece.encode(): score for piece, score in vocabulary.items()}
        prefixes = (piece[: i + 1] for piece in scores for i in range(len(piece)))
        return cls(b"", scores, dict.fromkeys(prefixes))

    def __missing__(self, byte: int) -> _AutomatonState:
        text = self._text + bytes([byte])
        while text not in self._suffixes:
            text = text[1:]
        if self._suffixes[text] is None:
            self._suffixes[text] = _AutomatonState(text, self._scores, self._suffixes)
        return self.setdefault(byte, self._suffixes[text])


def _count_batch(batch: pa.RecordBatch, initial_state: _AutomatonState) -> Columns:
    words = Words.of(batch["text"], keep_case=True)
    encoded = words.words.dictionary_encode()
    trie = PrefixTrie.of(
        pc.binary_join_element_wise(WORD_BOUNDARY_MARKER, encoded.dictionary, "")
    )
    log_probs, n_tokens = (
        np.bincount(
            lengths_to_segment_ids(words.sizes),
            terminal_values[encoded.indices.to_numpy()],
            len(batch),
        )
        for terminal_values in trie.segment(initial_state)
    )
    return batch["doc_id"], words.sizes, n_tokens.astype(np.int64), log_probs
