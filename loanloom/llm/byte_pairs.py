"""Batch tokenization with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from loanloom.llm.arrays import to_binary_array, get_bytes_and_offsets

# Regex used by the byte-level pre-tokenizer to split text before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes stored as their own code point in a vocabulary file; the rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# Lookup table of the UTF-8 leading bytes of Unicode whitespace characters.
_MAY_START_SPACE = np.isin(
    np.arange(256), [9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True, eq=False)
class BytePairTokenizer:
    """BPE tokenizer that matches ``tokenizers`` ids but treats special tokens as ordinary text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        """Load a plain byte-level BPE ``tokenizers`` JSON file. Ids must follow merge order."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")

        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        special_ids = {token["id"] for token in config["added_tokens"]}
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): rank
                for token, rank in model["vocab"].items()
                if rank not in special_ids
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text, treating null as empty.

        A space that precedes a word always starts a new token, so texts are split at those
        boundaries and each distinct chunk is encoded only once.
        """
        data, offsets = get_bytes_and_offsets(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        distinct_chunk_tokens = [
            self._merger.encode_ordinary(chunk.decode(errors="replace"))
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded = pa.array(distinct_chunk_tokens, pa.large_list(pa.uint32())).take(
            chunks.indices
        )
        token_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return encoded.flatten().to_numpy(), np.diff(token_offsets)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
