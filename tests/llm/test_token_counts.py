"""Tests for unigram token counting with a shared trie."""

import math

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from loanloom.llm.queries import PIECE_FILE, tokenizer_file
from loanloom.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    PrefixTrie,
    count_tokens,
    load_unigram_scores,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


@given(st.lists(st.text("abé", min_size=1, max_size=6), unique=True, max_size=30))
def test_trie_has_one_node_per_prefix(words):
    trie = PrefixTrie.of(pa.array(words, pa.string()))
    prefix = b""
    prefixes = []
    for label, depth in zip(trie.labels, trie.depths):
        prefixes.append(prefix := prefix[: depth - 1] + bytes([label]))
    encoded = [word.encode() for word in words]
    assert prefixes == sorted(
        {word[: n + 1] for word in encoded for n in range(len(word))}
    )
    assert [prefixes[node] for node in trie.terminals] == encoded


def test_counts_match_reference_tokenizer(spark):
    scores = load_unigram_scores(tokenizer_file(PIECE_FILE))
    assert math.fsum(map(math.exp, scores.values())) == pytest.approx(1)
    min_score = min(scores.values())
    fallbacks = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    model = Unigram([*fallbacks, *scores.items()], 0, True)

    def get_expected_row(doc_id, text):
        words = [word.decode() for word in (text or "").encode().split()]
        return (
            doc_id,
            len(words),
            sum(len(model.tokenize(WORD_BOUNDARY_MARKER + word)) for word in words),
        )

    token_counts = count_tokens(make_documents(spark, EDGE_CASE_DOCUMENTS), scores)
    assert_same_rows(
        token_counts.drop("log_prob").collect(),
        [get_expected_row(*row) for row in EDGE_CASE_DOCUMENTS],
    )
    assert "Exchange" not in get_query_plan(token_counts)


def test_segmentation_maximizes_total_score_and_breaks_ties_by_longer_piece(spark):
    scores = {
        "▁": -1,
        "▁a": -1,
        "▁ab": -9,
        "bc": -1,
        "c": -1,
        "d": -2,
        "e": -2,
        "de": -4,
    }
    docs = make_documents(spark, [(1, "abc"), (2, "de de"), (3, "é"), (4, None)])
    token_counts = collect_sorted_rows(count_tokens(docs, scores))
    assert token_counts == [
        (1, 1, 2, -2.0),
        (2, 2, 4, -10.0),
        (3, 1, 3, -39.0),
        (4, 0, 0, 0.0),
    ]
    assert count_tokens(make_documents(spark, []), scores).isEmpty()
