"""Tests for one-permutation MinHash fingerprints."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_random_words,
    generate_text,
    get_shingles,
)
from tests.support import get_query_plan, collect_column


def compute_similarities(frame, fingerprinter, pairs):
    fingerprinted = fingerprinter.add(
        frame("a string, b string", pairs).coalesce(2), {"a": "a", "b": "b"}
    )
    return np.array(collect_column(fingerprinted, fingerprinter.likeness("a", "b")))


@pytest.mark.parametrize("n_bits", [1, 4, 16])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(frame, n_bits):
    cases = [(20, 1)] * 150 + [(1500, 75)] * 50
    pairs = [
        (text := generate_text(n, n_words), replace_random_words(text, n, n_edits))
        for n, (n_words, n_edits) in enumerate(cases)
    ]
    shingle_pairs = [(get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in shingle_pairs])
    errors = (
        compute_similarities(frame, Fingerprinter(n_bits=n_bits), pairs) - exact_jaccard
    )
    for group_errors in (errors[:150], errors[150:]):
        assert abs(group_errors.mean()) < 0.02
        assert group_errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(frame):
    pairs = [(f"word {n}", f"other {n}") for n in range(200)] + [
        (None, "word"),
        (None, ""),
    ]
    *unrelated, both_empty = compute_similarities(frame, Fingerprinter(), pairs)
    assert max(unrelated) < 0.1
    assert both_empty == 1


def test_fingerprint_depends_only_on_full_document_text(spark):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    fingerprinted = Fingerprinter().add(docs)
    assert fingerprinted.columns == docs.columns
    assert "Exchange" not in get_query_plan(fingerprinted)

    expected = [
        Fingerprinter().of(pa.array([text], pa.string()))[0]
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    actual = collect_column(fingerprinted, as_hex("fingerprint"))
    assert actual == [
        fingerprint.astype(">i8").tobytes().hex() for fingerprint in expected
    ]
    assert actual[:3] == ["0" * 256] * 3
    assert actual[3] == actual[4] and len(set(actual)) == 8


def test_handles_empty_input_and_rejects_invalid_n_bits(spark):
    assert Fingerprinter().add(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="n_bits"):
        Fingerprinter(n_bits=3)
