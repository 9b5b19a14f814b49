"""Tests for Odd Sketches, and for near-duplicate detection against a brute-force reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.near_duplicates import (
    BLOCK_SKETCHES,
    BLOCK_TEXT_BYTES,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from loanloom.llm.odd_sketch import OddSketcher
from loanloom.llm.spanning import find_spanning_edges
from loanloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_random_words,
    generate_text,
    get_shingles,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

SMALL_BLOCKS = {BLOCK_SKETCHES.setting: 6, BLOCK_TEXT_BYTES.setting: 20_000}


def brute_force_deduplicate(rows, config):
    shingle_sets = [(doc_id, get_shingles(text, config.width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 100 * (overlap := len(left & right))
        >= config.percent * (len(left) + len(right) - overlap)
    ]
    component_ids = reference_connected_components(edges)
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def make_near_duplicate_groups():
    """Build duplicates, variants above and below the threshold, and a chain with dissimilar ends."""
    base_text, chain_text = generate_text(100, 200), generate_text(101, 150)
    rows = [(100 + n, base_text) for n in range(20)]
    rows += [(200 + n, replace_random_words(base_text, n, n % 9)) for n in range(60)]
    rows += [
        (300 - n, chain_text := replace_random_words(chain_text, n, 2))
        for n in range(30)
    ]
    return [*rows, *((400 + n, generate_text(400 + n, 30)) for n in range(20))]


@pytest.mark.parametrize(
    ("likeness", "limits"),
    [(SimilarityConfig(3, 85), {}), (SimilarityConfig(), SMALL_BLOCKS)],
)
def test_components_match_brute_force(spark, likeness, limits):
    rows = [
        *make_near_duplicate_groups(),
        *EDGE_CASE_DOCUMENTS,
        (9, replace_random_words(EDGE_CASE_DOCUMENTS[7][1], 0, 500)),
    ]
    with settings(spark, limits):
        actual = find_near_duplicates(make_documents(spark, rows), likeness)
    assert_same_rows(actual.collect(), brute_force_deduplicate(rows, likeness))


def test_threshold_is_exact_and_rows_sharing_an_id_form_one_document(
    spark, large_table_ways
):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    rows = [(1, make_numbered_text("a", 102)), (2, make_numbered_text("a", 87))]
    rows += [(3, make_numbered_text("b", 102)), (4, make_numbered_text("b", 86))]
    rows += [(5, "left"), (6, "right"), (7, "left"), (7, "RIGHT"), (7, None)]
    actual = find_near_duplicates(make_documents(spark, rows), SimilarityConfig(3, 85))
    component_ids = dict(collect_sorted_rows(actual, "doc_id", "component_id"))
    assert component_ids == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5}


def test_large_near_duplicate_group_yields_few_edges(frame):
    rows = [
        (0, n, 1, replace_random_words(generate_text(0, 200), n, 1)) for n in range(600)
    ]
    members = frame("group long, id long, weight long, payload string", rows)
    edges = find_spanning_edges(
        members, SimilarityConfig().match_texts, block_weight=25
    ).collect()
    assert len(edges) < 2 * len(rows)
    assert reference_connected_components(edges) == dict.fromkeys(range(600), 0)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (None, text),
    ]
    docs = make_documents(
        spark, [*rows, (7, None), (8, None), (9, generate_text(2, 100))]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("n_edits", "most_error"), [(2, 0.015), (12, 0.035)])
def test_odd_sketches_are_most_precise_for_high_similarities(n_edits, most_error):
    sketcher = OddSketcher(0.85)
    originals = [generate_text(n, 500) for n in range(200)]
    variants = [
        replace_random_words(text, n, n_edits) for n, text in enumerate(originals)
    ]
    left, right = (
        sketcher.samples(Words.of(pa.array(texts)).shingle_hashes(3))
        for texts in (originals, variants)
    )
    shingle_pairs = [
        (get_shingles(a, 3), get_shingles(b, 3)) for a, b in zip(originals, variants)
    ]
    exact_jaccard = np.array([len(a & b) / len(a | b) for a, b in shingle_pairs])
    sketches = sketcher.sketches(left), sketcher.sketches(right)
    assert (
        np.sqrt(np.mean((sketcher.similarity(*sketches) - exact_jaccard) ** 2))
        < most_error
    )
    assert (sketcher.bands(left) == sketcher.bands(right)).any(axis=1).all()
    assert sketcher.may_match(*sketches).all()
    assert not sketcher.may_match(sketches[0][1:], sketches[1][:-1]).any()
