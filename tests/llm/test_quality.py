"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.quality import KnnClassifier, term_vectors
from loanloom.plans.sizing import local_frame
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic text with every word deliberately corrupted."""
    return " ".join(f"{word}$$$" for word in generate_text(seed, 50).split())


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_corrupted_text(n) if n % 3 == 0 else generate_text(n, 50))
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(59)] + [
        (1, 1),
        (59, None),
        (None, 0),
        (99, 0),
    ]
    docs = make_documents(spark, [*rows, rows[1], (None, "unnamed")])
    return docs, with_conflicting_columns(local_frame(spark, labels, LABELS_SCHEMA))


@pytest.fixture(scope="module")
def model(examples):
    return KnnClassifier.fit(*examples, n_neighbours=25, n_dimensions=8)


def test_fit_uses_one_example_per_labelled_id_up_to_max_examples(examples, model):
    assert len(model.labels) == 59
    assert len(KnnClassifier.fit(*examples, max_examples=10).labels) == 10


def test_scores_match_cosine_weighted_knn_vote(spark, model):
    rows = [
        (n, f"{generate_text(n, 10 * n)} {generate_corrupted_text(n)}")
        for n in range(6)
    ]
    scores = dict(
        collect_sorted_rows(model.score(make_documents(spark, rows)), "doc_id", "score")
    )
    for doc_id, text in rows:
        vector = term_vectors(pa.array([text]))[0].astype(float) @ model.projection
        cosines = model.examples @ vector / np.linalg.norm(vector)
        weights, labels = zip(*sorted(zip(cosines, model.labels))[-25:])
        assert scores[doc_id] == pytest.approx(
            np.average(labels, weights=weights), abs=1e-6
        )


def test_vote_includes_all_ties_for_kth_neighbour(spark, frame):
    docs = make_documents(spark, [(n, "the same words") for n in range(4)])
    labels = frame(LABELS_SCHEMA, [(0, 1), (1, 1), (2, 1), (3, 0)])
    scored = KnnClassifier.fit(docs, labels, n_neighbours=1).score(docs)
    assert (
        collect_sorted_rows(scored, "score", "predicted")
        == [(pytest.approx(0.75), 1)] * 4
    )


def test_scores_all_edge_case_rows_without_a_shuffle(spark, model):
    scored = model.score(make_documents(spark, EDGE_CASE_DOCUMENTS))
    scores = collect_sorted_rows(scored, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) == len(set(scores)) + 1
    assert scores[2:5] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert all(0 <= score <= 1 for _, score in scores)
    assert "Exchange" not in get_query_plan(scored)


def test_filtering_keeps_clean_rows_with_all_columns(spark, model):
    docs = make_documents(
        spark,
        [
            (1, generate_text(70, 80)),
            (2, generate_corrupted_text(71)),
            (None, generate_text(72, 40)),
            (4, None),
        ],
    )
    filtered = model.keep_good(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "score") == [
        (None, "clash"),
        (1, "clash"),
    ]


def test_model_without_examples_accepts_all_non_empty_texts(spark, frame):
    empty_docs = make_documents(spark, [])
    empty_model = KnnClassifier.fit(empty_docs, frame(LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        empty_model.score(make_documents(spark, [(1, "a"), (2, "")]))
    ) == [(1, 1.0, 1), (2, 0.0, 0)]
    assert empty_model.score(empty_docs).isEmpty()
