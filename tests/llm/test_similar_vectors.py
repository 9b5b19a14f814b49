"""Tests for cover trees, and for near-duplicate vectors against brute-force cosine similarity."""

import numpy as np
import pytest

from loanloom.llm.cover_tree import TOLERANCE, CoverTree, normalize_vectors
from loanloom.llm.similar_vectors import (
    BLOCK_COMPONENTS,
    MAX_VECTORS_PER_CELL,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed, n_vectors, n_dimensions):
    """Generate vectors around four cluster centres, with noise ranging from zero to large."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(4, n_dimensions))
    noise = rng.normal(size=(n_vectors, n_dimensions))
    noise *= rng.choice([0, 1e-12, 0.1, 0.3, 5], (n_vectors, 1))
    return centres[rng.integers(4, size=n_vectors)] + noise


def cosine_adjacency_matrix(left, right, cosine=0.93):
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / norm_products >= cosine


@pytest.mark.parametrize("n_dimensions", [1, 3, 64])
@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.999])
def test_traversal_finds_each_similar_pair_once(n_dimensions, cosine):
    left = make_clustered_vectors(1, 700, n_dimensions)
    right = make_clustered_vectors(2, 300, n_dimensions)
    pair_counts = np.zeros((len(left), len(right)), int)
    for rows, columns in CoverTree.build(left).pairs_with(
        CoverTree.build(right), cosine
    ):
        np.add.at(pair_counts, (rows, columns), 1)
    assert np.array_equal(pair_counts, cosine_adjacency_matrix(left, right, cosine))


def test_cover_tree_satisfies_nesting_separation_and_radius_invariants():
    tree = CoverTree.build(make_clustered_vectors(3, 1000, 3))
    points = normalize_vectors(tree.vectors)[tree.centres]
    n_separation_checks = 0
    for node in np.flatnonzero(tree.n_children):
        children = tree.first_children[node] + np.arange(tree.n_children[node])
        assert tree.centres[children[0]] == tree.centres[node]
        assert tree.radii[children].max() <= tree.radii[node] / 2 + TOLERANCE
        if tree.n_children[children].any():
            distances = np.linalg.norm(
                points[children, None] - points[children], axis=2
            )
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radii[node] / 2 - TOLERANCE
            )
            n_separation_checks += 1
    assert n_separation_checks > 10


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {MAX_VECTORS_PER_CELL.setting: 40},
        {MAX_VECTORS_PER_CELL.setting: 40, BLOCK_COMPONENTS.setting: 400},
    ],
    ids=["one_cell", "one_tile", "many_tiles"],
)
def test_edges_and_components_match_brute_force(spark, frame, limits):
    vectors = make_clustered_vectors(4, 400, 6)
    labels = np.minimum(np.arange(400) % 5, 1)
    embeddings = frame(
        EMBEDDINGS_SCHEMA, list(zip(range(400), vectors.tolist(), labels.tolist()))
    )
    adjacency = (
        cosine_adjacency_matrix(vectors, vectors)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    edges = [(a, b) for a, b in np.argwhere(adjacency).tolist() if a < b]
    component_ids = reference_connected_components(edges)
    first_ids = {}
    for n in range(400):
        first_ids.setdefault((labels[n], *vectors[n]), n)
    with settings(spark, limits):
        assert collect_sorted_rows(find_similar_pairs(embeddings)) == list(
            filter(set(first_ids.values()).issuperset, edges)
        )
        assert collect_sorted_rows(find_near_duplicate_vectors(embeddings)) == [
            (
                n,
                adjacency[n].sum(),
                component_ids.get(n, n),
                component_ids.get(n, n) == n,
            )
            for n in range(400)
        ]


def test_handles_edge_case_vectors(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ] * 2
    rows = [(20 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (40, [1.0, 0.0], None),
        (41, [1.0, 0.0], None),
        (42, [1.0, 0.0], 1),
        (43, [1.0], 0),
    ]
    singletons = [(None, 0, None, True), *((n, 0, n, True) for n, _, _ in rows)]
    rows += [(None, [1.0, 0.0], 0), (51, [1e300, 0.0], 0), (50, [1e-300, 0.0], 0)]
    rows += [(52, [1.0, 0.1], 0), (52, [1.0, 0.1], 0)]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(frame(EMBEDDINGS_SCHEMA, rows))
        )
    )
    assert actual == [*singletons, *((n, 3, 50, n == 50) for n in (50, 51, 52, 52))]


def test_handles_empty_input(frame):
    assert find_near_duplicate_vectors(frame(EMBEDDINGS_SCHEMA, [])).isEmpty()
