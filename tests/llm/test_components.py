"""Tests for connected components."""

import random

import pytest

from loanloom.llm.components import MAX_EDGES_PER_TASK, connected_components
from tests.llm.corpus import reference_connected_components
from tests.support import settings


@pytest.mark.parametrize("task_links", [MAX_EDGES_PER_TASK.default, 20])
def test_handles_chains_stars_and_duplicate_edges(spark, frame, task_links):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(-50, 100)]
    star = [(900, n) for n in range(800, 900)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(400, 600)) for _ in range(200)
    ]
    edges = [*chain, *star, *star, *random_edges]
    with settings(spark, {MAX_EDGES_PER_TASK.setting: task_links}):
        actual = connected_components(
            frame("a long, b long", [*edges, (7000, 7000), (None, 1)])
        )
    assert sorted(map(tuple, actual.collect())) == sorted(
        reference_connected_components(edges).items()
    )


def test_handles_empty_input(frame):
    assert connected_components(frame("a long, b long", [])).isEmpty()
