"""Test connected components against a set-based reference implementation."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shoptrail.llm.components import connected_components, union_roots
from shoptrail.sources.staging import Workspace
from tests.llm.corpus import reference_connected_components, table
from tests.support import assert_rows_equal


@pytest.mark.usefixtures("either_size")
def test_matches_reference_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(-50, 50), 100)),
        *((400, leaf) for leaf in range(100, 400)),
        (7, 7),
    ]
    edges += [tuple(rng.choices(range(500, 700), k=2)) for _ in range(150)]
    expected = [
        pair
        for pair in reference_connected_components(range(-50, 700), edges).items()
        if pair[0] != pair[1]
    ]
    with Workspace(spark) as workspace:
        assert_rows_equal(
            connected_components(
                workspace, table(spark, "a long, b long", edges + edges[:5])
            ),
            expected,
        )


def test_self_loops_and_null_endpoints_produce_no_components(spark):
    with Workspace(spark) as workspace:
        assert_rows_equal(
            connected_components(
                workspace, table(spark, "a long, b long", [(1, 1), (None, 2)])
            ),
            [],
        )


def test_incremental_union_matches_reference():
    edges = np.random.default_rng(0).integers(300, size=(220, 2))
    roots = union_roots(union_roots(np.arange(300), *edges[:100].T), *edges[100:].T)
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), edges.tolist()
    )
