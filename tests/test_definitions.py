"""Tests that each query matches its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shoptrail.catalog import discover_queries, get_reference_sql
from tests.support import assert_matches_sql_definition, planned_as_large

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(
    scope="module",
    params=[
        ("sample_shop", False),
        ("awkward_shop", False),
        ("awkward_shop", True),
        ("empty_shop", False),
    ],
    ids=["sample", "awkward", "awkward_as_large", "empty"],
)
def comparisons(request, spark):
    """Return a completed future per selected query. Comparisons run concurrently as planning dominates on small data."""
    shop_fixture, as_large = request.param
    source = request.getfixturevalue(shop_fixture)
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    sessions = {
        case["name"]: spark.newSession()
        for case in selected_cases
        if case["comparisons"] == request.param
    }

    def compare(name):
        assert_matches_sql_definition(
            QUERIES_WITH_SQL[name](sessions[name], source),
            QUERIES_WITH_SQL[name],
            source,
        )

    with (
        planned_as_large(*sessions.values()) if as_large else nullcontext()
    ), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, name) for name in sessions}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
