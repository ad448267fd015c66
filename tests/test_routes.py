"""Compare top paths and frequent sequences with brute-force reference results."""

from collections import Counter
from fractions import Fraction

import pytest

from shoptrail.operators import routes as route_operators
from shoptrail.operators import skew
from shoptrail.operators.routes import find_frequent_sequences, find_top_paths
from shoptrail.plans.behaviour import frequent_page_sequences, top_session_paths
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop
from tests.support import (
    Order,
    ShopRows,
    assert_matches_sql_definition,
    assert_rows_equal,
    make_views_from_routes,
    write_shop,
)


def mine_sequences_brute_force(source, min_support=Fraction(1, 200)):
    shop = ShopRows(source)
    routes, results, length = shop.routes(), [], 2
    while True:
        session_counts, conversion_counts = Counter(), Counter()
        for session_id, route in routes.items():
            ngrams = {
                tuple(route[start : start + length])
                for start in range(len(route) - length + 1)
            }
            session_counts.update(ngrams)
            conversion_counts.update(ngrams if session_id in shop.buyers else ())
        frequent_ngrams = [
            urls
            for urls, count in session_counts.items()
            if count >= max(2, min_support * len(routes))
        ]
        if not frequent_ngrams:
            return results
        results += [
            (" > ".join(urls), length, session_counts[urls], conversion_counts[urls])
            for urls in frequent_ngrams
        ]
        length += 1


def test_frequent_sequences_match_brute_force_on_sample_data(spark, sample_shop):
    assert_rows_equal(
        frequent_page_sequences(spark, sample_shop),
        mine_sequences_brute_force(sample_shop),
    )


@pytest.mark.usefixtures("as_if_large")
def test_frequent_sequences_match_brute_force_on_edge_cases(spark, awkward_shop):
    assert_rows_equal(
        frequent_page_sequences(spark, awkward_shop),
        mine_sequences_brute_force(awkward_shop),
    )


@pytest.mark.usefixtures("as_if_large")
def test_frequent_sequences_have_no_length_limit(spark, tmp_path):
    long_route = [f"/page{i}" for i in range(40)]
    views = make_views_from_routes(
        long_route,
        [None, *long_route],
        ["/a", "/b"] * 30,
        ["/b", "/a"] * 6,
        ["/a"] * 4,
        ["/a"] * 3,
        [None],
    )
    shop = write_shop(tmp_path, views=views, orders=[Order(1, 0), Order(2, 0)])
    expected = mine_sequences_brute_force(shop)
    assert (" > ".join(long_route), 40, 2, 1) in expected
    assert_rows_equal(frequent_page_sequences(spark, shop), expected)


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    shop = Shop(
        spark,
        write_shop(
            tmp_path,
            views=make_views_from_routes(
                *[["/a", "/b"]] * 7, *[["/b", "/a"]] * 6, *[["/c"]] * 87
            ),
        ),
    )
    assert_rows_equal(
        find_frequent_sequences(shop.views, shop.orders, Fraction(7, 100)),
        [("/a > /b", 2, 7, 0)],
    )


def test_frequent_sequences_are_empty_without_views(spark, empty_shop):
    assert_rows_equal(frequent_page_sequences(spark, empty_shop), [])


@pytest.mark.usefixtures("as_if_large")
def test_top_paths_are_unchanged_with_many_hot_sessions(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    assert_matches_sql_definition(
        top_session_paths(spark, awkward_shop), top_session_paths, awkward_shop
    )


@pytest.mark.usefixtures("as_if_large")
def test_top_paths_preserve_long_paths_and_collapse_reloads(spark, tmp_path):
    long_route = [f"/page{i}" for i in range(30)]
    shop = Shop(
        spark,
        write_shop(
            tmp_path,
            views=make_views_from_routes(
                long_route,
                long_route,
                long_route[1:],
                ["/a"] * 50,
                ["/a"],
                ["/a"],
                ["/b"],
            ),
        ),
    )
    expected = [
        (False, 1, "/a", 3, 3 / 7),
        (False, 2, " > ".join(long_route), 2, 2 / 7),
    ]
    assert_rows_equal(find_top_paths(shop.views, shop.orders, top=2), expected)


@pytest.mark.usefixtures("as_if_large")
def test_long_paths_excluded_by_tie_break_are_not_materialised(
    spark, tmp_path, monkeypatch
):
    common_prefix = [f"/page{i}" for i in range(30)]
    views = make_views_from_routes(
        [*common_prefix, "/z"],
        [*common_prefix, "/a", "/b"],
        [*common_prefix, "/a"],
        ["/a"],
        ["/zebra"],
    )
    shop = Shop(spark, write_shop(tmp_path, views=views))
    original_whole_paths = route_operators._whole_paths
    materialised_session_ids = []

    def spy_whole_paths(top_sessions_df, sections_df):
        materialised_session_ids.extend(
            row[SESSION_ID] for row in top_sessions_df.collect()
        )
        return original_whole_paths(top_sessions_df, sections_df)

    monkeypatch.setattr(route_operators, "SECTION_CHARACTERS", 110)
    monkeypatch.setattr(route_operators, "_whole_paths", spy_whole_paths)
    expected = [
        (False, 1, "/a", 1, 0.2),
        (False, 2, " > ".join([*common_prefix, "/a"]), 1, 0.2),
    ]
    assert_rows_equal(find_top_paths(shop.views, shop.orders, top=2), expected)
    assert sorted(materialised_session_ids) == [2, 3]
