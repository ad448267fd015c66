"""Compare the Markov chain models with reference results from a direct linear solve."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.models import elimination
from shoptrail.models.markov import compute_page_values, compute_removal_attribution
from shoptrail.operators.navigation import count_page_transitions
from shoptrail.plans.behaviour import page_order_probability
from shoptrail.plans.growth import channel_removal_attribution
from shoptrail.settings import CONFIRMATION_PAGE
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID
from tests.support import (
    Order,
    Session,
    ShopRows,
    assert_rows_equal,
    group,
    collect_rows,
    make_views_from_routes,
    write_shop,
    written_plans,
)

START, WON, LOST = object(), object(), object()


def solve_absorption_probabilities(goal_state, paths, removed_state=None):
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    state_index = {
        state: i
        for i, state in enumerate(
            {goal_state, *(state for path in paths for state in path)}
        )
    }
    matrix = np.eye(len(state_index))
    for (source, target), count in transition_counts.items():
        if source not in (goal_state, removed_state):
            matrix[state_index[source], state_index[target]] -= (
                count / outgoing_counts[source]
            )
    return dict(
        zip(
            state_index,
            np.linalg.solve(
                matrix, np.eye(len(state_index))[state_index[goal_state]]
            ).tolist(),
        )
    )


def brute_force_page_values(source):
    routes = ShopRows(source).routes().values()
    probabilities = solve_absorption_probabilities(
        CONFIRMATION_PAGE, [[*route, LOST] for route in routes]
    )
    return [
        (url, view_count, probabilities[url])
        for url, view_count in Counter(url for route in routes for url in route).items()
    ]


def brute_force_attribution(source):
    shop = ShopRows(source)
    sorted_sessions = sorted(
        shop.sessions, key=lambda session: (session.at, session.id)
    )
    journeys = []
    for visits in group(
        sorted_sessions,
        lambda session: (session.id,) if session.user is None else session.user,
    ).values():
        journey = [START]
        for visit in visits:
            journey.append(visit.channel)
            if visit.id in shop.buyers or visit is visits[-1]:
                journeys.append([*journey, WON if visit.id in shop.buyers else LOST])
                journey = [START]
    baseline_probability = solve_absorption_probabilities(WON, journeys)[START]
    channels = {session.channel for session in shop.sessions}
    removal_effects = {
        channel: 1
        - solve_absorption_probabilities(WON, journeys, channel)[START]
        / baseline_probability
        for channel in channels
    }
    conversions = sum(journey[-1] is WON for journey in journeys)
    return [
        (channel, effect, conversions * effect / sum(removal_effects.values()))
        for channel, effect in removal_effects.items()
    ]


def test_page_values_match_brute_force_on_edge_cases(spark, awkward_shop):
    assert_rows_equal(
        page_order_probability(spark, awkward_shop),
        brute_force_page_values(awkward_shop),
    )


def test_page_values_match_brute_force_on_sample_data(spark, sample_shop):
    assert_rows_equal(
        page_order_probability(spark, sample_shop), brute_force_page_values(sample_shop)
    )


def test_page_values_handle_long_chains_cycles_and_dead_ends(spark, tmp_path):
    chain = [f"/page{i}" for i in range(200)]
    cycle = ["/a", "/b"] * 500 + ["/a"]
    views = make_views_from_routes(
        [*chain, CONFIRMATION_PAGE, "/after"],
        [*cycle, chain[0]],
        cycle,
        ["/x", "/x", "/y", "/x"],
    )
    shop = write_shop(tmp_path, views=views)
    page_values = collect_rows(page_order_probability(spark, shop))
    assert_rows_equal(page_values, brute_force_page_values(shop))
    assert {url for url, _, value in page_values if value == 0} == {
        "/after",
        "/x",
        "/y",
    }


@pytest.mark.usefixtures("as_if_large")
def test_page_values_converge_when_bots_cycle_through_rare_pages(spark, tmp_path):
    cycle = ["/a", "/b", "/c", "/b", "/a", "/c"] * 100
    bot_routes = [[*cycle, page, "/home"] for page in ("/a", "/b", "/c")]
    shop = write_shop(
        tmp_path,
        views=make_views_from_routes(
            *bot_routes, *[["/home", CONFIRMATION_PAGE]] * 700
        ),
    )
    assert_rows_equal(
        page_order_probability(spark, shop), brute_force_page_values(shop)
    )


def test_pages_in_long_converting_crawler_session_have_probability_one(spark):
    url_expr = f"""CASE WHEN id > 150000 THEN concat('/dead', id % 7) WHEN id = 150000 THEN '{CONFIRMATION_PAGE}'
        ELSE concat('/page', pmod(xxhash64(id), 3000)) END"""
    columns = (
        f"id AS {VIEW_ID}",
        f"bigint(id > 150000) AS {SESSION_ID}",
        f"{url_expr} AS pageview_url",
    )
    page_values = collect_rows(
        compute_page_values(
            count_page_transitions(spark.range(150_100).selectExpr(*columns)),
            CONFIRMATION_PAGE,
        )
    )
    assert [value for url, _, value in page_values if url.startswith("/dead")] == [
        0
    ] * 7
    assert [
        value for url, _, value in page_values if not url.startswith("/dead")
    ] == pytest.approx([1] * 3001, abs=1e-9)


def test_page_values_broadcast_only_bounded_hot_page_lists(spark, tmp_path):
    views = make_views_from_routes(
        ["/home", "/a", "/b", "/c", CONFIRMATION_PAGE], ["/home", "/c", "/home"]
    )
    shop = write_shop(tmp_path, views=views)
    with written_plans() as plans:
        assert_rows_equal(
            page_order_probability(spark, shop), brute_force_page_values(shop)
        )
    assert plans and all(
        plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject")
        for plan in plans
    )


def test_page_values_are_empty_without_views(spark, empty_shop):
    assert_rows_equal(page_order_probability(spark, empty_shop), [])


def test_removal_effects_match_brute_force_on_sample_data(spark, sample_shop):
    assert_rows_equal(
        channel_removal_attribution(spark, sample_shop),
        brute_force_attribution(sample_shop),
    )


@pytest.mark.usefixtures("as_if_large")
def test_removal_effects_with_multiple_elimination_passes(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(elimination, "BLOCK_STATES", 5)
    assert_rows_equal(
        channel_removal_attribution(spark, awkward_shop),
        brute_force_attribution(awkward_shop),
    )


def test_removal_effects_on_large_hub_and_spoke_graph(spark):
    """Each journey goes from the hub channel to a unique spoke, returns to the hub and converts."""
    spokes = [f"spoke{i}" for i in range(3000)]
    transitions = [
        (*edge, 1, 0) for spoke in spokes for edge in (("hub", spoke), (spoke, "hub"))
    ]
    transitions.append(("hub", None, 3000, 3000))
    table = pa.table(
        list(zip(*transitions)), ["channel", "next_channel", "moves", "wins"]
    )
    # From the hub, the odds of moving to a given spoke rather than converting are 1 to 3,000.
    spoke_effect = 1 / 3001
    total_effect = 1 + 3000 / 3001
    removal_effects = {"hub": 1.0} | dict.fromkeys(spokes, spoke_effect)
    expected = [
        (channel, effect, 3000 * effect / total_effect)
        for channel, effect in removal_effects.items()
    ]
    assert_rows_equal(
        compute_removal_attribution(spark.createDataFrame(table)), expected
    )


def test_channel_without_path_to_conversion_has_no_removal_effect(spark, tmp_path):
    sessions = [
        Session(1, source="a", user=1),
        Session(2, source="b", user=1),
        Session(3, source="c", user=1),
    ]
    shop = write_shop(tmp_path, sessions=sessions)
    assert_rows_equal(
        channel_removal_attribution(spark, shop),
        [(channel, None, None) for channel in "abc"],
    )
    write_shop(tmp_path, orders=[Order(1, 2)])
    assert sorted(collect_rows(channel_removal_attribution(spark, shop))) == [
        ("a", 1, 0.5),
        ("b", 1, 0.5),
        ("c", 0, 0),
    ]


def test_attribution_is_empty_without_sessions(spark, empty_shop):
    assert_rows_equal(channel_removal_attribution(spark, empty_shop), [])
