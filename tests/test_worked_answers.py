"""Tests against small hand-computed results, with rows on both sides of each threshold."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoptrail.jobs.cleaning import clean_clickstream
from shoptrail.plans import behaviour, experiments, funnels, growth
from shoptrail.settings import CONFIRMATION_PAGE
from shoptrail.streaming.orders import stream_session_conversions
from shoptrail.streaming.pageviews import stream_activity_spells, stream_feed_dedup
from tests.support import (
    NOON,
    Order,
    Session,
    View,
    assert_rows_equal,
    make_views_from_routes,
    write_shop,
)

ONE_MICROSECOND = timedelta(microseconds=1)
MONEY_TYPE = "decimal(22,2)"


def after(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected_types, expected, **tables):
        result = query(spark, write_shop(tmp_path, **tables))
        assert [dtype for _, dtype in result.dtypes] == expected_types.split()
        assert_rows_equal(result, expected)

    return assert_query_result


def test_cart_is_recovered_by_later_session_within_168_hours(expect):
    return_times = {1: after(hours=168), 2: after(hours=168) + ONE_MICROSECOND, 3: NOON}
    expect(
        behaviour.abandoned_carts,
        "bigint bigint timestamp_ntz string bigint decimal(12,2)",
        [
            (1, 1, NOON, "billing", 101, 50),
            (2, 2, NOON, "shipping", None, None),
            (3, 3, NOON, "cart", None, None),
        ],
        sessions=[
            session
            for user_id, ts in return_times.items()
            for session in (
                Session(user_id, user=user_id),
                Session(-user_id, ts, user=user_id),
            )
        ],
        views=make_views_from_routes(
            [], ["/billing-2", "/cart"], ["/cart", "/shipping"], ["/cart"]
        ),
        orders=[Order(100 + user_id, -user_id) for user_id in return_times]
        + [Order(200, -1, price=Decimal(9))],
    )


def test_attribution_looks_back_thirty_days_and_excludes_timestamp_ties(expect):
    touch_times = {
        "too old": after(days=-30) - ONE_MICROSECOND,
        "first": after(days=-30),
        "mid": NOON - ONE_MICROSECOND,
        "tie": NOON,
        "own": NOON,
    }
    expect(
        growth.order_touch_attribution,
        f"string {MONEY_TYPE} {MONEY_TYPE} double",
        [("first", 90, 0, 30), ("mid", 0, 0, 30), ("own", 0, 90, 30)],
        sessions=[
            Session(session_id, ts, source, user=1)
            for session_id, (source, ts) in enumerate(touch_times.items())
        ],
        orders=[Order(1, 4, price=Decimal(90))],
    )


def make_burst_and_long_session_pageviews():
    """Build pageviews where sessions 1 and 3 just exceed a threshold, 2 and 4 equal it, and 5 exceeds it by under a second."""
    view_times = {
        1: [after(seconds=30)] * 19 + [after(seconds=90) - ONE_MICROSECOND],
        2: [after(seconds=30)] * 19 + [after(seconds=90)],
        3: [NOON, after(seconds=86_401)],
        4: [NOON, after(seconds=86_400)],
        5: [NOON, after(seconds=86_400) + ONE_MICROSECOND],
    }
    return [
        View(100 * session_id + i, session_id, ts, f"/{i}")
        for session_id in view_times
        for i, ts in enumerate(view_times[session_id])
    ]


def test_suspicious_sessions_have_twenty_views_in_sixty_seconds_or_last_over_a_day(
    expect,
):
    expected = [(1, 20, 20, 59, 20 / 46), (3, 2, 1, 86_401, 2 / 46)]
    expect(
        behaviour.suspect_sessions,
        "bigint bigint bigint bigint double",
        expected,
        views=make_burst_and_long_session_pageviews(),
    )


def test_bot_detection_uses_microsecond_precision_and_exempts_sessions_with_orders(
    expect,
):
    july = date(2012, 7, 1)
    expect(
        clean_clickstream,
        f"string date string bigint bigint bigint {MONEY_TYPE}",
        [
            ("website_sessions", july, "robot", 2, 1, 5, None),
            ("website_sessions", july, "kept", 3, 2, 4, None),
            ("website_pageviews", july, "robot", 22, 100, 501, None),
            ("website_pageviews", july, "kept", 24, 200, 401, None),
            ("web_orders", july, "kept", 1, 1, 1, 50),
            ("web_orders", july, "repeat", 1, 2, 2, 50),
            ("web_orders", july, "no_session", 2, 3, 4, 100),
        ],
        sessions=map(Session, range(1, 6)),
        views=make_burst_and_long_session_pageviews(),
        orders=[Order(1, 3), Order(2, 3), Order(3, 9), Order(4, 9)],
    )


def test_dwell_times_include_zero_through_1800_seconds(expect):
    view_times = [
        NOON,
        NOON,
        after(seconds=10),
        after(seconds=1811) - ONE_MICROSECOND,
        after(seconds=3612) - ONE_MICROSECOND,
    ]
    views = [View(-i, 1, ts) for i, ts in enumerate(view_times)]
    expected = [("/home", 3, 1810 / 3, 10, 1800)]
    expect(
        behaviour.page_dwell_times,
        "string bigint double bigint bigint",
        expected,
        views=views,
    )


def test_page_transitions_skip_null_urls_and_include_exits(expect):
    expected = [
        ("/a", "/a", 2, 1, 0.5),
        ("/a", "/b", 1, 1, 0.25),
        ("/a", None, 1, 1, 0.25),
        ("/b", None, 1, 1, 1),
    ]
    views = make_views_from_routes(["/a", "/a", None, "/a", "/b"], ["/a"])
    expect(
        behaviour.page_transitions,
        "string string bigint bigint double",
        expected,
        views=views,
    )


def test_funnel_step_counts_only_after_previous_step(expect):
    expect(
        funnels.ordered_funnel,
        "string int bigint bigint",
        [
            ("desktop", 1, 2, 1),
            ("desktop", 2, 1, 1),
            *(("desktop", step, 0, 0) for step in range(3, 8)),
        ],
        sessions=map(Session, range(3)),
        views=make_views_from_routes(
            ["/lander-1", "/other", "/products", "/cart"],
            ["/products", "/home"],
            ["/products"],
        ),
    )


def make_ab_test_rows():
    """Build eight sessions per billing test arm, with two and six conversions, plus one after the test window."""
    last_valid_ts = datetime(2012, 11, 11) - ONE_MICROSECOND
    return {
        "sessions": [
            Session(session_id, last_valid_ts + ONE_MICROSECOND * (session_id == 16))
            for session_id in range(17)
        ],
        "views": make_views_from_routes(
            *[["/home", "/billing", "/billing-2"]] * 8, *[["/billing-2"]] * 9
        ),
        "orders": [Order(session_id, session_id) for session_id in range(6, 14)]
        + [Order(99, 6)],
    }


def test_ab_significance_of_25_vs_75_percent_conversion(expect):
    expected = [
        ("billing", 8, 8, 0.25, 0.75, 2, True),
        ("landing", 0, 0, None, None, None, False),
    ]
    expected_types = "string bigint bigint double double double boolean"
    expect(
        experiments.split_test_significance,
        expected_types,
        expected,
        **make_ab_test_rows(),
    )


def test_ab_balance_counts_sessions_exposed_to_both_variants(expect):
    expected = [("billing", "desktop", 8, 8, 8, 0, False)]
    expected_types = "string string bigint bigint bigint double boolean"
    expect(
        experiments.split_test_balance, expected_types, expected, **make_ab_test_rows()
    )


def test_monthly_growth_is_null_when_comparison_month_has_no_sessions(expect):
    session_times = [datetime(2011, 7, 1)] + [datetime(2012, 6, 1)] * 2 + [NOON] * 3
    expect(
        growth.monthly_growth,
        f"date bigint bigint {MONEY_TYPE} double double double {MONEY_TYPE}",
        [
            (date(2011, 7, 1), 1, 0, 0, None, None, None, 0),
            (date(2012, 6, 1), 2, 1, 50, None, None, None, 50),
            (date(2012, 7, 1), 3, 2, 100, 0.5, 1, 2, 150),
        ],
        sessions=[Session(*id_and_ts) for id_and_ts in enumerate(session_times)],
        orders=[Order(1, 1), Order(2, 3), Order(3, 3)],
    )


def test_rolling_rates_cover_7_and_28_calendar_days(expect):
    expected_rates = {
        0: (1, 1),
        6: (1 / 2, 1 / 2),
        7: (0, 1 / 3),
        27: (0, 1 / 4),
        28: (0, 0),
    }
    expect(
        growth.rolling_conversion_rate,
        "string date bigint bigint double double",
        [
            ("gsearch", after(days=day).date(), 1, day == 0, *expected_rates[day])
            for day in expected_rates
        ],
        sessions=[Session(day, after(days=day)) for day in expected_rates],
        orders=[Order(1, 0)],
    )


def test_cohort_uses_first_session_channel(expect):
    expect(
        growth.visitor_cohorts,
        f"date string int bigint bigint double {MONEY_TYPE}",
        [
            (date(2012, 7, 1), "a", 0, 2, 2, 1, 0),
            (date(2012, 7, 1), "a", 6, 2, 1, 0.5, 50),
        ],
        sessions=[
            Session(1, NOON, "a", user=1),
            Session(2, NOON, "b", user=1),
            Session(3, NOON, "a", user=2),
        ]
        + [Session(4, datetime(2013, 1, 1), "b", user=2), Session(5)],
        orders=[Order(1, 4)],
    )


def test_revenue_bridge_decomposes_change_into_effects(expect):
    june_sessions = [
        Session(session_id, datetime(2012, 6, 30)) for session_id in (1, 2)
    ]
    expect(
        growth.revenue_growth_bridge,
        f"date string string {MONEY_TYPE} double double double double double",
        [
            (date(2012, 7, 1), "gsearch", "desktop", 70, 50, -25, 25, 20, 0),
            (date(2012, 7, 1), "gsearch", None, 50, 0, 0, 0, 0, 50),
        ],
        sessions=[
            *june_sessions,
            Session(3),
            Session(4),
            Session(5),
            Session(6, device=None),
            Session(7, datetime(2012, 9, 1)),
        ],
        orders=[Order(1, 1), Order(2, 3), Order(3, 4, price=Decimal(70)), Order(4, 6)],
    )


def test_funnel_opportunity_uses_overall_revenue_per_session_passing_step(expect):
    desktop_rows = [
        ("gsearch", "desktop", step, 1, 1, 0.5 if step == 1 else 1, 0, 0)
        for step in range(1, 7)
    ]
    expect(
        funnels.funnel_opportunities,
        "string string int bigint bigint double double double",
        [*desktop_rows, ("gsearch", "mobile", 1, 1, 0, 0.5, 0.5, 25)],
        sessions=[Session(0, device="mobile"), Session(1), Session(2)],
        views=make_views_from_routes(["/home"]),
        orders=[Order(1, 1)],
    )


def test_order_matches_session_within_one_hour(expect):
    order_times = {
        1: after(hours=1),
        2: after(hours=1) + ONE_MICROSECOND,
        3: NOON - ONE_MICROSECOND,
    }
    expect(
        stream_session_conversions,
        "bigint timestamp_ntz string bigint decimal(12,2) bigint",
        [
            (1, NOON, "gsearch", 1, 50, 3600),
            *((session_id, NOON, "gsearch", None, None, None) for session_id in (2, 3)),
        ],
        sessions=map(Session, order_times),
        orders=[
            Order(session_id, session_id, at=ts)
            for session_id, ts in order_times.items()
        ],
    )


def test_activity_window_allows_thirty_minute_gap(expect):
    resumed_at = after(minutes=60) + ONE_MICROSECOND
    expect(
        stream_activity_spells,
        "bigint timestamp_ntz timestamp_ntz bigint boolean",
        [(1, NOON, after(minutes=30), 2, False), (1, resumed_at, resumed_at, 1, True)],
        views=[
            View(1, 1),
            View(2, 1, after(minutes=30)),
            View(3, 1, resumed_at, CONFIRMATION_PAGE),
        ],
    )


def test_delivery_is_flagged_late_after_one_hour(expect):
    on_time = (1, 1, NOON, None, after(hours=1))
    late = (2, 1, NOON, "/a", after(hours=1) + ONE_MICROSECOND)
    expect(
        stream_feed_dedup,
        "bigint bigint timestamp_ntz string timestamp_ntz bigint boolean",
        [(*on_time, 2, False), (*late, 1, True)],
        feed=[
            on_time,
            (1, 1, NOON, "/retry", after(days=1)),
            late,
            (2, None, NOON, "/a", NOON),
        ],
    )
