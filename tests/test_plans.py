"""Tests for the physical plan properties that determine report scalability."""

import re
from datetime import datetime
from itertools import product

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.jobs.board import daily_tallies
from shoptrail.operators import skew
from shoptrail.settings import STUDY
from shoptrail.sources.bucketing import bucket_sessions
from shoptrail.sources.schemas import BASE_TABLES
from shoptrail.sources.shop import Shop
from tests.golden_shop import EXPECTED_RESULTS
from tests.support import (
    Order,
    Session,
    assert_matches_sql_definition,
    assert_rows_equal,
    write_shop,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, golden_shop, capsys):
    def explain(name, source=golden_shop):
        discover_queries()[name](spark, source).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_board_reports_avoid_python_udfs_non_equi_joins_and_expand(plan_of, name):
    assert not re.search("Python|CartesianProduct|NestedLoop|Expand", plan_of(name))


def test_trend_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("monthly_source_trend")
    assert (
        "LessThan(created_at,2012-11-27T00:00)" in plan
        and "EqualTo(utm_source,gsearch)" in plan
    )
    assert (
        "struct<website_session_id:bigint,created_at:timestamp_ntz,utm_source:string>"
        in plan
    )


def test_billing_report_shuffles_each_table_once(plan_of):
    plan = plan_of("monthly_billing_sessions")
    assert "In(pageview_url, [/billing,/billing-2])" in plan
    assert extract_shuffle_keys(plan)[:-1] == ["website_session_id"] * 3


def test_bucketed_sessions_are_not_shuffled(spark, golden_shop, plan_of, tmp_path):
    bucketed_source = bucket_sessions(
        Shop(spark, golden_shop), "bucketed_shop", str(tmp_path), buckets=4
    )
    assert (
        extract_shuffle_keys(plan_of("monthly_billing_sessions", bucketed_source))[:-1]
        == ["website_session_id"] * 2
    )
    assert_rows_equal(
        discover_queries()["monthly_billing_sessions"](spark, bucketed_source),
        EXPECTED_RESULTS["monthly_billing_sessions"],
    )


def test_funnel_aggregates_views_by_session_before_joining(plan_of):
    assert extract_shuffle_keys(plan_of("funnel_step_counts")) == [
        "website_session_id"
    ] * 3 + ["first_page_seen"]


def count_table_scans(df):
    """Count the plan's scans of sessions, views and orders, excluding session ID range lookups."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan")
    )
    scanned_tables = [
        scan.relation().location().rootPaths().head().getName() for scan in scans
    ]
    return [scanned_tables.count(f"{table.name}.parquet") for table in BASE_TABLES]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("split_test_significance", [1, 1, 1]),
        ("split_test_balance", [1, 1, 0]),
        ("funnel_step_counts", [1, 1, 1]),
        ("funnel_opportunities", [1, 1, 1]),
        ("page_dwell_times", [0, 1, 0]),
    ],
)
def test_each_table_is_scanned_once_without_hot_keys(
    spark, golden_shop, monkeypatch, name, expected
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    assert count_table_scans(discover_queries()[name](spark, golden_shop)) == expected


@pytest.mark.parametrize(
    "name, expected",
    [("page_dwell_times", 2), ("ordered_funnel", 0), ("funnel_step_flags", 0)],
)
def test_pageview_rescan_count_with_hot_keys(spark, awkward_shop, name, expected):
    assert (
        count_table_scans(discover_queries()[name](spark, awkward_shop))[1] == expected
    )


def test_board_job_scans_each_table_once(spark, golden_shop):
    assert count_table_scans(
        daily_tallies(*Shop(spark, golden_shop).base_tables(), STUDY)
    ) == [1, 1, 1]


def test_cube_does_not_shuffle_by_user_after_rollup(plan_of):
    assert not [
        keys
        for keys in extract_shuffle_keys(plan_of("traffic_cube"))
        if "user_id" in keys and "rolled_up" in keys
    ]


def test_cube_counts_distinct_users_across_cells_without_per_user_subtotals(
    spark, plan_of, tmp_path
):
    dimension_combinations = product(
        ("gsearch", "", None), (None, *map(str, range(40))), ("mobile", None)
    )
    bot_visits = [(*cell, None, 0) for cell in dimension_combinations]
    cross_device_visits = [
        ("gsearch", "brand", device, None, user_id)
        for user_id in (1, 2, None)
        for device in ("mobile", None, None)
    ]
    visits = [*bot_visits, *cross_device_visits, ("bsearch", None, None, None, None)]
    sessions = [
        Session(session_id, datetime(2012, 1 + session_id % 3, 1), *visit)
        for session_id, visit in enumerate(visits)
    ]
    shop = write_shop(
        tmp_path,
        sessions=sessions,
        orders=[Order(1, 0), Order(2, 0), Order(3, len(bot_visits))],
    )
    cube_query = discover_queries()["traffic_cube"]
    assert_matches_sql_definition(cube_query(spark, shop), cube_query, shop)
    user_grouping_keys = re.findall(
        r"Keys \[\d+\]: .*user_id.*", plan_of("traffic_cube", shop)
    )
    assert user_grouping_keys and not [
        keys for keys in user_grouping_keys if "rolled_up" in keys
    ]


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_referrer_hosts")
