"""Tests for the board reports against hand-computed results, and for the job that persists them."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.jobs.board import board_report_run
from shoptrail.plans import billing, funnels, landing, lookups, traffic
from shoptrail.settings import (
    ALL_TRAFFIC,
    GSEARCH_NONBRAND,
    LANDING_TEST,
    STUDY,
    FunnelStep,
)
from shoptrail.sources.schemas import InvalidInputError
from tests.golden_shop import EXPECTED_RESULTS, build_golden_rows
from tests.support import (
    Order,
    Session,
    View,
    assert_rows_equal,
    collect_rows,
    list_table_versions,
    write_shop,
)

_ = None

SORTED_REPORTS = ("landing_test_phases", "weekly_billing_revenue")


def get_row_by_key(df, key):
    return next(row for row in collect_rows(df) if row[0] == key)


def write_extended_golden_shop(tmp_path, **extra_rows):
    return write_shop(
        tmp_path,
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in build_golden_rows().items()
        },
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_golden_results(spark, golden_shop, name):
    assert_rows_equal(
        discover_queries()[name](spark, golden_shop),
        EXPECTED_RESULTS[name],
        ordered=name in SORTED_REPORTS,
    )


def test_landing_and_billing_experiment_metrics(spark, golden_shop):
    assert_rows_equal(
        landing.landing_test_incremental_value(spark, golden_shop),
        [(1, 2, 0, 0.5, 3, 100, 1.5, 150)],
    )
    assert_rows_equal(
        billing.billing_test_monthly_impact(spark, golden_shop),
        [(15, 75, 60, 2, 1, 120, 60)],
    )
    expected_lifts = [
        ("cvr_rate_in_percentage", 50, 50, 0),
        ("avg_revenue_per_session", 25, 50, 1),
    ]
    assert_rows_equal(landing.relative_lift(spark, golden_shop), expected_lifts)


def test_second_order_increases_session_count_in_pivot_but_not_trend(spark, tmp_path):
    shop = write_extended_golden_shop(
        tmp_path, orders=[Order(99, 1, 1, Decimal(10), Decimal(4))]
    )
    assert get_row_by_key(traffic.monthly_source_trend(spark, shop), 3)[:5] == (
        3,
        2,
        2,
        2,
        60,
    )
    assert get_row_by_key(traffic.monthly_campaign_pivot(spark, shop), 3) == (
        3,
        2,
        0,
        3,
        0,
    )


def test_second_billing_view_double_counts_revenue(spark, tmp_path):
    shop = write_extended_golden_shop(
        tmp_path, views=[View(408, 4, datetime(2012, 6, 19), "/billing")]
    )
    assert (
        get_row_by_key(billing.billing_test_phases(spark, shop), "before_test")[1]
        == 210 / 4
    )
    assert get_row_by_key(billing.monthly_billing_sessions(spark, shop), 6) == (
        6,
        2,
        0,
        2,
    )


def test_landing_page_is_selected_by_view_id_not_timestamp(spark, tmp_path):
    rows = build_golden_rows()
    rows["views"] = [
        view._replace(at=view.at + timedelta(hours=view.id == 401))
        for view in rows["views"]
    ]
    assert_rows_equal(
        funnels.funnel_step_counts(spark, write_shop(tmp_path, **rows)),
        EXPECTED_RESULTS["funnel_step_counts"],
    )


def test_referrer_matching_both_search_engines_counts_for_both(spark, tmp_path):
    shop = write_extended_golden_shop(
        tmp_path,
        sessions=[
            Session(17, source=None, referrer="https://gsearch.example/?q=bsearch")
        ],
    )
    assert get_row_by_key(traffic.monthly_channel_mix(spark, shop), 7) == (
        7,
        5,
        2,
        0,
        0,
        0,
        0,
    )


def test_aggregates_across_years_unless_by_year_is_set(spark, tmp_path):
    shop = write_extended_golden_shop(
        tmp_path, sessions=[Session(17, datetime(2011, 11, 7))]
    )
    assert get_row_by_key(traffic.monthly_conversion_rate(spark, shop), 11) == (
        11,
        4,
        2,
        50,
    )
    assert get_row_by_key(
        traffic.monthly_conversion_rate(spark, shop, by_year=True), 2011
    ) == (2011, 11, 1, 0, 0)
    assert get_row_by_key(billing.weekly_billing_revenue(spark, shop), 45) == (
        45,
        date(2011, 11, 7),
        _,
        50,
        _,
    )
    weeks_of_2012 = [
        (2012, *week) for week in EXPECTED_RESULTS["weekly_billing_revenue"]
    ]
    by_year_df = billing.weekly_billing_revenue(spark, shop, by_year=True)
    assert_rows_equal(
        by_year_df,
        [(2011, 45, date(2011, 11, 7), _, _, _), *weeks_of_2012],
        ordered=True,
    )


def test_null_safe_total_includes_variant_without_orders(spark, golden_shop):
    assert get_row_by_key(
        billing.weekly_billing_revenue(spark, golden_shop, null_safe_total=True), 45
    )[2:] == (_, 50, 25)


def test_funnel_by_session_ignores_repeated_views(spark, golden_shop):
    by_session_df = funnels.funnel_step_counts(spark, golden_shop, unit="session")
    assert get_row_by_key(by_session_df, "/home") == ("/home", 3, 2, 2, 1, 1, 1, 1)


def test_session_order_detail_filters_by_cutoff_and_segment(spark, golden_shop):
    assert (
        traffic.session_order_detail(spark, golden_shop, segment=ALL_TRAFFIC).count()
        == 15
    )
    early_cutoff_study = replace(STUDY, cutoff=date(2012, 6, 19))
    assert (
        traffic.session_order_detail(
            spark, golden_shop, early_cutoff_study, segment=GSEARCH_NONBRAND
        ).count()
        == 2
    )


def test_week_and_phase_lookups_are_sorted(spark, awkward_shop):
    weeks = [
        row[0] for row in collect_rows(lookups.sessions_by_week(spark, awkward_shop))
    ]
    assert weeks == sorted(weeks)
    phases = [
        row[0] for row in collect_rows(lookups.sessions_by_phase(spark, awkward_shop))
    ]
    assert phases == ["during_test", "before_test", "after_test"]


@pytest.mark.parametrize(
    "name, staged_rows",
    [
        ("monthly_campaign_pivot", {"campaign_flags": 10}),
        ("monthly_device_pivot", {"device_flags": 8}),
        (
            "monthly_channel_mix",
            {"referrer_flags": 3, "source_flags": 15, "channel_flags": 15},
        ),
        (
            "funnel_step_counts",
            {
                "funnel_first_views": 5,
                "funnel_landing_pages": 5,
                "funnel_step_flags": 20,
            },
        ),
        ("funnel_step_flags", {"funnel_step_flags": 20}),
        ("landing_test_sessions", {"landing_test_sessions": 8}),
        (
            "weekly_billing_revenue",
            {
                "billing_views": 7,
                "billing_week_calendar": 11,
                "billing_test_sessions": 15,
            },
        ),
    ],
)
def test_staging_views_are_queryable(spark, golden_shop, name, staged_rows):
    session = spark.newSession()
    discover_queries()[name](session, golden_shop)
    assert {view: session.table(view).count() for view in staged_rows} == staged_rows


def test_job_returns_all_metrics_and_recomputes_only_when_study_changes(
    spark, golden_shop, tmp_path
):
    metrics = collect_rows(board_report_run(spark, golden_shop, str(tmp_path)))
    assert len(metrics) == len({metric[:4] for metric in metrics}) == 261
    assert ("monthly_source_trend", 4, _, "total_revenue", _) in metrics
    assert ("monthly_campaign_trend", 9, "brand", "number_of_orders", 1) in metrics
    assert ("funnel_step_counts", _, _, "total_cart_pageviews", 0) in metrics
    assert ("weekly_billing_revenue", 37, _, "revenue_per_billing_total", 65) in metrics

    published_versions = list_table_versions(tmp_path)
    assert_rows_equal(board_report_run(spark, golden_shop, str(tmp_path)), metrics)
    assert list_table_versions(tmp_path) == published_versions

    extended_study = replace(
        STUDY, landing_test=replace(LANDING_TEST, last_day=date(2012, 9, 30))
    )
    recomputed_metrics = collect_rows(
        board_report_run(spark, golden_shop, str(tmp_path), extended_study)
    )
    assert (
        "landing_test_phases",
        _,
        "during_test",
        "sessions_total",
        5,
    ) in recomputed_metrics


def test_job_groups_by_year_and_supports_custom_devices_and_funnel(spark, tmp_path):
    shop = write_extended_golden_shop(
        tmp_path, sessions=[Session(17, datetime(2011, 11, 7), device="watch")]
    )
    study = replace(
        STUDY,
        devices=("watch",),
        funnel=(FunnelStep("basket", ("/cart",), "basket_views"), STUDY.funnel[-1]),
    )
    metrics = collect_rows(board_report_run(spark, shop, study=study, by_year=True))
    assert ("monthly_conversion_rate", 2012, 11, _, "number_of_sessions", 3) in metrics
    assert ("monthly_device_pivot", 2011, 11, _, "watch_sessions", 1) in metrics
    assert ("funnel_step_counts", _, _, "/home", "basket_views", 1) in metrics
    assert traffic.monthly_device_pivot(spark, shop, study).columns == [
        "month_nr",
        "watch_sessions",
        "watch_orders",
    ]


def test_job_fails_on_schema_mismatch_before_writing(spark, tmp_path):
    shop = write_shop(tmp_path / "shop")
    invalid_schema = (
        spark.read.parquet(f"{shop}/web_orders.parquet")
        .schema.toDDL()
        .replace("DECIMAL(12,2)", "DOUBLE")
    )
    spark.createDataFrame([], invalid_schema).write.parquet(
        f"{shop}/web_orders.parquet", mode="overwrite"
    )
    with pytest.raises(InvalidInputError, match="price_usd must be decimal"):
        board_report_run(spark, shop, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()
