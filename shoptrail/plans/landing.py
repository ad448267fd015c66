"""Landing-page test queries: the analysis table, phase summaries and incremental value.

All queries are limited to sessions in the test's segment before the study's cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from shoptrail.functions.dates import week_keys
from shoptrail.operators import landing_pages
from shoptrail.operators.sessions import (
    in_scope,
    join_session_orders,
    build_week_calendar,
    with_landing_page,
    with_order_totals,
)
from shoptrail.operators.split_tests import with_arms
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import stage


def _get_segment_sessions(shop: Shop, study: Study) -> DataFrame:
    return shop.sessions.filter(in_scope(study.cutoff, study.landing_test.segment))


def _arms(shop: Shop, study: Study) -> DataFrame:
    return with_order_totals(
        with_arms(_get_segment_sessions(shop, study), shop.views, study.landing_test),
        shop.orders,
    )


def landing_variant_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return each session's first pageview, flagged as the home page or the new landing page."""
    shop = Shop(spark, source)
    session_landings = with_landing_page(_get_segment_sessions(shop, study), shop.views)
    return landing_pages.with_variant_flags(
        session_landings, study.landing_test
    ).select(
        SESSION_ID,
        col("first_pageview_id").alias("first_pageview_id_seen"),
        col("first_page_seen").alias("pageview_url"),
        "home_session",
        "lander_session",
    )


def week_first_date(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the earliest date per week number, for all sessions and for main-source sessions before the cutoff."""
    created_at = col("created_at")
    in_report_scope = in_scope(study.cutoff, study.main_source)
    sessions_by_week = Shop(spark, source).sessions.groupBy(*week_keys())
    return sessions_by_week.agg(
        to_date(F.min(created_at)).alias("first_day_of_week"),
        to_date(F.min(when(in_report_scope, created_at))).alias("week_start_date"),
    )


def landing_test_sessions(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Build the test's analysis table: sessions and orders with their week, phase and landing variant.

    Stages the result as ``landing_test_sessions``.
    """
    shop = Shop(spark, source)
    calendar = build_week_calendar(
        shop.sessions.filter(in_scope(study.cutoff, study.main_source)),
        "week_start_date",
    )
    records = join_session_orders(
        with_landing_page(_get_segment_sessions(shop, study), shop.views), shop.orders
    )
    return stage(
        landing_pages.label_landing_records(records, calendar, study.landing_test),
        "landing_test_sessions",
    )


def landing_test_phases(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return conversion and revenue before, during and after the landing-page test."""
    shop = Shop(spark, source)
    session_totals = with_order_totals(_get_segment_sessions(shop, study), shop.orders)
    return landing_pages.phase_summary(session_totals, study.landing_test)


def relative_lift(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the relative change in conversion rate and revenue per session from pre-test to post-test."""
    return landing_pages.relative_lift(landing_test_phases(spark, source, study))


def landing_test_incremental_value(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Estimate the incremental orders and revenue from the new landing page since its test."""
    return landing_pages.estimate_incremental_value(
        _arms(Shop(spark, source), study), study.landing_test
    )


def weekly_landing_split(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the weekly traffic split between the home page and the new landing page, with their conversion rates."""
    return landing_pages.compute_weekly_traffic_split(_arms(Shop(spark, source), study))
