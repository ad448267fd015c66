"""Billing-page test queries: the analysis table, and revenue per billing view by week, phase and month.

All queries are limited to sessions and billing views before the study's cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import billing_pages
from shoptrail.operators.sessions import (
    in_scope,
    build_week_calendar,
    with_order_totals,
)
from shoptrail.operators.split_tests import with_arms
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import stage


def _stage_billing_views(shop: Shop, study: Study) -> DataFrame:
    return stage(
        billing_pages.billing_views(shop.views, study.cutoff, study.billing_test),
        "billing_views",
    )


def _stage_test_sessions(shop: Shop, study: Study) -> DataFrame:
    sessions = shop.sessions.filter(in_scope(study.cutoff))
    records = billing_pages.build_billing_records(
        sessions, shop.orders, _stage_billing_views(shop, study), study.billing_test
    )
    return stage(records, "billing_test_sessions")


def _stage_record_counts(shop: Shop, study: Study) -> DataFrame:
    session_totals = with_order_totals(
        shop.sessions.filter(in_scope(study.cutoff)), shop.orders
    )
    record_counts = billing_pages.with_billing_totals(
        session_totals, _stage_billing_views(shop, study), study.billing_test
    )
    return stage(record_counts, "billing_record_tallies")


def billing_exposures(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return all views of either billing page, including repeat views."""
    return _stage_billing_views(Shop(spark, source), study).select(
        "pageview_url", SESSION_ID
    )


def billing_test_sessions(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Build the test's analysis table: one row per session, order and billing view, with revenue by variant.

    Stages the views as ``billing_views`` and the result as ``billing_test_sessions``.
    """
    return _stage_test_sessions(Shop(spark, source), study)


def weekly_billing_revenue(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
    null_safe_total: bool = False,
) -> DataFrame:
    """Return weekly revenue per billing view, per variant and pooled, ordered by week.

    Stages ``billing_views``, ``billing_week_calendar`` and the records at two grains:
    ``billing_record_tallies`` holds the per-session aggregates that the report reads, and
    ``billing_test_sessions`` holds the detail rows for drill-down.
    """
    shop = Shop(spark, source)
    _stage_test_sessions(shop, study)
    calendar = stage(
        build_week_calendar(shop.sessions, "first_day_of_week", by_year),
        "billing_week_calendar",
    )
    return billing_pages.weekly_revenue(
        _stage_record_counts(shop, study), calendar, by_year, null_safe_total
    )


def billing_test_phases(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return revenue per billing view before and after the start of the billing test."""
    return billing_pages.phase_revenue(
        _stage_record_counts(Shop(spark, source), study), study.billing_test
    )


def monthly_billing_sessions(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Return monthly view counts for each billing page variant."""
    return billing_pages.monthly_records(
        _stage_record_counts(Shop(spark, source), study), by_year
    )


def billing_test_monthly_impact(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the test's lift in revenue per billing view, and its total impact in the month before the cutoff."""
    return billing_pages.monthly_impact(
        _stage_record_counts(Shop(spark, source), study),
        study.billing_test,
        study.cutoff,
    )


def reconcile_report_counts(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Measure by month how much multiple orders and repeat billing views inflate the board report's counts and revenue."""
    return billing_pages.reconcile_monthly_totals(
        _stage_record_counts(Shop(spark, source), study)
    )


def weekly_billing_session_value(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return revenue per billing session by year and week, counting each session once."""
    shop = Shop(spark, source)
    session_arms = with_arms(
        shop.sessions.filter(in_scope(study.cutoff)),
        _stage_billing_views(shop, study),
        study.billing_test,
    )
    return billing_pages.weekly_session_value(
        with_order_totals(session_arms, shop.orders)
    )
