"""Landing page and conversion funnel queries.

The funnel window covers sessions from all traffic sources, from the start of the landing-page test
through 00:00 on its last day. All pageviews of those sessions are included, regardless of timestamp.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import funnels, landing_pages
from shoptrail.operators.sessions import (
    with_channel_and_order_totals,
    in_scope,
    prefilter_by_sessions,
    with_landing_page,
    with_order_totals,
)
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.sizes import fits_broadcast_threshold
from shoptrail.sources.staging import materialize, stage


def _get_funnel_window_sessions(shop: Shop, study: Study) -> DataFrame:
    return shop.sessions.filter(funnels.in_funnel_window(study.landing_test))


def _stage_step_flags(shop: Shop, views: DataFrame, study: Study) -> DataFrame:
    records = funnels.build_flagged_records(
        _get_funnel_window_sessions(shop, study),
        views,
        shop.orders,
        study.landing_test_funnel,
    )
    return stage(records, "funnel_step_flags")


def _stage_landing_totals(shop: Shop, study: Study) -> DataFrame:
    session_step_counts = funnels.with_step_view_counts(
        _get_funnel_window_sessions(shop, study), shop.views, study.landing_test_funnel
    )
    return with_order_totals(
        stage(session_step_counts, "funnel_landing_pages"), shop.orders
    )


def landing_page(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the minimum pageview id and its URL for each session in the funnel window."""
    shop = Shop(spark, source)
    session_landings = with_landing_page(
        _get_funnel_window_sessions(shop, study), shop.views
    )
    return session_landings.select(
        SESSION_ID, "first_pageview_id", col("first_page_seen").alias("pageview_url")
    )


def first_pageview(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the minimum pageview id for each session in the funnel window, or null if it has no pageviews."""
    return landing_page(spark, source, study).drop("pageview_url")


def funnel_step_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return every session, order and pageview in the funnel window with its landing page and step flags.

    Stages the result as ``funnel_step_flags``. The window's pageviews are read three times (for landing pages,
    hot-key detection and the output rows), so a table too large to broadcast is prefiltered and materialized once.
    """
    shop = Shop(spark, source)
    views = shop.views.drop("created_at")
    if not fits_broadcast_threshold(shop.views):
        views = materialize(
            prefilter_by_sessions(views, _get_funnel_window_sessions(shop, study))
        )
    return _stage_step_flags(shop, views, study)


def funnel_step_counts(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    unit: Literal["view", "session"] = "view",
) -> DataFrame:
    """Count views or sessions at each funnel step by landing page, within the funnel window.

    Stages the per-session step view counts that it aggregates as ``funnel_landing_pages``. For
    drill-down it also stages ``funnel_first_views`` and the pageview-level rows as ``funnel_step_flags``.
    """
    shop = Shop(spark, source)
    landing_totals = _stage_landing_totals(shop, study)
    stage(landing_totals.select(SESSION_ID, "first_pageview_id"), "funnel_first_views")
    _stage_step_flags(shop, shop.views, study)
    return funnels.compute_step_counts(landing_totals, study.landing_test_funnel, unit)


def funnel_click_through(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    unit: Literal["view", "session"] = "view",
) -> DataFrame:
    """Return click-through rates between consecutive funnel steps by landing page, within the funnel window."""
    landing_totals = _stage_landing_totals(Shop(spark, source), study)
    funnel = study.landing_test_funnel
    return funnels.click_through(
        funnels.compute_step_counts(landing_totals, funnel, unit), funnel
    )


def session_funnel(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Count the sessions in the funnel window that reach each step and that convert, by tested landing page."""
    shop = Shop(spark, source)
    session_step_counts = funnels.with_step_view_counts(
        _get_funnel_window_sessions(shop, study), shop.views, study.funnel
    )
    return funnels.build_session_funnel(
        with_order_totals(session_step_counts, shop.orders), study.funnel
    )


def ordered_funnel(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return in-order funnel step completion and drop-off by device, across all sessions."""
    shop = Shop(spark, source)
    return funnels.ordered_funnel(shop.sessions, shop.views, study.funnel)


def funnel_opportunities(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Estimate the revenue each channel and device would gain by matching a funnel step's site-wide click-through rate."""
    shop = Shop(spark, source)
    sessions = shop.sessions.filter(in_scope(study.cutoff))
    views = prefilter_by_sessions(shop.views, sessions)
    return funnels.estimate_opportunities(
        with_channel_and_order_totals(sessions, shop.orders), views, study.funnel[:-1]
    )


def landing_bounce_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return bounce rate, conversion rate and revenue per session for every landing page, by device."""
    shop = Shop(spark, source)
    return landing_pages.compute_bounce_rates(
        with_order_totals(shop.sessions, shop.orders), shop.views
    )
