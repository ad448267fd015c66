"""Visitor behaviour queries: page transitions, dwell times, session paths and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import markov, next_page, propensity, segments
from shoptrail.operators import navigation, routes, visitors
from shoptrail.operators.sessions import with_channel_and_order_totals, get_first_views
from shoptrail.settings import CONFIRMATION_PAGE, STUDY, Study
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike


def page_transitions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the next-page distribution for each page, including site exits."""
    return navigation.compute_transition_shares(Shop(spark, source).views)


def page_dwell_times(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the mean, median and 90th percentile dwell time for each page."""
    return navigation.compute_dwell_times(Shop(spark, source).views)


def suspect_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return suspected crawler and scraper sessions, which distort pageview counts."""
    return navigation.find_suspicious_sessions(Shop(spark, source).views)


def top_session_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the 20 most common full session paths, for converting and non-converting sessions."""
    shop = Shop(spark, source)
    return routes.find_top_paths(shop.views, shop.orders)


def frequent_page_sequences(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return page sequences of any length that occur in at least 0.5% of sessions, with their conversions."""
    shop = Shop(spark, source)
    return routes.find_frequent_sequences(shop.views, shop.orders)


def abandoned_carts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sessions that reached the cart without ordering, and whether the visitor ordered within a week."""
    shop = Shop(spark, source)
    return visitors.find_abandoned_carts(shop.sessions, shop.views, shop.orders)


def page_order_probability(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each page's value: the probability of reaching the order confirmation from that page."""
    return markov.compute_page_values(
        navigation.count_page_transitions(Shop(spark, source).views), CONFIRMATION_PAGE
    )


def session_segments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster sessions into five engagement segments by pageview count, browsing breadth and duration."""
    return segments.segment_sessions(Shop(spark, source).views)


def next_page_prediction(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the predicted and actual next funnel step for each pageview in sessions since the cutoff."""
    shop = Shop(spark, source)
    return next_page.predict_next_steps(shop.sessions, shop.views, study.cutoff)


def conversion_propensity(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Predict the conversion probability of each session since the cutoff, training on pre-cutoff sessions."""
    shop = Shop(spark, source)
    sessions = shop.sessions
    session_totals = visitors.with_returning_flag(
        with_channel_and_order_totals(sessions, shop.orders), sessions
    )
    return propensity.score_sessions(
        session_totals.join(get_first_views(shop.views), SESSION_ID, "left"),
        study.cutoff,
    )
