"""Page transitions, dwell times and bot detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.dates import seconds_between
from shoptrail.functions.measures import safe_divide
from shoptrail.operators.sequences import compute_reverse_cumulative, with_next_values
from shoptrail.operators.skew import salted_join
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID
from shoptrail.sources.staging import materialize

MAX_DWELL_SECONDS = 1800
BURST_WINDOW = timedelta(seconds=60)
BURST_VIEW_THRESHOLD = 20


def select_views_with_url(views: DataFrame) -> DataFrame:
    """Select the session id, view id and URL of views with a non-null URL."""
    return views.select(SESSION_ID, VIEW_ID, "pageview_url").filter(
        col("pageview_url").isNotNull()
    )


def _pair_consecutive_pages(views: DataFrame) -> DataFrame:
    view_pairs = with_next_values(
        select_views_with_url(views), SESSION_ID, VIEW_ID, ["pageview_url"]
    )
    return view_pairs.withColumnsRenamed(
        {"pageview_url": "from_url", "next_pageview_url": "to_url"}
    )


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Count the transitions between each pair of pages, as ``moves``. A null ``to_url`` marks an exit."""
    return (
        _pair_consecutive_pages(views)
        .groupBy("from_url", "to_url")
        .agg(count("*").alias("moves"))
    )


def compute_transition_shares(views: DataFrame) -> DataFrame:
    """Extend :func:`count_page_transitions` with distinct sessions and the ``share`` of all transitions from the page."""
    aggregates = count("*").alias("moves"), count_distinct(SESSION_ID).alias("sessions")
    transitions = materialize(
        _pair_consecutive_pages(views).groupBy("from_url", "to_url").agg(*aggregates)
    )
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("departures")
    )
    return salted_join(
        outgoing_totals, "from_url", {"to_url": transitions}, "inner"
    ).select(*transitions.columns, safe_divide("moves", "departures").alias("share"))


def compute_dwell_times(
    views: DataFrame, max_dwell_seconds: int = MAX_DWELL_SECONDS
) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of the time from each page to the next view.

    Dwell times are whole seconds up to ``max_dwell_seconds``, so the percentiles come from a histogram of
    that many rows per page rather than from sorting a page's views.
    """
    view_pairs = with_next_values(
        views, SESSION_ID, VIEW_ID, ["created_at"], time="created_at"
    )
    dwell_times = view_pairs.select(
        "pageview_url",
        seconds_between("created_at", "next_created_at").alias("seconds"),
    )
    histogram = (
        dwell_times.filter(col("seconds") <= max_dwell_seconds)
        .groupBy("pageview_url", "seconds")
        .count()
    )

    page_window = Window.partitionBy("pageview_url")
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("count").over(page_window.orderBy("seconds")),
            "total": F.sum("count").over(page_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_here") * 100 >= col("total") * percent, col("seconds"))
        )

    return cumulative_counts.groupBy("pageview_url").agg(
        F.sum("count").alias("timed_views"),
        safe_divide(F.sum(col("seconds") * col("count")), F.sum("count")).alias(
            "mean_seconds"
        ),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )


def find_suspicious_sessions(
    views: DataFrame,
    burst_threshold: int = BURST_VIEW_THRESHOLD,
    max_duration_seconds: int = 86_400,
) -> DataFrame:
    """Find sessions with at least ``burst_threshold`` views in any 60 seconds, or longer than ``max_duration_seconds``.

    The sliding-window count is computed only for sessions whose view count or duration could qualify them.
    """
    is_too_long = col("span_seconds") > max_duration_seconds
    session_stats = views.groupBy(SESSION_ID).agg(
        count("*").alias("pageviews"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias("span_seconds"),
    )
    candidates = materialize(
        session_stats.filter((col("pageviews") >= burst_threshold) | is_too_long)
    )
    peak_rates = compute_peak_view_rates(views, candidates)
    suspicious_sessions = candidates.join(peak_rates, SESSION_ID).filter(
        (col("peak_per_minute") >= burst_threshold) | is_too_long
    )
    view_share = safe_divide("pageviews", views.agg(count("*")).scalar()).alias(
        "view_share"
    )
    return suspicious_sessions.select(
        SESSION_ID, "pageviews", "peak_per_minute", "span_seconds", view_share
    )


def compute_peak_view_rates(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute ``peak_per_minute``, the maximum view count in any 60-second window, for each of ``sessions``."""
    session_views = salted_join(
        sessions.select(SESSION_ID), SESSION_ID, {VIEW_ID: views}, "inner"
    )
    boundary_events = array(
        struct(col("created_at").alias("at"), lit(1).alias("in_span")),
        struct(
            (col("created_at") - BURST_WINDOW).alias("at"), lit(-1).alias("in_span")
        ),
    )
    view_times = materialize(session_views.select(SESSION_ID, "created_at"))
    window_counts = compute_reverse_cumulative(
        view_times.select(SESSION_ID, inline(boundary_events)),
        SESSION_ID,
        "at",
        {"in_span": F.sum},
    )
    return window_counts.groupBy(SESSION_ID).agg(
        F.max("in_span").alias("peak_per_minute")
    )
