"""Streaming jobs for pageviews: deduplication, funnel progress, activity windows and checkout health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    shiftright,
    window,
)

from shoptrail.functions.dates import time_bucket
from shoptrail.functions.labels import funnel_step_number
from shoptrail.functions.measures import safe_divide
from shoptrail.operators import changes
from shoptrail.settings import BILLING_PAGES, CONFIRMATION_PAGE
from shoptrail.sources.schemas import SESSION_ID, VIEW_FEED, VIEW_ID, VIEWS
from shoptrail.sources.shop import SourceLike
from shoptrail.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    TableUpdate,
    merge_by_aggregate,
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
INACTIVITY_GAP = timedelta(minutes=30)

ALERT_BILLING_VIEWS = 5
ALERT_COMPLETION_RATE = 0.25


def stream_feed_dedup(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate an at-least-once feed, keeping each view's earliest delivery and flagging it if over an hour late.

    Deliveries with no session id or timestamp go to the ``quarantine`` table.
    """
    job = StreamJob(spark, source, output, pace)
    views = job.table("pageviews", VIEW_ID)
    updates = [
        TableUpdate(job.table("quarantine"), changes.rejected_deliveries),
        TableUpdate(
            views,
            changes.accepted_deliveries,
            merge_by_aggregate(changes.first_deliveries),
            finish=_with_late_flag,
        ),
    ]
    job.run(job.read(VIEW_FEED), updates)
    return views.read()


def _with_late_flag(views: DataFrame) -> DataFrame:
    return views.withColumn(
        "late", col("received_at") > col("created_at") + LATE_ARRIVAL_THRESHOLD
    )


def stream_funnel_progress(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each session's landing page, current page, view count and funnel progress."""
    job = StreamJob(spark, source, output, pace)
    progress = job.table("funnel_progress", SESSION_ID)
    job.run(
        job.read(VIEWS),
        [
            TableUpdate(
                progress,
                _progress_of_views,
                merge_by_aggregate(_merge_progress),
                finish=_with_steps_seen,
            )
        ],
    )
    return progress.read().drop("landing_id", "current_id", "step_bits")


def _with_steps_seen(progress: DataFrame) -> DataFrame:
    return progress.withColumn("steps_seen", bit_count(shiftright("step_bits", 1)))


def _progress_of_views(views: DataFrame) -> DataFrame:
    step = funnel_step_number()
    return views.groupBy(SESSION_ID).agg(
        F.min(VIEW_ID).alias("landing_id"),
        min_by("pageview_url", VIEW_ID).alias("landing_page"),
        F.max(VIEW_ID).alias("current_id"),
        max_by("pageview_url", VIEW_ID).alias("current_page"),
        count("*").alias("pageviews"),
        F.max(step).alias("furthest_step"),
        bit_or(call_function("shiftleft", lit(1), step)).alias("step_bits"),
    )


def _merge_progress(parts: DataFrame) -> DataFrame:
    return parts.groupBy(SESSION_ID).agg(
        F.min("landing_id").alias("landing_id"),
        min_by("landing_page", "landing_id").alias("landing_page"),
        F.max("current_id").alias("current_id"),
        max_by("current_page", "current_id").alias("current_page"),
        F.sum("pageviews").alias("pageviews"),
        F.max("furthest_step").alias("furthest_step"),
        bit_or("step_bits").alias("step_bits"),
    )


def stream_activity_spells(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Split each session into activity windows at gaps of over thirty minutes. A late view can merge two windows."""
    job = StreamJob(spark, source, output, pace)
    activity_windows = job.table("activity_spells", SESSION_ID)
    job.run(
        job.read(VIEWS),
        [
            TableUpdate(
                activity_windows,
                _preaggregate_activity_windows,
                merge_by_aggregate(_merge_activity_windows),
            )
        ],
    )
    return activity_windows.read()


def _preaggregate_activity_windows(views: DataFrame) -> DataFrame:
    """Aggregate each session's views into time buckets of length ``INACTIVITY_GAP``.

    Views in one bucket always share an activity window, so even a crawler produces at most 48 rows a day.
    """
    buckets = views.groupBy(
        SESSION_ID, time_bucket("created_at", INACTIVITY_GAP).alias("slot")
    )
    return buckets.agg(
        F.min("created_at").alias("spell_start"),
        F.max("created_at").alias("spell_end"),
        count("*").alias("pageviews"),
        bool_or(col("pageview_url").eqNullSafe(CONFIRMATION_PAGE)).alias(
            "reached_thank_you"
        ),
    ).drop("slot")


def _merge_activity_windows(spells: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(SESSION_ID).orderBy("spell_start")
    previous_end = F.max("spell_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spells.withColumn(
        "after_pause", col("spell_start") > previous_end + INACTIVITY_GAP
    ).withColumn("spell", count_if("after_pause").over(window_spec))
    return (
        numbered.groupBy(SESSION_ID, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("pageviews").alias("pageviews"),
            bool_or("reached_thank_you").alias("reached_thank_you"),
        )
        .drop("spell")
    )


def stream_checkout_health(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track confirmations per billing view over a one-hour sliding window, setting ``alert`` when the rate is low.

    There are only four windows an hour regardless of traffic, so Spark's state store can keep them all.
    """
    job = StreamJob(spark, source, output, pace)
    url = col("pageview_url")
    billing_views = count_if(url.isin(*BILLING_PAGES))
    thank_you_views = count_if(url == CONFIRMATION_PAGE)
    completion_rate = safe_divide(thank_you_views, billing_views)
    alert = (billing_views >= ALERT_BILLING_VIEWS) & (
        completion_rate < ALERT_COMPLETION_RATE
    )
    changed_windows = (
        job.read(VIEWS)
        .filter(url.isin(*BILLING_PAGES, CONFIRMATION_PAGE))
        .groupBy(
            window("created_at", "60 minutes", "15 minutes").start.alias("window_start")
        )
        .agg(
            billing_views.alias("billing_views"),
            thank_you_views.alias("thank_you_views"),
            completion_rate.alias("completion_rate"),
            alert.alias("alert"),
        )
    )
    windows = job.table("checkout_health", "window_start")
    job.run(
        changed_windows,
        [TableUpdate(windows, combine=windows.replacing)],
        aggregated=True,
    )
    return windows.read()
