"""Filter sessions and join them to their orders and views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    month,
    to_date,
)

from shoptrail.functions.dates import start_of_day, seconds_between, week_keys
from shoptrail.functions.labels import channel, in_segment, funnel_step_number
from shoptrail.functions.measures import flag, money_or_zero
from shoptrail.operators.skew import salted_join
from shoptrail.settings import ALL_TRAFFIC, Segment
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID, VIEW_ID
from shoptrail.sources.sizes import prefilter_by_keys


def in_scope(cutoff_date: date, segment: Segment = ALL_TRAFFIC) -> Column:
    """Return a predicate for sessions in ``segment`` that started before ``cutoff_date``."""
    return (col("created_at") < start_of_day(cutoff_date)) & in_segment(segment)


def aggregate_orders_by_session(orders: DataFrame) -> DataFrame:
    """Return total ``orders``, ``units``, ``revenue`` and ``cogs`` for each converted session."""
    return orders.groupBy(SESSION_ID).agg(
        count("*").alias("orders"),
        F.sum("items_purchased").alias("units"),
        F.sum("price_usd").alias("revenue"),
        F.sum("cogs_usd").alias("cogs"),
    )


def with_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the totals from :func:`aggregate_orders_by_session` and a ``converted`` flag.

    Sessions without orders get an order count of 0 and null sums.

    Orders are pre-aggregated, so the join is one-to-one: it cannot be skewed, and reports need no
    distinct count. They sum ``sessions`` (always 1) or ``records`` (the session's row count in
    :func:`join_session_orders`), so they also work on totals that are already rolled up.
    """
    return sessions.join(
        aggregate_orders_by_session(orders), SESSION_ID, "left"
    ).withColumns(
        {
            "orders": coalesce("orders", lit(0)),
            "converted": col("orders").isNotNull(),
            "sessions": lit(1),
            "records": coalesce("orders", lit(1)),
        }
    )


def with_channel_and_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``channel`` before applying :func:`with_order_totals`, so the join does not have to shuffle referrers."""
    return with_order_totals(sessions.withColumn("channel", channel()), orders)


def join_session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join sessions to their orders. The ``orders`` column is 1 for matched rows and 0 otherwise."""
    return salted_join(
        sessions, SESSION_ID, {ORDER_ID: orders.drop("created_at")}
    ).withColumns(
        {
            "month_nr": month("created_at"),
            "orders": flag(col(ORDER_ID).isNotNull()),
            "records": lit(1),
        }
    )


def prefilter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter out most of the views or orders that do not belong to ``sessions``.

    They can occur at any time after their session starts, so they are filtered by session id, never by date.
    """
    return prefilter_by_keys(df, sessions, SESSION_ID)


def get_first_views(views: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the lowest view id, that view's URL, and any ``extra_aggs`` for each session."""
    return views.groupBy(SESSION_ID).agg(
        F.min(VIEW_ID).alias("first_pageview_id"),
        min_by("pageview_url", VIEW_ID).alias("first_page_seen"),
        *extra_aggs,
    )


def with_landing_page(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Add the columns from :func:`get_first_views`; they are null for sessions without views."""
    return sessions.join(
        get_first_views(prefilter_by_sessions(views, sessions)), SESSION_ID, "left"
    )


def summarize_session_views(views: DataFrame) -> DataFrame:
    """Return the landing page, exit page, view count, duration and furthest funnel step of each session with views."""
    return views.groupBy(SESSION_ID).agg(
        min_by("pageview_url", VIEW_ID).alias("landing_page"),
        max_by("pageview_url", VIEW_ID).alias("exit_page"),
        count("*").alias("pageviews"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias(
            "duration_seconds"
        ),
        F.max(funnel_step_number()).alias("furthest_step"),
    )


def session_facts(totals: DataFrame, views: DataFrame) -> DataFrame:
    """Build one fact row per session from :func:`with_channel_and_order_totals`, counting each view and order once."""
    return totals.join(summarize_session_views(views), SESSION_ID, "left").select(
        SESSION_ID,
        "created_at",
        "device_type",
        "channel",
        "landing_page",
        "exit_page",
        coalesce("pageviews", lit(0)).alias("pageviews"),
        "duration_seconds",
        coalesce("furthest_step", lit(0)).alias("furthest_step"),
        "orders",
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("cogs").alias("cogs"),
    )


def build_week_calendar(
    sessions: DataFrame, date_column: str, by_year: bool = False
) -> DataFrame:
    """Return each week number with its earliest session start date in ``date_column``."""
    return sessions.groupBy(*week_keys(by_year)).agg(
        to_date(F.min("created_at")).alias(date_column)
    )


def with_week_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Broadcast join a calendar from :func:`build_week_calendar` (at most 54 rows per year) on its week keys."""
    return df.join(broadcast(calendar), calendar.columns[:-1], "left")
