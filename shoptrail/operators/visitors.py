"""Visitor-level analyses across sessions.

A single cookie may account for a large share of all sessions, so sessions are never self-joined on the
visitor. Time-range lookups are computed as cumulative aggregates over an event timeline instead, see
:func:`shoptrail.operators.sequences.compute_reverse_cumulative`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from shoptrail.functions.dates import month_ordinal, month_start
from shoptrail.functions.labels import channel, first_matching_label
from shoptrail.functions.measures import money_or_zero, safe_divide
from shoptrail.operators.sequences import compute_reverse_cumulative, with_next_values
from shoptrail.operators.sessions import aggregate_orders_by_session
from shoptrail.operators.skew import salted_join
from shoptrail.settings import FUNNEL
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID
from shoptrail.sources.staging import materialize

ATTRIBUTION_WINDOW = timedelta(days=30)
RECOVERY_WINDOW = timedelta(hours=168)

# Timestamp resolution. Subtracting it from an event time makes an inclusive bound (>=) exclusive (>).
_ONE_MICROSECOND = timedelta(microseconds=1)

# Revenue shares are added to a running sum and later subtracted; decimals cancel exactly, floats do not.
_SHARE_TYPE = DecimalType(38, 20)

_CHECKOUT_STEPS = ("cart", "shipping", "billing")
_USER_TIME_KEYS = ["user_id", "at"]


def _filter_identified_users(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())


def compute_cohort_retention(session_totals: DataFrame) -> DataFrame:
    """Compute retention and revenue for visitor cohorts, defined by first-session month and channel.

    Sessions are pre-aggregated to one row per visitor and month to keep window partitions small.
    """
    active_months = (
        _filter_identified_users(session_totals)
        .groupBy("user_id", month_ordinal("created_at").alias("month"))
        .agg(
            F.min(struct("created_at", SESSION_ID, "channel")).alias("first"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    cohort_activity = active_months.groupBy(
        month_start("first.created_at").alias("cohort_month"),
        col("first.channel").alias("channel"),
        (col("month") - month_ordinal("first.created_at")).alias("months_since"),
    ).agg(
        count("*").alias("active_visitors"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    )
    cohort_size = F.max("active_visitors").over(
        Window.partitionBy("cohort_month", "channel")
    )
    return cohort_activity.select(
        "cohort_month",
        "channel",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_visitors",
        safe_divide("active_visitors", cohort_size).alias("retention"),
        "revenue",
    )


def find_abandoned_carts(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    window: timedelta = RECOVERY_WINDOW,
) -> DataFrame:
    """Return sessions that viewed the cart but did not order, with the visitor's next order within ``window``."""
    url = col("pageview_url")
    steps = [step for step in FUNNEL if step.name in _CHECKOUT_STEPS]
    checkout_views = views.filter(
        url.isin([page for step in steps for page in step.pages])
    )
    step_flags = checkout_views.groupBy(SESSION_ID).agg(
        *(bool_or(url.isin(*s.pages)).alias(s.name) for s in steps)
    )
    furthest_step = first_matching_label(
        (col(step), step) for step in reversed(_CHECKOUT_STEPS)
    )
    carts = step_flags.filter("cart").select(SESSION_ID, furthest_step.alias("left_at"))
    first_orders = orders.groupBy(SESSION_ID).agg(
        F.min(ORDER_ID).alias(ORDER_ID),
        min_by("price_usd", ORDER_ID).alias("price_usd"),
    )
    checkouts = carts.join(first_orders, SESSION_ID, "full")
    checkout_sessions = materialize(
        sessions.select(SESSION_ID, "user_id", "created_at").join(checkouts, SESSION_ID)
    )

    has_order = col(ORDER_ID).isNotNull()
    abandoned = checkout_sessions.filter(~has_order).withColumn("at", col("created_at"))
    purchases = checkout_sessions.filter(has_order).select(
        "user_id",
        (col("created_at") - _ONE_MICROSECOND).alias("at"),
        struct("created_at", ORDER_ID, "price_usd").alias("buy"),
    )
    events = _filter_identified_users(
        purchases.unionByName(
            abandoned.select(_USER_TIME_KEYS), allowMissingColumns=True
        )
    )
    recoveries = compute_reverse_cumulative(
        events, *_USER_TIME_KEYS, {"buy": F.min}
    ).filter(col("buy.created_at") <= col("at") + window)
    return abandoned.join(recoveries, _USER_TIME_KEYS, "left").select(
        SESSION_ID,
        "user_id",
        "created_at",
        "left_at",
        col(f"buy.{ORDER_ID}").alias("recovered_order_id"),
        col("buy.price_usd").alias("recovered_revenue"),
    )


def compute_touch_attribution(
    sessions: DataFrame, orders: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute revenue by channel under first-touch, last-touch and linear attribution.

    A purchase's touches are its own session and the visitor's sessions in the preceding ``window``.
    One pass over the timeline counts each purchase's touches and finds the first. A second pass sums
    each session's revenue shares from subsequent purchases.
    """
    visits = sessions.select(
        SESSION_ID, "user_id", col("created_at").alias("at"), channel()
    )
    purchases = materialize(
        visits.join(
            aggregate_orders_by_session(orders).select(SESSION_ID, "revenue"),
            SESSION_ID,
        )
    )
    touches = materialize(_find_candidate_touches(visits, purchases, window))
    attributed_purchases = materialize(
        _with_first_touch_and_share(purchases, touches, window)
    )

    first_touch = attributed_purchases.select(
        col("first_channel").alias("channel"), col("revenue").alias("first_revenue")
    )
    last_touch = attributed_purchases.select(
        "channel", col("revenue").alias("last_revenue"), col("share").cast("double")
    )
    credits = first_touch.unionByName(last_touch, allowMissingColumns=True)
    credits = credits.unionByName(
        _credit_earlier_touches(touches, attributed_purchases, window),
        allowMissingColumns=True,
    )
    return credits.groupBy("channel").agg(
        money_or_zero(F.sum("first_revenue")).alias("first_touch_revenue"),
        money_or_zero(F.sum("last_revenue")).alias("last_touch_revenue"),
        F.sum("share").alias("linear_revenue"),
    )


def _find_candidate_touches(
    visits: DataFrame, purchases: DataFrame, window: timedelta
) -> DataFrame:
    """Count each buyer's sessions by time and channel, from ``window`` before their first purchase until their last."""
    buyers = (
        _filter_identified_users(purchases)
        .groupBy("user_id")
        .agg(F.min("at").alias("since"), F.max("at").alias("until"))
    )
    buyer_visits = salted_join(
        buyers, "user_id", {SESSION_ID: _filter_identified_users(visits)}, "inner"
    )
    candidates = buyer_visits.filter(
        (col("at") >= col("since") - window) & (col("at") < col("until"))
    )
    return candidates.groupBy(*_USER_TIME_KEYS, "channel").agg(
        count("*").alias("touches"), F.min(SESSION_ID).alias(SESSION_ID)
    )


def _with_first_touch_and_share(
    purchases: DataFrame, touches: DataFrame, window: timedelta
) -> DataFrame:
    window_starts = purchases.withColumns(
        {"bought_at": col("at"), "at": col("at") - window}
    )
    events = _emit_window_deltas(
        touches.withColumn("first", struct("at", SESSION_ID, "channel")), window
    ).select(
        *_USER_TIME_KEYS,
        _apply_sign("touches"),
        when(col("sign") > 0, col("first")).alias("first"),
    )
    events = events.unionByName(
        _filter_identified_users(window_starts).select(_USER_TIME_KEYS),
        allowMissingColumns=True,
    )
    touches_in_window = compute_reverse_cumulative(
        events, *_USER_TIME_KEYS, {"touches": F.sum, "first": F.min}
    ).filter(col("touches") > 0)
    return window_starts.join(touches_in_window, _USER_TIME_KEYS, "left").select(
        "user_id",
        col("bought_at").alias("at"),
        "channel",
        "revenue",
        coalesce("first.channel", "channel").alias("first_channel"),
        safe_divide("revenue", coalesce("touches", lit(0)) + 1)
        .cast(_SHARE_TYPE)
        .alias("share"),
    )


def _credit_earlier_touches(
    touches: DataFrame, attributed_purchases: DataFrame, window: timedelta
) -> DataFrame:
    purchases = _filter_identified_users(attributed_purchases).withColumns(
        {"at": col("at") - _ONE_MICROSECOND, "purchases": lit(1)}
    )
    events = _emit_window_deltas(purchases, window).select(
        *_USER_TIME_KEYS, _apply_sign("purchases"), _apply_sign("share")
    )
    events = events.unionByName(
        touches.select(_USER_TIME_KEYS), allowMissingColumns=True
    )
    purchases_in_window = compute_reverse_cumulative(
        events, *_USER_TIME_KEYS, {"purchases": F.sum, "share": F.sum}
    ).filter(col("purchases") > 0)
    attributed_revenue = col("share").cast("double") * col("touches")
    return touches.join(purchases_in_window, _USER_TIME_KEYS).select(
        "channel", attributed_revenue.alias("share")
    )


def _emit_window_deltas(df: DataFrame, window: timedelta) -> DataFrame:
    """Emit each row with ``sign`` 1, and ``window`` earlier with -1, so a reverse cumulative sum is a sliding-window sum."""
    deltas = df.withColumn("sign", explode(lit([1, -1])))
    return deltas.withColumn(
        "at", when(col("sign") > 0, col("at")).otherwise(col("at") - window)
    )


def _apply_sign(col_name: str) -> Column:
    return (
        when(col("sign") > 0, col(col_name)).otherwise(-col(col_name)).alias(col_name)
    )


def count_channel_transitions(session_totals: DataFrame) -> DataFrame:
    """Count transitions from ``channel`` to ``next_channel`` between each visitor's consecutive sessions.

    A journey ends with an order or with the visitor's last session; ``next_channel`` is then null and
    ``wins`` counts the conversions. A session with a null ``user_id`` is treated as its own journey.
    """
    visits = session_totals.select(
        SESSION_ID, "created_at", "channel", "converted", _journey_key().alias("owner")
    )
    transitions = with_next_values(
        visits, "owner", SESSION_ID, ["channel"], time="created_at"
    )
    next_channel = when(~col("converted"), col("next_channel")).alias("next_channel")
    return transitions.groupBy("channel", next_channel).agg(
        count("*").alias("moves"), count_if("converted").alias("wins")
    )


def _journey_key() -> Column:
    return struct(
        "user_id", when(col("user_id").isNull(), col(SESSION_ID)).alias(SESSION_ID)
    )


def with_returning_flag(sessions: DataFrame, all_sessions: DataFrame) -> DataFrame:
    """Add ``returning``: whether the visitor has an earlier session in ``all_sessions``.

    Joins to each visitor's first session on session id, which avoids skew from high-volume visitors.
    """
    first_session_id = (
        F.min(struct("created_at", SESSION_ID)).getField(SESSION_ID).alias(SESSION_ID)
    )
    first_sessions = (
        _filter_identified_users(all_sessions)
        .groupBy("user_id")
        .agg(first_session_id, lit(True).alias("_first"))
    )
    is_returning = col("user_id").isNotNull() & col("_first").isNull()
    flagged_sessions = sessions.join(first_sessions.drop("user_id"), SESSION_ID, "left")
    return flagged_sessions.withColumn("returning", is_returning).drop("_first")
