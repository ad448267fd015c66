"""Exploratory queries. Each demonstrates in isolation one transformation used by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    to_date,
    when,
)

from shoptrail.functions.dates import start_of_day, month_keys, week_keys
from shoptrail.functions.labels import in_segment
from shoptrail.functions.measures import flag, money_or_zero, money_sum, safe_divide
from shoptrail.operators import billing_pages, landing_pages
from shoptrail.operators.funnels import in_funnel_window
from shoptrail.operators.sessions import (
    in_scope,
    join_session_orders,
    aggregate_orders_by_session,
    build_week_calendar,
    with_order_totals,
    with_week_calendar,
)
from shoptrail.operators.skew import salted_join
from shoptrail.plans.traffic import referrer_flags
from shoptrail.settings import DEVICES, LANDING_PAGES, SEARCH_ENGINES, STUDY, Study
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID, VIEW_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import materialize, stage


def _load_session_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    shop = Shop(spark, source)
    return with_order_totals(shop.sessions, shop.orders)


def all_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all sessions."""
    return Shop(spark, source).sessions


def all_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all orders."""
    return Shop(spark, source).orders


def all_pageviews(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all pageviews."""
    return Shop(spark, source).views


def buying_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Materialize order totals per converting session and register them as the ``buying_sessions`` temp view."""
    return stage(
        materialize(aggregate_orders_by_session(Shop(spark, source).orders)),
        "buying_sessions",
    )


def order_amounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each order's amounts, renamed to the report column names."""
    column_mapping = {
        "items_purchased": "units",
        "price_usd": "revenue",
        "cogs_usd": "cogs",
    }
    return (
        Shop(spark, source)
        .orders.select(ORDER_ID, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def orders_per_buying_session(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count converting sessions by the number of orders placed."""
    return (
        aggregate_orders_by_session(Shop(spark, source).orders)
        .groupBy("orders")
        .agg(count("*").alias("sessions"))
    )


def sessions_since_landing_test(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return sessions from the day after the landing-page test until the cutoff."""
    is_after_test = col("created_at") >= start_of_day(study.landing_test.day_after)
    return Shop(spark, source).sessions.filter(is_after_test & in_scope(study.cutoff))


def main_campaign_sessions(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return sessions with the main UTM source and campaign."""
    return Shop(spark, source).sessions.filter(in_segment(study.main_campaign))


def funnel_window_sessions(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return sessions covered by the board's funnel report. Both window bounds are inclusive."""
    return Shop(spark, source).sessions.filter(in_funnel_window(study.landing_test))


def organic_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sessions with a referrer but no UTM source."""
    return Shop(spark, source).sessions.filter(
        col("utm_source").isNull() & col("http_referer").isNotNull()
    )


def landing_page_views(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return pageviews of either landing page."""
    return Shop(spark, source).views.filter(col("pageview_url").isin(*LANDING_PAGES))


def search_referred_sessions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sessions whose referrer contains a search engine name."""
    engine_conditions = (
        col("http_referer").contains(engine) for engine in SEARCH_ENGINES
    )
    return Shop(spark, source).sessions.filter(reduce(Column.__or__, engine_conditions))


def sessions_with_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Left join sessions to their orders."""
    shop = Shop(spark, source)
    return join_session_orders(shop.sessions, shop.orders).select(
        SESSION_ID, "created_at", ORDER_ID, "price_usd"
    )


def sessions_with_views(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Left join sessions to their pageviews."""
    shop = Shop(spark, source)
    sessions_df = shop.sessions.select(SESSION_ID, "created_at")
    return salted_join(
        sessions_df, SESSION_ID, {VIEW_ID: shop.views.drop("created_at")}
    )


def sessions_with_first_view(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Left join each session to the full row of its first pageview (lowest pageview ID)."""
    shop = Shop(spark, source)
    views_df = shop.views
    first_view_ids_df = views_df.groupBy(SESSION_ID).agg(F.min(VIEW_ID).alias(VIEW_ID))
    first_views_df = first_view_ids_df.join(views_df.drop(SESSION_ID), VIEW_ID)
    return shop.sessions.select(SESSION_ID).join(first_views_df, SESSION_ID, "left")


def sessions_with_referrer_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Left join sessions to referrer flags, which are null for sessions with a UTM source or past the cutoff."""
    flags_df = referrer_flags(spark, source, study).drop("http_referer")
    return (
        Shop(spark, source)
        .sessions.select(SESSION_ID, "utm_source")
        .join(flags_df, SESSION_ID, "left")
    )


def sessions_with_week(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session with its week number and the earliest date observed for that week number."""
    sessions_df = Shop(spark, source).sessions
    return with_week_calendar(
        sessions_df.select(SESSION_ID, *week_keys()),
        build_week_calendar(sessions_df, "first_day_of_week"),
    )


def sessions_with_orders_and_views(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Left join sessions to their orders and pageviews, producing one row per combination."""
    shop = Shop(spark, source)
    child_dfs = {
        ORDER_ID: shop.orders.select(SESSION_ID, ORDER_ID),
        VIEW_ID: shop.views.drop("created_at"),
    }
    return salted_join(shop.sessions.select(SESSION_ID), SESSION_ID, child_dfs)


def sessions_by_source_and_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count sessions by UTM source (including null) and month."""
    return (
        Shop(spark, source)
        .sessions.groupBy("utm_source", *month_keys())
        .agg(count("*").alias("sessions"))
    )


def monthly_viewing_breadth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact distinct session and page counts from each month's pageviews."""
    agg_exprs = count_distinct(SESSION_ID).alias("sessions"), count_distinct(
        "pageview_url"
    ).alias("pages")
    return Shop(spark, source).views.groupBy(*month_keys()).agg(*agg_exprs)


def monthly_tag_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each month's sessions and their non-null source, campaign, referrer and user ID values."""
    columns = "utm_source", "utm_campaign", "http_referer", "user_id"
    non_null_counts = (count(column).alias(f"with_{column}") for column in columns)
    return (
        Shop(spark, source)
        .sessions.groupBy(*month_keys())
        .agg(count("*").alias("sessions"), *non_null_counts)
    )


def sales_by_source(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum units, revenue and COGS by UTM source. Totals are null for sources with no orders."""
    agg_exprs = (
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
    )
    return _load_session_totals(spark, source).groupBy("utm_source").agg(*agg_exprs)


def order_value_by_source(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute average order value by UTM source."""
    avg_order_value = safe_divide(F.sum("revenue"), F.sum("orders")).alias(
        "avg_order_value"
    )
    return (
        _load_session_totals(spark, source).groupBy("utm_source").agg(avg_order_value)
    )


def page_debuts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each page's lowest pageview ID and earliest date, which indicate when a test went live."""
    agg_exprs = F.min(VIEW_ID).alias("first_pageview_id"), to_date(
        F.min("created_at")
    ).alias("first_date")
    return Shop(spark, source).views.groupBy("pageview_url").agg(*agg_exprs)


def devices_by_source(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count sessions by UTM source, with one column per device type."""
    device_counts = (
        count_if(col("device_type") == device).alias(f"{device}_sessions")
        for device in DEVICES
    )
    return Shop(spark, source).sessions.groupBy("utm_source").agg(*device_counts)


def rates_by_source(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute conversion rate (orders per session), revenue per session and margin by UTM source."""
    session_count = count("*")
    revenue = F.sum("revenue")
    grouped_by_source = _load_session_totals(spark, source).groupBy("utm_source")
    return grouped_by_source.agg(
        safe_divide(F.sum("orders"), session_count).alias("conversion_rate"),
        safe_divide(revenue, session_count).alias("revenue_per_session"),
        safe_divide(revenue - F.sum("cogs"), revenue).alias("margin"),
    )


def sessions_by_week(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count sessions by week number, sorted by week."""
    return (
        Shop(spark, source)
        .sessions.groupBy(*week_keys())
        .agg(count("*").alias("sessions"))
        .orderBy("week_nr")
    )


def sessions_by_phase(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Count sessions by landing-page test phase, sorted by phase label in descending order."""
    grouped_by_phase = Shop(spark, source).sessions.groupBy(
        landing_pages.phase(study.landing_test)
    )
    return grouped_by_phase.agg(count("*").alias("sessions")).orderBy(
        desc("when_created")
    )


def session_months(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session's month number."""
    return Shop(spark, source).sessions.select(SESSION_ID, *month_keys())


def session_weeks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session's week number, with weeks starting on Sunday."""
    return Shop(spark, source).sessions.select(SESSION_ID, *week_keys())


def session_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session's date."""
    return Shop(spark, source).sessions.select(
        SESSION_ID, to_date("created_at").alias("session_date")
    )


def session_devices(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session with a 0/1 flag per device type, for summing downstream."""
    device_flags = (
        flag(col("device_type") == device).alias(f"{device}_session")
        for device in DEVICES
    )
    return Shop(spark, source).sessions.select(SESSION_ID, *device_flags)


def order_revenue_by_basket(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Split order revenue into single-item and multi-item columns. The unused one is null, so counts skip it."""
    item_count = col("items_purchased")
    price = col("price_usd")
    return Shop(spark, source).orders.select(
        ORDER_ID,
        when(item_count == 1, price).alias("single_revenue"),
        when(item_count > 1, price).alias("bulk_revenue"),
    )


def session_phases(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return each session's phase in the landing-page and billing-page tests."""
    phase_columns = landing_pages.phase(
        study.landing_test
    ), billing_pages.experiment_phase(study.billing_test)
    return Shop(spark, source).sessions.select(SESSION_ID, *phase_columns)


def session_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each session's order count and revenue. Both are 0 for sessions with no orders."""
    return _load_session_totals(spark, source).select(
        SESSION_ID, "orders", money_or_zero("revenue").alias("revenue")
    )


def session_profit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each session's revenue minus COGS, in dollars and in cents. Null for sessions with no orders."""
    profit = col("revenue") - col("cogs")
    profit_cents = (profit * 100).cast("long")
    return _load_session_totals(spark, source).select(
        SESSION_ID, profit.alias("profit_usd"), profit_cents.alias("profit_cents")
    )


def order_margins(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each order's margin and price per item. The margin is null when the price is zero."""
    margin = safe_divide(col("price_usd") - col("cogs_usd"), "price_usd").alias(
        "margin"
    )
    item_price = safe_divide("price_usd", "items_purchased").alias("price_per_item")
    return Shop(spark, source).orders.select(ORDER_ID, margin, item_price)
