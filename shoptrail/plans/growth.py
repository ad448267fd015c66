"""Growth and audience queries: traffic trends, visitor cohorts and order attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models import forecast, markov
from shoptrail.operators import growth, visitors
from shoptrail.operators.sessions import with_channel_and_order_totals, in_scope
from shoptrail.settings import STUDY, Study
from shoptrail.sources.shop import Shop, SourceLike


def _load_channel_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    shop = Shop(spark, source)
    return with_channel_and_order_totals(shop.sessions, shop.orders)


def monthly_growth(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return sessions, orders and revenue by calendar month, with month-over-month and year-over-year growth."""
    return growth.compute_monthly_growth(_load_channel_totals(spark, source))


def revenue_growth_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Decompose each month's revenue change into traffic volume, traffic mix, conversion and order value."""
    return growth.build_revenue_bridge(_load_channel_totals(spark, source))


def paid_search_dependence(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Measure monthly dependence on the main traffic source and on nonbrand ads, up to the cutoff."""
    return growth.compute_source_dependence(
        _load_channel_totals(spark, source).filter(in_scope(study.cutoff)),
        study.main_source.source,
    )


def traffic_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate sessions, visitors, orders and revenue by month, channel, campaign and device, with all subtotals."""
    return growth.traffic_cube(_load_channel_totals(spark, source))


def rolling_conversion_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each channel's daily conversion rate over rolling windows of 7 and 28 calendar days."""
    return growth.compute_rolling_conversion(_load_channel_totals(spark, source))


def daily_traffic_anomalies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect daily traffic spikes, drops and outages per channel, relative to the same weekday in recent weeks."""
    return growth.detect_traffic_anomalies(Shop(spark, source).sessions)


def daily_sessions_forecast(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Forecast daily sessions per channel for the four weeks starting at the cutoff."""
    return forecast.forecast_sessions(
        Shop(spark, source).sessions, study.opening_day, study.cutoff
    )


def top_referrer_hosts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each month's top 10 referrer hosts by untagged traffic, with their orders."""
    shop = Shop(spark, source)
    return growth.top_referrer_hosts(
        shop.sessions.filter(col("utm_source").isNull()), shop.orders
    )


def visitor_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return retention and revenue for visitor cohorts, defined by first-session month and channel."""
    return visitors.compute_cohort_retention(_load_channel_totals(spark, source))


def order_touch_attribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Attribute revenue to channels using first-touch, last-touch and linear models with a 30-day lookback."""
    shop = Shop(spark, source)
    return visitors.compute_touch_attribution(shop.sessions, shop.orders)


def channel_removal_attribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Attribute conversions to channels by Markov removal effect: the conversions lost if a channel were removed."""
    return markov.compute_removal_attribution(
        visitors.count_channel_transitions(_load_channel_totals(spark, source))
    )
