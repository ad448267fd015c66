"""Approximate queries over all traffic, for metrics that would need a full shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.operators.sessions import (
    with_channel_and_order_totals,
    with_order_totals,
)
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import create_scratch_folder
from shoptrail.sources.stored import StoredTable


def approx_monthly_visitors(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate distinct visitors and buyers by channel and month."""
    shop = Shop(spark, source)
    return sketches.estimate_monthly_visitors(
        with_channel_and_order_totals(shop.sessions, shop.orders)
    )


def approx_page_reach(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write daily session sketches for each funnel page, and use them to estimate its reach over any period."""
    sketch_table = StoredTable(
        spark, f"{output or create_scratch_folder(spark, 'reach')}/daily_page_sketches"
    )
    sketch_table.overwrite(sketches.daily_page_sketches(Shop(spark, source).views))
    return sketches.estimate_page_reach(sketch_table.read())


def approx_session_duration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median and upper quantiles of session duration by device and conversion status."""
    shop = Shop(spark, source)
    return sketches.estimate_duration_quantiles(
        with_order_totals(shop.sessions, shop.orders), shop.views
    )


def approx_frequent_referrers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the full referrer URLs that account for at least 0.1% of referred sessions."""
    return sketches.find_frequent_referrers(Shop(spark, source).sessions)


def approx_channel_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate visitor overlap for each pair of channels, to show which channels add incremental reach."""
    return sketches.estimate_channel_overlap(Shop(spark, source).sessions)


def weighted_session_sample(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Draw a deterministic sample of whole sessions: all that converted, and 10% of the rest with weight 10."""
    shop = Shop(spark, source)
    return sketches.draw_weighted_sample(
        with_order_totals(shop.sessions, shop.orders), shop.views
    )
