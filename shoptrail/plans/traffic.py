"""Monthly board reports on traffic sources and conversion, and their underlying detail records.

All queries cover sessions before the study cutoff. Monthly reports group by month number, so the same
month is aggregated across years unless ``by_year`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import traffic
from shoptrail.operators.sessions import (
    with_channel_and_order_totals,
    in_scope,
    join_session_orders,
    with_order_totals,
)
from shoptrail.settings import ALL_TRAFFIC, STUDY, Segment, Study
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import stage


def _get_session_totals(
    shop: Shop, study: Study, segment: Segment = ALL_TRAFFIC
) -> DataFrame:
    return with_order_totals(
        shop.sessions.filter(in_scope(study.cutoff, segment)), shop.orders
    )


def _get_order_records(shop: Shop, study: Study, segment: Segment) -> DataFrame:
    return join_session_orders(
        shop.sessions.filter(in_scope(study.cutoff, segment)), shop.orders
    )


def _build_column_names(prefixes: tuple[str, ...], *suffixes: str) -> list[str]:
    return [f"{prefix}_{suffix}" for suffix in suffixes for prefix in prefixes]


def monthly_source_trend(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Compute monthly sessions, orders, revenue and margin for the main source to track its growth."""
    return traffic.revenue_trend(
        _get_session_totals(Shop(spark, source), study, study.main_source), by_year
    )


def monthly_campaign_trend(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Count monthly sessions and orders by campaign for the main source."""
    return traffic.campaign_trend(
        _get_session_totals(Shop(spark, source), study, study.main_source), by_year
    )


def monthly_conversion_rate(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Compute monthly orders per 100 sessions across all traffic to track site improvement."""
    return traffic.conversion_trend(
        _get_session_totals(Shop(spark, source), study), by_year
    )


def paid_organic_direct_mix(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Count monthly sessions and orders by paid source, with organic and direct as separate channels."""
    shop = Shop(spark, source)
    return traffic.compute_channel_trend(
        with_channel_and_order_totals(
            shop.sessions.filter(in_scope(study.cutoff)), shop.orders
        ),
        by_year,
    )


def folded_campaign_trend(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Count monthly sessions and orders by UTM source and campaign, ignoring case and surrounding whitespace."""
    return traffic.compute_normalized_campaign_trend(
        _get_session_totals(Shop(spark, source), study)
    )


def session_order_detail(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    segment: Segment | None = None,
) -> DataFrame:
    """Return sessions in ``segment`` (default: the main source) joined to their orders, for drill-down."""
    return _get_order_records(
        Shop(spark, source), study, segment or study.main_source
    ).select(
        SESSION_ID,
        "created_at",
        "month_nr",
        "utm_source",
        ORDER_ID,
        "items_purchased",
        "price_usd",
        "cogs_usd",
    )


def _stage_campaign_flags(shop: Shop, study: Study) -> DataFrame:
    session_orders_df = _get_order_records(shop, study, study.main_source)
    return stage(
        traffic.with_value_flags(session_orders_df, "utm_campaign", study.campaigns),
        "campaign_flags",
    )


def campaign_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the main source's sessions and orders with brand and nonbrand flags."""
    flag_columns = _build_column_names(study.campaigns, "order", "session")
    flagged_df = _stage_campaign_flags(Shop(spark, source), study)
    return flagged_df.select(
        SESSION_ID, "month_nr", "utm_campaign", ORDER_ID, *flag_columns
    )


def monthly_campaign_pivot(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Pivot the main source's monthly metrics by campaign (brand and nonbrand) to track brand growth.

    Registers the unaggregated rows as the ``campaign_flags`` temp view.
    """
    return traffic.campaign_pivot(
        _stage_campaign_flags(Shop(spark, source), study), study.campaigns, by_year
    )


def _stage_device_flags(shop: Shop, study: Study) -> DataFrame:
    session_orders_df = _get_order_records(shop, study, study.main_campaign)
    return stage(
        traffic.with_value_flags(session_orders_df, "device_type", study.devices),
        "device_flags",
    )


def device_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the main campaign's sessions and orders with mobile and desktop flags."""
    dimensions = ("utm_source", "utm_campaign", "device_type")
    flag_columns = _build_column_names(study.devices, "session", "order")
    flagged_df = _stage_device_flags(Shop(spark, source), study)
    return flagged_df.select(
        "month_nr", SESSION_ID, "created_at", *dimensions, ORDER_ID, *flag_columns
    )


def monthly_device_pivot(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Pivot the main campaign's monthly sessions and orders by device type (mobile and desktop).

    Registers the unaggregated rows as the ``device_flags`` temp view.
    """
    return traffic.device_pivot(
        _stage_device_flags(Shop(spark, source), study), study.devices, by_year
    )


def _flag_session_referrers(shop: Shop, study: Study) -> DataFrame:
    return traffic.with_referrer_flags(
        shop.sessions.filter(in_scope(study.cutoff)), study.engines
    )


def _stage_referrer_flags(shop: Shop, study: Study) -> DataFrame:
    untagged_df = _flag_session_referrers(shop, study).filter(
        col("utm_source").isNull()
    )
    return stage(
        untagged_df.select(
            SESSION_ID, "http_referer", *_build_column_names(study.engines, "session1")
        ),
        "referrer_flags",
    )


def _stage_source_flags(shop: Shop, study: Study) -> DataFrame:
    _stage_referrer_flags(shop, study)
    session_orders_df = join_session_orders(
        _flag_session_referrers(shop, study), shop.orders
    )
    return stage(
        traffic.with_source_flags(session_orders_df, study.sources), "source_flags"
    )


def _stage_channel_flags(shop: Shop, study: Study) -> DataFrame:
    flagged_df = traffic.with_channel_flags(
        _stage_source_flags(shop, study), study.sources, study.engines
    )
    return stage(flagged_df, "channel_flags")


def referrer_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return sessions with no UTM source, flagged by the search engines that match their referrer."""
    return _stage_referrer_flags(Shop(spark, source), study)


def source_flags(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return all sessions and orders with UTM source flags, plus referrer flags for untagged sessions."""
    flag_columns = _build_column_names(study.sources, "session") + _build_column_names(
        study.engines, "session1"
    )
    flagged_df = _stage_source_flags(Shop(spark, source), study)
    return flagged_df.select(
        "month_nr", SESSION_ID, ORDER_ID, "utm_source", *flag_columns
    )


def channel_attribution(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return all sessions and orders with channel flags based on UTM source, falling back to the referrer."""
    flag_columns = _build_column_names(study.engines, "session") + _build_column_names(
        study.sources, "total", "order"
    )
    flagged_df = _stage_channel_flags(Shop(spark, source), study)
    return flagged_df.select(
        "month_nr", SESSION_ID, ORDER_ID, "utm_source", *flag_columns
    )


def monthly_channel_mix(
    spark: SparkSession,
    source: SourceLike,
    study: Study = STUDY,
    *,
    by_year: bool = False,
) -> DataFrame:
    """Count monthly sessions and orders for the study's sources, attributing search referrals to their engine.

    Registers intermediate results as the ``referrer_flags``, ``source_flags`` and ``channel_flags`` temp views.
    """
    return traffic.channel_pivot(
        _stage_channel_flags(Shop(spark, source), study), study.sources, by_year
    )
