"""Monthly sessions, orders and revenue by source, campaign, device and channel.

Trends count each session once. Pivots count session-order records, so a session with two orders counts
twice. The pivot flags are 0 or 1 on session-order records; on session totals they are weighted by the
session's record count, which gives the same pivot without a join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.functions.dates import month_keys
from shoptrail.functions.labels import normalize_tag
from shoptrail.functions.measures import flag, money_sum, safe_divide
from shoptrail.settings import CAMPAIGNS, DEVICES, SEARCH_ENGINES, SOURCES


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("sessions").alias("number_of_sessions"),
        F.sum("orders").alias("number_of_orders"),
    ]


def revenue_trend(totals: DataFrame, by_year: bool = False) -> DataFrame:
    """Aggregate sessions, orders, units, revenue, cost and margin by month. Sales totals are null without orders."""
    revenue = money_sum("revenue")
    cogs = money_sum("cogs")
    return totals.groupBy(*month_keys("month", by_year)).agg(
        *_volume_aggregates(),
        F.sum("units").alias("number_of_sold_products"),
        revenue.alias("total_revenue"),
        cogs.alias("total_cogs"),
        safe_divide(revenue - cogs, revenue).alias("avg_margin"),
        safe_divide(revenue, F.sum("orders")).alias("avg_order_value"),
    )


def campaign_trend(totals: DataFrame, by_year: bool = False) -> DataFrame:
    """Count sessions and orders by raw campaign tag and month."""
    return totals.groupBy("utm_campaign", *month_keys("month", by_year)).agg(
        *_volume_aggregates()
    )


def compute_normalized_campaign_trend(totals: DataFrame) -> DataFrame:
    """Count sessions and orders by source, campaign and month, merging tags that differ in case or padding."""
    raw_tag_counts = totals.groupBy(
        "utm_source", "utm_campaign", *month_keys("month")
    ).agg(*_volume_aggregates())
    return raw_tag_counts.groupBy(
        normalize_tag("utm_source").alias("source"),
        normalize_tag("utm_campaign").alias("campaign"),
        "month",
    ).agg(
        *(
            F.sum(column).alias(column)
            for column in ("number_of_sessions", "number_of_orders")
        )
    )


def conversion_trend(totals: DataFrame, by_year: bool = False) -> DataFrame:
    """Compute sessions, orders and conversion rate (orders per 100 sessions) by month."""
    return with_conversion_percentage(
        totals.groupBy(*month_keys(by_year=by_year)).agg(*_volume_aggregates())
    )


def with_conversion_percentage(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn(
        "percentage_cvr_rate",
        safe_divide("number_of_orders", "number_of_sessions") * 100,
    )


def compute_channel_trend(totals: DataFrame, by_year: bool = False) -> DataFrame:
    """Count sessions and orders by month and channel, with each session in exactly one channel."""
    return totals.groupBy(*month_keys(by_year=by_year), "channel").agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders")
    )


def with_value_flags(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_session`` and ``<value>_order`` for each of the ``values`` of ``column``."""
    flags = {}
    for value in values:
        flags[f"{value}_session"], flags[f"{value}_order"] = _conditional_counts(
            col(column) == value
        )
    return df.withColumns(flags)


def with_referrer_flags(
    sessions: DataFrame, engines: Sequence[str] = SEARCH_ENGINES
) -> DataFrame:
    """Add ``<engine>_session1``, flagging untagged sessions whose referrer contains the engine name; null if tagged."""
    is_untagged = col("utm_source").isNull()
    return sessions.withColumns(
        {
            f"{engine}_session1": when(
                is_untagged, flag(col("http_referer").contains(engine))
            )
            for engine in engines
        }
    )


def with_source_flags(df: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Add ``<source>_session``, flagging sessions tagged with that source."""
    return df.withColumns(
        {f"{source}_session": flag(col("utm_source") == source) for source in sources}
    )


def with_channel_flags(
    flagged: DataFrame,
    sources: Sequence[str] = SOURCES,
    engines: Sequence[str] = SEARCH_ENGINES,
) -> DataFrame:
    """Combine source and referrer flags into ``<source>_total`` and ``<source>_order``.

    An untagged search referral is attributed to every engine whose name appears in its referrer.
    """
    flags = {}
    for source in sources:
        is_attributed = col(f"{source}_session") == 1
        if source in engines:
            is_attributed |= col(f"{source}_session1") == 1
        flags[f"{source}_total"], flags[f"{source}_order"] = _conditional_counts(
            is_attributed
        )
    return flagged.withColumns(flags)


def campaign_pivot(
    flagged: DataFrame, campaigns: Sequence[str] = CAMPAIGNS, by_year: bool = False
) -> DataFrame:
    """Sum the campaign flags by month."""
    sums = _sum_flags(campaigns, order="orders", session="sessions")
    return flagged.groupBy(*month_keys(by_year=by_year)).agg(*sums)


def device_pivot(
    flagged: DataFrame, devices: Sequence[str] = DEVICES, by_year: bool = False
) -> DataFrame:
    """Sum the device flags by month."""
    sums = _sum_flags(devices, session="sessions", order="orders")
    return flagged.groupBy(*month_keys(by_year=by_year)).agg(*sums)


def channel_pivot(
    flagged: DataFrame, sources: Sequence[str] = SOURCES, by_year: bool = False
) -> DataFrame:
    """Sum the flags from :func:`with_channel_flags` by month."""
    sums = _sum_flags(sources, total="sessions", order="orders")
    return flagged.groupBy(*month_keys(by_year=by_year)).agg(*sums)


def _conditional_counts(condition: Column) -> tuple[Column, Column]:
    return flag(condition) * col("records"), flag(condition) * col("orders")


def _sum_flags(values: Sequence[str], **suffixes: str) -> list[Column]:
    return [
        F.sum(f"{value}_{suffix}").alias(f"{value}_{sum_suffix}")
        for suffix, sum_suffix in suffixes.items()
        for value in values
    ]
