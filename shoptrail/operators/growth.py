"""Traffic time series: growth, dependence on paid search, subtotals, rolling rates and anomalies.

Each operator first aggregates sessions to one row per period and group. Its windows run over those rows,
so their size depends on the length of the history and not on traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count_if,
    date_add,
    desc,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    unix_date,
    when,
)

from shoptrail.functions.dates import month_ordinal, month_start
from shoptrail.functions.labels import channel, extract_referrer_host
from shoptrail.functions.measures import money_or_zero, safe_divide, sum_or_zero
from shoptrail.operators.sessions import with_order_totals

CUBE_DIMENSIONS = ("month_start", "channel", "utm_campaign", "device_type")
BASELINE_WEEKS = 4
MIN_EFFECT = 1e-6


def _month() -> Column:
    return month_start("created_at").alias("month_start")


def _session_date() -> Column:
    return to_date("created_at").alias("session_date")


def compute_monthly_growth(totals: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth; null if the comparison month is missing."""
    monthly_totals = totals.groupBy(_month()).agg(
        F.count("*").alias("sessions"),
        F.sum("orders").alias("orders"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
    )
    month_window = Window.orderBy(month_ordinal("month_start"))

    def growth_rate(measure: str, months_back: int) -> Column:
        return (
            safe_divide(
                measure,
                F.max(measure).over(
                    month_window.rangeBetween(-months_back, -months_back)
                ),
            )
            - 1
        )

    return monthly_totals.withColumns(
        {
            "session_growth": growth_rate("sessions", 1),
            "revenue_growth": growth_rate("revenue", 1),
            "session_growth_yearly": growth_rate("sessions", 12),
            "revenue_to_date": money_or_zero(F.sum("revenue").over(month_window)),
        }
    )


def compute_source_dependence(totals: DataFrame, source: str) -> DataFrame:
    """Compute the monthly shares of ``source`` and the ratios of brand, organic and direct traffic to nonbrand."""
    is_from_source = col("utm_source") == source
    has_utm_source = col("utm_source").isNotNull()
    is_organic = col("channel") == "organic"
    nonbrand_sessions = count_if(has_utm_source & (col("utm_campaign") == "nonbrand"))
    return totals.groupBy(_month()).agg(
        safe_divide(count_if(is_from_source), F.count("*")).alias(
            f"{source}_session_share"
        ),
        safe_divide(
            sum_or_zero(when(is_from_source, col("revenue"))), F.sum("revenue")
        ).alias(f"{source}_revenue_share"),
        nonbrand_sessions.alias("nonbrand_sessions"),
        safe_divide(
            count_if(has_utm_source & (col("utm_campaign") == "brand")),
            nonbrand_sessions,
        ).alias("brand_ratio"),
        safe_divide(count_if(~has_utm_source & is_organic), nonbrand_sessions).alias(
            "organic_ratio"
        ),
        safe_divide(count_if(~has_utm_source & ~is_organic), nonbrand_sessions).alias(
            "direct_ratio"
        ),
    )


def traffic_cube(totals: DataFrame) -> DataFrame:
    """Aggregate sessions, exact distinct visitors, orders and revenue for every subset of ``CUBE_DIMENSIONS``.

    A plain cube with a distinct count would hold and shuffle every visitor sixteen times. Here each is shuffled once,
    with the set of cube cells they appear in, and visitors with the same set are rolled up together. Cells are
    deduplicated within each set's row, so after the roll-up Spark keeps only one total for each row of the result.
    """
    sessions = totals.withColumn("month_start", _month()).withColumn(
        "cell", struct(*CUBE_DIMENSIONS)
    )
    additive_measures = [
        F.sum(measure).alias(measure) for measure in ("sessions", "orders", "revenue")
    ]
    cell_totals = sessions.groupBy(array("cell").alias("cells")).agg(*additive_measures)
    by_visitor = sessions.filter(col("user_id").isNotNull()).groupBy("user_id")
    visitor_cells = by_visitor.agg(sort_array(collect_set("cell")).alias("cells"))
    visitor_counts = visitor_cells.groupBy("cells").agg(F.count("*").alias("visitors"))
    return (
        _expand_grouping_sets(
            cell_totals.unionByName(visitor_counts, allowMissingColumns=True)
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            *(
                sum_or_zero(measure).alias(measure)
                for measure in ("sessions", "visitors", "orders")
            ),
            money_or_zero(F.sum("revenue")).alias("revenue"),
            safe_divide(F.sum("orders"), F.sum("sessions")).alias("conversion_rate"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct subtotal that its ``cells`` contribute to.

    ``rolled_up`` is a bitmask with a bit set for each omitted dimension.
    """

    def roll_up_cell(cell: Column) -> Column:
        dimension_bits = zip(CUBE_DIMENSIONS, reversed(range(len(CUBE_DIMENSIONS))))
        return struct(
            *(
                when(getbit("rolled_up", lit(bit)) == 0, cell[name]).alias(name)
                for name, bit in dimension_bits
            )
        )

    grouping_sets = df.withColumn(
        "rolled_up", explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    )
    sorted_cells = grouping_sets.withColumn(
        "cells", sort_array(transform("cells", roll_up_cell))
    )
    # On structs, ``array_distinct`` compares all pairs, which is too slow for a bot that appears in very many cells.
    distinct_cells = F.filter(
        "cells", lambda cell, index: ~cell.eqNullSafe(get("cells", index - 1))
    )
    return sorted_cells.select("*", inline(distinct_cells)).drop("cells")


def daily_traffic(totals: DataFrame) -> DataFrame:
    """Aggregate sessions, orders, units, revenue and COGS by day, source, campaign and device."""
    return totals.groupBy(
        _session_date(), "utm_source", "utm_campaign", "device_type"
    ).agg(
        F.count("*").alias("sessions"),
        count_if("converted").alias("converted_sessions"),
        F.sum("orders").alias("orders"),
        sum_or_zero("units").alias("units"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        money_or_zero(F.sum("cogs")).alias("cogs"),
    )


def count_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions by channel and day."""
    return sessions.groupBy(channel(), _session_date()).agg(
        F.count("*").alias("sessions")
    )


def compute_rolling_conversion(
    totals: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each channel's orders per session over the trailing ``window_days`` calendar days, per day with traffic."""
    daily_totals = totals.groupBy("channel", _session_date()).agg(
        F.count("*").alias("sessions"), F.sum("orders").alias("orders")
    )
    channel_window = Window.partitionBy("channel").orderBy(unix_date("session_date"))
    rates = {}
    for days in window_days:
        rolling_window = channel_window.rangeBetween(1 - days, 0)
        rates[f"conversion_{days}d"] = safe_divide(
            F.sum("orders").over(rolling_window), F.sum("sessions").over(rolling_window)
        )
    return daily_totals.withColumns(rates)


def detect_traffic_anomalies(
    sessions: DataFrame, factor: float = 2, z_threshold: float = 3
) -> DataFrame:
    """Find days on which a channel's sessions deviate from its same-weekday median over the previous four weeks.

    An anomaly differs by a ratio of ``factor`` or more, and by more than ``z_threshold`` standard deviations
    of a Poisson count. Each day's count is exploded onto the later days that use it as a baseline, which
    also produces rows for the days on which a channel had no sessions at all.
    """
    first_day, last_day = (
        sessions.agg(to_date(agg_func("created_at"))).scalar()
        for agg_func in (F.min, F.max)
    )
    lagged_counts = (
        count_daily_sessions(sessions)
        .withColumn("weeks_back", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("session_date", date_add("session_date", 7 * col("weeks_back")))
        .filter(
            col("session_date").between(
                date_add(first_day, 7 * BASELINE_WEEKS), last_day
            )
        )
    )
    current_count, *prior_counts = (
        sum_or_zero(when(col("weeks_back") == weeks, col("sessions")))
        for weeks in range(BASELINE_WEEKS + 1)
    )
    median = (sum(prior_counts) - least(*prior_counts) - greatest(*prior_counts)) / 2
    comparison = lagged_counts.groupBy("channel", "session_date").agg(
        current_count.alias("sessions"), median.alias("baseline")
    )

    count = col("sessions")
    baseline = col("baseline")
    anomaly_kind = when(count >= baseline * factor, "spike").when(
        count <= baseline / factor, "drop"
    )
    is_significant = (count - baseline) ** 2 > z_threshold**2 * greatest(
        baseline, lit(1)
    )
    return comparison.withColumn("kind", anomaly_kind).filter(
        col("kind").isNotNull() & is_significant
    )


def top_referrer_hosts(
    sessions: DataFrame, orders: DataFrame, top: int = 10
) -> DataFrame:
    """Return each month's ``top`` referring hosts by sessions.

    Spark applies the rank limit in each task before the shuffle, so a month's full list of hosts is never
    shuffled to a single partition.
    """
    referred_sessions = sessions.withColumn(
        "host", extract_referrer_host("http_referer")
    ).filter(col("host") != "")
    totals = with_order_totals(referred_sessions, orders)
    host_totals = totals.groupBy(_month(), "host").agg(
        F.count("*").alias("sessions"), F.sum("orders").alias("orders")
    )
    position = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("sessions"), "host")
    )
    ranked = host_totals.select(
        "month_start", "host", position.alias("position"), "sessions", "orders"
    )
    return ranked.filter(col("position") <= top)


def build_revenue_bridge(totals: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change of each channel and device into five effects.

    The prior month's revenue is scaled in turn by the growth in total traffic, in the segment's sessions and in its
    orders; the residual is order value. A segment without orders in the prior month has only a ``new_effect``.
    """
    aggregates = (
        F.count("*").alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    segment_totals = totals.groupBy(_month(), "channel", "device_type").agg(*aggregates)
    exploded = segment_totals.withColumn("age", explode(lit([0, 1])))
    lagged_totals = exploded.withColumn("month_start", add_months("month_start", "age"))
    comparison = lagged_totals.groupBy("month_start", "channel", "device_type").agg(
        *(
            sum_or_zero(when(col("age") == lag, col(measure))).alias(
                f"{measure}_{period}"
            )
            for measure in ("sessions", "orders", "revenue")
            for lag, period in enumerate(("now", "before"))
        )
    )
    month_window = Window.partitionBy("month_start")
    traffic_ratio = safe_divide(
        F.sum("sessions_now").over(month_window),
        F.sum("sessions_before").over(month_window),
    )
    volume_ratio = col("volume")
    session_ratio = safe_divide("sessions_now", "sessions_before")
    order_ratio = safe_divide("orders_now", "orders_before")
    prior_revenue = col("revenue_before")
    current_revenue = col("revenue_now")
    has_prior_orders = col("orders_before") > 0
    effects = {
        "volume_effect": prior_revenue * (volume_ratio - 1),
        "mix_effect": prior_revenue * (session_ratio - volume_ratio),
        "conversion_effect": prior_revenue * (order_ratio - session_ratio),
        "order_value_effect": current_revenue - prior_revenue * order_ratio,
        "new_effect": when(~has_prior_orders, current_revenue.cast("double")),
    }
    effect_columns = (
        when(F.abs(effect) >= MIN_EFFECT, effect).otherwise(0.0).alias(name)
        for name, effect in effects.items()
    )
    consecutive_months = comparison.withColumn("volume", traffic_ratio).filter(
        volume_ratio > 0
    )
    revenue_change = money_or_zero(
        money_or_zero(current_revenue) - money_or_zero(prior_revenue)
    ).alias("revenue_change")
    return consecutive_months.select(
        "month_start", "channel", "device_type", revenue_change, *effect_columns
    )
