"""Approximate aggregations using mergeable, bounded-size sketches, and sampling.

Each task builds its sketches before the shuffle, so raw visitor, session and referrer rows are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    when,
)

from shoptrail.functions.dates import month_start, week_start
from shoptrail.functions.labels import channel
from shoptrail.functions.measures import in_hash_sample
from shoptrail.operators.sequences import add_global_row_number
from shoptrail.operators.sessions import summarize_session_views
from shoptrail.operators.skew import salted_join
from shoptrail.settings import FUNNEL
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID
from shoptrail.sources.staging import materialize

# Base-2 logarithms of the sketch sizes; the standard errors are 0.8% and 0.6%.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 15

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

# Frequent-item sketches are merged in this many groups, so that no task has to merge them all.
MERGE_GROUPS = 256


def _estimate_distinct_count(values: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(values, HLL_LG_CONFIG_K))


def estimate_monthly_visitors(totals: DataFrame) -> DataFrame:
    """Return exact session counts and approximate distinct visitor and buyer counts by month and channel."""
    user_id = col("user_id")
    return totals.groupBy(
        month_start("created_at").alias("month_start"), "channel"
    ).agg(
        F.count("*").alias("sessions"),
        _estimate_distinct_count(user_id).alias("visitors"),
        _estimate_distinct_count(when(col("converted"), user_id)).alias("buyers"),
    )


def daily_page_sketches(views: DataFrame) -> DataFrame:
    """Return the view count and an HLL sketch of session ids for each funnel page and day."""
    funnel_views = views.filter(
        col("pageview_url").isin([page for step in FUNNEL for page in step.pages])
    )
    return funnel_views.groupBy("pageview_url", to_date("created_at").alias("day")).agg(
        F.count("*").alias("views"),
        hll_sketch_agg(SESSION_ID, HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_page_reach(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into views and approximate distinct sessions per page by day, week, month and overall."""
    periods = {
        "day": col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
        "all": lit(None).cast("date"),
    }
    grains = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    )
    return (
        daily_sketches.select("*", inline(array(*grains)))
        .groupBy("pageview_url", "grain", "period_start")
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sessions"),
        )
    )


def estimate_duration_quantiles(
    totals: DataFrame, views: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by device type and conversion status."""
    quantiles = percentile_approx(
        "duration_seconds",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    sessions_with_views = totals.join(summarize_session_views(views), SESSION_ID)
    return sessions_with_views.groupBy("device_type", "converted").agg(
        F.count("*").alias("sessions"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_referrers(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every referrer with at least ``min_share`` of referred sessions, and none with under half that share.

    The sketches are sized for an error below a quarter of ``min_share``, and the threshold is set halfway
    between the two bounds.
    """
    referrers = sessions.select("http_referer").filter(col("http_referer").isNotNull())
    top_k = math.ceil(10 / min_share)
    top_items = call_function(
        "approx_top_k", col("http_referer"), lit(top_k), lit(2 * top_k)
    )
    grouped = referrers.withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("group")
    estimates = (
        grouped.agg(top_items.alias("items"))
        .select(inline("items"))
        .groupBy(col("item").alias("http_referer"))
        .agg(F.sum("count").alias("sessions"))
        .withColumn("total_sessions", referrers.agg(F.count("*")).scalar())
    )
    return estimates.filter(
        col("sessions") >= col("total_sessions") * (0.75 * min_share)
    )


def estimate_channel_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of channels.

    Pairs are generated from channel indices only, then joined to one sketch per channel. The error of both
    estimates is relative to the union size, so a tiny overlap with a large channel may be estimated as 0.
    """
    identified_sessions = sessions.filter(col("user_id").isNotNull())
    sketch = theta_sketch_agg("user_id", THETA_LG_NOM_ENTRIES).alias("sketch")
    channel_sketches, num_channels = add_global_row_number(
        materialize(identified_sessions.groupBy(channel()).agg(sketch)), "channel"
    )
    sketch_pairs = (
        generate_index_pairs(sessions.sparkSession, num_channels)
        .join(channel_sketches.toDF("channel_a", "a", "lower"), "lower")
        .join(channel_sketches.toDF("channel_b", "b", "higher"), "higher")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_LG_NOM_ENTRIES))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return sketch_pairs.select(
        "channel_a",
        "channel_b",
        union_size.alias("either_visitors"),
        intersection_size.alias("shared_visitors"),
    )


def generate_index_pairs(spark: SparkSession, count: int) -> DataFrame:
    """Generate all index pairs with ``0 <= lower < higher < count``, distributing the work across tasks."""
    indices = (
        spark.range(1, max(count, 1))
        .toDF("higher")
        .repartition(spark.sparkContext.defaultParallelism)
    )
    return indices.select(
        explode(sequence(lit(0), col("higher") - 1)).alias("lower"), "higher"
    )


def draw_weighted_sample(
    totals: DataFrame, views: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return the views of all converted sessions and ``1 / one_in`` of the rest, with inverse-probability weights.

    Sampling uses a hash of the session id, so it is deterministic regardless of row order or task retries.
    """
    weight = when(col("converted"), 1).otherwise(one_in).alias("weight")
    sampled_sessions = totals.filter(
        col("converted") | in_hash_sample(one_in, SESSION_ID, lit(seed))
    ).select(SESSION_ID, weight)
    pageviews = views.select(SESSION_ID, VIEW_ID, "pageview_url")
    return salted_join(sampled_sessions, SESSION_ID, {VIEW_ID: pageviews}).select(
        *pageviews.columns, "weight"
    )
