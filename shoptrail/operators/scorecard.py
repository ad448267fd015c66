"""A monthly funnel and revenue scorecard for the pages and tags configured in a study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.dates import month_start
from shoptrail.functions.measures import money_or_zero, sum_or_zero
from shoptrail.operators.sessions import with_order_totals
from shoptrail.settings import Scorecard
from shoptrail.sources.schemas import SESSION_ID

OTHER_SEGMENT = "other"


def scorecard(
    sessions: DataFrame, views: DataFrame, orders: DataFrame, study: Scorecard
) -> DataFrame:
    """Compute total sessions, sessions reached, views and revenue by month, dimension, segment and funnel step.

    Sessions are pre-aggregated by segment combination before being unpivoted into one row per dimension.
    """
    url = col("pageview_url")
    steps = range(1, len(study.steps) + 1)
    view_aggs = (
        count_if(url.isin(*pages)).alias(f"views_{step}")
        for step, pages in zip(steps, study.steps)
    )
    step_views = (
        views.filter(url.isin([page for pages in study.steps for page in pages]))
        .groupBy(SESSION_ID)
        .agg(*view_aggs)
    )
    segments = _match_segments(study)
    segment_cols = (matches.alias(dimension) for dimension, matches in segments.items())
    session_segments = sessions.select(
        SESSION_ID, month_start("created_at").alias("month_start"), *segment_cols
    )

    aggregates = [count("*").alias("sessions")]
    for step in steps:
        reached = col(f"views_{step}") > 0
        aggregates.append(count_if(reached).alias(f"reached_{step}"))
        aggregates.append(F.sum(f"views_{step}").alias(f"views_{step}"))
        aggregates.append(F.sum(when(reached, col("revenue"))).alias(f"revenue_{step}"))
    totals = with_order_totals(session_segments, orders).join(
        step_views, SESSION_ID, "left"
    )
    combinations = totals.groupBy("month_start", *segments).agg(*aggregates)

    by_dimension = combinations.unpivot(
        combinations.drop(*segments).columns, list(segments), "dimension", "segment"
    )
    step_metrics = (
        struct(
            lit(step).alias("step_nr"),
            F.sum("sessions").alias("sessions"),
            F.sum(f"reached_{step}").alias("reached"),
            sum_or_zero(f"views_{step}").alias("views"),
            money_or_zero(F.sum(f"revenue_{step}")).alias("revenue"),
        )
        for step in steps
    )
    keys = "month_start", "dimension", "segment"
    by_segment = by_dimension.withColumn("segment", explode_outer("segment")).fillna(
        {"segment": OTHER_SEGMENT}
    )
    return (
        by_segment.groupBy(*keys)
        .agg(array(*step_metrics).alias("steps"))
        .select(*keys, inline("steps"))
    )


def _match_segments(study: Scorecard) -> dict[str, Column]:
    """Map each dimension to an array column of the configured values that a session matches."""

    def match_values(column: str, values: tuple[str, ...]) -> Column:
        return when(col(column).isin(*values), array(column))

    engine_matches = (
        when(col("http_referer").contains(engine), engine)
        for engine in dict.fromkeys(study.engines)
    )
    engines = array_compact(array(*engine_matches).cast("array<string>"))
    return {
        "campaign": match_values("utm_campaign", study.campaigns),
        "device": match_values("device_type", study.devices),
        "source": match_values("utm_source", study.sources),
        "engine": when(col("utm_source").isNull(), engines),
    }
