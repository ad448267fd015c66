"""Assign sessions to the arms of a split (A/B) test and evaluate the results.

``assignments`` parameters are sessions with the columns added by :func:`with_arms`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    to_date,
    var_pop,
    when,
)

from shoptrail.functions.dates import in_date_range
from shoptrail.functions.labels import first_matching_label, in_segment
from shoptrail.functions.measures import money_or_zero, safe_divide
from shoptrail.operators.sessions import prefilter_by_sessions
from shoptrail.settings import SplitTest
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID

ARMS = ("control", "variant")

# Critical values: two-sided z-test at the 5% level, and chi-square with one degree of freedom at the 0.1% level.
Z_CRITICAL = 1.96
CHI_SQUARE_CRITICAL = 10.828


def in_arm(arm: str) -> Column:
    return col("variant") == (arm == "variant")


def _determines_arm(test: SplitTest) -> Column:
    return lit(True) if test.on_landing else col("pageview_url").isin(*test.pages)


def _arm_aggregates(test: SplitTest) -> list[Column]:
    """Return the ``variant`` and ``mixed`` aggregate expressions over a session's views."""
    url = col("pageview_url")
    is_variant = first_matching_label(
        [(url == test.control_page, False), (url == test.variant_page, True)]
    )
    variant = min_by(is_variant, when(_determines_arm(test), col(VIEW_ID)))
    return [
        variant.alias("variant"),
        (F.min(is_variant) != F.max(is_variant)).alias("mixed"),
    ]


def _is_eligible(test: SplitTest) -> Column:
    return in_date_range("created_at", test.first_day, test.last_day) & in_segment(
        test.segment
    )


def with_arms(sessions: DataFrame, views: DataFrame, test: SplitTest) -> DataFrame:
    """Add ``variant`` (null for sessions in neither arm) and ``mixed`` (true if the session viewed both pages)."""
    arms = (
        prefilter_by_sessions(views, sessions)
        .filter(_determines_arm(test))
        .groupBy(SESSION_ID)
        .agg(*_arm_aggregates(test))
    )
    return sessions.join(arms, SESSION_ID, "left")


def get_participants(
    sessions: DataFrame, views: DataFrame, *tests: SplitTest
) -> DataFrame:
    """Return one row per test and participating session, with ``test_name`` and the assigned arm, in a single pass."""
    eligible_sessions = sessions.filter(reduce(Column.__or__, map(_is_eligible, tests)))
    assignment_views = prefilter_by_sessions(views, eligible_sessions).filter(
        reduce(Column.__or__, map(_determines_arm, tests))
    )
    arms = array(
        *(
            struct(lit(test.name).alias("test_name"), *_arm_aggregates(test))
            for test in tests
        )
    )
    eligible_arms = (
        when(_is_eligible(test), col("_arms")[index])
        for index, test in enumerate(tests)
    )
    joined = eligible_sessions.join(
        assignment_views.groupBy(SESSION_ID).agg(arms.alias("_arms")), SESSION_ID
    )
    return joined.select(*sessions.columns, inline(array(*eligible_arms))).filter(
        col("variant").isNotNull()
    )


def arm_size_aggregates() -> list[Column]:
    return [count_if(in_arm(arm)).alias(f"{arm}_sessions") for arm in ARMS]


def compute_significance(
    assignments: DataFrame, tests: Sequence[SplitTest]
) -> DataFrame:
    """Run a pooled two-proportion z-test on the arms' conversion rates, returning one row per test."""
    converted = col("converted").cast("int")
    test_names = assignments.sparkSession.range(1, numPartitions=1).select(
        explode(lit([test.name for test in tests]))
    )
    by_test = assignments.unionByName(
        test_names.toDF("test_name"), allowMissingColumns=True
    ).groupBy("test_name")
    rates = by_test.agg(
        *arm_size_aggregates(),
        *(avg(when(in_arm(arm), converted)).alias(f"{arm}_rate") for arm in ARMS),
        avg(converted).alias("pooled_rate"),
    )
    pooled = col("pooled_rate")
    variance = (
        pooled
        * (1 - pooled)
        * (
            safe_divide(lit(1), "control_sessions")
            + safe_divide(lit(1), "variant_sessions")
        )
    )
    z_score = safe_divide(col("variant_rate") - col("control_rate"), sqrt(variance))
    is_significant = coalesce(F.abs(z_score) > Z_CRITICAL, lit(False))
    return rates.withColumns({"z_score": z_score, "significant": is_significant}).drop(
        "pooled_rate"
    )


def check_sample_ratio(
    assignments: DataFrame, dimension: str = "device_type"
) -> DataFrame:
    """Check for sample ratio mismatch per test and ``dimension`` value, using a chi-square test of a 50/50 split."""
    arm_sizes = assignments.groupBy("test_name", dimension).agg(
        *arm_size_aggregates(), count_if("mixed").alias("mixed_sessions")
    )
    control = col("control_sessions")
    variant = col("variant_sessions")
    chi_square = safe_divide(F.pow(control - variant, 2), control + variant)
    return arm_sizes.withColumns(
        {"chi_square": chi_square, "uneven": chi_square > CHI_SQUARE_CRITICAL}
    )


def compute_cumulative_lift(assignments: DataFrame, test: SplitTest) -> DataFrame:
    """Compute the cumulative lift in ``revenue`` per session and its standard error for each day of ``test``."""
    revenue = money_or_zero("revenue")
    daily_stats = assignments.groupBy(
        "variant", to_date("created_at").alias("test_date")
    ).agg(
        count("*").alias("sessions"),
        F.sum(revenue).alias("revenue"),
        var_pop(revenue).alias("variance"),
    )
    test_dates = assignments.sparkSession.range(1).select(
        explode(sequence(lit(test.first_day), lit(test.last_day))).alias("test_date")
    )
    date_spine = test_dates.withColumn("variant", explode(lit([False, True])))

    # Cumulative variance is the within-day variance plus the between-day variance. Shifting each daily mean
    # by the first day's mean avoids catastrophic cancellation in the difference of squares.
    window = Window.partitionBy("variant").orderBy("test_date")
    cumulative_count = F.sum("sessions").over(window)
    daily_count = col("sessions")
    daily_mean = safe_divide("revenue", "sessions")
    shifted_mean = col("shift")
    sum_squares = F.sum(daily_count * (col("variance") + shifted_mean**2)).over(window)
    sum_squares -= safe_divide(
        F.sum(daily_count * shifted_mean).over(window) ** 2, cumulative_count
    )
    cumulative_stats = (
        daily_stats.unionByName(date_spine, allowMissingColumns=True)
        .withColumn(
            "shift", daily_mean - first(daily_mean, ignorenulls=True).over(window)
        )
        .select(
            "variant",
            "test_date",
            coalesce(cumulative_count, lit(0)).alias("size"),
            safe_divide(F.sum("revenue").over(window), cumulative_count).alias("mean"),
            safe_divide(
                safe_divide(greatest(sum_squares, lit(0.0)), cumulative_count - 1),
                cumulative_count,
            ).alias("mean_variance"),
        )
    )

    def arm_metric(arm: str, metric: str) -> Column:
        return F.max(when(in_arm(arm), col(metric)))

    return cumulative_stats.groupBy("test_date").agg(
        *(arm_metric(arm, "size").alias(f"{arm}_sessions") for arm in ARMS),
        (arm_metric("variant", "mean") - arm_metric("control", "mean")).alias("lift"),
        sqrt(
            arm_metric("control", "mean_variance")
            + arm_metric("variant", "mean_variance")
        ).alias("std_error"),
    )
