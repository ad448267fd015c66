"""Estimate the new billing page's revenue uplift by audience and choose a page for each session."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sqrt,
    stddev,
    var_pop,
    when,
    xxhash64,
)

from shoptrail.functions.labels import first_matching_label
from shoptrail.functions.measures import constant, money_or_zero, safe_divide
from shoptrail.operators.split_tests import ARMS, arm_size_aggregates, in_arm
from shoptrail.settings import CAMPAIGNS, DEVICES, SplitTest
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.staging import materialize

# Keeps the inverse-variance weights finite when every session in the test has the same revenue.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class UpliftEstimate:
    """A difference in mean revenue per billing session, and its variance."""

    uplift: float
    variance: float


def audience() -> Column:
    """Assign one of 30 audiences by device, traffic type and ``returning``, all known before checkout."""
    device = when(col("device_type").isin(*DEVICES), col("device_type")).otherwise(
        "other"
    )
    has_utm_source = col("utm_source").isNotNull()
    traffic_rules = [
        (has_utm_source & col("utm_campaign").isin(*CAMPAIGNS), col("utm_campaign")),
        (has_utm_source, "promotion"),
        (col("http_referer").isNotNull(), "organic"),
    ]
    visitor_type = when(col("returning"), "returning").otherwise("new")
    return concat_ws(
        "/", device, first_matching_label(traffic_rules, "direct"), visitor_type
    ).alias("audience")


def estimate_audience_uplift(assignments: DataFrame) -> dict[str, UpliftEstimate]:
    """Estimate the raw uplift for each audience that has sessions in both arms."""
    revenue = money_or_zero("revenue").cast("double")
    means = (avg(when(in_arm(arm), revenue)).alias(arm) for arm in ARMS)
    sum_of_squares = (var_pop(revenue) * count("*")).alias("squares")
    audiences = (
        assignments.groupBy(audience())
        .agg(*arm_size_aggregates(), *means, sum_of_squares)
        .dropna()
        .collect()
    )
    session_count = sum(
        row.control_sessions + row.variant_sessions for row in audiences
    )
    # Use the pooled variance, because a small audience's own variance is too noisy for weighting.
    pooled_variance = max(
        sum(row.squares for row in audiences) / max(session_count - len(audiences), 1),
        _MIN_VARIANCE,
    )
    raw_estimates = {}
    for row in sorted(audiences):
        variance = (
            pooled_variance / row.control_sessions
            + pooled_variance / row.variant_sessions
        )
        raw_estimates[row.audience] = UpliftEstimate(
            row.variant - row.control, variance
        )
    return raw_estimates


def shrink_estimates(
    estimates: Mapping[str, UpliftEstimate],
) -> tuple[dict[str, UpliftEstimate], UpliftEstimate]:
    """Shrink each audience's estimate towards the pooled uplift, with more shrinkage for noisier estimates.

    Uses a random-effects model with the DerSimonian-Laird estimate of between-audience variance (tau squared).
    Returns the shrunken estimates and a fallback for audiences that the test did not measure.
    """

    def pool_estimates(tau_squared: float) -> UpliftEstimate:
        precision = sum(1 / (raw.variance + tau_squared) for raw in estimates.values())
        weighted_sum = sum(
            raw.uplift / (raw.variance + tau_squared) for raw in estimates.values()
        )
        return UpliftEstimate(weighted_sum / precision, 1 / precision)

    tau_squared = 0.0
    if len(estimates) > 1:
        fixed_effect = pool_estimates(0.0)
        excess_q = sum(
            (raw.uplift - fixed_effect.uplift) ** 2 / raw.variance
            for raw in estimates.values()
        ) - (len(estimates) - 1)
        scale = 1 / fixed_effect.variance - fixed_effect.variance * sum(
            raw.variance**-2 for raw in estimates.values()
        )
        tau_squared = max(excess_q / scale, 0.0)
    pooled = pool_estimates(tau_squared)

    def shrink(raw: UpliftEstimate) -> UpliftEstimate:
        weight = tau_squared / (tau_squared + raw.variance)
        uplift = weight * raw.uplift + (1 - weight) * pooled.uplift
        return UpliftEstimate(
            uplift, weight * raw.variance + (1 - weight) ** 2 * pooled.variance
        )

    return {name: shrink(raw) for name, raw in estimates.items()}, UpliftEstimate(
        pooled.uplift, pooled.variance + tau_squared
    )


def _predict_uplift(assignments: DataFrame) -> Column:
    """Fit on ``assignments`` and return each session's [uplift, standard error]; null if no audience has both arms."""

    def to_list(estimate: UpliftEstimate) -> list[float]:
        return [estimate.uplift, estimate.variance**0.5]

    raw_estimates = estimate_audience_uplift(assignments)
    if not raw_estimates:
        return lit(None).cast("array<double>")
    estimates, fallback = shrink_estimates(raw_estimates)
    lookup = constant(
        {name: to_list(estimate) for name, estimate in estimates.items()},
        "map<string, array<double>>",
    )
    return coalesce(lookup[audience()], lit(to_list(fallback)))


def choose_pages(
    assignments: DataFrame, later_sessions: DataFrame, test: SplitTest
) -> DataFrame:
    """Predict each later session's revenue uplift, given that it reaches billing, and choose its billing page.

    Without experiment data, the uplift is null and every session gets the control page.
    """
    prediction = _predict_uplift(assignments)
    return later_sessions.select(
        SESSION_ID,
        audience(),
        prediction[0].alias("predicted_uplift"),
        prediction[1].alias("std_error"),
        when(prediction[0] > 0, test.variant_page)
        .otherwise(test.control_page)
        .alias("billing_page"),
    )


def cross_validate_policies(assignments: DataFrame, num_folds: int = 3) -> DataFrame:
    """Estimate revenue per billing session for each ``policy``: always control, always variant, or targeted.

    Each session's page is chosen by a model fitted to the other folds. Assignment was randomized, so each policy
    is evaluated by inverse propensity weighting of the sessions whose assigned page matches its choice.
    """
    assignments, fold = materialize(assignments), pmod(
        xxhash64(SESSION_ID), lit(num_folds)
    )
    uplift = first_matching_label(
        (fold == index, _predict_uplift(assignments.filter(fold != index))[0])
        for index in range(num_folds)
    )
    policies = {
        "control": lit(False),
        "variant": lit(True),
        "targeted": coalesce(uplift > 0, lit(False)),
    }
    choices = map_from_arrays(lit(list(policies)), array(*policies.values()))
    variant = col("variant")
    choice = col("choice")
    propensity = assignments.agg(avg(variant.cast("int"))).scalar()
    weighted_revenue = safe_divide(
        money_or_zero("revenue"), when(variant, propensity).otherwise(1 - propensity)
    )
    decisions = assignments.withColumn("weighted", weighted_revenue).select(
        "*", explode(choices).alias("policy", "choice")
    )
    policy_revenue = when(variant == choice, col("weighted")).otherwise(0)
    return decisions.groupBy("policy").agg(
        count("*").alias("sessions"),
        avg(choice.cast("int")).alias("variant_share"),
        avg(policy_revenue).alias("revenue_per_session"),
        safe_divide(stddev(policy_revenue), sqrt(count("*"))).alias("std_error"),
    )
