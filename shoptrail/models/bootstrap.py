"""Bootstrap confidence interval for the lift in revenue per session between the arms of an A/B test."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.measures import flag, money_or_zero
from shoptrail.sources.staging import materialize

MIN_ARM_SESSIONS = 20


def bootstrap_lift_interval(
    sessions: DataFrame, confidence: float = 0.95, replicates: int = 2000, seed: int = 0
) -> DataFrame:
    """Return one row with the arm sizes, the lift and its percentile interval from resampling each arm.

    Sessions with equal revenue are interchangeable, so a resample is a multinomial draw over the distinct
    revenue values and its cost does not grow with traffic. The values are hashed into buckets: one draw
    allocates an arm's sessions to buckets, then each bucket's task resamples its allocation over its values.
    """
    cents = (money_or_zero("revenue") * 100).cast("long").alias("cents")
    revenue_groups = sessions.groupBy(flag(col("variant")).alias("arm"), cents)
    histogram = materialize(revenue_groups.agg(count("*").alias("sessions")))
    # Scale with the square root of the histogram size to keep both the bucket count and each bucket small.
    bucket_count = max(1, math.isqrt(histogram.count()) // 8)
    buckets = histogram.withColumn(
        "bucket", pmod(xxhash64("cents"), lit(bucket_count))
    ).groupBy("arm", "bucket")

    bucket_sizes = np.zeros((2, bucket_count), dtype=np.int64)
    revenue_by_arm = [0, 0]
    bucket_totals = buckets.agg(
        F.sum("sessions"), F.sum(col("cents") * col("sessions"))
    )
    for arm, bucket, size, revenue in bucket_totals.collect():
        bucket_sizes[arm, bucket] = size
        revenue_by_arm[arm] += revenue
    control_size, variant_size = bucket_sizes.sum(axis=1).tolist()

    def compute_lift(control_cents: Column, variant_cents: Column) -> Column:
        return (
            try_divide(variant_cents, lit(variant_size))
            - try_divide(control_cents, lit(control_size))
        ) / 100

    if min(control_size, variant_size) < MIN_ARM_SESSIONS:
        lifts = sessions.sparkSession.range(0).select(
            col("id").cast("double").alias("lift")
        )
    else:
        resampled = buckets.applyInArrow(
            _make_resampler(bucket_sizes, replicates, seed),
            "arm int, replicate long, cents long",
        )
        arm_cents = (F.sum(when(col("arm") == arm, col("cents"))) for arm in (0, 1))
        lifts = resampled.groupBy("replicate").agg(
            compute_lift(*arm_cents).alias("lift")
        )
    tail_prob = (1 - confidence) / 2
    return lifts.agg(
        lit(control_size).cast("long").alias("control_sessions"),
        lit(variant_size).cast("long").alias("variant_sessions"),
        compute_lift(*map(lit, revenue_by_arm)).alias("lift"),
        percentile_approx("lift", tail_prob, 10 * replicates).alias("lift_low"),
        percentile_approx("lift", 1 - tail_prob, 10 * replicates).alias("lift_high"),
    )


def _make_resampler(
    bucket_sizes: np.ndarray, replicates: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    def resample_bucket(histogram: pa.Table) -> pa.Table:
        arm = histogram["arm"][0].as_py()
        bucket = histogram["bucket"][0].as_py()
        sorted_histogram = histogram.sort_by("cents")
        cents = sorted_histogram["cents"].to_numpy()
        session_counts = sorted_histogram["sessions"].to_numpy()
        # All buckets in an arm repeat this draw with the same seed, so their allocations sum to the arm size.
        arm_size = bucket_sizes[arm].sum()
        allocations = np.random.default_rng([seed, arm]).multinomial(
            arm_size, bucket_sizes[arm] / arm_size, replicates
        )
        rng = np.random.default_rng([seed, arm, bucket + 1])
        probabilities = session_counts / session_counts.sum()
        revenues = [
            rng.multinomial(sample_size, probabilities) @ cents
            for sample_size in allocations[:, bucket]
        ]
        arm_ids = np.full(replicates, arm, dtype=np.int32)
        return pa.table(
            {"arm": arm_ids, "replicate": np.arange(replicates), "cents": revenues}
        )

    return resample_bucket
