"""Segment sessions by engagement, using k-means on pageviews, distinct pages and duration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_distinct,
    desc,
    lit,
    log1p,
    transform,
    when,
)

from shoptrail.functions.dates import seconds_between
from shoptrail.functions.measures import constant, sum_or_zero
from shoptrail.operators.sequences import add_global_row_number
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.staging import materialized

ENGAGEMENT_METRICS = ("pageviews", "distinct_pages", "duration_seconds")

# K-means has converged when at most this fraction of sessions is reassigned in an iteration.
CONVERGENCE_THRESHOLD = 0.01
# Squared distances below this are rounding noise.
_DISTANCE_EPSILON = 1e-20


def compute_engagement(views: DataFrame) -> DataFrame:
    """Return one row per session with its ``ENGAGEMENT_METRICS``."""
    return views.groupBy(SESSION_ID).agg(
        F.count("*").alias("pageviews"),
        count_distinct("pageview_url").alias("distinct_pages"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias(
            "duration_seconds"
        ),
    )


def segment_sessions(views: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return :func:`compute_engagement` with a ``segment`` assigned by k-means on the log-transformed metrics.

    Lloyd's algorithm is initialized from equal-frequency duration buckets and never increases the sum of squared
    distances, so the segments fit at least as well as those buckets. Sessions with identical metrics are aggregated
    into weighted points. Segments are numbered by ascending duration, regardless of input row order.
    """
    sessions, session_count = add_global_row_number(
        compute_engagement(views), "duration_seconds", SESSION_ID
    )
    if not session_count:
        return sessions.drop("number").withColumn("segment", lit(0))
    bucket_size, remainder = divmod(session_count, num_segments)
    bucket_starts = (
        bucket * bucket_size + min(bucket, remainder) for bucket in range(num_segments)
    )
    bucket = sum((col("number") >= start).cast("int") for start in bucket_starts).alias(
        "band"
    )
    with materialized(
        sessions.groupBy(*ENGAGEMENT_METRICS, bucket).agg(F.count("*").alias("weight"))
    ) as points:
        bucket_means = sorted(
            points.groupBy("band").agg(_weighted_centroid()).collect()
        )
        centroids = _run_kmeans(points, np.array([row.mean for row in bucket_means]))
    return sessions.drop("number").withColumn(
        "segment", _nearest(centroids[np.lexsort(centroids.T)])
    )


def _weighted_centroid() -> Column:
    weight = col("weight")
    return array(
        *(
            F.sum(log1p(metric) * weight) / F.sum(weight)
            for metric in ENGAGEMENT_METRICS
        )
    ).alias("mean")


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared distance to each centroid, using a single literal so iterations reuse generated code."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (log1p(metric) - centroid[axis]) ** 2
            for axis, metric in enumerate(ENGAGEMENT_METRICS)
        )

    return transform(
        constant(centroids.tolist(), "array<array<double>>"), squared_distance
    )


def _nearest(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _run_kmeans(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm and return the first centroids whose update meets ``CONVERGENCE_THRESHOLD``.

    Empty clusters are reseeded at the points that contribute most to the sum of squared distances. Every iteration
    but the last reduces that sum, which guarantees termination.
    """
    reassigned = sum_or_zero(when(col("segment") != col("before"), col("weight")))
    aggregates = (
        F.sum("weight").alias("sessions"),
        _weighted_centroid(),
        reassigned.alias("moved"),
    )

    prev_centroids = centroids
    prev_segment = lit(-1)
    while True:
        segment = _nearest(centroids)
        clusters = (
            points.withColumns({"segment": segment, "before": prev_segment})
            .groupBy("segment")
            .agg(*aggregates)
            .collect()
        )
        nonempty_ids = sorted(cluster.segment for cluster in clusters)
        empty_ids = [
            index for index in range(len(centroids)) if index not in nonempty_ids
        ]
        reseeded = (
            dict(
                zip(
                    empty_ids, _find_worst_fit_points(points, centroids, len(empty_ids))
                )
            )
            if empty_ids
            else {}
        )
        reassigned_count, session_count = (
            sum(cluster[name] for cluster in clusters) for name in ("moved", "sessions")
        )
        if (
            reassigned_count <= CONVERGENCE_THRESHOLD * session_count
            and not reseeded
            and len(prev_centroids) == len(nonempty_ids)
        ):
            return prev_centroids
        prev_centroids = centroids[nonempty_ids]
        prev_segment = segment
        updates = reseeded | {cluster.segment: cluster.mean for cluster in clusters}
        centroids = np.array(
            [updates.get(index, centroid) for index, centroid in enumerate(centroids)]
        )


def _find_worst_fit_points(
    points: DataFrame, centroids: np.ndarray, count: int
) -> np.ndarray:
    distance = array_min(_squared_distances(centroids))
    candidates = points.filter(distance > _DISTANCE_EPSILON).orderBy(
        desc(distance * col("weight")), *ENGAGEMENT_METRICS
    )
    return np.log1p(candidates.select(*ENGAGEMENT_METRICS).take(count))
