"""Predict a session's conversion probability from features available at landing time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from shoptrail.functions.dates import is_weekend, start_of_day
from shoptrail.functions.measures import constant, sum_or_zero
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.staging import materialize, materialized

# Every feature value, however rare, is hashed into one of this many buckets.
NUM_FEATURES = 2**16

# The ridge penalty, as the standard deviation of a normal prior on each weight.
PRIOR_STDDEV = 0.4

# Conversion drifts as the site improves. An indicator feature gives this final window of the training
# period its own baseline, which also applies to the scored sessions.
RECENCY_WINDOW = timedelta(days=75)

MIN_PROBABILITY = 1e-6


def score_sessions(session_totals: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions before ``cutoff`` and score the remaining sessions.

    ``session_totals`` must include ``channel``, ``first_page_seen`` and ``returning``.
    """
    features = {
        "device": col("device_type"),
        "channel": col("channel"),
        "campaign": col("utm_campaign"),
        "page": col("first_page_seen"),
        "returning": col("returning"),
        "weekend": is_weekend("created_at"),
        "recent": col("created_at") >= start_of_day(cutoff - RECENCY_WINDOW),
    }
    is_training = col("created_at") < start_of_day(cutoff)
    feature_hashes = (
        xxhash64(lit(name), value).alias(name) for name, value in features.items()
    )
    encoded = materialize(
        session_totals.select(
            SESSION_ID, "converted", is_training.alias("training"), *feature_hashes
        )
    )
    group_counts = (
        encoded.filter("training")
        .groupBy(*features, "converted")
        .agg(count("*").alias("sessions"))
    )
    with materialized(
        group_counts.select(array(*features).alias("traits"), "converted", "sessions")
    ) as training_data:
        propensity = _fit_propensity(training_data, array(*features))
    probability = least(
        greatest(propensity, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return encoded.filter(~col("training")).select(
        SESSION_ID, "converted", probability.alias("probability")
    )


def _fit_propensity(training_data: DataFrame, feature_hashes: Column) -> Column:
    """Fit a sparse ridge logistic regression and return an expression that scores ``feature_hashes``.

    Training rows are weighted by their ``sessions`` count.
    """
    converted_sessions = when(col("converted"), col("sessions"))
    session_count, conversion_count = training_data.agg(
        sum_or_zero("sessions"), sum_or_zero(converted_sessions)
    ).first()
    if conversion_count in (0, session_count):
        return lit((conversion_count + 1) / (session_count + 2))

    examples = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="traits", outputCol="features"
    ).transform(training_data)
    # The solver averages the loss over the sessions, so the prior is scaled to match.
    penalty = 1 / (PRIOR_STDDEV**2 * session_count)
    regression = LogisticRegression(
        weightCol="sessions", regParam=penalty, standardization=False, tol=1e-4
    )
    model = regression.fit(
        examples.withColumn("label", col("converted").cast("double"))
    )

    # For 64-bit integers, ``hash`` matches the MurmurHash3 that ``HashingTF`` uses to assign buckets.
    weights = constant(model.coefficients.toArray().tolist(), "array<double>")
    active_weights = transform(
        feature_hashes,
        lambda feature: weights[pmod(F.hash(feature), lit(NUM_FEATURES))],
    )
    return 1 / (
        1
        + exp(
            -aggregate(
                active_weights, lit(model.intercept), lambda acc, weight: acc + weight
            )
        )
    )
