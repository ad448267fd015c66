"""Estimate the new landing page's effect on conversion odds, adjusted for device and weekend traffic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.functions.dates import is_weekend
from shoptrail.functions.measures import flag

MAX_ITERATIONS = 100
TOLERANCE = 1e-10

# Log-odds beyond this indicate perfect separation, where no finite fit exists.
MAX_LOG_ODDS = 30


def estimate_adjusted_effect(assignments: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``converted`` and return one row per term.

    Estimates are null if there is no unique finite fit. All terms are binary, so sessions can be
    aggregated into at most eight groups without losing information.
    """
    terms = {
        "intercept": lit(1),
        "lander": flag(col("variant")),
        "mobile": flag(col("device_type") == "mobile"),
        "weekend": flag(is_weekend("created_at")),
    }
    group_counts = (
        assignments.withColumns(terms)
        .groupBy(*terms)
        .agg(count("*"), count_if("converted"))
        .collect()
    )
    table = np.array(sorted(group_counts), dtype=float).reshape(-1, len(terms) + 2)
    design = table[:, :-2]
    trials = table[:, -2]
    successes = table[:, -1]
    coefficients, std_errors = fit_logistic(design, trials, successes) or np.full(
        (2, len(terms)), np.nan
    )
    stats = {
        "coefficient": coefficients,
        "odds_ratio": np.exp(coefficients),
        "std_error": std_errors,
    }
    report = {"term": list(terms)} | {
        name: pa.array(values, mask=np.isnan(values)) for name, values in stats.items()
    }
    session_count = lit(int(trials.sum())).cast("long")
    return assignments.sparkSession.createDataFrame(pa.table(report)).withColumn(
        "sessions", session_count
    )


def fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return maximum-likelihood coefficients and standard errors using Newton's method, or None if the fit fails."""
    if len(design) < design.shape[1] or np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        log_odds = design @ coefficients
        if np.abs(log_odds).max() > MAX_LOG_ODDS:
            return None
        probability = 1 / (1 + np.exp(-log_odds))
        fisher_information = design.T @ (
            design * (trials * probability * (1 - probability))[:, None]
        )
        if np.linalg.matrix_rank(fisher_information) < len(fisher_information):
            return None
        covariance = np.linalg.inv(fisher_information)
        step = covariance @ design.T @ (successes - trials * probability)
        step_norm = np.abs(step).max()
        if step_norm < TOLERANCE:
            return coefficients + step, np.sqrt(np.diag(covariance))
        coefficients += step / max(step_norm, 1)
    return None
