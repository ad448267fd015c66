"""Flag orphaned rows, bot traffic and duplicates so that reports can exclude them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, struct, when

from shoptrail.operators.navigation import BURST_VIEW_THRESHOLD, compute_peak_view_rates
from shoptrail.operators.sequences import with_next_values
from shoptrail.operators.skew import salted_join
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.staging import Workspace

KEPT = "kept"
MAX_SESSION_DURATION = timedelta(hours=24)


def classify_sessions(
    workspace: Workspace, sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``outcome``, flagging sessions without orders as bots if they have a burst of views or last over a day."""
    exceeds_max_duration = (
        F.max("created_at") > F.min("created_at") + MAX_SESSION_DURATION
    ).alias("lingers")
    session_stats = views.groupBy(SESSION_ID).agg(
        count("*").alias("views"), exceeds_max_duration
    )
    candidates = session_stats.filter(
        col("lingers") | (col("views") >= BURST_VIEW_THRESHOLD)
    )
    candidates = workspace.store(
        candidates.join(orders.select(SESSION_ID).distinct(), SESSION_ID, "anti")
    )
    burst_sessions = compute_peak_view_rates(
        views, candidates.filter("not lingers")
    ).filter(col("peak_per_minute") >= BURST_VIEW_THRESHOLD)
    bots = (
        candidates.filter("lingers")
        .select(SESSION_ID)
        .union(burst_sessions.select(SESSION_ID))
    )
    return sessions.join(
        bots.withColumn("outcome", lit("robot")), SESSION_ID, "left"
    ).fillna({"outcome": KEPT})


def classify_rows(
    workspace: Workspace, df: DataFrame, id_column: str, classified_sessions: DataFrame
) -> DataFrame:
    """Add ``outcome`` to views or orders, flagging missing sessions, bot sessions and duplicates of a lower ID."""
    session_outcomes = (
        df.select(SESSION_ID)
        .distinct()
        .join(classified_sessions.select(SESSION_ID, "outcome"), SESSION_ID, "left")
    )
    joined = salted_join(
        session_outcomes.fillna({"outcome": "no_session"}),
        SESSION_ID,
        {id_column: df},
        "inner",
    )
    # Order rows with identical content by descending ID; all but the last (lowest ID) are duplicates.
    dedup_key = struct(*joined.drop(id_column).columns)
    sort_key = bitwise_not(id_column)
    keyed = workspace.store(
        joined.select(dedup_key.alias("content"), id_column, sort_key.alias("falling"))
    )
    with_next = with_next_values(keyed, "content", "falling", ["falling"]).select(
        "content.*", id_column, "next_falling"
    )
    is_duplicate = (col("outcome") == KEPT) & col("next_falling").isNotNull()
    return with_next.select(
        *df.columns,
        when(is_duplicate, "repeat").otherwise(col("outcome")).alias("outcome"),
    )
