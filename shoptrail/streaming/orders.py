"""Streaming jobs for orders: monthly conversion, session conversions, and net revenue.

An order may arrive before its session or long after it. Sessions and orders are therefore read as one
stream with one checkpoint, and whichever side arrives first is buffered in a versioned table.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from shoptrail.functions.dates import month_keys, seconds_between
from shoptrail.functions.measures import money_or_zero, sum_or_zero
from shoptrail.operators import changes
from shoptrail.operators.sessions import in_scope
from shoptrail.operators.skew import salted_join
from shoptrail.operators.traffic import with_conversion_percentage
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import (
    ORDER_CHANGES,
    ORDER_ID,
    ORDERS,
    SESSION_ID,
    SESSIONS,
)
from shoptrail.sources.shop import SourceLike
from shoptrail.sources.stored import StoredTable
from shoptrail.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    TableUpdate,
    merge_by_aggregate,
    merge_by_sum,
)

ORDER_WINDOW = timedelta(hours=1)

_SESSION_COLUMNS = [SESSION_ID, "session_at", "utm_source"]
_ORDER_COLUMNS = [SESSION_ID, ORDER_ID, "price_usd", "ordered_at"]


def stream_monthly_conversion(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    study: Study = STUDY,
) -> DataFrame:
    """Maintain the monthly conversion report, counting an order once both it and its session have arrived.

    The ``ledger`` state table stores each session id's order count and, once the session arrives, its month.
    The report is updated with the delta that each batch makes to that state.
    """
    job = StreamJob(spark, source, output, pace)
    report = job.table("monthly_conversion", "month_nr")
    session_state = job.table("ledger", SESSION_ID)

    def compute_deltas(arrived: DataFrame) -> DataFrame:
        old_state = (
            session_state.lookup(arrived) if session_state.exists else arrived.limit(0)
        )
        new_state = _aggregate_ledger_entries(old_state.unionByName(arrived))
        signed_rows = new_state.withColumn("sign", lit(1)).unionByName(
            old_state.withColumn("sign", lit(-1))
        )
        return (
            signed_rows.dropna(subset="month_nr")
            .groupBy("month_nr")
            .agg(
                F.sum("sign").alias("number_of_sessions"),
                sum_or_zero(col("sign") * col("orders")).alias("number_of_orders"),
            )
        )

    sessions = (
        job.read(SESSIONS)
        .filter(in_scope(study.cutoff))
        .select(SESSION_ID, *month_keys())
    )
    orders = job.read(ORDERS).select(SESSION_ID, lit(1).cast("long").alias("orders"))
    updates = [
        TableUpdate(
            report,
            compute_deltas,
            merge_by_sum(report),
            finish=with_conversion_percentage,
        ),
        TableUpdate(
            session_state, combine=merge_by_aggregate(_aggregate_ledger_entries)
        ),
    ]
    job.run(sessions.unionByName(orders, allowMissingColumns=True), updates)
    return report.read()


def _aggregate_ledger_entries(parts: DataFrame) -> DataFrame:
    return parts.groupBy(SESSION_ID).agg(
        F.max("month_nr").alias("month_nr"), F.sum("orders").alias("orders")
    )


def stream_session_conversions(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Left join each session to the orders placed within an hour of its start.

    A session is written immediately with a null order, and that row is replaced when a matching order arrives.
    An order is buffered in the ``early_orders`` table only until its session arrives.
    """
    job = StreamJob(spark, source, output, pace)
    conversions = job.table("session_conversions", SESSION_ID)
    pending_orders = job.table("early_orders", SESSION_ID)
    sessions = (
        job.read(SESSIONS)
        .withColumnRenamed("created_at", "session_at")
        .select(_SESSION_COLUMNS)
    )
    orders = (
        job.read(ORDERS)
        .withColumnRenamed("created_at", "ordered_at")
        .select(_ORDER_COLUMNS)
    )
    # This update order is safe: the first only adds the batch's own sessions, which the second already treats as known.
    updates = [
        TableUpdate(
            conversions,
            partial(_find_new_conversions, conversions, pending_orders),
            _merge_conversions,
            costly=True,
        ),
        TableUpdate(
            pending_orders,
            partial(_get_pending_order_changes, conversions, pending_orders),
            _merge_pending_orders,
            costly=True,
        ),
    ]
    job.run(sessions.unionByName(orders, allowMissingColumns=True), updates)
    return conversions.read()


def _extract_sessions(batch: DataFrame) -> DataFrame:
    return batch.filter(col(ORDER_ID).isNull()).select(_SESSION_COLUMNS)


def _extract_orders(batch: DataFrame) -> DataFrame:
    return batch.filter(col(ORDER_ID).isNotNull()).select(_ORDER_COLUMNS)


def _get_known_sessions(conversions: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the batch's sessions and the stored sessions that its orders reference."""
    if not conversions.exists:
        return _extract_sessions(batch)
    return _extract_sessions(batch).union(
        conversions.lookup(_extract_orders(batch)).select(_SESSION_COLUMNS).distinct()
    )


def _match_pending_orders(waiting: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the pending orders whose session is in the batch."""
    return (
        waiting.lookup(_extract_sessions(batch))
        if waiting.files
        else _extract_orders(batch).limit(0)
    )


def _get_pending_order_changes(
    conversions: StoredTable, waiting: StoredTable, batch: DataFrame
) -> DataFrame:
    """Return the orders to buffer, plus a tombstone (null order) for each arriving session that has pending orders."""
    unmatched_orders = _extract_orders(batch).join(
        _get_known_sessions(conversions, batch), SESSION_ID, "anti"
    )
    return unmatched_orders.unionByName(
        _match_pending_orders(waiting, batch).select(SESSION_ID).distinct(),
        allowMissingColumns=True,
    )


def _merge_pending_orders(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _extract_orders(arrived).unionByName(
        _exclude_sessions(stored, arrived.filter(col(ORDER_ID).isNull()))
    )


def _find_new_conversions(
    conversions: StoredTable, waiting: StoredTable, batch: DataFrame
) -> DataFrame:
    """Return the new session-order matches, plus a null-order row for each unmatched session in the batch."""
    orders = _extract_orders(batch).union(_match_pending_orders(waiting, batch))
    joined = salted_join(
        _get_known_sessions(conversions, batch), SESSION_ID, {ORDER_ID: orders}, "inner"
    )
    in_order_window = col("ordered_at").between(
        col("session_at"), col("session_at") + ORDER_WINDOW
    )
    seconds_to_order = seconds_between("session_at", "ordered_at").alias(
        "seconds_to_order"
    )
    matches = joined.filter(in_order_window).select(
        *_SESSION_COLUMNS, ORDER_ID, "price_usd", seconds_to_order
    )
    return matches.unionByName(
        _exclude_sessions(_extract_sessions(batch), matches), allowMissingColumns=True
    )


def _merge_conversions(stored: DataFrame, new: DataFrame) -> DataFrame:
    has_order = col(ORDER_ID).isNotNull()
    return new.unionByName(stored.filter(has_order)).unionByName(
        _exclude_sessions(stored.filter(~has_order), new)
    )


def _exclude_sessions(sessions: DataFrame, excluded: DataFrame) -> DataFrame:
    return sessions.join(excluded.select(SESSION_ID).distinct(), SESSION_ID, "anti")


def stream_net_revenue(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily orders, units, revenue and cost as a change log updates and cancels orders."""
    job = StreamJob(spark, source, output, pace)
    daily_revenue = job.table("daily_revenue", "order_date")
    orders = job.table("orders", ORDER_ID)
    if not orders.exists:
        orders.overwrite(changes.orders_to_versions(job.shop.orders))
    if not daily_revenue.exists:
        daily_revenue.overwrite(
            _aggregate_daily_amounts(orders.read().withColumn("sign", lit(1)))
        )

    def compute_deltas(changed_orders: DataFrame) -> DataFrame:
        return _aggregate_daily_amounts(
            changes.compute_order_deltas(orders.lookup(changed_orders), changed_orders)
        )

    def merge_daily_totals(stored: DataFrame, deltas: DataFrame) -> DataFrame:
        return merge_by_sum(daily_revenue)(stored, deltas).filter(col("orders") > 0)

    updates = [
        TableUpdate(daily_revenue, compute_deltas, merge_daily_totals),
        TableUpdate(orders, combine=changes.latest_versions),
    ]
    job.run(changes.changes_to_versions(job.read(ORDER_CHANGES)), updates)
    return daily_revenue.read()


def _aggregate_daily_amounts(signed_orders: DataFrame) -> DataFrame:
    sign = col("sign")
    return signed_orders.groupBy(to_date("created_at").alias("order_date")).agg(
        F.sum(sign).alias("orders"),
        sum_or_zero(sign.cast("long") * col("items_purchased")).alias("units"),
        money_or_zero(F.sum(sign * col("price_usd"))).alias("revenue"),
        money_or_zero(F.sum(sign * col("cogs_usd"))).alias("cogs"),
    )
