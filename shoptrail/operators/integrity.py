"""Data quality checks for the assumptions that reports make about sessions, views and orders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.operators.sequences import with_next_values
from shoptrail.operators.sessions import aggregate_orders_by_session
from shoptrail.operators.skew import salted_join
from shoptrail.settings import BILLING_PAGES
from shoptrail.sources.schemas import (
    ORDER_ID,
    ORDERS,
    SESSION_ID,
    SESSIONS,
    VIEW_ID,
    VIEWS,
    InvalidInputError,
    TableSpec,
)
from shoptrail.sources.staging import materialize

CHECKS = {
    VIEWS.name: ("view_without_session", "view_before_session", "repeated_view"),
    ORDERS.name: (
        "order_without_session",
        "repeated_order",
        "order_without_billing_view",
    ),
    SESSIONS.name: (
        "session_without_view",
        "session_with_many_orders",
        "landing_not_earliest",
    ),
}


def require_unique_ids(rows: DataFrame, table: TableSpec) -> None:
    """Raise ``InvalidInputError`` if an id of ``table`` is null or duplicated."""
    id_counts = rows.groupBy(table.id_column).count()
    invalid_row = id_counts.filter(
        col(table.id_column).isNull() | (col("count") > 1)
    ).first()
    if invalid_row:
        reason = (
            "is null" if invalid_row[0] is None else f"{invalid_row[0]} is repeated"
        )
        raise InvalidInputError(f"{table.name}: {table.id_column} {reason}")


def violations(sessions: DataFrame, views: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per violation, with the ``check_name`` and the failing row's id as ``row_id``.

    The three tables are compared on one summary row per session id. Individual views and orders are
    joined back only for the sessions whose summary indicates a violation.
    """
    is_orphan = col("began_at").isNull()
    has_invalid_views = col("earliest_view").isNotNull() & (
        is_orphan | (col("earliest_view") < col("began_at"))
    )
    missing_billing_view = ~coalesce("billed", lit(False))
    has_invalid_orders = col("orders").isNotNull() & (is_orphan | missing_billing_view)
    session_checks = {
        "session_without_view": ~is_orphan & col("earliest_view").isNull(),
        "session_with_many_orders": ~is_orphan & (col("orders") > 1),
        "landing_not_earliest": ~is_orphan & (col("earliest_view") < col("landed_at")),
    }
    has_violation = reduce(
        Column.__or__, session_checks.values(), has_invalid_views | has_invalid_orders
    )
    summaries = materialize(
        _summarize_sessions(sessions, views, orders).filter(has_violation)
    )

    candidate_views = salted_join(
        summaries.filter(has_invalid_views), SESSION_ID, {VIEW_ID: views}, "inner"
    )
    candidate_orders = salted_join(
        summaries.filter(has_invalid_orders), SESSION_ID, {ORDER_ID: orders}, "inner"
    )
    is_before_session = col("created_at") < col("began_at")
    failures = [
        _find_failed_checks(summaries, SESSION_ID, session_checks),
        _find_failed_checks(
            candidate_views,
            VIEW_ID,
            {
                "view_without_session": is_orphan,
                "view_before_session": is_before_session,
            },
        ),
        _find_failed_checks(
            candidate_orders,
            ORDER_ID,
            {
                "order_without_session": is_orphan,
                "order_without_billing_view": missing_billing_view,
            },
        ),
        _find_duplicates(views, VIEW_ID, "repeated_view"),
        _find_duplicates(orders, ORDER_ID, "repeated_order"),
    ]
    return reduce(DataFrame.union, failures)


def summarize_audit(failures: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows ``checked``, ``violations`` and ``lowest_id`` for every check, including those that passed."""
    row_counts = (
        tables[name]
        .agg(count("*").alias("checked"))
        .withColumn("check_name", explode(lit(list(checks))))
        for name, checks in CHECKS.items()
    )
    combined = failures.unionByName(
        reduce(DataFrame.union, row_counts), allowMissingColumns=True
    )
    return combined.groupBy("check_name").agg(
        F.max("checked").alias("checked"),
        count("row_id").alias("violations"),
        F.min("row_id").alias("lowest_id"),
    )


def _summarize_sessions(
    sessions: DataFrame, views: DataFrame, orders: DataFrame
) -> DataFrame:
    view_summary = views.groupBy(SESSION_ID).agg(
        F.min("created_at").alias("earliest_view"),
        min_by("created_at", VIEW_ID).alias("landed_at"),
        bool_or(col("pageview_url").isin(*BILLING_PAGES)).alias("billed"),
    )
    summaries = (
        sessions.select(SESSION_ID, col("created_at").alias("began_at")),
        view_summary,
        aggregate_orders_by_session(orders).select(SESSION_ID, "orders"),
    )
    return reduce(lambda left, right: left.join(right, SESSION_ID, "full"), summaries)


def _find_failed_checks(
    rows: DataFrame, id_column: str, checks: Mapping[str, Column]
) -> DataFrame:
    check_names = explode(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    return rows.select(
        check_names.alias("check_name"), col(id_column).alias("row_id")
    ).dropna()


def _find_duplicates(rows: DataFrame, id_column: str, check_name: str) -> DataFrame:
    """Find rows that duplicate a row with a lower id. Inside a struct, nulls compare as equal."""
    content = struct(*rows.drop(id_column).columns).alias("content")
    with_next_id = with_next_values(
        rows.select(content, id_column), "content", id_column, [id_column]
    )
    return with_next_id.select(
        lit(check_name).alias("check_name"), col(f"next_{id_column}").alias("row_id")
    ).dropna()
