"""Handle duplicate, late and out-of-order records in the order change log and the pageview feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from shoptrail.functions.labels import first_matching_label
from shoptrail.sources.schemas import ORDER_ID, ORDERS, SESSION_ID, VIEW_FEED, VIEW_ID


def newest(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each ``key``, treating a null version as the oldest.

    Uses an aggregate rather than a window, so partial aggregation removes duplicates before the shuffle.
    """
    value_columns = [column for column in df.columns if column != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_columns), struct(version)).alias("_row")
    )
    return latest.select(key, "_row.*").select(df.columns)


def filter_newer_records(
    df: DataFrame, stored: DataFrame, key: str, version: str
) -> DataFrame:
    """Return the latest row per key in ``df``, unless ``stored`` already has the same or a newer version."""
    stored_versions = stored.select(
        col(key).alias("_key"), col(version).alias("_version")
    )
    is_stale = (col(key) == col("_key")) & (col(version) <= col("_version"))
    return newest(df, key, version).join(stored_versions, is_stale, "anti")


def orders_to_versions(orders: DataFrame) -> DataFrame:
    """Convert orders to initial versions, with a null ``last_change_id`` and ``deleted`` set to false."""
    return orders.withColumns(
        {"last_change_id": lit(None).cast("long"), "deleted": lit(False)}
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change log entry to an order version."""
    is_delete = col("change_type") == "delete"
    return changes.select(
        *ORDERS.schema.names,
        col("change_id").alias("last_change_id"),
        is_delete.alias("deleted"),
    )


def latest_versions(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Return each order's latest version. Deletes are kept as tombstones so older changes cannot undo them."""
    return newest(stored.unionByName(changed), ORDER_ID, "last_change_id")


def drop_deleted_orders(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("deleted")).drop("deleted")


def compute_order_deltas(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the deltas from applying ``changed`` to ``stored``: ``sign`` -1 retracts an order from sums, 1 adds it."""
    retractions = drop_deleted_orders(stored).withColumn("sign", lit(-1))
    return retractions.unionByName(
        drop_deleted_orders(latest_versions(stored, changed)).withColumn("sign", lit(1))
    )


def _rejection_reason() -> Column:
    return first_matching_label(
        [
            (col(SESSION_ID).isNull(), "no_session_id"),
            (col("created_at").isNull(), "no_view_time"),
        ]
    )


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries missing a session ID or timestamp, with the rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def accepted_deliveries(feed: DataFrame) -> DataFrame:
    """Return valid deliveries, each with a ``deliveries`` count of 1."""
    return feed.filter(_rejection_reason().isNull()).withColumn(
        "deliveries", lit(1).cast("long")
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate pageviews, keeping the earliest delivery and summing the ``deliveries`` counts."""
    values = struct(*(column for column in VIEW_FEED.schema.names if column != VIEW_ID))
    views = deliveries.groupBy(VIEW_ID).agg(
        min_by(values, "received_at").alias("first"),
        F.sum("deliveries").alias("deliveries"),
    )
    return views.select(VIEW_ID, "first.*", "deliveries")
