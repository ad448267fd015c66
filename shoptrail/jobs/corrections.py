"""Jobs that incrementally apply order corrections and late-arriving pageviews to stored tables.

On its first run, each job initializes its target from the base tables, which it never modifies. It then
applies the change log or feed idempotently, so replaying records has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoptrail.functions.dates import month_keys
from shoptrail.functions.measures import money_or_zero
from shoptrail.operators import changes
from shoptrail.operators.sessions import get_first_views, in_scope, with_order_totals
from shoptrail.session import run_concurrently
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import (
    ORDER_CHANGES,
    ORDER_ID,
    SESSION_ID,
    VIEW_FEED,
    VIEW_ID,
)
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.sizes import prefilter_by_keys
from shoptrail.sources.staging import materialize, materialized, create_scratch_folder
from shoptrail.sources.stored import StoredTable


def upsert_latest(table: StoredTable, df: DataFrame, version_col: str) -> None:
    """Upsert the latest row per key by ``version_col``, first dropping stale and replayed rows to avoid file rewrites."""
    [key] = table.key
    if not table.files:
        table.upsert(changes.newest(df, key, version_col))
        return
    with materialized(
        changes.filter_newer_records(df, table.lookup(df), key, version_col)
    ) as updates_df:
        table.upsert(updates_df)


def merge_order_changes(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored orders and return the non-deleted orders.

    The highest change id determines each order's state, so the result does not depend on batching or arrival order.
    """
    shop = Shop(spark, source, check=True)
    orders_table = StoredTable(
        spark,
        f"{output or create_scratch_folder(spark, 'orders')}/orders",
        key=[ORDER_ID],
    )
    if not orders_table.exists:
        orders_table.upsert(changes.orders_to_versions(shop.orders))
    upsert_latest(
        orders_table,
        changes.changes_to_versions(shop.read(ORDER_CHANGES)),
        "last_change_id",
    )
    return changes.drop_deleted_orders(orders_table.read())


def restate_monthly_revenue(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Maintain the main traffic source's monthly orders and revenue, both before and after applying the change log.

    Requires the full change log to date. Only orders that appear in the log are reprocessed, and only
    months whose totals change are upserted.
    """
    shop = Shop(spark, source, check=True)
    orders = shop.orders
    sessions = shop.sessions.filter(in_scope(study.cutoff, study.main_source)).select(
        SESSION_ID, *month_keys("month")
    )
    revenue_table = StoredTable(
        spark,
        f"{output or create_scratch_folder(spark, 'restated')}/monthly_revenue",
        key=["month"],
    )
    if not revenue_table.exists:
        order_count = F.sum("orders")
        revenue = money_or_zero(F.sum("revenue"))
        baseline_df = (
            with_order_totals(sessions, orders)
            .groupBy("month")
            .agg(order_count, revenue, order_count, revenue)
        )
        revenue_table.overwrite(
            baseline_df.toDF(
                "month",
                "orders_before",
                "revenue_before",
                "orders_after",
                "revenue_after",
            )
        )

    current_df = revenue_table.read()
    corrections = _aggregate_monthly_corrections(
        sessions, orders, shop.read(ORDER_CHANGES)
    )
    orders_after = col("orders_before") + coalesce("orders", lit(0))
    revenue_after = money_or_zero(col("revenue_before") + money_or_zero("revenue"))
    restated_df = materialize(
        current_df.join(corrections, "month", "left")
        .filter(
            (orders_after != col("orders_after"))
            | (revenue_after != col("revenue_after"))
        )
        .withColumns({"orders_after": orders_after, "revenue_after": revenue_after})
        .select(current_df.columns)
    )
    revenue_table.upsert(restated_df)
    is_restated = (col("orders_before") != col("orders_after")) | (
        col("revenue_before") != col("revenue_after")
    )
    return revenue_table.read().withColumn("restated", is_restated)


def _aggregate_monthly_corrections(
    sessions: DataFrame, orders: DataFrame, change_log: DataFrame
) -> DataFrame:
    new_versions = changes.changes_to_versions(change_log)
    old_versions = changes.orders_to_versions(
        orders.join(new_versions.select(ORDER_ID).distinct(), ORDER_ID, "semi")
    )
    session_deltas = (
        changes.compute_order_deltas(old_versions, new_versions)
        .groupBy(SESSION_ID)
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("price_usd")).alias("revenue"),
        )
    )
    sums = (F.sum(measure).alias(measure) for measure in ("orders", "revenue"))
    return sessions.join(session_deltas, SESSION_ID).groupBy("month").agg(*sums)


def merge_pageview_feed(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Append new pageviews from the feed exactly once and return all stored pageviews.

    The table is append-only. Feed records missing a session id or timestamp are written to the ``quarantine`` table.
    """
    shop = Shop(spark, source, check=True)
    output = output or create_scratch_folder(spark, "pageviews")
    views_table = StoredTable(spark, f"{output}/pageviews", key=[VIEW_ID])
    quarantine = StoredTable(
        spark, f"{output}/quarantine", key=[VIEW_ID, "received_at"]
    )
    feed = shop.read(VIEW_FEED)

    def append_new_views() -> None:
        if not views_table.exists:
            views_table.overwrite(
                shop.views.withColumn("received_at", lit(None).cast("timestamp_ntz"))
            )
        views_table.append(
            views_table.unseen(
                changes.first_deliveries(changes.accepted_deliveries(feed))
            ).drop("deliveries")
        )

    rejected_df = changes.rejected_deliveries(feed).distinct()
    run_concurrently(
        spark,
        [append_new_views, lambda: quarantine.append(quarantine.unseen(rejected_df))],
    )
    return views_table.read()


def refresh_landing_pages(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Upsert the landing pages of sessions affected by late-arriving pageviews and return this run's changes.

    Changes are appended to the ``landing_changes`` table before the upsert, so none are lost if the run is interrupted.
    """
    shop = Shop(spark, source, check=True)
    views = shop.views
    output = output or create_scratch_folder(spark, "landings")
    landing_table = StoredTable(spark, f"{output}/landing_pages", key=[SESSION_ID])
    history_table = StoredTable(
        spark, f"{output}/landing_changes", key=[SESSION_ID, "new_pageview_id"]
    )
    if not landing_table.exists:
        landing_table.upsert(get_first_views(views))

    feed = changes.accepted_deliveries(shop.read(VIEW_FEED))
    new_views = changes.first_deliveries(feed).join(
        prefilter_by_keys(views, feed, VIEW_ID), VIEW_ID, "anti"
    )
    candidates_df = materialize(get_first_views(new_views))
    old_id = col("old_pageview_id")
    new_id = col("new_pageview_id")
    action = (
        when(old_id.isNull(), "insert").when(new_id < old_id, "update").alias("action")
    )
    changes_df = materialize(
        candidates_df.toDF(SESSION_ID, "new_pageview_id", "new_url")
        .join(
            landing_table.lookup(candidates_df).toDF(
                SESSION_ID, "old_pageview_id", "old_url"
            ),
            SESSION_ID,
            "left",
        )
        .select(SESSION_ID, action, old_id, "old_url", new_id, "new_url")
        .dropna(subset="action")
    )
    history_table.append(history_table.unseen(changes_df))
    landing_table.upsert(
        changes_df.select(SESSION_ID, new_id, "new_url").toDF(*candidates_df.columns)
    )
    return changes_df
