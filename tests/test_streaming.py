"""Tests that streaming results are correct regardless of arrival order, batching and interruptions."""

import re
import shutil
from datetime import datetime

import pytest

from shoptrail.sources.stored import StoredTable
from shoptrail.streaming import orders, pageviews, runner, traffic
from shoptrail.streaming.runner import CheckpointMismatch, Pace
from tests.support import (
    TABLES,
    Order,
    Session,
    View,
    assert_rows_equal,
    make_views_from_routes,
    write_shop,
    written_plans,
)

# The last table each stream writes; stopping before that write leaves a batch partially applied.
LAST_WRITTEN_TABLES = {
    orders.stream_monthly_conversion: "ledger",
    orders.stream_session_conversions: "early_orders",
    orders.stream_net_revenue: "orders",
    pageviews.stream_feed_dedup: "pageviews",
    pageviews.stream_funnel_progress: "funnel_progress",
    pageviews.stream_activity_spells: "activity_spells",
    pageviews.stream_checkout_health: "checkout_health",
    traffic.stream_hourly_traffic: "counted_visitors",
    traffic.stream_billing_test_monitor: "counted_sessions",
}
RESULT_TABLES = {
    orders.stream_net_revenue: "daily_revenue",
    pageviews.stream_feed_dedup: "pageviews",
    traffic.stream_billing_test_monitor: "scoreboard",
}
STATIC_INPUTS = {
    orders.stream_net_revenue: ["orders"],
    traffic.stream_billing_test_monitor: ["sessions", "orders"],
}

parametrize_streams = pytest.mark.parametrize("stream", LAST_WRITTEN_TABLES)


@parametrize_streams
def test_returns_no_rows_without_input_files(spark, tmp_path, stream):
    for table in TABLES.values():
        (tmp_path / f"{table.name}.parquet").mkdir()
    assert_rows_equal(stream(spark, str(tmp_path)), [])


@pytest.mark.parametrize("surviving", ["funnel_progress", "checkpoint"])
def test_stream_fails_on_table_and_checkpoint_mismatch(spark, tmp_path, surviving):
    shop = write_shop(tmp_path / "shop", views=[View(1, 1)])
    pageviews.stream_funnel_progress(spark, shop, str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first" / surviving, tmp_path / "second" / surviving)
    write_shop(tmp_path / "shop", views=[View(2, 2)])
    with pytest.raises(Exception, match=CheckpointMismatch.__name__):
        pageviews.stream_funnel_progress(spark, shop, str(tmp_path / "second"))


def test_billing_monitor_does_not_broadcast_experiment_or_counted_sessions(
    spark, tmp_path
):
    static_tables = {
        "sessions": [
            Session(session_id, datetime(2012, 10, 1)) for session_id in (1, 2)
        ],
        "orders": [Order(11, 1)],
    }
    write_shop(tmp_path, views=[View(1, 1, url="/billing")], **static_tables)
    shop = write_shop(
        tmp_path, views=[View(2, 1, url="/billing"), View(3, 2, url="/billing")]
    )
    with written_plans() as plans:
        result = traffic.stream_billing_test_monitor(
            spark, shop, pace=Pace(files_per_batch=1)
        )
    assert_rows_equal(result, [("/billing", "desktop", 3, 2, 1, 50, 25.0)])
    joins = set(re.findall(r"(\w+Join) .*, (Inner|LeftOuter|LeftAnti)", "".join(plans)))
    assert joins == {
        ("SortMergeJoin", join_type) for join_type in ("Inner", "LeftOuter", "LeftAnti")
    }


def test_pageview_backlog_is_read_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    shop = write_shop(
        tmp_path, views=make_views_from_routes(*[["/home", "/products", None]] * 1000)
    )
    [backlog_file] = (tmp_path / "website_pageviews.parquet").iterdir()
    original_progress_of_views = pageviews._progress_of_views
    partition_counts = []

    def record_partition_count(views):
        partition_counts.append(views.rdd.getNumPartitions())
        return original_progress_of_views(views)

    monkeypatch.setattr(pageviews, "_progress_of_views", record_partition_count)
    monkeypatch.setattr(runner, "MAX_SCAN_BYTES", 4096)
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        pageviews.stream_funnel_progress(spark, shop),
        [(key, "/home", None, 3, 2, 2) for key in range(1000)],
    )
    assert partition_counts[0] >= backlog_file.stat().st_size / 4096 > 1
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_order_is_buffered_only_until_its_session_arrives(spark, tmp_path):
    def ingest_and_get_pending_orders(**tables):
        orders.stream_session_conversions(
            spark, write_shop(tmp_path / "shop", **tables), str(tmp_path)
        )
        return StoredTable(spark, f"{tmp_path}/early_orders").read().select("order_id")

    assert_rows_equal(
        ingest_and_get_pending_orders(
            orders=[Order(11, 1), Order(12, 1), Order(21, 2)]
        ),
        [(11,), (12,), (21,)],
    )
    assert_rows_equal(ingest_and_get_pending_orders(sessions=[Session(1)]), [(21,)])
