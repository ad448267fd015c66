"""Verify that skew-safe joins and sequence operators match native Spark results and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lead,
    lit,
    spark_partition_id,
)

from shoptrail.operators import skew
from shoptrail.operators.sequences import (
    concatenate_chunks,
    compute_reverse_cumulative,
    add_global_row_number,
    collect_chunks,
    with_lookahead,
    with_next_values,
)
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID, VIEW_ID
from shoptrail.sources.shop import Shop
from shoptrail.sources.sizes import fits_broadcast_threshold
from tests.support import ShopRows, assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def shop(spark, awkward_shop):
    return Shop(spark, awkward_shop)


@pytest.fixture
def crawled(spark):
    """Return 30,000 views spanning 50 minutes, with every third view in session -1, using 16 shuffle partitions."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set("spark.sql.adaptive.enabled", "false")
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "16")
    return isolated_spark.range(30_000).selectExpr(
        f"id * 10000 AS {VIEW_ID}",
        f"if(id % 3 = 0, -1, id div 4) AS {SESSION_ID}",
        "timestamp_ntz'2012-01-01' + make_dt_interval(0, 0, 0, id / 10) AS created_at",
    )


def get_largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_handles_hot_key_in_two_child_tables(shop, how):
    sessions_df = shop.sessions
    views_df = shop.views.drop("created_at")
    orders_df = shop.orders.drop("created_at")
    assert not fits_broadcast_threshold(views_df)
    expected_df = sessions_df.join(orders_df, SESSION_ID, how).join(
        views_df, SESSION_ID, how
    )
    actual_df = salted_join(
        sessions_df, SESSION_ID, {ORDER_ID: orders_df, VIEW_ID: views_df}, how
    )
    assert actual_df.columns == expected_df.columns
    assert_rows_equal(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("time", [None, "created_at"])
def test_next_values_match_lead_across_blocks(shop, time):
    session_window = Window.partitionBy(SESSION_ID).orderBy(time or VIEW_ID, VIEW_ID)
    expected_df = shop.views.select(
        "*",
        lead(VIEW_ID).over(session_window),
        lead("pageview_url").over(session_window),
    )
    assert_rows_equal(
        with_next_values(
            shop.views, SESSION_ID, VIEW_ID, [VIEW_ID, "pageview_url"], time
        ),
        collect_rows(expected_df),
    )


def test_chunks_cover_each_session_and_include_lookahead(shop, awkward_shop):
    chunks_df = collect_chunks(
        shop.views.withColumn("ids", col(VIEW_ID)), SESSION_ID, VIEW_ID, "ids"
    )
    chunks = (
        with_lookahead(chunks_df, SESSION_ID, VIEW_ID, "ids", 40)
        .orderBy(VIEW_ID)
        .collect()
    )
    remaining_by_session = {
        session_id: [view.id for view in views]
        for session_id, views in ShopRows(awkward_shop).trails.items()
    }
    assert len(chunks) > len(remaining_by_session)
    for chunk in chunks:
        remaining_ids = remaining_by_session[chunk[SESSION_ID]]
        assert chunk.ids + chunk.following == remaining_ids[: len(chunk.ids) + 40]
        del remaining_ids[: len(chunk.ids)]
    assert not any(remaining_by_session.values())


def test_concatenation_preserves_order_across_blocks(shop):
    views_df = shop.views.dropna().withColumnRenamed("pageview_url", "text")
    expected_df = views_df.groupBy(SESSION_ID).agg(
        expr(f"listagg(text) WITHIN GROUP (ORDER BY {VIEW_ID})")
    )
    chunks_df = collect_chunks(views_df, SESSION_ID, VIEW_ID, "text").withColumn(
        "text", concat_ws("", "text")
    )
    assert_rows_equal(
        concatenate_chunks(chunks_df, SESSION_ID, VIEW_ID, "text", lambda text: text),
        collect_rows(expected_df),
    )


def test_reverse_cumulative_matches_window_aggregates_across_blocks(shop):
    events_df = shop.views.withColumn("views", lit(1))
    reverse_window = Window.partitionBy(SESSION_ID).orderBy(desc("created_at"))
    expected_df = events_df.select(
        SESSION_ID,
        "created_at",
        F.sum("views").over(reverse_window),
        F.min("pageview_url").over(reverse_window),
    )
    actual_df = compute_reverse_cumulative(
        events_df, SESSION_ID, "created_at", {"views": F.sum, "pageview_url": F.min}
    )
    assert_rows_equal(actual_df, collect_rows(expected_df.distinct()))


def test_hot_keys_are_detected_by_sampling(crawled, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    assert collect_rows(find_hot_keys(crawled, SESSION_ID, VIEW_ID)) == [
        (-1, pytest.approx(10, abs=2))
    ]


def test_salted_join_preserves_rows_when_hot_key_limit_is_exceeded(shop, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 5)
    sessions_df = shop.sessions.select(SESSION_ID)
    views_df = shop.views
    assert find_hot_keys(views_df, SESSION_ID, VIEW_ID).count() == 5
    assert_rows_equal(
        salted_join(sessions_df, SESSION_ID, {VIEW_ID: views_df}),
        collect_rows(sessions_df.join(views_df, SESSION_ID, "left")),
    )


def test_salted_join_spreads_hot_key_across_partitions(crawled):
    sessions_df = crawled.select(SESSION_ID).distinct()
    assert (
        get_largest_partition_share(sessions_df.join(crawled, SESSION_ID, "left"))
        > 1 / 3
    )
    assert (
        get_largest_partition_share(
            salted_join(sessions_df, SESSION_ID, {VIEW_ID: crawled})
        )
        < 1 / 10
    )


@pytest.mark.parametrize("time", [None, "created_at"])
def test_next_values_avoid_skew_for_hot_key_within_one_hour(crawled, monkeypatch, time):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2000)
    assert (
        get_largest_partition_share(
            with_next_values(crawled, SESSION_ID, VIEW_ID, [VIEW_ID], time).dropna()
        )
        < 1 / 7
    )


def test_reverse_cumulative_avoids_skew_for_hot_key_within_one_hour(
    crawled, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    assert (
        get_largest_partition_share(
            compute_reverse_cumulative(
                crawled, SESSION_ID, "created_at", {VIEW_ID: F.sum}
            ).dropna()
        )
        < 1 / 10
    )


def test_block_boundaries_over_broadcast_limit_are_downsampled_without_row_loss(
    crawled, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_CUTS", 40)
    blocked_df = skew.with_hot_key_blocks(crawled, SESSION_ID, [VIEW_ID])
    block_ids = [
        row[-1]
        for row in sorted(collect_rows(blocked_df.filter(col(SESSION_ID) == -1)))
    ]
    assert (
        blocked_df.count() == 30_000
        and block_ids == sorted(block_ids)
        and 10 < len(set(block_ids)) < 80
    )


def test_global_row_numbers_are_sequential_across_partitions(crawled):
    numbered_df, row_count = add_global_row_number(crawled, VIEW_ID)
    assert (
        row_count == 30_000
        and numbered_df.filter(col("number") * 10_000 != col(VIEW_ID)).isEmpty()
    )
