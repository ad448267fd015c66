"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoptrail.jobs import cleaning, corrections, loading, publishing
from shoptrail.settings import Scorecard
from shoptrail.sources.schemas import InvalidInputError
from shoptrail.sources.shop import Source
from shoptrail.sources.stored import StoredTable
from tests.awkward_shop import generate_edge_case_rows
from tests.support import (
    NOON,
    Order,
    Session,
    View,
    assert_matches_sql_definition,
    assert_rows_equal,
    collect_rows,
    stopped_before,
    list_table_versions,
    write_shop,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_stored_rows(spark, output, table_name):
    return collect_rows(StoredTable(spark, f"{output}/{table_name}").read())


def test_snapshot_matches_source_after_interruption_and_rerun(
    spark, awkward_shop, output
):
    job = publishing.publish_clickstream_snapshot
    with stopped_before("website_pageviews", 1):
        job(spark, awkward_shop, output)
    assert_matches_sql_definition(job(spark, awkward_shop, output), job, awkward_shop)
    assert_rows_equal(
        read_stored_rows(spark, output, "website_sessions"),
        generate_edge_case_rows()["sessions"],
    )
    assert_rows_equal(
        read_stored_rows(spark, output, "website_pageviews"),
        generate_edge_case_rows()["views"],
    )
    assert_rows_equal(
        read_stored_rows(spark, output, "web_orders"),
        generate_edge_case_rows()["orders"],
    )


@pytest.mark.parametrize(
    "second_id, complaint", [(1, "order_id 1 is repeated"), (None, "order_id is null")]
)
def test_snapshot_rejects_duplicate_or_null_ids(
    spark, tmp_path, output, second_id, complaint
):
    shop = write_shop(
        tmp_path / "shop",
        sessions=[Session(1)],
        orders=[Order(1, 1), Order(second_id, 1)],
    )
    with pytest.raises(InvalidInputError, match=complaint):
        publishing.publish_clickstream_snapshot(spark, shop, output)
    assert not list_table_versions(tmp_path)


def test_rerun_overwrites_fact_table(spark, golden_shop, output):
    job = publishing.session_fact_table
    job(spark, golden_shop, output)
    facts_df = job(spark, golden_shop, output)
    assert_matches_sql_definition(facts_df, job, golden_shop)
    assert len({file.split("/")[-2] for file in facts_df.inputFiles()}) == 6


def test_backfill_resumes_from_incomplete_months(spark, golden_shop, output):
    job = publishing.backfill_daily_traffic
    with stopped_before("daily_traffic", 2):
        job(spark, golden_shop, output, months_per_step=2)
    partial_table = StoredTable(spark, f"{output}/daily_traffic")
    assert partial_table.notes["complete_months"] == ["2012-03-01", "2012-04-01"]

    assert_matches_sql_definition(job(spark, golden_shop, output), job, golden_shop)
    assert set(partial_table.files) < set(
        StoredTable(spark, f"{output}/daily_traffic").files
    )


def test_backfill_redo_overwrites_only_requested_month(spark, tmp_path, output):
    job = publishing.backfill_daily_traffic
    february = datetime(2012, 2, 29, 23)
    march = datetime(2012, 3, 1)
    shop = write_shop(
        tmp_path / "shop", sessions=[Session(1, february), Session(2, march)]
    )
    job(spark, shop, output)
    write_shop(tmp_path / "shop", sessions=[Session(3, february), Session(4, march)])
    assert_rows_equal(job(spark, shop, output).select("sessions"), [(1,), (1,)])
    reprocessed_df = job(
        spark,
        shop,
        output,
        first_month=date(2012, 2, 15),
        last_month=date(2012, 2, 1),
        redo=True,
    )
    assert_rows_equal(
        reprocessed_df.select("session_date", "sessions"),
        [(february.date(), 2), (march.date(), 1)],
    )


def test_export_load_handles_out_of_order_and_overlapping_batches(
    spark, awkward_shop, tmp_path, output
):
    job = loading.load_session_export
    lines = sorted(generate_edge_case_rows()["lines"])
    job(spark, write_shop(tmp_path / "newer", lines=lines[40:]), output)
    assert_matches_sql_definition(
        job(spark, write_shop(tmp_path / "older", lines=lines[:60]), output),
        job,
        awkward_shop,
    )

    rejected_counts_df = loading.validate_session_export(spark, awkward_shop).filter(
        "outcome NOT IN ('accepted', 'superseded')"
    )
    quarantine_df = StoredTable(spark, f"{output}/quarantine").read()
    assert_rows_equal(
        quarantine_df.groupBy("file_name", "reason").count(),
        collect_rows(rejected_counts_df.drop("first_line_id")),
    )
    assert set(
        collect_rows(quarantine_df.select("line_id", "file_name", "raw_line"))
    ) < set(lines)


def test_audit_lists_each_violating_id(spark, tmp_path, output):
    views = [
        View(1, 1, url=None),
        View(2, 1, url=None),
        View(3, 1, datetime(2012, 1, 1)),
        View(4, 9, url="/billing"),
    ]
    orders = [Order(11, 1), Order(12, 1), Order(13, 9)]
    shop = write_shop(
        tmp_path / "shop", sessions=[Session(1), Session(2)], views=views, orders=orders
    )
    loading.clickstream_integrity_audit(spark, shop, output)
    expected = [
        ("repeated_view", 2),
        ("view_before_session", 3),
        ("view_without_session", 4),
        ("order_without_billing_view", 11),
        ("order_without_billing_view", 12),
        ("repeated_order", 12),
        ("order_without_session", 13),
        ("landing_not_earliest", 1),
        ("session_with_many_orders", 1),
        ("session_without_view", 2),
    ]
    assert_rows_equal(read_stored_rows(spark, output, "violations"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_order_merge_handles_out_of_order_and_overlapping_batches(
    spark, awkward_shop, tmp_path, output
):
    job = corrections.merge_order_changes
    tables = generate_edge_case_rows()
    change_log = sorted(tables["changes"], key=lambda change: change[0])
    newer_batch = write_shop(
        tmp_path / "newer",
        orders=tables["orders"],
        changes=change_log[len(change_log) // 3 :],
    )
    with stopped_before("orders", 2):
        job(spark, newer_batch, output)
    assert_rows_equal(
        [row[:6] for row in read_stored_rows(spark, output, "orders")], tables["orders"]
    )

    job(spark, newer_batch, output)
    older_batch = write_shop(
        tmp_path / "older", changes=change_log[: len(change_log) // 2]
    )
    assert_matches_sql_definition(job(spark, older_batch, output), job, awkward_shop)


def test_restatement_of_reassigned_order_is_idempotent(spark, tmp_path, output):
    job = corrections.restate_monthly_revenue
    sessions = [Session(month, datetime(2012, month, 1)) for month in (4, 5, 6)]
    order_update = (1, 1, "update", NOON, 5, 1, Decimal(70), Decimal(20), NOON)
    shop = write_shop(
        tmp_path / "shop",
        sessions=sessions,
        orders=[Order(1, 4), Order(2, 6)],
        changes=[order_update, order_update],
    )
    expected = [
        (4, 1, 50, 0, 0, True),
        (5, 0, 0, 1, 70, True),
        (6, 1, 50, 1, 50, False),
    ]
    assert_rows_equal(job(spark, shop, output), expected)
    versions_before = list_table_versions(tmp_path)
    assert_rows_equal(job(spark, shop, output), expected)
    assert list_table_versions(tmp_path) == versions_before


def test_feed_merge_does_not_duplicate_views_or_quarantined_rows(
    spark, awkward_shop, output
):
    job = corrections.merge_pageview_feed
    with stopped_before("quarantine", 1):
        job(spark, awkward_shop, output)
    job(spark, awkward_shop, output)
    assert_matches_sql_definition(job(spark, awkward_shop, output), job, awkward_shop)
    incomplete_rows = {
        row for row in generate_edge_case_rows()["feed"] if None in row[1:3]
    }
    expected = [
        (*row, "no_session_id" if row[1] is None else "no_view_time")
        for row in incomplete_rows
    ]
    assert_rows_equal(read_stored_rows(spark, output, "quarantine"), expected)


def test_landing_page_refresh_applies_late_arriving_views_idempotently(
    spark, tmp_path, output
):
    job = corrections.refresh_landing_pages
    views = [View(10, 1, url="/a"), View(20, 2, url="/b")]
    feed = [
        (5, 1, NOON, None, NOON),
        (25, 2, NOON, "/c", NOON),
        (30, 3, NOON, "/d", NOON),
        (10, 2, NOON, "/e", NOON),
    ]
    shop = write_shop(tmp_path / "shop", views=views, feed=feed)
    assert_rows_equal(
        job(spark, shop, output),
        [(1, "update", 10, "/a", 5, None), (3, "insert", None, None, 30, "/d")],
    )
    assert_rows_equal(
        read_stored_rows(spark, output, "landing_pages"),
        [(1, 5, None), (2, 20, "/b"), (3, 30, "/d")],
    )
    versions_before = list_table_versions(tmp_path)
    assert_rows_equal(job(spark, shop, output), [])
    assert list_table_versions(tmp_path) == versions_before


def test_landing_page_changes_are_logged_before_being_applied(spark, tmp_path, output):
    shop = write_shop(
        tmp_path / "shop",
        views=[View(10, 1, url="/a")],
        feed=[(5, 1, NOON, "/b", NOON)],
    )
    with stopped_before("landing_pages", 2):
        corrections.refresh_landing_pages(spark, shop, output)
    for _ in range(2):
        corrections.refresh_landing_pages(spark, shop, output)
    assert_rows_equal(
        read_stored_rows(spark, output, "landing_changes"),
        [(1, "update", 10, "/a", 5, "/b")],
    )


@pytest.mark.parametrize(
    "job",
    [
        corrections.merge_order_changes,
        corrections.merge_pageview_feed,
        loading.load_session_export,
    ],
)
def test_replay_writes_nothing(spark, awkward_shop, tmp_path, output, job):
    job(spark, awkward_shop, output)
    files_before = set(tmp_path.rglob("*"))
    job(spark, awkward_shop, output)
    assert set(tmp_path.rglob("*")) == files_before


def test_cleaning_is_idempotent(spark, awkward_shop, output):
    first_run_df = cleaning.clean_clickstream(spark, awkward_shop, output)
    assert_rows_equal(
        cleaning.clean_clickstream(spark, Source(output, "stored")),
        collect_rows(first_run_df.filter("outcome = 'kept'")),
    )
    quarantined_rows = [
        row[:-1]
        for row in read_stored_rows(spark, output, "quarantine/website_pageviews")
    ]
    assert_rows_equal(
        read_stored_rows(spark, output, "website_pageviews") + quarantined_rows,
        generate_edge_case_rows()["views"],
    )


def test_scorecard_uses_json_config(spark, tmp_path, output):
    config = Scorecard.from_json('{"steps": [["/a", "/b"]], "engines": ["one", "two"]}')
    sessions = [
        Session(1, source=None, referrer="one or two"),
        Session(2, referrer="one"),
    ]
    views = [View(1, 1, url="/a"), View(2, 1, url="/b")]
    orders = [Order(1, 1), Order(2, 2)]
    shop = write_shop(tmp_path / "shop", sessions=sessions, views=views, orders=orders)
    publishing.shop_study_scorecard(spark, shop, output, config)
    expected = [
        (dimension, "other", 1, 2, 1, 2, 50)
        for dimension in ("campaign", "device", "source")
    ]
    expected += [("engine", engine, 1, 1, 1, 2, 50) for engine in ("one", "two")] + [
        ("engine", "other", 1, 1, 0, 0, 0)
    ]
    assert_rows_equal(
        [row[1:] for row in read_stored_rows(spark, output, "scorecard")], expected
    )
