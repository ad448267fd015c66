"""Tests for source readers, temporary storage and versioned tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from shoptrail.plans.traffic import monthly_source_trend
from shoptrail.sources import staging
from shoptrail.sources import stored as stored_tables
from shoptrail.sources.bucketing import bucket_sessions
from shoptrail.sources.schemas import BASE_TABLES, SESSIONS, InvalidInputError
from shoptrail.sources.shop import Shop, Source
from shoptrail.sources.staging import (
    Workspace,
    materialize,
    materialized,
    get_checkpoint_folder,
)
from shoptrail.sources.stored import StoredTable
from shoptrail.streaming.traffic import stream_hourly_traffic
from tests.support import (
    Session,
    assert_matches_sql_definition,
    assert_rows_equal,
    collect_rows,
    stopped_before,
    list_table_versions,
    write_shop,
)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_reads_other_file_formats(spark, golden_shop, tmp_path, file_format):
    for table in BASE_TABLES:
        Shop(spark, golden_shop).read(table).write.save(
            f"{tmp_path}/{table.name}.{file_format}", file_format
        )
    report = monthly_source_trend(spark, Source(str(tmp_path), file_format))
    assert_rows_equal(report, collect_rows(monthly_source_trend(spark, golden_shop)))


def test_reads_partitioned_table(spark, golden_shop, tmp_path):
    sessions = Shop(spark, golden_shop).sessions
    sessions.write.partitionBy("utm_source").parquet(
        f"{tmp_path}/{SESSIONS.name}.parquet"
    )
    assert_rows_equal(Shop(spark, str(tmp_path)).sessions, collect_rows(sessions))
    assert_matches_sql_definition(
        stream_hourly_traffic(spark, str(tmp_path)), stream_hourly_traffic, golden_shop
    )


def test_reads_tables_from_catalog_schema(spark, golden_shop):
    for table in BASE_TABLES:
        Shop(spark, golden_shop).read(table).withColumn(
            "extra", lit(1)
        ).createOrReplaceGlobalTempView(table.name)
    report = monthly_source_trend(spark, Source("global_temp", in_catalog=True))
    assert_rows_equal(report, collect_rows(monthly_source_trend(spark, golden_shop)))


def test_reads_catalog_table_as_stream(spark, golden_shop, tmp_path):
    catalog_source = bucket_sessions(
        Shop(spark, golden_shop), "streamed_shop", str(tmp_path), buckets=2
    )
    assert_matches_sql_definition(
        stream_hourly_traffic(spark, catalog_source), stream_hourly_traffic, golden_shop
    )


def test_string_comparison_is_case_sensitive_unless_fold_case_is_set(spark, tmp_path):
    shop = write_shop(tmp_path, sessions=[Session(1), Session(2, source="GSearch")])
    assert monthly_source_trend(spark, shop).first().number_of_sessions == 1
    assert (
        monthly_source_trend(spark, Source(shop, fold_case=True))
        .first()
        .number_of_sessions
        == 2
    )


def test_schema_validation_reports_every_invalid_column(spark, golden_shop, tmp_path):
    invalid_df = (
        Shop(spark, golden_shop)
        .sessions.drop("device_type")
        .withColumn("user_id", lit("guest"))
    )
    invalid_df.write.parquet(f"{tmp_path}/{SESSIONS.name}.parquet")
    with pytest.raises(
        InvalidInputError,
        match="device_type must be string but is missing; user_id must be bigint",
    ):
        Shop(spark, str(tmp_path), check=True).read(SESSIONS)


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(5)) as materialized_df:
        files = [
            Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_workspace_deletes_tables_on_release_and_on_exit(spark):
    with Workspace(spark) as workspace:
        first = workspace.store(spark.range(5))
        second = workspace.store(spark.range(0))
        folders = [
            Path(table.inputFiles()[0].removeprefix("file://")).parent
            for table in (first, second)
        ]
        assert (workspace.row_count(first), workspace.row_count(second)) == (5, 0)
        workspace.release(first)
        assert [folder.exists() for folder in folders] == [False, True]
    assert (
        not folders[1].exists()
        and spark.conf.get(staging.SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_workspace_broadcasts_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 5)
    with Workspace(spark) as workspace:
        for row_count in (5, 6):
            workspace.lookup(workspace.store(spark.range(row_count))).explain(
                extended=True
            )
            assert ("broadcast" in capsys.readouterr().out) == (row_count == 5)


def make_mock_session(master, settings, **gateway_attrs):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context, **gateway_attrs)


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_mock_session("yarn", {}))


def test_local_mode_creates_checkpoint_folder_when_unset(spark):
    session = make_mock_session("local[2]", {}, _jvm=spark._jvm, _jsc=spark._jsc)
    folder = get_checkpoint_folder(session)
    assert (
        Path(folder.removeprefix("file://")).is_dir()
        and get_checkpoint_folder(session) == folder
    )


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with keys 0 to 39 in four files, at a path that requires URL encoding."""
    versioned_table = StoredTable(spark, f"{tmp_path}/déjà vu/numbers", key=["id"])
    versioned_table.overwrite(
        spark.range(40, numPartitions=4).withColumn("value", lit("old"))
    )
    return versioned_table


def make_new_rows(spark, *ids):
    return spark.createDataFrame(
        pa.table({"id": ids, "value": ["new"] * len(ids)}), "id long, value string"
    )


@pytest.mark.usefixtures("as_if_large")
def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    original_files = set(table.files)
    snapshot_df = table.read()
    table.upsert(make_new_rows(spark, 3, 35, 99, None))
    assert len(original_files & set(table.files)) == 2
    table.upsert(make_new_rows(spark, None, 99))

    unchanged = [(key, "old") for key in range(40) if key not in (3, 35)]
    assert_rows_equal(
        StoredTable(spark, table.path).read(),
        unchanged + [(key, "new") for key in (3, 35, 99, None)],
    )
    assert_rows_equal(snapshot_df, [(key, "old") for key in range(40)])


@pytest.mark.usefixtures("either_size")
def test_lookup_returns_matched_rows_and_unseen_returns_unmatched_rows(spark, table):
    incoming_df = make_new_rows(spark, 3, 3, 99, None)
    assert_rows_equal(table.lookup(incoming_df), [(3, "old")])
    assert_rows_equal(table.unseen(incoming_df), [(99, "new"), (None, "new")])


def test_compaction_preserves_rows_and_metadata(spark, table):
    table.append(make_new_rows(spark, 99), batch=7)
    rows = collect_rows(table.read())
    table.compact()
    assert len(table.files) == 1 and table.notes == {"batch": 7}
    assert_rows_equal(table.read(), rows)


def list_data_files(table):
    return set(Path(table.path).glob("data/*/*.parquet"))


def test_file_and_version_counts_stay_bounded_across_appends(spark, table, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_SMALL_FILES", 3)
    monkeypatch.setattr(stored_tables, "KEPT_VERSIONS", 2)
    for batch in range(20):
        table.append(make_new_rows(spark, 100 + batch), batch=batch)
        assert (
            len(table.files) <= 3
            and len(list_data_files(table)) <= 6
            and len(list_table_versions(Path(table.path))) <= 2
        )
    assert len(list(Path(table.path, "data").iterdir())) <= 5
    assert_rows_equal(
        StoredTable(spark, table.path).read().select("id"),
        zip([*range(40), *range(100, 120)]),
    )


def test_compaction_sizes_tasks_by_uncompressed_row_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "SMALL_FILE_BYTES", 2**16)
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.append(
        spark.range(1000, numPartitions=20).withColumn("url", lit("/page" * 200))
    )
    bytes_per_file = (
        table.read().groupBy("_metadata.file_name").agg(F.sum(octet_length("url")))
    )
    assert (
        len(table.files) <= 5
        and max(size for _, size in collect_rows(bytes_per_file)) <= 4 * 2**16
    )
    assert_rows_equal(table.read().select("id"), zip(range(1000)))


def test_cleanup_preserves_files_from_previous_runs(spark, table, monkeypatch):
    monkeypatch.setattr(stored_tables, "KEPT_VERSIONS", 1)
    original_files = list_data_files(table)
    reopened = StoredTable(spark, table.path)
    for key in range(3):
        reopened.overwrite(make_new_rows(spark, key))
    assert len(
        list_data_files(table) - original_files
    ) == 1 and original_files < list_data_files(table)


def test_empty_append_and_upsert_write_no_data_files(spark, table):
    original_files = list_data_files(table)
    empty_df = make_new_rows(spark, 1).filter("id < 0")
    table.append(empty_df)
    table.upsert(empty_df, batch=3)
    assert list_data_files(table) == original_files and StoredTable(
        spark, table.path
    ).notes == {"batch": 3}


def test_uncommitted_write_is_not_visible(spark, table):
    with stopped_before("numbers", 2):
        table.append(make_new_rows(spark, 99), step="appended")
    reopened = StoredTable(spark, table.path)
    assert reopened.read().count() == 40 and reopened.notes == {}


def test_write_from_stale_version_is_rejected(spark, table):
    StoredTable(spark, table.path).append(make_new_rows(spark, 98))
    with pytest.raises(FileExistsError):
        table.append(make_new_rows(spark, 99))


def test_replace_months_with_empty_input_clears_partition(spark, tmp_path):
    days = spark.createDataFrame(
        pa.table({"day": [date(2012, 1, 31), date(2012, 2, 1)]})
    )
    table = StoredTable(spark, str(tmp_path), month_of="day")
    table.overwrite(days)
    assert [Path(file).parent.name for file in table.files] == [
        "stored_month=2012-01-01",
        "stored_month=2012-02-01",
    ]
    table.replace_months(days.limit(0), [date(2012, 1, 1)])
    assert_rows_equal(table.read(), [(date(2012, 2, 1),)])


def test_reading_table_without_committed_version_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
