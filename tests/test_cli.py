"""Tests for the command-line interface."""

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.cli import main
from shoptrail.sources.stored import StoredTable
from tests.support import assert_rows_equal


def test_lists_all_queries_with_descriptions(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_prints_a_report(spark, golden_shop, capsys):
    main(["billing_test_phases", "--source", golden_shop])
    assert "after_test" in capsys.readouterr().out


def test_exports_report_with_custom_dates(spark, golden_shop, tmp_path):
    date_args = ["--cutoff", "2012-07-01", "--landing-test", "2012-03-20", "2012-03-30"]
    main(
        [
            "landing_test_phases",
            "--source",
            golden_shop,
            *date_args,
            "--export",
            f"{tmp_path}/phases",
        ]
    )
    phases_df = spark.read.parquet(f"{tmp_path}/phases").select(
        "when_created", "sessions_total"
    )
    assert_rows_equal(
        phases_df, [("before_test", 1), ("during_test", 1), ("after_test", 1)]
    )


def test_streaming_query_writes_to_output_path(spark, golden_shop, tmp_path):
    main(
        [
            "stream_funnel_progress",
            "--source",
            golden_shop,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert StoredTable(spark, f"{tmp_path}/funnel_progress").read().count() == 15


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("no_such_query", "there is no query"),
        ("traffic_cube", "--source is required"),
        ("traffic_cube --source here --cutoff 2012-01-01", "takes no study"),
        (
            "relative_lift --source here --landing-test 2012-02-01 2012-01-01",
            "before it begins",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err
