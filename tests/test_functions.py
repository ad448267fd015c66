"""Tests for column expressions against Python's date and string handling."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.functions import dates, labels, measures
from tests.support import assert_rows_equal


def make_single_column_df(spark, dtype, values):
    return spark.createDataFrame(pa.table({"value": values}), f"value {dtype}")


def test_week_functions_over_28_year_calendar_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(28 * 366)]
    weeks_df = make_single_column_df(spark, "date", days).select(
        "value",
        dates.sunday_week_number("value"),
        dates.week_start("value"),
        dates.is_weekend("value"),
    )
    expected = [
        (
            day,
            int(f"{day:%U}"),
            day - timedelta(day.isoweekday() % 7),
            day.weekday() > 4,
        )
        for day in days
    ]
    assert_rows_equal(weeks_df, expected)


@pytest.mark.parametrize(
    "time", [datetime(2012, 3, 11, 2, 30), datetime(2012, 11, 4, 1, 59, 59, 999_999)]
)
def test_daylight_saving_does_not_shift_wall_clock_times(spark, time):
    end_time = col("value") + timedelta(hours=1, microseconds=999_999)
    result_df = make_single_column_df(spark, "timestamp_ntz", [time]).select(
        dates.hour_start("value"),
        dates.seconds_between("value", end_time),
        dates.month_start("value"),
    )
    assert_rows_equal(
        result_df,
        [
            (
                time.replace(minute=0, second=0, microsecond=0),
                3600,
                time.date().replace(day=1),
            )
        ],
    )


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    times = [
        datetime(1970, 1, 1) + timedelta(seconds=offset / 2)
        for offset in range(-240, 240)
    ]
    buckets_df = (
        make_single_column_df(spark, "timestamp_ntz", times)
        .groupBy(dates.time_bucket("value", timedelta(minutes=1)))
        .count()
    )
    assert_rows_equal(buckets_df.select("count"), [(120,)] * 4)


def test_extracts_referrer_host(spark):
    hosts = {
        "https://WWW.News.example:8080/a": "news.example",
        "https://www.www.example#x": "www.example",
        "app://É.example?next=https://other.example": "é.example",
        "https://www.": "",
        "news.example": "",
        None: None,
    }
    assert_rows_equal(
        make_single_column_df(spark, "string", list(hosts)).select(
            "value", labels.extract_referrer_host("value")
        ),
        hosts.items(),
    )


def test_normalizes_tags(spark):
    tags = {
        "  LÉTO Plyš ": "léto plyš",
        "PILOT": "pilot",
        "\tBrand": "\tbrand",
        "  ": None,
        None: None,
    }
    assert_rows_equal(
        make_single_column_df(spark, "string", list(tags)).select(
            "value", labels.normalize_tag("value")
        ),
        tags.items(),
    )


def test_flag_and_safe_divide_handle_null_and_zero(spark):
    value = col("value")
    result_df = make_single_column_df(spark, "long", [None, 0, 4]).select(
        measures.flag(value > 0), measures.safe_divide(lit(1), value)
    )
    assert_rows_equal(result_df, [(0, None), (0, None), (1, 0.25)])
