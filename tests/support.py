"""Helpers for building small shop datasets and comparing query results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.catalog import Query, get_reference_sql
from shoptrail.operators import skew
from shoptrail.sources import stored
from shoptrail.sources.schemas import (
    EXPORT_LINES,
    ORDER_CHANGES,
    ORDERS,
    SESSIONS,
    VIEW_FEED,
    VIEWS,
)

TABLES = {
    "sessions": SESSIONS,
    "views": VIEWS,
    "orders": ORDERS,
    "changes": ORDER_CHANGES,
    "feed": VIEW_FEED,
    "lines": EXPORT_LINES,
}

NOON = datetime(2012, 7, 2, 12)


class Session(NamedTuple):
    id: int
    at: datetime = NOON
    source: str | None = "gsearch"
    campaign: str | None = "nonbrand"
    device: str | None = "desktop"
    referrer: str | None = None
    user: int | None = None

    @property
    def channel(self) -> str:
        if self.source is not None:
            return self.source
        return "direct" if self.referrer is None else "organic"


class View(NamedTuple):
    id: int
    session: int
    at: datetime = NOON
    url: str | None = "/home"


class Order(NamedTuple):
    id: int
    session: int
    items: int = 1
    price: Decimal = Decimal(50)
    cogs: Decimal = Decimal(20)
    at: datetime = NOON


def make_views_from_routes(*routes: Sequence[str | None]) -> list[View]:
    """Build page views for sessions 0, 1, ... from ``routes``, one minute apart, with IDs interleaved across sessions."""
    return [
        View(
            (position << 18) + session_id,
            session_id,
            NOON + timedelta(minutes=position),
            url,
        )
        for session_id, route in enumerate(routes)
        for position, url in enumerate(route)
    ]


def write_shop(base_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Append a Parquet file to each table in ``rows``, and create the other tables empty if they do not exist."""
    for short_name, table in TABLES.items():
        table_dir = base_dir / f"{table.name}.parquet"
        if short_name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            records = [
                dict(zip(table.schema.names, row, strict=True))
                for row in rows.get(short_name, [])
            ]
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(table.schema)), part_path
            )
    return str(base_dir)


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


class ShopRows:
    """A shop's base tables as Python lists, for computing expected results by brute force."""

    def __init__(self, source: str) -> None:
        self.sessions, self.views, self.orders = (
            [
                row_type(*row)
                for row in _arrow_to_tuples(
                    pq.read_table(f"{source}/{table.name}.parquet")
                )
            ]
            for row_type, table in ((Session, SESSIONS), (View, VIEWS), (Order, ORDERS))
        )
        self.buyers = {order.session for order in self.orders}
        self.trails = group(sorted(self.views), lambda view: view.session)

    def routes(self) -> dict[int, list[str]]:
        """Return each session's non-null URLs ordered by view ID, omitting sessions that have none."""
        routes = {
            session_id: [view.url for view in views if view.url is not None]
            for session_id, views in self.trails.items()
        }
        return {session_id: route for session_id, route in routes.items() if route}


def group(items: Iterable, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def assert_rows_equal(
    actual: DataFrame | list[tuple],
    expected: Iterable[Sequence],
    *,
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates. Floats are compared with a tolerance, other values exactly."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=sort_key)
        expected_rows = sorted(expected_rows, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} is not {expected_row}"
        assert all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_type_family(type_name: str) -> str:
    """Map a Spark or DuckDB type to a common name, ignoring width and precision."""
    name = type_name.lower().partition("(")[0]
    return (
        "integer"
        if "int" in name
        else {"varchar": "string", "timestamp_ntz": "timestamp"}.get(name, name)
    )


def assert_matches_sql_definition(
    actual_df: DataFrame, query: Query, source: str
) -> None:
    """Assert that columns, type families and rows match the reference SQL for ``query`` run on ``source``."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.register(
                table.name, pq.read_table(f"{source}/{table.name}.parquet")
            )
        expected = connection.sql(get_reference_sql(query))
        assert actual_df.columns == expected.columns
        assert [_get_type_family(dtype) for _, dtype in actual_df.dtypes] == [
            _get_type_family(str(dtype)) for dtype in expected.types
        ]
        assert_rows_equal(actual_df, expected.fetchall())


@contextmanager
def planned_as_large(*sessions: SparkSession) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast joins and partition coalescing, and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for session, name in product(sessions, settings):
        session.conf.set(name, settings[name])
    try:
        with patch.object(skew, "HOT_KEY_ROWS", 15):
            yield
    finally:
        for session, name in product(sessions, settings):
            session.conf.unset(name)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the initial physical plan of every Parquet write in the block, before any stage has run."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, **options: str
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def stopped_before(table_name: str, version: int) -> Iterator[None]:
    """Inject a failure between writing and publishing the given table version, and assert that the block raises it."""
    original_publish = stored.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/versions/" in path and int(Path(path).stem) == version:
            raise OSError("stopped by the test")
        original_publish(spark, path, text)

    with patch.object(stored, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_table_versions(base_dir: Path) -> set[str]:
    """Return the relative paths of all published table version files under ``base_dir``."""
    return {
        str(path.relative_to(base_dir)) for path in base_dir.glob("**/versions/*.json")
    }
