"""Schema definitions for the shop's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSION_ID = "website_session_id"
VIEW_ID = "website_pageview_id"
ORDER_ID = "order_id"

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(12, 2)


class InvalidInputError(ValueError):
    """Raised when an input table violates its declared schema or key constraints."""


@dataclass(frozen=True)
class TableSpec:
    """The name and schema of an input table. The first column is the primary key."""

    name: str
    schema: StructType

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    def check_columns(self, actual_schema: StructType) -> None:
        """Raise if ``actual_schema`` is missing a declared column or has a type mismatch. Extra columns are allowed."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        errors = [
            f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in expected_types.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise InvalidInputError(f"{self.name}: {'; '.join(errors)}")


def _define_table(name: str, **columns: DataType) -> TableSpec:
    return TableSpec(
        name,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
    )


SESSIONS = _define_table(
    "website_sessions",
    website_session_id=_ID,
    created_at=_TIME,
    utm_source=_TEXT,
    utm_campaign=_TEXT,
    device_type=_TEXT,
    http_referer=_TEXT,
    user_id=_ID,
)
VIEWS = _define_table(
    "website_pageviews",
    website_pageview_id=_ID,
    website_session_id=_ID,
    created_at=_TIME,
    pageview_url=_TEXT,
)
ORDERS = _define_table(
    "web_orders",
    order_id=_ID,
    website_session_id=_ID,
    items_purchased=IntegerType(),
    price_usd=_MONEY,
    cogs_usd=_MONEY,
    created_at=_TIME,
)
ORDER_CHANGES = _define_table(
    "order_changes",
    change_id=_ID,
    order_id=_ID,
    change_type=_TEXT,
    changed_at=_TIME,
    website_session_id=_ID,
    items_purchased=IntegerType(),
    price_usd=_MONEY,
    cogs_usd=_MONEY,
    created_at=_TIME,
)
VIEW_FEED = _define_table(
    "pageview_feed",
    website_pageview_id=_ID,
    website_session_id=_ID,
    created_at=_TIME,
    pageview_url=_TEXT,
    received_at=_TIME,
)
EXPORT_LINES = _define_table(
    "session_export_lines", line_id=_ID, file_name=_TEXT, raw_line=_TEXT
)

BASE_TABLES = (SESSIONS, VIEWS, ORDERS)
