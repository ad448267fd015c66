"""Bucketing for the sessions table, so that reports avoid shuffling it."""

from __future__ import annotations

from shoptrail.sources.schemas import ORDERS, SESSION_ID, SESSIONS, VIEWS
from shoptrail.sources.shop import Shop, Source


def bucket_sessions(
    shop: Shop, schema_name: str, output_dir: str, buckets: int
) -> Source:
    """Register a file-based shop in a new catalog schema, with a copy of its sessions bucketed by session ID.

    Reports on the returned source shuffle only the per-session aggregates of orders and pageviews. Those
    two tables are registered in place, since bucketing them would send all rows for a hot key to one task.
    """
    spark = shop.spark
    spark.sql("CREATE SCHEMA IDENTIFIER(:schema)", {"schema": schema_name})
    for table in (VIEWS, ORDERS):
        spark.catalog.createTable(
            f"{schema_name}.{table.name}",
            shop.path(table),
            shop.source.file_format,
            table.schema,
        )
    writer = (
        shop.sessions.repartition(buckets, SESSION_ID)
        .write.bucketBy(buckets, SESSION_ID)
        .sortBy(SESSION_ID)
    )
    writer.saveAsTable(
        f"{schema_name}.{SESSIONS.name}",
        "parquet",
        path=f"{output_dir}/{SESSIONS.name}",
    )
    return Source(schema_name, in_catalog=True, fold_case=shop.source.fold_case)
