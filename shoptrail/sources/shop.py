"""Batch and streaming readers for the shop's tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.labels import lower_case
from shoptrail.session import run_concurrently
from shoptrail.sources.files import is_file
from shoptrail.sources.schemas import BASE_TABLES, ORDERS, SESSIONS, VIEWS, TableSpec
from shoptrail.sources.stored import StoredTable

STORED = "stored"


@dataclass(frozen=True)
class Source:
    """Location and read options for the source tables.

    ``location`` is a directory with one ``<table>.<file_format>`` file or subdirectory per table, or a
    catalog schema name if ``in_catalog`` is set. The ``"stored"`` format reads versioned base tables from
    a job's output directory, for batch queries. ``fold_case`` lowercases all string columns, for data
    from a database with case-insensitive collation; this prevents predicate pushdown on those columns.
    """

    location: str
    file_format: str = "parquet"
    in_catalog: bool = False
    fold_case: bool = False


SourceLike = Source | str


class Shop:
    """Reads tables from a source. A plain path is treated as a directory of Parquet tables.

    If ``check`` is set, each table's stored schema is first validated against the declared one. Jobs that
    publish data enable this; otherwise no Spark job runs until an action is called. The files for
    ``sessions``, ``views`` and ``orders`` are listed once, so all references in a query see the same rows.
    """

    def __init__(
        self, spark: SparkSession, source: SourceLike, *, check: bool = False
    ) -> None:
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(str(source))
        self.check = check

    @cached_property
    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    @cached_property
    def views(self) -> DataFrame:
        return self.read(VIEWS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    def base_tables(self) -> list[DataFrame]:
        """Read the sessions, pageviews and orders tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.read, table) for table in BASE_TABLES)
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read the declared columns of ``table`` as a batch DataFrame."""
        if self.source.in_catalog:
            df = self.spark.table(f"{self.source.location}.{table.name}")
        elif self.source.file_format == STORED:
            df = StoredTable(self.spark, f"{self.source.location}/{table.name}").read()
        else:
            schema = None if self.check else table.schema
            df = self.spark.read.load(self.path(table), self.source.file_format, schema)
        return self._as_declared(df, table)

    def stream(self, table: TableSpec, max_files_per_trigger: int) -> DataFrame:
        """Read the declared columns of ``table`` as a stream of incoming files."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        if self.source.in_catalog:
            return self._as_declared(
                reader.table(f"{self.source.location}.{table.name}"), table
            )
        path = self.path(table)
        if is_file(self.spark, path):
            # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
            path = f"{dirname(path)}/{{{basename(path)}}}"
        return self._as_declared(
            reader.load(path, self.source.file_format, table.schema), table
        )

    def path(self, table: TableSpec) -> str:
        """Return the file or directory path for ``table``."""
        return f"{self.source.location}/{table.name}.{self.source.file_format}"

    def _as_declared(self, df: DataFrame, table: TableSpec) -> DataFrame:
        table.check_columns(df.schema)
        projected_df = df.select(table.schema.names)
        if not self.source.fold_case:
            return projected_df
        string_columns = (
            name for name, dtype in projected_df.dtypes if dtype == "string"
        )
        return projected_df.withColumns(
            {name: lower_case(col(name)) for name in string_columns}
        )
