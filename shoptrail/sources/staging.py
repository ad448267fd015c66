"""Staging of intermediate results as temp views or as Parquet files on shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from shoptrail.sources.files import short_lived_folder, create_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 500_000

_SMALL_ROW_GROUPS = {"parquet.block.size": 2**20, "parquet.page.size.row.check.min": 1}


def stage(rows: DataFrame, view_name: str) -> DataFrame:
    """Register ``rows`` as a session-scoped temp view and return ``spark.table(view_name)``.

    The view is lazy, so predicate pushdown and column pruning still apply. For a snapshot, stage the
    result of :func:`materialize`.
    """
    rows.createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)


def materialize(rows: DataFrame, *, long_rows: bool = False) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    The Parquet copy also gives downstream joins its actual size instead of an estimate. Scans decode
    thousands of rows from a row group at once, so set ``long_rows`` to write wide rows in small row groups.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "rows"), long_rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running jobs do not leak storage."""
    spark = rows.sparkSession
    with short_lived_folder(
        spark, get_checkpoint_folder(spark), "shoptrail-batch"
    ) as temp_dir:
        yield _write_and_read_back(rows, temp_dir)


class Workspace:
    """Context manager that materializes intermediate DataFrames on shared storage and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, ExitStack] = {}
        self._row_counts: dict[DataFrame, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, *, long_rows: bool = False) -> DataFrame:
        """Like :func:`materialize`, but clean up upstream shuffle files as soon as the write completes."""
        spark, observation = self._spark, Observation()
        with ExitStack() as stack, shuffles_freed(spark):
            temp_dir = stack.enter_context(
                short_lived_folder(
                    spark, get_checkpoint_folder(spark), "shoptrail-step"
                )
            )
            df = _write_and_read_back(
                rows.observe(observation, count("*").alias("rows")), temp_dir, long_rows
            )
            self._folders[df], self._row_counts[df] = (
                stack.pop_all(),
                observation.get["rows"],
            )
        return df

    def row_count(self, df: DataFrame) -> int:
        """Return the row count of a DataFrame stored in this workspace without triggering a Spark job."""
        return self._row_counts[df]

    def may_broadcast(self, df: DataFrame) -> bool:
        """Return whether auto-broadcast is enabled and the stored ``df`` has at most ``MAX_BROADCAST_ROWS`` rows."""
        return (
            self._spark._jconf.autoBroadcastJoinThreshold() > 0
            and self.row_count(df) <= MAX_BROADCAST_ROWS
        )

    def lookup(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select narrow ``columns`` (default: all) from the stored ``df``, adding a broadcast hint if eligible."""
        lookup_df = df.select(*(columns or df.columns))
        return broadcast(lookup_df) if self.may_broadcast(df) else lookup_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing the given stored DataFrames, which must not be read afterwards."""
        for df in dfs:
            del self._row_counts[df]
            self._folders.pop(df).close()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read_back(
    rows: DataFrame, output_dir: str, long_rows: bool = False
) -> DataFrame:
    rows.write.options(**(_SMALL_ROW_GROUPS if long_rows else {})).parquet(
        f"{output_dir}/data", compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/data")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that all executors can access. It is deleted when the application exits."""
    return create_temp_folder(spark, get_checkpoint_folder(spark), f"shoptrail-{label}")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If none is configured, create a temporary one in local mode, otherwise raise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        create_temp_folder(spark, f"file://{tempfile.gettempdir()}", "shoptrail")
    )
    return sc.getCheckpointDir()
