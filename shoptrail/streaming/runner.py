"""Write a stream's micro-batches to versioned tables with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.sources.files import read_text
from shoptrail.sources.schemas import TableSpec
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import materialized, create_scratch_folder
from shoptrail.sources.stored import MergeFunction, StoredTable

STATE_PARTITIONS = 8
MAX_SCAN_BYTES = 2**24

_BEFORE_FIRST_BATCH = -1


class CheckpointMismatch(RuntimeError):
    """A stream's tables do not match its checkpoint, so continuing would lose or duplicate rows."""


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings for a stream.

    Without an ``interval``, the job processes all available data and returns. With one, such as
    ``"1 minute"``, it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class TableUpdate:
    """Defines how a micro-batch is applied to a table.

    ``rows`` derives the table's new rows from the batch. They are merged using ``combine`` if it is set, and
    appended otherwise. A merge reads them several times, so set ``costly`` to materialize expensive rows first.
    ``finish`` adds derived columns to the merged rows, so that they are persisted for readers.
    """

    table: StoredTable
    rows: Callable[[DataFrame], DataFrame] = lambda batch: batch
    combine: MergeFunction | None = None
    costly: bool = False
    finish: Callable[[DataFrame], DataFrame] = lambda merged: merged

    def is_due(self, stream_id: str, batch_id: int) -> bool:
        """Return whether the batch still needs to be applied. One replayed after a restart may already be committed."""
        last_batch_id = self.table.notes.get("batch", _BEFORE_FIRST_BATCH)
        if (
            self.table.notes.get("stream", stream_id) != stream_id
            or not last_batch_id <= batch_id <= last_batch_id + 1
        ):
            raise CheckpointMismatch(
                f"{self.table.path} was not filled from this checkpoint; use a new output folder"
            )
        return last_batch_id < batch_id

    def apply(self, batch: DataFrame, /, **notes: object) -> None:
        def merge_and_finalize(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return self.finish(self.combine(stored.select(incoming.columns), incoming))

        with (materialized if self.costly else nullcontext)(self.rows(batch)) as rows:
            if self.combine:
                self.table.merge(rows, merge_and_finalize, **notes)
            else:
                self.table.append(rows, **notes)


class StreamJob:
    """The inputs, tables and checkpoint of one streaming job."""

    def __init__(
        self, spark: SparkSession, source: SourceLike, output: str | None, pace: Pace
    ) -> None:
        self.spark, self.pace = spark, pace
        self.shop = Shop(spark, source)
        self.output = output or create_scratch_folder(spark, "stream")

    def read(self, table: TableSpec) -> DataFrame:
        return self.shop.stream(table, self.pace.files_per_batch)

    def table(self, name: str, *key: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.output}/{name}", key)

    def run(
        self,
        stream: DataFrame,
        updates: Sequence[TableUpdate],
        *,
        aggregated: bool = False,
    ) -> None:
        """Apply ``updates``, in order, to each micro-batch of ``stream``.

        The stream and batch ids are committed with each write, which makes replays idempotent and fails
        the stream if the tables and the checkpoint are out of sync.

        An update that reads another table must precede that table's own update. It then sees the table
        as it was before the batch, whether the batch is new or replayed.

        An ``aggregated`` stream runs in update mode and emits the groups that changed. Each batch is fully
        materialized once, which is required to commit the aggregation state.
        """
        checkpoint_path = f"{self.output}/checkpoint"

        def apply_updates(batch: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                read_text(self.spark, f"{checkpoint_path}/metadata")
            )["id"]
            pending_updates = [
                update for update in updates if update.is_due(stream_id, batch_id)
            ]
            with (materialized if aggregated else nullcontext)(batch) as rows:
                for update in pending_updates:
                    update.apply(rows, stream=stream_id, batch=batch_id)

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(apply_updates).trigger(**trigger)
        writer = writer.option("checkpointLocation", checkpoint_path)
        with self._short_scans():
            query = (
                self._start_with_small_state(writer.outputMode("update"))
                if aggregated
                else writer.start()
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()
        for update in updates:
            if not update.table.exists:
                update.apply(self.spark.createDataFrame([], stream.schema))

    @contextmanager
    def _short_scans(self) -> Iterator[None]:
        """Temporarily cap the input partition size at ``MAX_SCAN_BYTES``.

        A task aggregates its whole input at ten times the on-disk size, so a backlog needs more tasks, not larger ones.
        """
        conf_key = "spark.sql.files.maxPartitionBytes"
        original_value = self.spark.conf.get(conf_key)
        if self.spark._jconf.filesMaxPartitionBytes() <= MAX_SCAN_BYTES:
            yield
            return
        self.spark.conf.set(conf_key, MAX_SCAN_BYTES)
        try:
            yield
        finally:
            self.spark.conf.set(conf_key, original_value)

    def _start_with_small_state(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with at most ``STATE_PARTITIONS`` shuffle partitions.

        A stream keeps one state store per shuffle partition configured at startup, so thousands would be wasteful.
        """
        conf_key = "spark.sql.shuffle.partitions"
        original_value = self.spark.conf.get(conf_key)
        self.spark.conf.set(conf_key, min(int(original_value), STATE_PARTITIONS))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(conf_key, original_value)


def merge_by_sum(table: StoredTable) -> MergeFunction:
    """Return a merge function that groups by the key of ``table`` and sums all other columns."""

    def apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
        measure_fields = (
            field for field in deltas.schema if field.name not in table.key
        )
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        )
        return stored.unionByName(deltas).groupBy(*table.key).agg(*sums)

    return apply_deltas


def merge_by_aggregate(aggregate: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Return a merge function that re-aggregates stored and incoming rows. ``aggregate`` must accept its own output."""
    return lambda stored, incoming: aggregate(stored.unionByName(incoming))
