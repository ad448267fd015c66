"""Versioned Parquet tables with atomic, crash-safe updates."""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Collection, Sequence
from datetime import date
from posixpath import basename
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from shoptrail.functions.dates import month_start
from shoptrail.sources.files import (
    OwnedPaths,
    get_data_file_sizes,
    find_last_matching_file,
    publish_text,
    read_text,
)
from shoptrail.sources.sizes import (
    fits_broadcast_threshold,
    prefilter_by_keys,
    force_sort_merge_join,
    estimate_row_bytes,
)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# When more than MAX_SMALL_FILES files are below SMALL_FILE_BYTES, they are compacted to about four times that size.
# Sizes are in-memory estimates, because one task sorts each new file and Parquet can be tens of times smaller.
MAX_SMALL_FILES = 16
SMALL_FILE_BYTES = 2**25
KEPT_VERSIONS = 10

_MONTH_PARTITION_COLUMN = "stored_month"


class StoredTable:
    """A table of Parquet files tracked by versioned manifests.

    Each write adds new files and then commits the next version, so readers see changes atomically.
    Files left by an interrupted job belong to no version, and an empty write adds no data. Small files are
    compacted automatically, so the manifest grows with the data size rather than the number of commits.

    Only one writer is supported at a time. It retains the last ``KEPT_VERSIONS`` versions and deletes the expired
    versions and files that it wrote itself. Files from earlier runs are never deleted.

    ``key`` lists the columns used for lookups and merges. ``month_of`` names a timestamp column used to
    partition the files by month. Each write also accepts ``notes``, metadata that is committed with it
    and lets a job track its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        month_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.month_of = month_of
        self._state = {
            "version": 0,
            "schema": None,
            "files": [],
            "small_files": {},
            "notes": {},
        }
        if latest_version := self._latest_version():
            self._state |= json.loads(
                read_text(spark, self._version_path(latest_version))
            )
        self._own = OwnedPaths(spark)
        self._readable = deque[dict]()

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    @property
    def files(self) -> list[str]:
        """The data files of the current version, relative to the table's folder."""
        return self._state["files"]

    def read(self) -> DataFrame:
        """Return all rows of the current version."""
        return self._scan(self.files)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key occurs in ``keys``, using null-safe equality."""
        return self._matching(self.read(), keys)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the subset of ``rows`` whose key is not in the table."""
        return (
            self._key_join(rows, force_sort_merge_join(self.lookup(rows)), "anti")
            if self.files
            else rows
        )

    def overwrite(self, rows: DataFrame, **notes: object) -> None:
        """Replace the table's contents with ``rows``."""
        self._publish(rows, [], notes)

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append ``rows`` without checking for existing keys."""
        self._publish(rows, self.files, notes)
        self._compact_small_files()

    def replace_months(
        self, rows: DataFrame, months: Collection[date], **notes: object
    ) -> None:
        """Overwrite the given month partitions with ``rows``. Each month is identified by its first day."""
        partitions = {f"{_MONTH_PARTITION_COLUMN}={month}" for month in months}
        self._publish(
            rows,
            [file for file in self.files if partitions.isdisjoint(file.split("/"))],
            notes,
        )

    def upsert(self, rows: DataFrame, **notes: object) -> None:
        """Insert ``rows``, replacing any stored rows with the same key."""
        self.merge(rows, self.replacing, **notes)

    def replacing(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the ``stored`` rows that have other keys. This is the merge function for :meth:`upsert`."""
        return self._key_join(stored, rows, "anti").unionByName(rows)

    def merge(self, rows: DataFrame, combine: MergeFunction, **notes: object) -> None:
        """Rewrite the files that contain any key in ``rows`` with the result of ``combine(stored, rows)``.

        Large results are sorted by key. Most updates affect recent keys, so few files need rewriting.
        """
        if self.files and rows.isEmpty():
            self._commit(self._state | {"notes": self.notes | notes})
            return
        affected_files = self._files_holding(rows)
        stored = self._scan(sorted(affected_files)) if affected_files else rows.limit(0)
        merged = combine(stored, rows)
        if not (fits_broadcast_threshold(stored) and fits_broadcast_threshold(rows)):
            merged = merged.orderBy(self._order(merged))
        self._publish(
            merged, [file for file in self.files if file not in affected_files], notes
        )
        self._compact_small_files()

    def compact(self) -> None:
        """Rewrite the whole table sorted by key, so that later merges touch few files."""
        rows = self.read()
        self.overwrite(rows.orderBy(self._order(rows)))

    def _compact_small_files(self) -> None:
        small_files = self._state["small_files"]
        if len(small_files) > MAX_SMALL_FILES and not self.month_of:
            rows = self._scan(sorted(small_files))
            num_partitions = math.ceil(
                sum(small_files.values()) / (4 * SMALL_FILE_BYTES)
            )
            sorted_rows = rows.repartitionByRange(
                num_partitions, *self._order(rows)
            ).sortWithinPartitions(self._order(rows))
            self._publish(
                sorted_rows,
                [file for file in self.files if file not in small_files],
                {},
            )

    def _order(self, rows: DataFrame) -> list[Column]:
        # The row hash spreads a skewed key across several tasks and files.
        return [*map(col, self.key), xxhash64(*rows.columns)]

    def _scan(self, files: Sequence[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(self._state["schema"]))
        return reader.parquet(*(f"{self.path}/{file}" for file in files))

    def _matching(self, stored: DataFrame, keys: DataFrame) -> DataFrame:
        return self._key_join(
            prefilter_by_keys(stored, keys, self.key[0]), keys, "semi"
        )

    def _key_join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        keys = other.select(
            *(col(column).alias(f"_{column}") for column in self.key)
        ).distinct()
        return rows.join(
            keys,
            [col(column).eqNullSafe(col(f"_{column}")) for column in self.key],
            how,
        )

    def _files_holding(self, keys: DataFrame) -> set[str]:
        if len(self.files) <= 1 or fits_broadcast_threshold(self.read()):
            return set(self.files)
        key_locations = self.read().select(*self.key, "_metadata.file_name")
        file_names = {
            row.file_name
            for row in self._matching(key_locations, keys)
            .select("file_name")
            .distinct()
            .collect()
        }
        return {file for file in self.files if basename(file) in file_names}

    def _publish(
        self, rows: DataFrame, retained_files: Sequence[str], notes: dict
    ) -> None:
        new_files = self._write(rows)
        small_files = self._state["small_files"]
        file_sizes = {
            file: small_files[file] for file in retained_files if file in small_files
        } | new_files
        state_updates = {
            "schema": rows.schema.toNullable().jsonValue(),
            "files": [*retained_files, *sorted(new_files)],
            "small_files": {
                file: size
                for file, size in file_sizes.items()
                if size < SMALL_FILE_BYTES
            },
            "notes": self.notes | notes,
        }
        self._commit(self._state | state_updates)

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write ``rows`` to a new folder and return each file's estimated in-memory size. Empty output is deleted."""
        folder = f"data/{uuid4().hex}"
        observation = Observation()
        location = f"{self.path}/{folder}"
        rows = rows.observe(observation, F.sum(estimate_row_bytes(rows)).alias("bytes"))
        writer = rows.write
        if self.month_of:
            writer = rows.withColumn(
                _MONTH_PARTITION_COLUMN, month_start(self.month_of)
            ).write.partitionBy(_MONTH_PARTITION_COLUMN)
        writer.parquet(location)
        self._own.add(location)
        if not (in_memory_bytes := observation.get["bytes"]):
            self._own.remove(location)
            return {}
        file_sizes = get_data_file_sizes(self.spark, location)
        self._own.add(*(f"{location}/{file}" for file in file_sizes))
        compression_ratio = max(in_memory_bytes / sum(file_sizes.values()), 1)
        return {
            f"{folder}/{file}": math.ceil(size * compression_ratio)
            for file, size in file_sizes.items()
        }

    def _commit(self, state: dict) -> None:
        if self.exists and state == self._state:
            return
        if self._latest_version() != self._state["version"]:
            raise FileExistsError(f"{self.path} was changed by another job")
        version = self._state["version"] + 1
        state = state | {"version": version}
        publish_text(self.spark, self._version_path(version), json.dumps(state))
        self._state = state
        self._own.add(self._version_path(version))
        self._readable.append(state)
        if len(self._readable) > KEPT_VERSIONS:
            expired_state = self._readable.popleft()
            self._own.remove(
                *(self._paths_of(expired_state) - self._paths_of(self._readable[0]))
            )

    def _latest_version(self) -> int:
        return int(
            (
                find_last_matching_file(self.spark, f"{self.path}/versions/*.json")
                or "0"
            ).removesuffix(".json")
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012}.json"

    def _paths_of(self, state: dict) -> set[str]:
        folders = ("/".join(file.split("/")[:2]) for file in state["files"])
        data_paths = {f"{self.path}/{path}" for path in (*state["files"], *folders)}
        return data_paths | {self._version_path(state["version"])}
