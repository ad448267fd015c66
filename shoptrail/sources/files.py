"""Hadoop FileSystem API helpers for small files on any storage accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_last_matching_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob pattern, or ``None`` if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another job")


def get_data_file_sizes(spark: SparkSession, base_dir: str) -> dict[str, int]:
    """Return the size in bytes of each Parquet file under ``base_dir``, recursively, keyed by relative path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, base_dir)
    sizes = {}
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            sizes |= {
                f"{name}/{file}": size
                for file, size in get_data_file_sizes(
                    spark, f"{base_dir}/{name}"
                ).items()
            }
        elif name.endswith(".parquet"):
            sizes[name] = status.getLen()
    return sizes


class OwnedPaths:
    """Tracks the files and directories a writer created in this run and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def add(self, *paths: str) -> None:
        self._made.update(paths)

    def remove(self, *paths: str) -> None:
        """Recursively delete any of ``paths`` that are tracked, ignoring the rest."""
        for path in self._made.intersection(paths):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a directory from :func:`create_temp_folder` and delete it when the ``with`` block exits."""
    path = create_temp_folder(spark, parent, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
