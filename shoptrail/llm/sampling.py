"""Deterministic folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from shoptrail.functions.measures import in_hash_sample


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; other rows are ignored, and conflicting labels
    resolve to 1. The ids are sampled first and broadcast to avoid shuffling the text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    downsampled = valid_labels.filter(
        in_hash_sample(max(valid_labels.count() // (2 * max_rows), 1), "doc_id")
    )
    sample = (
        downsampled.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
