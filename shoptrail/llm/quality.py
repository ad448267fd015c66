"""Quality classification from random-indexing word vectors.

Every token has a sparse random index vector, and its word vector is the sum of the index vectors of its neighbours
across the corpus. Document features are pooled from these word vectors. A two-layer MLP maps the features to a logit,
and a temperature fitted on held-out rows converts the logit into a calibrated probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shoptrail.llm.arrays import pack_binary, normalize_rows, unpack_binary
from shoptrail.llm.network import MLPClassifier, fit_network
from shoptrail.llm.sampling import sample_labelled_documents
from shoptrail.llm.text import (
    WHITESPACE,
    WordHashes,
    iter_batch_slices,
    split_runs,
    make_text_udf,
)

# Tokens are hashed into buckets that share a word vector, which bounds the table size for any vocabulary.
VOCABULARY_BITS = 15
DIMENSIONS = 64
POOLED_SIZE = DIMENSIONS + 6

_ENTRIES_PER_SIDE = 3
_TABLE_PARTS = 64
# Scale down the mean vector so its many dimensions do not dominate the few other pooled features.
_INPUT_SCALES = np.where(np.arange(POOLED_SIZE) < DIMENSIONS, 0.25, 1)


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE:
        return 1 if byte == ord("\n") else 0
    return 2 if byte >= 0x80 or chr(byte).isalnum() else 3


# Treat line breaks and punctuation runs as tokens and preserve case, as these help distinguish prose from junk.
_TOKEN_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A word vector table and the classifier trained on its pooled features."""

    word_vectors: np.ndarray
    network: MLPClassifier

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1. Texts are never truncated; null and empty texts have all-zero features."""
        return make_text_udf(self._probability, "double")(text)

    def _probability(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.probabilities(pool_word_vectors(texts, self.word_vectors))
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_labelled_rows: int = 50_000
) -> QualityModel:
    """Fit word vectors on every ``text`` in ``docs``, and the classifier on at most ``max_labelled_rows`` of them.

    ``labels`` has ``doc_id`` and ``label`` (1: good); null labels and other columns are ignored. Duplicate rows all
    contribute to the word vectors but are deduplicated for the classifier. With no labels, it always predicts 0.5.
    """
    vectors = fit_word_vectors(docs)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pack_binary(
            pool_word_vectors(texts, vectors).ravel(),
            np.arange(len(texts) + 1) * POOLED_SIZE,
        )

    sample = sample_labelled_documents(docs, labels, max_labelled_rows)
    examples = sample.select(
        "doc_id",
        "label",
        make_text_udf(extract_features, "binary")("text").alias("features"),
    )
    collected = examples.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    inputs = unpack_binary(collected["features"], np.float32)[0].reshape(
        -1, POOLED_SIZE
    )
    return QualityModel(
        vectors, fit_network(inputs, collected["label"].to_numpy(), _INPUT_SCALES)
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit unit-length word vectors. Each task builds a table of partial sums, and the tables are merged by ``part``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(DIMENSIONS << VOCABULARY_BITS, np.int32)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                _add_context_vectors(
                    table, split_runs(batch["text"][row_slice], _TOKEN_BYTE_CLASSES)
                )
        if table.any():
            packed_sums = pack_binary(
                table, np.linspace(0, len(table), _TABLE_PARTS + 1, dtype=int)
            )
            yield pa.record_batch(
                {"part": np.arange(_TABLE_PARTS), "sums": packed_sums}
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS << VOCABULARY_BITS) // _TABLE_PARTS, np.int64)
        for batch in batches:
            part = batch["part"][:1]
            total += (
                unpack_binary(batch["sums"], np.int32)[0]
                .reshape(len(batch), -1)
                .sum(axis=0, dtype=np.int64)
            )
        vectors = (
            normalize_rows(total.reshape(-1, DIMENSIONS)).astype(np.float32).ravel()
        )
        yield pa.record_batch(
            {"part": part, "vectors": pack_binary(vectors, [0, len(vectors)])}
        )

    partial_sums = docs.select(docs["text"].cast("string")).mapInArrow(
        sum_partition, "part long, sums binary"
    )
    parts = (
        partial_sums.groupBy("part")
        .applyInArrow(merge_sums, "part long, vectors binary")
        .toArrow()
        .sort_by("part")
    )
    if not len(parts):
        return np.zeros((2**VOCABULARY_BITS, DIMENSIONS), np.float32)
    return unpack_binary(parts["vectors"], np.float32)[0].reshape(-1, DIMENSIONS)


def _hashes_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - VOCABULARY_BITS)).astype(np.int32)


def _add_context_vectors(table: np.ndarray, words: WordHashes) -> None:
    """Add the index vectors of each token's left and right neighbours in the same text to its row of ``table``.

    Index vectors are derived on the fly: each low byte of a token's hash encodes the dimension and sign of one entry.
    Left and right contexts use different entries, so the word vectors capture word order.
    """
    is_text_start = np.zeros(len(words.hashes) + 1, bool)
    is_text_start[words.offsets] = True
    right_idx = np.flatnonzero(~is_text_start)
    left = words.hashes[right_idx - 1]
    right = words.hashes[right_idx]
    for side, (tokens, neighbours) in enumerate([(left, right), (right, left)]):
        row_starts = _hashes_to_row_indices(tokens) * DIMENSIONS
        hash_bytes = neighbours.view(np.uint8).reshape(-1, 8)
        for entry in hash_bytes.T[
            side * _ENTRIES_PER_SIDE : (side + 1) * _ENTRIES_PER_SIDE
        ]:
            np.add.at(
                table,
                row_starts + (entry & (DIMENSIONS - 1)),
                (entry >> 7).astype(np.int32) * 2 - 1,
            )


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, that vector's norm, and repetition and token count features.

    Mean pooling hides repetition, so the features include the fraction of vectors that are distinct and the
    fractions that repeat at lags 1 and 2.
    """
    hashes, offsets = split_runs(texts, _TOKEN_BYTE_CLASSES)
    features = np.zeros((len(texts), POOLED_SIZE), np.float32)
    for row, token_ids in zip(
        features, np.split(_hashes_to_row_indices(hashes), offsets[1:-1])
    ):
        if size := len(token_ids):
            distinct, counts = np.unique(token_ids, return_counts=True)
            mean = (
                counts.astype(np.float32) @ word_vectors.take(distinct, axis=0) / size
            )
            repeat_rates = (
                np.count_nonzero(token_ids[lag:] == token_ids[:-lag]) / size
                for lag in (1, 2)
            )
            row[:DIMENSIONS] = mean
            row[DIMENSIONS:] = (
                math.sqrt(mean @ mean),
                len(distinct) / size,
                *repeat_rates,
                math.log1p(size),
                size**-0.5,
            )
    return features
