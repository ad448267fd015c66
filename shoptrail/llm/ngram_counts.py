"""Corpus-wide n-gram counts for every token, computed without exploding to one row per token.

The corpus is stored as chunks of up to a few million hashed tokens. For each n-gram size, every chunk pre-aggregates
its n-gram counts and partitions them by hash range, emitting one packed request row per range. Each range sums the
partial counts and returns one response row per chunk, with the totals in request order. An n-gram is therefore
shuffled once per chunk regardless of its frequency, and the number of ranges scales with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from shoptrail.llm.text import ngram_hashes, iter_batch_slices, split_words

CHUNK_TOKENS = 2**21
RANGE_TOKENS = 2**21

# Chunk roles, in order: counted; counted but held out while fitting weights; scored only.
RETAINED, DELETED, UNCOUNTED = range(3)

_START, _END = GOLDEN_GAMMA, ~GOLDEN_GAMMA
_CHUNK_SCHEMA = "role int, n_tokens long, doc_ids array<long>, lengths binary, words binary, tokens binary"


class TokenChunk(NamedTuple):
    """Token hashes for a chunk of documents. Each document is terminated by the end token."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> TokenChunk:
        vocab = unpack_binary(row["words"], np.uint64)[0]
        byte_planes = unpack_binary(row["tokens"], np.uint8)[0]
        codes = (
            np.ascontiguousarray(byte_planes.reshape(4, -1).T).view(np.int32).ravel()
        )
        return cls(
            row["doc_ids"][0].values,
            lengths_to_offsets(unpack_binary(row["lengths"], np.int64)[0]),
            vocab[codes],
        )

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padding each document with start tokens."""
        pad_positions = np.repeat(self.offsets[:-1], size - 1)
        is_token = np.insert(np.ones(len(self.tokens), bool), pad_positions, False)
        return ngram_hashes(np.insert(self.tokens, pad_positions, _START), size)[
            is_token[size - 1 :]
        ]


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into chunks of whole documents with the same ``role``, without a shuffle."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[int, list[tuple[pa.Array, np.ndarray, np.ndarray]]] = defaultdict(
            list
        )
        for batch in batches:
            for role in batch["role"].unique().to_pylist():
                role_batch = batch.filter(pc.equal(batch["role"], role))
                for row_slice in iter_batch_slices(role_batch["text"]):
                    hashes, offsets = split_words(role_batch["text"][row_slice])
                    tokens = np.insert(hashes, offsets[1:], _END)
                    buffers[role].append(
                        (role_batch["doc_id"][row_slice], np.diff(offsets) + 1, tokens)
                    )
                    if (
                        sum(len(tokens) for _, _, tokens in buffers[role])
                        >= CHUNK_TOKENS
                    ):
                        yield _encode_chunk(role, *zip(*buffers.pop(role)))
        for role, parts in buffers.items():
            yield _encode_chunk(role, *zip(*parts))

    return docs.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _encode_chunk(
    role: int,
    doc_ids: tuple[pa.Array, ...],
    lengths: tuple[np.ndarray, ...],
    tokens: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    """Encode a chunk as one row. Tokens are dictionary-encoded and split into byte planes for better compression."""
    encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
    ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_tokens": [len(encoded)],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": [np.concatenate(lengths).tobytes()],
            "words": [encoded.dictionary.to_numpy().tobytes()],
            "tokens": [
                encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
            ],
        }
    )


def count_ngrams(chunks: DataFrame, size: int, total_tokens: int) -> DataFrame:
    """Count each chunk's n-grams across all training chunks, returning one row per ``chunk`` and hash ``range``.

    ``counts`` is ordered by n-gram hash. ``DELETED`` chunks also get ``retained`` counts, which exclude all
    ``DELETED`` chunks. ``distinct`` sums to the number of distinct n-grams in the training data.
    """
    n_ranges = (
        total_tokens // RANGE_TOKENS
        + chunks.sparkSession.sparkContext.defaultParallelism
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            keys, counts = np.unique(
                TokenChunk.of(row).ngrams(size), return_counts=True
            )
            range_ids, lengths = np.unique(
                (keys >> 32) * np.uint64(n_ranges) >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "range": range_ids.astype(np.int64),
                    "chunk": pa.repeat(row["chunk"][0], len(range_ids)),
                    "role": pa.repeat(row["role"][0], len(range_ids)),
                    "keys": pack_binary(keys, lengths_to_offsets(lengths)),
                    "counts": _pack_counts(counts, lengths_to_offsets(lengths)),
                }
            )

    def merge_counts(requests: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(requests["keys"], np.uint64)
        partials = _unpack_counts(requests["counts"])
        lengths = np.diff(offsets)
        roles = requests["role"].to_numpy()
        key_idx = np.unique(keys, return_inverse=True)[1]
        key_roles = np.repeat(roles, lengths)
        totals = np.bincount(key_idx, partials * (key_roles != UNCOUNTED)).astype(
            np.int64
        )
        retained = np.bincount(key_idx, partials * (key_roles == RETAINED)).astype(
            np.int64
        )
        return pa.table(
            {
                "chunk": requests["chunk"],
                "size": np.full(len(requests), size),
                "range": requests["range"],
                "counts": _pack_counts(totals[key_idx], offsets),
                "retained": _pack_counts(
                    retained[key_idx[key_roles == DELETED]],
                    lengths_to_offsets(lengths * (roles == DELETED)),
                ),
                "distinct": np.count_nonzero(totals) * (np.arange(len(requests)) == 0),
            }
        )

    counts_type = "struct<small: binary, large: binary>"
    requests_df = chunks.mapInArrow(
        emit_partial_counts,
        f"range long, chunk long, role int, keys binary, counts {counts_type}",
    )
    response_schema = f"chunk long, size long, range long, counts {counts_type}, retained {counts_type}, distinct long"
    return requests_df.groupBy("range").applyInArrow(merge_counts, response_schema)


def lookup_token_counts(
    chunk: TokenChunk, responses: pa.Table, size: int, column: str
) -> np.ndarray:
    """Return the count of the n-gram ending at each token, given the chunk's rows from ``count_ngrams``."""
    size_responses = responses.filter(pc.equal(responses["size"], size)).sort_by(
        "range"
    )
    return _unpack_counts(size_responses[column])[
        np.unique(chunk.ngrams(size), return_inverse=True)[1]
    ]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack counts into one byte each, as most are small. The sentinel 255 refers to the next value in ``large``."""
    large_idx = np.flatnonzero(counts >= 255)
    small = np.minimum(counts, 255).astype(np.uint8)
    fields = pack_binary(small, offsets), pack_binary(
        counts[large_idx], large_idx.searchsorted(offsets)
    )
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.flatten()
    counts = unpack_binary(small, np.uint8)[0].astype(np.int64)
    counts[counts == 255] = unpack_binary(large, np.int64)[0]
    return counts
