"""SimHash fingerprints of sliding windows (Charikar, 2002), with multi-index Hamming search (Norouzi et al., 2012).

A fingerprint is the bitwise majority of a window's feature hashes. The 64 per-bit counts are stored as *bit planes*:
plane ``k`` has one 64-bit word per window holding bit ``k`` of every count, so a few bitwise operations add all
64 counts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shoptrail.llm.arrays import concat_ranges

NUM_BLOCKS = 4
_BLOCK_VALUES = 2 ** (64 // NUM_BLOCKS)
_BLOCK_STARTS = np.arange(NUM_BLOCKS) * _BLOCK_VALUES

BitPlanes = list[np.ndarray]


def compute_fingerprint(features: np.ndarray) -> np.uint64:
    """Compute a single SimHash fingerprint over all the feature hashes."""
    counts = np.unpackbits(features.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(counts > len(features) // 2).view(np.uint64)[0]


def sliding_fingerprints(
    features: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (size, fingerprints of all windows of that size) for each of the ascending ``sizes`` that fits the input.

    Counts are updated incrementally from one size to the next, so closely spaced sizes add little cost.
    """
    counts: BitPlanes = []
    prev_size = 0
    for size in sizes:
        if size > len(features):
            return
        counts = _add_window_counts(
            counts, _window_counts(features[prev_size:], size - prev_size), size
        )
        prev_size = size
        yield size, _bits_above_limit(counts, size // 2)


def _window_counts(features: np.ndarray, size: int) -> BitPlanes:
    if size == 1:
        return [features]
    half_counts = _window_counts(features, size // 2)
    counts = _add_window_counts(
        half_counts, [plane[size // 2 :] for plane in half_counts], size
    )
    return (
        _add_window_counts(counts, [features[size - 1 :]], size) if size % 2 else counts
    )


def _add_window_counts(left: BitPlanes, right: BitPlanes, size: int) -> BitPlanes:
    """Sum the left and right sub-window counts of each window of ``size`` features with a ripple-carry adder."""
    left, total, carry = [plane[: len(right[0])] for plane in left], [], []
    for bit in range(size.bit_length()):
        match [*left[bit : bit + 1], *right[bit : bit + 1], *carry]:
            case [a]:
                total.append(a)
                carry = []
            case [a, b]:
                total.append(a ^ b)
                carry = [a & b]
            case [a, b, c]:
                partial_sum = a ^ b
                total.append(partial_sum ^ c)
                carry = [a & b | partial_sum & c]
    return total


def _bits_above_limit(counts: BitPlanes, limit: int) -> np.ndarray:
    """Return a mask of the bits whose count exceeds ``limit``, comparing from the least significant plane up."""
    mask = np.zeros_like(counts[0])
    for bit, plane in enumerate(counts):
        (np.bitwise_and if limit >> bit & 1 else np.bitwise_or)(mask, plane, out=mask)
    return mask


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // NUM_BLOCKS`` bits in at least one block. Each fingerprint
    block is indexed under all values within that distance, so a query needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._indexed, self._radius = fingerprints, radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // NUM_BLOCKS]
        keys = (
            (
                fingerprints.view(np.uint16).reshape(-1, 1, NUM_BLOCKS)
                ^ flip_masks[:, None]
            )
            + _BLOCK_STARTS
        ).ravel()
        self._owners = (np.argsort(keys) // (len(flip_masks) * NUM_BLOCKS)).astype(
            np.int32
        )
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._starts = np.cumsum(self._counts) - self._counts
        self._occupied = np.zeros((NUM_BLOCKS, _BLOCK_VALUES), bool)
        self._occupied.flat[self._keys] = True

    def search(self, queries: np.ndarray) -> list[tuple[int, int]]:
        """Return the sorted (query index, fingerprint index) pairs of all matches within the radius."""
        blocks = queries.view(np.uint16).reshape(-1, NUM_BLOCKS).T
        hit_mask = np.empty((NUM_BLOCKS, len(queries)), bool)
        for occupied, values, out in zip(self._occupied, blocks, hit_mask):
            occupied.take(values, out=out, mode="clip")
        block_idx, query_idx = np.divmod(np.flatnonzero(hit_mask), len(queries))
        key_idx = self._keys.searchsorted(
            blocks[block_idx, query_idx] + block_idx * _BLOCK_VALUES
        )
        counts = self._counts[key_idx]
        query_idx = query_idx.repeat(counts)
        candidate_idx = self._owners[concat_ranges(self._starts[key_idx], counts)]
        within_radius = (
            np.bitwise_count(queries[query_idx] ^ self._indexed[candidate_idx])
            <= self._radius
        )
        return sorted(
            set(
                zip(
                    query_idx[within_radius].tolist(),
                    candidate_idx[within_radius].tolist(),
                )
            )
        )
