"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds the rank of the pair that starts at symbol ``i``, with ``i`` in its low bits. Each internal node holds
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves, each in logarithmic time, so a word of ``n`` symbols takes ``O(n log n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets, concat_ranges

_LOW_BITS = 32
_POSITION_MASK = 2**_LOW_BITS - 1
_NO_PAIR = 2**62
_TOMBSTONE = -1

# Words with the same tree size are merged as a batch when there are enough to amortise the array overhead.
_MIN_VECTORIZED_BATCH = 16


class MergeRules:
    """A vocabulary's merge rules as ``(left, right, merged)`` token ids, in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << _LOW_BITS | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, _NO_PAIR], np.int64)
        self._ranks = np.array([*map(self._rank_of.get, pairs), 0], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies, and return the tokens and their offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.flatnonzero(np.bincount(depths)[1:]) + 1:
            words = np.flatnonzero(depths == depth)
            if len(words) >= _MIN_VECTORIZED_BATCH:
                symbol_indices = concat_ranges(offsets[words], lengths[words])
                symbols[symbol_indices] = self._merge_in_step(
                    symbols[symbol_indices], lengths[words], int(depth)
                )
            else:
                for start, stop in zip(offsets[words], offsets[words + 1]):
                    symbols[start:stop] = self._merge_one(
                        symbols[start:stop].tolist(), int(depth)
                    )
        keep_mask = symbols != _TOMBSTONE
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int], depth: int) -> list[int]:
        length, n_leaves = len(symbols), 1 << depth
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        tree = [_NO_PAIR] * (2 * n_leaves)

        def update_leaf(position: int) -> None:
            next_symbol = (
                symbols[next_pos[position]]
                if next_pos[position] < length
                else _TOMBSTONE
            )
            rank = self._rank_of.get(symbols[position] << _LOW_BITS | next_symbol)
            node = n_leaves + position
            value = _NO_PAIR if rank is None else rank << _LOW_BITS | position
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for position in range(length):
            update_leaf(position)
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged.item(tree[1] >> _LOW_BITS),
                _TOMBSTONE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_leaf(position)
        return symbols

    def _merge_in_step(
        self, input_symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Apply :meth:`_merge_one`'s algorithm to a batch of words, each using ``2 * n_leaves`` slots per array."""
        n_leaves = 1 << depth
        word_offsets = np.arange(len(lengths)) * 2 * n_leaves
        symbol_indices = concat_ranges(word_offsets, lengths)
        symbols = np.full(len(lengths) * 2 * n_leaves, _TOMBSTONE)
        symbols[symbol_indices] = input_symbols
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1

        def compute_leaf_values(positions: np.ndarray) -> np.ndarray:
            pairs = symbols[positions] << _LOW_BITS | symbols[next_pos[positions]]
            indices = np.searchsorted(self._pairs, pairs)
            return np.where(
                self._pairs[indices] == pairs,
                self._ranks[indices] << _LOW_BITS | positions,
                _NO_PAIR,
            )

        tree = np.full(len(symbols), _NO_PAIR)
        tree[symbol_indices + n_leaves] = compute_leaf_values(symbol_indices)
        trees = tree.reshape(len(lengths), -1)
        for width in (n_leaves >> level for level in range(1, depth + 1)):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(word_offsets := word_offsets[tree[word_offsets + 1] != _NO_PAIR]):
            roots = tree[word_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[roots >> _LOW_BITS], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for positions in (right, left, np.maximum(prev_pos[left], word_offsets)):
                nodes = n_leaves + positions - word_offsets
                values = compute_leaf_values(positions)
                for _ in range(depth + 1):
                    tree_indices = word_offsets + nodes
                    tree[tree_indices] = values
                    nodes = nodes >> 1
                    values = np.minimum(values, tree[tree_indices ^ 1])
        return symbols[symbol_indices]
