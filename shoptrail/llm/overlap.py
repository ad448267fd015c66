"""Candidate search for windows that may overlap a given fraction of an item's shingle weight.

An inverted index maps each shingle to the items that contain it. The total weight of an item's hits within a window
is an upper bound on their overlap, so a window that the search skips cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from shoptrail.llm.arrays import concat_ranges

_HITS_AT_ONCE = 2**18
_NUM_SLOTS = 2**22
# Lower thresholds by this fraction of an item's weight so rounding errors in long sums cause no false negatives.
_MARGIN = 1e-4


class OverlapIndex:
    """Inverted index over items, each given as its ordered shingles and their weights.

    Requires at least one item, each with at least one shingle. ``share`` is the minimum overlap as a fraction of an
    item's total weight.

    An item's lowest-weight shingles, up to half of the required overlap, are left out of the index and assumed to be
    present in every window. This avoids processing a common template once for every item that contains it.
    """

    def __init__(
        self, items: Iterable[tuple[np.ndarray, np.ndarray]], share: float
    ) -> None:
        postings, sizes, thresholds = [], [], []
        for item_id, (shingles, weights) in enumerate(items):
            distinct, first_idx, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            order = np.argsort(weights[first_idx])
            shingle_totals = weights[first_idx] * counts
            total_weight = weights.sum()
            is_pruned = (
                shingle_totals[order].cumsum() < min(share, 1) * total_weight / 2
            )
            indexed = order[~is_pruned]
            postings.append(
                (
                    distinct[indexed],
                    weights[first_idx[indexed]],
                    np.full(len(indexed), item_id),
                )
            )
            sizes.append(len(shingles))
            thresholds.append(
                (share - _MARGIN) * total_weight
                - shingle_totals[order[is_pruned]].sum()
            )
        keys, weights, item_ids = map(np.concatenate, zip(*postings))
        order = np.argsort(keys)
        self._weights = weights[order]
        self._owners = item_ids[order]
        self._sizes = np.array(sizes)
        self._needed = np.array(thresholds)
        self._keys, self._starts, self._counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._occupied = np.zeros(_NUM_SLOTS, bool)
        self._occupied[self._keys & (_NUM_SLOTS - 1)] = True

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield candidate (position in ``shingles``, item index) pairs, in ascending position order for each item.

        Every window that is no longer than an item and meets its overlap threshold contains at least one of the
        positions yielded for that item.
        """
        positions = np.flatnonzero(self._occupied[shingles & (_NUM_SLOTS - 1)])
        keys = self._keys.searchsorted(shingles[positions]).clip(
            max=len(self._keys) - 1
        )
        is_indexed = self._keys[keys] == shingles[positions]
        positions = positions[is_indexed]
        keys = keys[is_indexed]
        batch_starts = np.flatnonzero(
            np.diff(self._counts[keys].cumsum() // _HITS_AT_ONCE, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts.tolist(), len(positions)]):
            lookahead_stop = positions.searchsorted(
                positions[stop - 1] + self._sizes.max()
            )
            candidates, item_ids = self._dense_hits(
                positions[start:lookahead_stop], keys[start:lookahead_stop]
            )
            in_batch = candidates <= positions[stop - 1]
            yield from zip(candidates[in_batch].tolist(), item_ids[in_batch].tolist())

    def _dense_hits(
        self, positions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and item indices of hits that start a window meeting the item's weight threshold."""
        posting_idx = concat_ranges(self._starts[keys], self._counts[keys])
        stride = positions[-1] + self._sizes.max()
        hits = self._owners[posting_idx] * stride + positions.repeat(self._counts[keys])
        order = np.argsort(hits)
        hits = hits[order]
        prefix_sums = np.concatenate([[0], self._weights[posting_idx[order]].cumsum()])
        item_ids, positions = np.divmod(hits, stride)
        is_dense = (
            prefix_sums[hits.searchsorted(hits + self._sizes[item_ids])]
            - prefix_sums[:-1]
            >= self._needed[item_ids]
        )
        return positions[is_dense], item_ids[is_dense]
