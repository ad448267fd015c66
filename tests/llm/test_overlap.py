"""Test the shingle overlap index against brute-force weighted overlap of every window."""

import numpy as np
import pytest

from shoptrail.llm import overlap


@pytest.mark.parametrize("hits_at_once", [1, 50, 10**6])
def test_every_window_meeting_overlap_threshold_contains_a_candidate(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(overlap, "_HITS_AT_ONCE", hits_at_once)
    rng = np.random.default_rng(0)
    items = [
        (rng.permutation(20)[:size], 1 / rng.integers(1, 9, size))
        for size in range(1, 15)
    ]
    shingles = rng.integers(22, size=500)
    candidates = list(overlap.OverlapIndex(items, 0.6).search(shingles))
    for item_id, (item_shingles, weights) in enumerate(items):
        positions = [
            position for position, candidate_id in candidates if candidate_id == item_id
        ]
        assert positions == sorted(set(positions))
        for start in range(len(shingles)):
            if (
                weights[
                    np.isin(item_shingles, shingles[start : start + len(item_shingles)])
                ].sum()
                >= 0.6 * weights.sum()
            ):
                assert any(
                    start <= position < start + len(item_shingles)
                    for position in positions
                )
