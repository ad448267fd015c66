"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from shoptrail.llm import buckets
from shoptrail.llm.arrays import mix64
from shoptrail.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 4 * overlap >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def build_edge_case_corpus():
    rng = Random(0)
    original = generate_text(1, 100)
    boilerplate = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    unique_words = [f"w{index}" for index in range(200)]
    chain_words = generate_text(4, 400).split()
    texts = [
        replace_words(
            original, *rng.sample(range(100), rng.randint(1, 4)), mark=copy_id
        )
        for copy_id in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + num_words, num_words, 'south')}"
        for num_words in range(3, 45)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    on_and_below_threshold = (
        unique_words[:44],
        unique_words[:34],
        unique_words[100:145],
        unique_words[100:134],
    )
    texts += [
        *map(" ".join, on_and_below_threshold),
        long_text,
        replace_words(long_text, 5),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\n\nwords",
        "É",
        "é",
        *[generate_text(5)] * 100,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_on_edge_case_corpus(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_SHINGLES", 12_000)
    monkeypatch.setattr(buckets, "LARGE_COMPONENT", 8)
    texts = build_edge_case_corpus()
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)), brute_force_clusters(texts)
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        *[(2, generate_text(1))] * 2,
        (3, replace_words(generate_text(1), 0)),
        (3, generate_text(1)),
        (None, generate_text(1)),
        (4, None),
        (4, "b"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).select("text", "doc_id")
    )
    groups_df = find_near_duplicate_groups(docs_df)
    expected = (
        [(2, 2, True)] * 2
        + [(3, 2, False)] * 2
        + [(None, None, True)]
        + [(4, 4, True)] * 2
    )
    assert_rows_equal(groups_df.drop("n_shingles"), expected)
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, generate_text(1)), (None, generate_text(1)), (4, "b")],
    )


def test_signature_uses_circular_shifts_of_single_permutation():
    minhash = CirculantMinHash(bands=5, rows=2, circle_bits=6)
    shingles = np.array([3, -8, 2**40])
    permutation = np.random.default_rng(0).permutation(64)
    positions = mix64(shingles.view(np.uint64)) >> 58
    assert minhash.signature(shingles).tolist() == [
        np.roll(permutation, -shift)[positions].min() for shift in range(10)
    ]


def test_pairs_at_threshold_have_expected_collision_rate_and_share_a_band():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(0)
    unions = rng.integers(2**62, size=(3000, 80))
    hash_matches = np.array(
        [
            minhash.signature(union[:70]) == minhash.signature(union[10:])
            for union in unions
        ]
    )
    band_matches = hash_matches.reshape(-1, minhash.bands, minhash.rows).all(axis=2)
    assert (hash_matches.mean(), band_matches.mean()) == pytest.approx(
        (0.75, 0.75**4), abs=0.005
    ) and band_matches.any(axis=1).all()
