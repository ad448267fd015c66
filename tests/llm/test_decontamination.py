"""Test benchmark leak detection against a brute-force sliding-window search. The benchmark is synthetic."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from shoptrail.llm import decontamination
from shoptrail.llm.decontamination import drop_contaminated, with_leaks
from shoptrail.llm.simhash import (
    HammingIndex,
    compute_fingerprint,
    sliding_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    generate_text(seed, num_words, "south")
    for seed, num_words in enumerate([5, 14, 15, 60, 60, 300])
]


def collect_leaks(spark, texts, items, **options):
    leaks_df = with_leaks(
        documents(spark, texts),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
        **options,
    )
    return [sorted(map(tuple, row.leaks)) for row in sorted(leaks_df.collect())]


def test_detects_exact_copies_at_any_offset_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", 300)
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 1000)
    halves = " ".join(BENCHMARK_ITEMS[3].split()[:30]), " ".join(
        BENCHMARK_ITEMS[3].split()[30:]
    )
    texts = [
        BENCHMARK_ITEMS[0],
        f"{BENCHMARK_ITEMS[1]} {generate_text(1)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}",
        f"{generate_text(2, 50_000)} ({BENCHMARK_ITEMS[5].upper().replace(' ', ',\n')})",
        f"{generate_text(3)} {halves[0]}",
        f"{halves[1]} {generate_text(4)}",
        generate_text(99, 3000, "south"),
        *EDGE_CASE_TEXTS,
    ]
    expected = [[(0, 0, 5, 1)], [(1, 0, 14, 1), (2, 94, 15, 1)], [(5, 50_000, 300, 1)]]
    assert collect_leaks(spark, texts, BENCHMARK_ITEMS) == expected + [[]] * (
        len(texts) - 3
    )
    edge_case_word_counts = enumerate([0, 0, 0, 2, 0, 1, 1, 4, 1], len(BENCHMARK_ITEMS))
    self_matches = [
        [(item_id, 0, num_words, 1)] if num_words else []
        for item_id, num_words in edge_case_word_counts
    ]
    assert (
        collect_leaks(spark, texts, BENCHMARK_ITEMS + EDGE_CASE_TEXTS)
        == expected + [[]] * 3 + self_matches
    )


@pytest.mark.parametrize("radius", [None, 11])
def test_items_shorter_than_a_shingle_require_full_match(spark, radius):
    items = [
        "zhi",
        "wo xan",
        "yu qi shu",
        "ji po ngo fei",
        "北方的山上有几棵树，南方的河里有几条鱼？",
        "?!",
    ]
    copies = [
        "Zhi!",
        f"{generate_text(1, 9)} WO, xan wo xan",
        "yu qi shu ji po ngo fei",
        f"问题：{items[4]}请回答。",
    ]
    clean_texts = [
        "zhizhi",
        "xan wo",
        "xan",
        "ji po ngo",
        "fei",
        "yu qi kar shu",
        "?!",
        None,
    ]
    expected = [
        [(0, 0, 1, 1)],
        [(1, 9, 2, 1)],
        [(2, 0, 3, 1), (3, 3, 4, 1)],
        [(4, 1, 2, 1)],
    ]
    assert collect_leaks(
        spark, copies + clean_texts, items, radius=radius
    ) == expected + [[]] * len(clean_texts)


def max_window_similarity(text, item):
    def extract_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    words = text.split()
    window_size = len(item.split())
    item_shingles = extract_shingles(item.split())
    windows = (
        extract_shingles(words[start : start + window_size])
        for start in range(max(len(words) - window_size, 0) + 1)
    )
    return max(
        len(item_shingles & window) / len(item_shingles | window) for window in windows
    )


def test_detects_edited_copies_with_exact_similarity_and_high_recall(spark):
    item = BENCHMARK_ITEMS[3]
    copies = [replace_words(item, position) for position in range(60)] + [
        replace_words(item, 10, 30),
        replace_words(item, 10, 30, 50),
    ]
    texts = [
        f"{generate_text(1, 20)} {copy} {generate_text(2, 20)}" for copy in copies
    ] + [item.rpartition(" ")[0]]
    expected = [max_window_similarity(text, item) for text in texts]
    actual = [
        leaks[0][3] if leaks else None for leaks in collect_leaks(spark, texts, [item])
    ]
    assert all(
        score is None or score == pytest.approx(max_score) and max_score >= 0.75
        for score, max_score in zip(actual, expected)
    )
    assert actual[-1] and sum(map(bool, actual)) >= 0.95 * sum(
        max_score >= 0.75 for max_score in expected
    )


def test_no_false_negatives_for_truncated_or_edited_copies_near_threshold(spark):
    items, cases = [
        generate_text(num_words, num_words, "south") for num_words in range(15, 60)
    ], []
    for item_id, item in enumerate(items):
        words = item.split()
        copies = [" ".join(words[: len(words) * 9 // 10])]
        copies += [
            replace_words(item, *range(start, start + length))
            for start in (0, 2, len(words) // 2)
            for length in (1, 2)
        ]
        cases += [
            (item_id, f"{generate_text(1, 20)} {copy} {generate_text(2, 20)}")
            for copy in copies
        ]
        cases += [
            (item_id, " ".join(words[: len(words) * 3 // 4 + extra_words]))
            for extra_words in range(4)
        ]
    reference_scores = [
        (item_id, max_window_similarity(text, items[item_id]))
        for item_id, text in cases
    ]
    expected = [
        [(item_id, max_score)] if max_score >= 0.75 else []
        for item_id, max_score in reference_scores
    ]
    actual = [
        [(leak[0], leak[3]) for leak in leaks]
        for leaks in collect_leaks(spark, [text for _, text in cases], items)
    ]
    assert sum(map(len, actual)) == sum(map(len, expected)) > 300
    assert actual == expected


def brute_force_leaks(text, items, threshold):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    def sum_weights(shingle_counts, item_shingles):
        return sum(
            (
                Fraction(count, item_frequency[shingle])
                if shingle in item_shingles
                else count
            )
            for shingle, count in shingle_counts.items()
        )

    words = text.split()
    item_frequency = Counter(
        shingle for item in set(items) for shingle in count_shingles(item.split())
    )
    for item_id, item in enumerate(items):
        item_shingles, window_size = count_shingles(item.split()), min(
            len(item.split()), len(words)
        )
        windows = (
            count_shingles(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        )
        scores = [
            sum_weights(item_shingles & window, item_shingles)
            / sum_weights(item_shingles | window, item_shingles)
            for window in windows
        ]
        if max(scores) >= threshold:
            yield item_id, scores.index(max(scores)), window_size, pytest.approx(
                float(max(scores))
            )


@pytest.mark.parametrize("threshold", [0.31, 0.75, 1])
def test_leaks_match_brute_force_with_repeated_and_shared_shingles(spark, threshold):
    rng = Random(0)
    items = [" ".join(rng.choices("aab", k=rng.randint(5, 30))) for _ in range(12)]
    noise = [" ".join(rng.choices("aabc", k=rng.randint(0, 40))) for _ in range(24)]
    texts = noise + [
        f"{padding} {replace_words(item, len(padding) % 30)} {padding}"
        for padding, item in zip(noise, items * 2)
    ]
    texts += [item[:-4] for item in items]
    expected = [list(brute_force_leaks(text, items, threshold)) for text in texts]
    assert (
        any(expected)
        and collect_leaks(spark, texts, items, min_similarity=threshold) == expected
    )


def test_template_shared_by_many_items_is_not_flagged(spark):
    template = generate_text(7, 60, "south")
    items = [f"{template} {generate_text(seed, 6, 'east')}" for seed in range(30)]
    texts = [f"{template} {generate_text(8, 6)}", items[4]]
    assert collect_leaks(spark, texts, items) == [[], [(4, 0, 66, 1)]]
    assert collect_leaks(spark, texts, items, radius=19) == [[], [(4, 0, 66, 1)]]
    assert collect_leaks(spark, texts[:1], items[:1], radius=19) == [
        [(0, 0, 66, pytest.approx(56 / 68))]
    ]


def test_drop_contaminated_preserves_columns_and_duplicate_rows(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, None),
        (2, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    clean_df = drop_contaminated(
        docs_df,
        table(
            spark,
            BENCHMARK_SCHEMA,
            [
                (1, BENCHMARK_ITEMS[1]),
                (1, BENCHMARK_ITEMS[1]),
                (None, BENCHMARK_ITEMS[2]),
            ],
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[:3])


def test_sliding_fingerprints_match_per_window_computation():
    features = np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64)
    fingerprints_by_size = dict(
        sliding_fingerprints(features, [1, 2, 3, 4, 15, 16, 17, 63, 200, 300, 301])
    )
    assert len(fingerprints_by_size) == 10
    for size, fingerprints in fingerprints_by_size.items():
        assert fingerprints.tolist() == [
            compute_fingerprint(features[start : start + size])
            for start in range(301 - size)
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=30, dtype=np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: index % 14])
        for index in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(queries) == list(
        map(tuple, expected.tolist())
    )
