"""Detect benchmark contamination in documents.

Each benchmark item is compared with sliding windows of the same length, using the exact weighted Jaccard similarity of
word shingles. Shingles are weighted by inverse item frequency, so a template shared by many items is not reported as a
leak. An index of the items' shingles prunes only windows that cannot reach the threshold, so no leak is missed.

Optionally, candidates are generated from a SimHash of each window's word bigrams and a multi-index Hamming search.
This search is approximate: similar windows tend to have close fingerprints, but no radius guarantees it.

Case, punctuation and invisible characters are ignored. Each task has its own index, so documents are not shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import to_list_array
from shoptrail.llm.overlap import OverlapIndex
from shoptrail.llm.shingles import SHINGLE_WORDS
from shoptrail.llm.simhash import (
    HammingIndex,
    compute_fingerprint,
    sliding_fingerprints,
)
from shoptrail.llm.text import (
    WordHashes,
    normalize_texts,
    letters_and_digits,
    ngram_hashes,
    split_words,
    to_python_strings,
    make_text_udf,
)
from shoptrail.sources.staging import Workspace, materialize

# Approximate limit on the total words per index. Larger benchmarks are partitioned, with one pass per partition.
MAX_INDEX_WORDS = 500_000

# Editing a word changes only two bigrams, so fingerprints stay close even as shingle similarity drops.
FEATURE_WORDS = 2
_WINDOWS_AT_ONCE = 2**16
_ROUNDING_TOLERANCE = 1e-12
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "similarity": pa.float64(),
}
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)


class BenchmarkItem(NamedTuple):
    """A benchmark item's word hashes and the weights of the shingles it shares with other items."""

    item_id: int | None
    words: np.ndarray
    weights: dict[int, float]

    @property
    def width(self) -> int:
        """Shingle size in words. An item shorter than ``SHINGLE_WORDS`` is treated as a single shingle."""
        return min(len(self.words), SHINGLE_WORDS)

    def similarity(self, window: np.ndarray) -> float:
        """Compute the weighted Jaccard similarity between the shingle multisets of the item and a window of words."""
        item_counts, window_counts = (
            Counter(_hash_shingles(words, self.width).tolist())
            for words in (self.words, window)
        )

        def sum_weights(shingles: Counter[int]) -> float:
            return sum(
                self.weights.get(shingle, 1.0) * count
                for shingle, count in shingles.items()
            )

        return sum_weights(item_counts & window_counts) / sum_weights(
            item_counts | window_counts
        )

    def weighted_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the item's shingles in order, along with their weights."""
        shingles = _hash_shingles(self.words, self.width)
        return shingles, np.array(
            [self.weights.get(shingle, 1.0) for shingle in shingles.tolist()]
        )

    def best_window(self, words: np.ndarray) -> int:
        """Return the start index of the most similar item-sized window in ``words``. Ties go to the earliest."""
        item_shingles, weights = self.weighted_shingles()
        shingles = _hash_shingles(words, self.width).tolist()
        missing_counts = Counter(item_shingles.tolist())
        intersection = 0.0
        union = float(weights.sum())
        best_similarity = 0.0
        best_start = 0
        for start, incoming in enumerate(shingles, 1 - len(item_shingles)):
            if missing_counts[incoming] > 0:
                intersection += self.weights.get(incoming, 1.0)
            else:
                union += self.weights.get(incoming, 1.0)
            missing_counts[incoming] -= 1
            if start < 0:
                continue
            if intersection / union > best_similarity + _ROUNDING_TOLERANCE:
                best_similarity = intersection / union
                best_start = start
            outgoing = shingles[start]
            missing_counts[outgoing] += 1
            if missing_counts[outgoing] > 0:
                intersection -= self.weights.get(outgoing, 1.0)
            else:
                union -= self.weights.get(outgoing, 1.0)
        return best_start


class LeakDetector:
    """Searches texts for a bounded list of benchmark items. Each task builds its own index from that list."""

    def __init__(
        self, items: list[BenchmarkItem], radius: int | None, min_similarity: float
    ) -> None:
        self._items = items
        self._radius = radius
        self._min_similarity = min_similarity

    def leaks(self, text: Column | str) -> Column:
        """Return the best-matching window for each benchmark item found in the text."""
        return make_text_udf(self._leaks, _LEAKS_SCHEMA)(text)

    @cached_property
    def _overlaps(self) -> dict[int, tuple[list[int], OverlapIndex]]:
        """Item indices and their shingle overlap index for exact search, keyed by shingle size."""
        by_width = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if self._radius is None or item.width < SHINGLE_WORDS:
                by_width[item.width].append(item_idx)
        threshold = self._min_similarity
        return {
            width: (
                item_indices,
                OverlapIndex(
                    (self._items[i].weighted_shingles() for i in item_indices),
                    threshold,
                ),
            )
            for width, item_indices in by_width.items()
        }

    def _overlapping_windows(
        self, words: WordHashes, width: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, start, stop, item_idx)`` for the best window in each span that may reach the threshold."""
        offsets = words.offsets.tolist()
        candidate_spans = defaultdict(list)
        item_indices, index = self._overlaps[width]
        for pos, match_idx in index.search(_hash_shingles(words.hashes, width)):
            text_idx = bisect_right(offsets, pos) - 1
            length = len(self._items[item_indices[match_idx]].words)
            if pos + width <= offsets[text_idx + 1]:
                start = max(pos + width - length, offsets[text_idx])
                stop = min(pos + length, offsets[text_idx + 1])
                spans = candidate_spans[text_idx, item_indices[match_idx]]
                if spans and start < spans[-1][1]:
                    start, _ = spans.pop()
                spans.append((start, stop))
        for (text_idx, item_idx), spans in candidate_spans.items():
            item = self._items[item_idx]
            for start, stop in spans:
                best_start = start + item.best_window(words.hashes[start:stop])
                yield text_idx, best_start, min(
                    best_start + len(item.words), stop
                ), item_idx

    def _candidates(self, words: WordHashes) -> Iterator[tuple[int, int, int, int]]:
        for width in self._overlaps:
            yield from self._overlapping_windows(words, width)
        if self._radius is not None:
            yield from chain(self._near_windows(words), self._near_short_texts(words))

    @cached_property
    def _indexes(self) -> dict[int, tuple[list[int], HammingIndex]]:
        """Item indices and the Hamming index of their fingerprints, keyed by feature count in ascending order."""
        by_size = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if item.width == SHINGLE_WORDS:
                by_size[len(item.words) - FEATURE_WORDS + 1].append(item_idx)
        return {
            size: (
                item_indices,
                HammingIndex(
                    _compute_fingerprints(self._items[i].words for i in item_indices),
                    self._radius,
                ),
            )
            for size, item_indices in sorted(by_size.items())
        }

    def _near_windows(self, words: WordHashes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, start, stop, item_idx)`` for each item-sized window within an item's Hamming radius."""
        features = ngram_hashes(words.hashes, FEATURE_WORDS)
        max_size = max(self._indexes, default=0)
        offsets = words.offsets.tolist()
        for chunk_start in range(0, len(features), _WINDOWS_AT_ONCE):
            chunk = features[chunk_start : chunk_start + _WINDOWS_AT_ONCE + max_size]
            for size, fingerprints in sliding_fingerprints(chunk, self._indexes):
                item_indices, index = self._indexes[size]
                for pos, match_idx in index.search(fingerprints[:_WINDOWS_AT_ONCE]):
                    start = chunk_start + pos
                    stop = chunk_start + pos + size + FEATURE_WORDS - 1
                    text_idx = bisect_right(offsets, start) - 1
                    if stop <= offsets[text_idx + 1]:
                        yield text_idx, start, stop, item_indices[match_idx]

    def _near_short_texts(
        self, words: WordHashes
    ) -> Iterator[tuple[int, int, int, int]]:
        """Like :meth:`_near_windows`, but match each whole text against the items longer than it."""
        lengths = np.diff(words.offsets)
        offsets = words.offsets.tolist()
        sizes = lengths - FEATURE_WORDS + 1
        short_indices = np.flatnonzero(
            (lengths >= SHINGLE_WORDS) & (sizes < max(self._indexes, default=0))
        ).tolist()
        fingerprints = _compute_fingerprints(
            words.hashes[offsets[i] : offsets[i + 1]] for i in short_indices
        )
        for size, (item_indices, index) in (
            self._indexes.items() if short_indices else ()
        ):
            for pos, match_idx in index.search(fingerprints):
                if sizes[text_idx := short_indices[pos]] < size:
                    yield text_idx, offsets[text_idx], offsets[
                        text_idx + 1
                    ], item_indices[match_idx]

    def _leaks(self, texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for text_idx, start, stop, item_idx in self._candidates(words):
            item = self._items[item_idx]
            best_similarity = (
                best_matches[text_idx][item_idx][-1]
                if item_idx in best_matches[text_idx]
                else 0.0
            )
            similarity = (
                item.similarity(words.hashes[start:stop])
                if best_similarity < 1
                else 0.0
            )
            if (
                similarity >= self._min_similarity
                and similarity > best_similarity + _ROUNDING_TOLERANCE
            ):
                best_matches[text_idx][item_idx] = (
                    item.item_id,
                    start - int(words.offsets[text_idx]),
                    stop - start,
                    similarity,
                )
        rows = [
            [leaks[item_idx] for item_idx in sorted(leaks)] for leaks in best_matches
        ]
        return pa.array(rows, pa.list_(pa.struct(_LEAK_FIELDS)))


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int | None = None,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add or replace a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) in each ``text``.

    Each leak has the ``item_id`` and the zero-based ``first_word``, ``n_words`` and ``similarity`` of the best window;
    ties go to the earliest. By default, every item with a window of at least ``min_similarity`` is found. Setting
    ``radius`` enables approximate search, which only checks windows with fingerprints within that Hamming distance.

    A text shorter than an item is treated as one window, and long texts are never truncated. An item shorter than a
    shingle matches wherever all its words appear consecutively. Texts and items that are null or have no words never
    match. Every row of ``docs`` is preserved and evaluated independently, benchmark items are deduplicated,
    ``item_id`` may be null, and either DataFrame may be empty.
    """
    detectors = _build_leak_detectors(benchmark, radius, min_similarity)
    docs = docs.withColumn("leaks", next(detectors).leaks("text"))
    for detector in detectors:
        docs = materialize(docs).withColumn(
            "leaks", concat("leaks", detector.leaks("text"))
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`with_leaks` finds no leaks, preserving all columns."""
    annotated = with_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def _split_normalized_words(texts: pa.Array) -> WordHashes:
    return split_words(
        pa.array(
            normalize_texts(to_python_strings(texts), letters_and_digits),
            pa.large_string(),
        )
    )


def _hash_shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    return ngram_hashes(words, width).view(np.int64)


def _compute_fingerprints(texts: Iterable[np.ndarray]) -> np.ndarray:
    return np.array(
        [compute_fingerprint(ngram_hashes(words, FEATURE_WORDS)) for words in texts],
        np.uint64,
    )


def _hash_items(texts: pa.Array) -> pa.Array:
    hashes, offsets = _split_normalized_words(texts)
    distinct_shingles = [
        np.unique(_hash_shingles(words)) for words in np.split(hashes, offsets[1:-1])
    ]
    shingles = pa.array(distinct_shingles, pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [to_list_array(hashes.view(np.int64), offsets), shingles], ["words", "shingles"]
    )


def _build_leak_detectors(
    benchmark: DataFrame, radius: int | None, min_similarity: float
) -> Iterator[LeakDetector]:
    """Yield one detector per benchmark partition (at least one). Shingle weights are computed across all partitions."""
    hashed = make_text_udf(_hash_items, "words array<long>, shingles array<long>")(
        "text"
    )
    parsed = benchmark.select(
        col("item_id").cast("long"), hashed.alias("hashed")
    ).select("item_id", "hashed.*")
    with Workspace(benchmark.sparkSession) as workspace:
        items = workspace.store(
            parsed.distinct().withColumn("key", xxhash64("words"))
        ).filter(F.size("words") > 0)
        item_shingles = items.select(
            "key", explode("shingles").alias("shingle")
        ).distinct()
        shared_shingles = item_shingles.groupBy("shingle").count().filter("count > 1")
        weight = struct("shingle", 1 / col("count"))
        weights = (
            item_shingles.join(shared_shingles, "shingle")
            .groupBy("key")
            .agg(collect_list(weight).alias("weights"))
        )
        weighted_items = items.join(weights, "key", "left")
        num_partitions = math.ceil(
            (items.agg(F.sum(F.size("words"))).first()[0] or 1) / MAX_INDEX_WORDS
        )
        for partition_id in range(num_partitions):
            partition = weighted_items.filter(
                pmod(xxhash64("item_id", "key"), lit(num_partitions)) == partition_id
            )
            table = partition.select(
                "item_id", "key", "words", map_from_entries("weights").alias("weights")
            ).toArrow()
            partition_items = [
                BenchmarkItem(
                    row["item_id"],
                    np.array(row["words"], np.int64).view(np.uint64),
                    dict(row["weights"] or ()),
                )
                for row in table.sort_by(
                    [("item_id", "ascending"), ("key", "ascending")]
                ).to_pylist()
            ]
            yield LeakDetector(partition_items, radius, min_similarity)
