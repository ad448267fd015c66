"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, so its registers and spellings are not averaged together. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity is below the
threshold for texts of its size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    lit,
    log2,
    map_from_arrays,
    pmod,
    xxhash64,
)

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    normalize_rows,
    unpack_binary,
)
from shoptrail.llm.text import (
    to_code_points,
    normalize_texts,
    iter_batch_slices,
    to_python_strings,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = "lang string, score double, rejected boolean, n_features int"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A matrix with one centroid per column, the language of each centroid, and per-language rejection thresholds.

    ``least_cosine`` holds, per language, the points of a curve mapping log2 of a text's distinct n-gram count to the
    minimum accepted cosine similarity. Short texts are far from every centroid even when their language is known.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: dict[str, tuple[list[float], list[float]]]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, its cosine similarity ``score``, ``rejected`` and ``n_features``.

        Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model with no
        languages labels every text ``und``, but has no thresholds and so rejects no other texts. Ties go to the
        language that sorts first. Texts are never truncated.
        """
        return make_text_udf(self._predict, _PREDICTION_SCHEMA)(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
            "n_features": pa.int32(),
        }
        return pa.array(
            [self._nearest(*vector) for vector in _count_ngram_features(texts)],
            pa.struct(fields),
        )

    def _nearest(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, bool, int]:
        n_features = len(features)
        if not n_features or not self.languages:
            return UNDETERMINED, 0.0, not n_features, n_features
        cosines = _weights(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        language = self.languages[nearest]
        cosine = min(float(cosines[nearest]), 1.0)
        curve = self.least_cosine.get(language)
        return (
            language,
            cosine,
            bool(curve and cosine < np.interp(np.log2(n_features), *curve)),
            n_features,
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.4,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring other columns and rows with no language or no letters.

    Document frequencies and rejection thresholds are computed over all rows, including duplicates. Only clustering
    uses a sample, of at most ``sample_per_language`` distinct texts. The model rejects a text whose cosine similarity
    is below ``tolerance`` times the mean for training texts of the same size and predicted language.
    Empty input gives a model with no languages.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).filter("lang is not null")
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    if not doc_counts:
        return LanguageModel(
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((NUM_FEATURES, 0), np.float32),
            [],
            {},
        )
    idf = _compute_idf(labelled, doc_counts)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        centroids = _spherical_kmeans(texts, idf, centroids_per_language)
        packed_centroids = pack_binary(
            centroids.ravel(), np.arange(len(centroids) + 1) * NUM_FEATURES
        )
        return pa.table(
            {
                "lang": sample["lang"][: len(packed_centroids)],
                "centroid": packed_centroids,
            }
        )

    samples = _sample_by_language(labelled, sample_per_language).groupBy("lang")
    centroid_table = (
        samples.applyInArrow(fit_centroids, "lang string, centroid binary")
        .toArrow()
        .sort_by("lang")
    )
    centroids = unpack_binary(centroid_table["centroid"], np.float32)[0].reshape(
        -1, NUM_FEATURES
    )
    model = LanguageModel(
        idf, np.ascontiguousarray(centroids.T), centroid_table["lang"].to_pylist(), {}
    )
    return replace(
        model, least_cosine=_fit_rejection_curves(labelled, model, tolerance)
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows of ``docs`` whose ``text`` the model rejects, preserving all columns."""
    return docs.filter(~model.predict("text")["rejected"])


def _normalize_letter(character: str) -> str:
    return character.lower() if unicodedata.category(character)[0] in "LM" else " "


def _count_ngram_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hashed n-gram features and their counts. Both are empty if it has no letters."""
    for text in normalize_texts(to_python_strings(texts), _normalize_letter, "NFC"):
        code_points = to_code_points(text if any(map(str.isalpha, text)) else "")
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, MAX_NGRAM_SIZE):
            hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER)
        yield np.unique(
            np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
        )


def _weights(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _lookup_by_language(mapping: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[col("lang")]


def _compute_idf(labelled: DataFrame, doc_counts: dict[str, int]) -> np.ndarray:
    """Compute the IDF of each feature, weighting texts so that all languages contribute about equally.

    Otherwise the most common language's n-grams would get the lowest weights, and a passage in another language
    could dominate a prediction. The weights are integers, so their sums do not depend on task completion order.
    """
    total_docs = sum(doc_counts.values())
    weights = {
        language: round(total_docs / count) for language, count in doc_counts.items()
    }

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                doc_features = [
                    features
                    for features, _ in _count_ngram_features(batch["text"][rows])
                ]
                weight = np.repeat(
                    batch["weight"][rows].to_numpy(), list(map(len, doc_features))
                )
                counts += np.bincount(
                    np.concatenate(doc_features), weight, NUM_FEATURES
                ).astype(np.int64)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    weighted = labelled.select("text", _lookup_by_language(weights).alias("weight"))
    partial_counts = weighted.mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.bincount(
        total_counts["feature"].to_numpy(),
        total_counts["texts"].to_numpy(),
        NUM_FEATURES,
    )
    mean_weight = (
        sum(weights[language] * count for language, count in doc_counts.items())
        / total_docs
    )
    return (1 + np.log((1 + total_docs) / (1 + doc_frequencies / mean_weight))).astype(
        np.float32
    )


def _sample_by_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language.

    All text hashes are shuffled, but only about ``2 * limit`` texts per language. The sampling rate is based on the
    distinct text count, so duplicates of one text do not cause the others to be undersampled.
    """
    hashed = labelled.withColumn("draw", xxhash64("text"))
    n_distinct = _lookup_by_language(
        dict(hashed.groupBy("lang").agg(count_distinct("draw")).collect())
    )
    sampled = hashed.filter(pmod("draw", n_distinct) < 2 * limit).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sampled.withColumn("place", row_number).filter(col("place") <= limit)


def _spherical_kmeans(texts: pa.Array, idf: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` unit centroids with Lloyd's algorithm, starting from a random partition of the texts."""
    count_vectors = [
        vector
        for rows in iter_batch_slices(texts)
        for vector in _count_ngram_features(texts[rows])
        if len(vector[0])
    ]
    if not count_vectors:
        return np.zeros((0, NUM_FEATURES), np.float32)
    features = np.concatenate([features for features, _ in count_vectors])
    weights = np.concatenate([_weights(*vector, idf) for vector in count_vectors])
    offsets = lengths_to_offsets([len(features) for features, _ in count_vectors])
    row_indices = offsets_to_row_indices(offsets)
    labels = np.arange(len(count_vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            labels[row_indices] * NUM_FEATURES + features,
            weights,
            n_clusters * NUM_FEATURES,
        )
        centroids = normalize_rows(
            sums.reshape(n_clusters, NUM_FEATURES)[np.unique(labels)]
        ).astype(np.float32)
        cosines = [
            centroids[:, features[start:stop]] @ weights[start:stop]
            for start, stop in pairwise(offsets)
        ]
        labels = np.argmax(cosines, axis=1)
    return centroids


def _fit_rejection_curves(
    labelled: DataFrame, model: LanguageModel, tolerance: float
) -> dict[str, tuple[list[float], list[float]]]:
    predictions = labelled.select(model.predict("text").alias("found")).select(
        "found.*"
    )
    mean_scores = predictions.groupBy(
        "lang", F.round(log2("n_features")).alias("band")
    ).agg(avg("score"))
    curves: dict[str, tuple[list[float], list[float]]] = {}
    for language, log_size, mean_cosine in sorted(
        row for row in mean_scores.collect() if row.band is not None
    ):
        log_sizes, thresholds = curves.setdefault(language, ([0.0], [0.0]))
        log_sizes.append(log_size)
        thresholds.append(tolerance * mean_cosine)
    return curves
