"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
Mixture weights are bucketed by the length of the longest context seen in training and by log2 of its count. They are
fitted by expectation-maximisation on a held-out (deleted) split of the training texts, using counts from the retained
split. The final estimates use counts from both splits. No n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from shoptrail.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNCOUNTED,
    TokenChunk,
    count_ngrams,
    lookup_token_counts,
    build_token_chunks,
)
from shoptrail.sources.staging import Workspace, materialize, shuffles_freed

# Buckets per context length: enough powers of two to cover any count.
BANDS = 64
EM_ITERATIONS = 40

# For fitting, estimates are quantised to this many levels per factor of two, which bounds the histogram size.
_LEVELS_PER_OCTAVE = 2
_ZERO_LEVEL = 255
# Each histogram key is packed into a 64-bit integer, with one byte for the level of each order.
MAX_ORDER = 6
_SCORES_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, unigram_score double, score double"


class ScoredCorpus(NamedTuple):
    """Document ``scores``, model size and per-bucket mixture ``weights`` (uniform first, highest order last)."""

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int
    vocabulary: int


def score_corpus(
    docs: DataFrame, train_on: Column, *, order: int = 3, deleted_one_in: int = 10
) -> ScoredCorpus:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``train_on`` is true, then score all rows.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text
    has only the end token. Every row, including duplicates and rows with a null id, is counted and gets ``doc_id``,
    ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of its whole
    text) and ``unigram_score`` (the same under add-one smoothed unigrams). Out-of-vocabulary words share one entry, so
    both scores are 0 if there are no training rows. Other columns are ignored, and empty input gives no scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    is_held_out = pmod(xxhash64("doc_id"), lit(deleted_one_in)) == 0
    role = (
        when(train_on & is_held_out, DELETED)
        .when(train_on, RETAINED)
        .otherwise(UNCOUNTED)
    )
    texts = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), role.alias("role")
    )
    with Workspace(docs.sparkSession) as workspace, shuffles_freed(docs.sparkSession):
        chunks = workspace.store(
            build_token_chunks(texts).withColumn(
                "chunk", monotonically_increasing_id()
            ),
            long_rows=True,
        )
        role_totals = (
            chunks.groupBy("role")
            .agg(F.sum("n_tokens"), F.sum(F.size("doc_ids")))
            .collect()
        )
        total_tokens = sum(n_tokens for _, n_tokens, _ in role_totals)
        counts_by_order = [
            workspace.store(count_ngrams(chunks, size, total_tokens), long_rows=True)
            for size in range(1, order + 1)
        ]
        ngram_counts = reduce(DataFrame.union, counts_by_order)
        vocab_size = counts_by_order[0].agg(F.sum("distinct")).first()[0] or 0

        def build_split(column: str, *roles: int) -> _TrainingSplit:
            rows = [row for row in role_totals if row.role in roles]
            return _TrainingSplit(
                column,
                order,
                sum(row[1] for row in rows),
                sum(row[2] for row in rows),
                vocab_size,
            )

        training = build_split("counts", RETAINED, DELETED)
        weights = _fit_weights(chunks, ngram_counts, build_split("retained", RETAINED))
        scores = materialize(_score_chunks(chunks, ngram_counts, training, weights))
    return ScoredCorpus(scores, weights, training.tokens, vocab_size)


class _TrainingSplit(NamedTuple):
    """A split of the training texts: the ``column`` that holds its n-gram counts, and its size statistics."""

    column: str
    order: int
    tokens: int
    documents: int
    vocabulary: int

    def estimates(
        self, chunk: TokenChunk, chunk_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each token's count, bucket and maximum-likelihood estimates, from unigram to highest order.

        Every token except the end token has a successor, so a context's count is that of the n-gram one token earlier.
        """
        buckets = np.zeros(len(chunk.tokens), np.int16)
        context_counts = np.full(len(chunk.tokens), self.tokens)
        estimates = []
        for size in range(1, self.order + 1):
            counts = lookup_token_counts(chunk, chunk_counts, size, self.column)
            if size == 1:
                token_counts = counts
            else:
                np.copyto(
                    buckets,
                    (size - 1) * BANDS + np.frexp(context_counts)[1],
                    "unsafe",
                    where=context_counts > 0,
                )
            estimates.append(counts / np.maximum(context_counts, 1))
            context_counts = np.roll(counts, 1)
            context_counts[chunk.offsets[:-1]] = self.documents
        return token_counts, buckets, estimates


def _apply_per_chunk(
    chunks: DataFrame,
    ngram_counts: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        chunks.groupBy("chunk")
        .cogroup(ngram_counts.groupBy("chunk"))
        .applyInArrow(func, schema)
    )


def _score_chunks(
    chunks: DataFrame,
    ngram_counts: DataFrame,
    training: _TrainingSplit,
    weights: np.ndarray,
) -> DataFrame:
    def score_chunk(row: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        chunk = TokenChunk.of(row)
        counts, buckets, estimates = training.estimates(chunk, chunk_counts)
        component_probs = [1 / (training.vocabulary + 1), *estimates]
        mixture_probs = sum(
            weight.take(buckets) * probs
            for weight, probs in zip(weights.T, component_probs)
        )
        unigram_probs = (counts + 1) / (training.tokens + training.vocabulary + 1)
        starts = chunk.offsets[:-1]
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "trained_on": np.full(len(starts), row["role"][0].as_py() != UNCOUNTED),
                "n_tokens": np.diff(chunk.offsets),
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
                "score": np.add.reduceat(
                    np.log10(mixture_probs if training.tokens else unigram_probs),
                    starts,
                ),
            }
        )

    return _apply_per_chunk(
        chunks, ngram_counts.drop("retained"), score_chunk, _SCORES_SCHEMA
    )


def _fit_weights(
    chunks: DataFrame, ngram_counts: DataFrame, retained: _TrainingSplit
) -> np.ndarray:
    """Build a histogram of held-out tokens by bucket and quantised estimates, then fit each bucket's weights on it."""
    order = retained.order

    def build_histogram(row: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        _, buckets, estimates = retained.estimates(TokenChunk.of(row), chunk_counts)
        packed_keys = buckets.astype(np.int64)
        for estimate in estimates:
            with np.errstate(divide="ignore"):
                levels = np.minimum(
                    np.rint(-np.log2(estimate) * _LEVELS_PER_OCTAVE), _ZERO_LEVEL
                )
            packed_keys = packed_keys << 8 | levels.astype(np.int64)
        packed_keys, token_counts = np.unique(packed_keys, return_counts=True)
        return pa.table(
            {
                "bucket": packed_keys >> 8 * order,
                "levels": packed_keys,
                "tokens": token_counts,
            }
        )

    def fit_bucket(bins: pa.Table) -> pa.Table:
        bins, bucket = bins.sort_by("levels"), bins["bucket"][0].as_py()
        levels = bins["levels"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 255
        estimates = np.where(
            levels == _ZERO_LEVEL, 0, 2.0 ** (-levels / _LEVELS_PER_OCTAVE)
        )
        component_probs = np.column_stack(
            [np.full(len(bins), 1 / (retained.vocabulary + 1)), estimates]
        )
        weights = fit_mixture_weights(
            component_probs, bins["tokens"].to_numpy(), _uniform_weights(bucket, order)
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    retained_counts = ngram_counts.drop("counts").filter(length("retained.small") > 0)
    held_out = chunks.filter(col("role") == DELETED)
    chunk_histograms = _apply_per_chunk(
        held_out,
        retained_counts,
        build_histogram,
        "bucket long, levels long, tokens long",
    )
    histogram = chunk_histograms.groupBy("bucket", "levels").agg(
        F.sum("tokens").alias("tokens")
    )
    fitted = dict(
        histogram.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )

    def get_bucket_weights(bucket: int) -> Sequence[float]:
        """Return the weights of the nearest fitted bucket with the same context length, or uniform weights if none."""
        candidates = [
            other for other in sorted(fitted) if other // BANDS == bucket // BANDS
        ]
        return (
            fitted[min(candidates, key=lambda other: abs(other - bucket))]
            if candidates
            else _uniform_weights(bucket, order)
        )

    return np.array([get_bucket_weights(bucket) for bucket in range(order * BANDS)])


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the mixture components whose context was seen in training, and zero for the rest."""
    is_active = np.arange(order + 1) <= bucket // BANDS + 1
    return is_active / is_active.sum()


def fit_mixture_weights(
    component_probs: np.ndarray, token_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, weighting the rows of ``component_probs`` by ``token_counts``.

    ``prior`` gives the initial weights and acts as a pseudocount of one token, so positive weights stay positive.
    """
    weights = prior
    for _ in range(EM_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (component_probs @ weights)) @ component_probs)
            + prior
        )
        weights = expected_counts / expected_counts.sum()
    return weights
