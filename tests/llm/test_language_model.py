"""Test the deleted-interpolation language model against a dictionary-based reference implementation."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm import ngram_counts, text
from shoptrail.llm.language_model import BANDS, fit_mixture_weights, score_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

START, END = "start", "end"


def extract_ngrams(raw_text, order):
    tokens = [START] * (order - 1) + (raw_text or "").encode().lower().split() + [END]
    return [
        tuple(tokens[stop - order : stop]) for stop in range(order, len(tokens) + 1)
    ]


class ReferenceModel:
    def __init__(self, texts, weights, order):
        self.weights = weights
        self.counts = Counter(
            ngram[start:]
            for raw_text in texts
            for ngram in extract_ngrams(raw_text, order)
            for start in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, ngram):
        suffixes = [
            ngram[start:]
            for start in reversed(range(len(ngram)))
            if self.contexts[ngram[start:-1]]
        ]
        bucket = (
            (len(suffixes) - 1) * BANDS + self.contexts[suffixes[-1][:-1]].bit_length()
            if len(suffixes) > 1
            else 0
        )
        component_probs = [
            1 / (len(self.vocabulary) + 1),
            *(self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes),
        ]
        return float(self.weights[bucket][: len(component_probs)] @ component_probs)


def chained(seed):
    """Generate Markov chain text in which each word is usually determined by the previous one."""
    rng, word_id, words = Random(seed), 0, []
    for _ in range(60):
        word_id = (word_id * 7 + 1) % 40 if rng.random() < 0.8 else rng.randrange(200)
        words.append(f"W{word_id}")
    return " ".join(words)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, monkeypatch, order
):
    monkeypatch.setattr(text, "SLICE_BYTES", 5000)
    monkeypatch.setattr(ngram_counts, "CHUNK_TOKENS", 2000)
    texts = [
        *map(chained, range(300)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "end start </s>",
        generate_text(0, 20_000),
    ]
    rows = [(doc_id, raw_text, doc_id % 4 > 0) for doc_id, raw_text in enumerate(texts)]
    rows += [rows[1], (None, "no id", True), (-1, "no role", None)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string, learn boolean", rows)
    )
    scored = score_corpus(docs_df, col("learn"), order=order)

    reference = ReferenceModel(
        [raw_text for _, raw_text, is_train in rows if is_train], scored.weights, order
    )
    assert (scored.train_tokens, scored.vocabulary) == (
        reference.contexts[()],
        len(reference.vocabulary),
    )
    expected = []
    for doc_id, raw_text, is_train in rows:
        ngrams = extract_ngrams(raw_text, order)
        counts = np.array([reference.counts[ngram[-1:]] for ngram in ngrams])
        unigram_score = np.log10(
            (counts + 1) / (scored.train_tokens + scored.vocabulary + 1)
        ).sum()
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        expected.append(
            (
                doc_id,
                bool(is_train),
                len(ngrams),
                np.count_nonzero(counts),
                unigram_score,
                score,
            )
        )
    assert_rows_equal(scored.scores, expected)

    unigram_total, interpolated_total = np.sum(
        [row[4:] for row in expected if not row[1]], axis=0
    )
    assert interpolated_total > 0.75 * unigram_total
    for context in [
        (START, START),
        (b"w1", b"w8"),
        (b"unseen", b"w8"),
        (b"w8", b"unseen"),
    ]:
        ngrams = (
            (*context, word)[-order:] for word in [*reference.vocabulary, b"unseen"]
        )
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)


def test_log_probabilities_are_zero_without_training_rows(spark):
    scored = score_corpus(documents(spark, ["a b", None]), lit(False))
    assert sorted(collect_rows(scored.scores)) == [
        (0, False, 3, 0, 0, 0),
        (1, False, 1, 0, 0, 0),
    ]


def test_expectation_maximisation_recovers_mixture_weights():
    component_probs = np.array([[0.8, 0.1, 0.1], [0.1, 0.8, 0.1], [0.1, 0.1, 0.8]])
    token_counts = 10**6 * component_probs @ [0.2, 0.3, 0.5]
    assert fit_mixture_weights(
        component_probs, token_counts, np.ones(3) / 3
    ) == pytest.approx([0.2, 0.3, 0.5], abs=1e-4)
