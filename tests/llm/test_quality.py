"""Test the quality model's word vectors, neural network and calibration. The low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.arrays import sigmoid
from shoptrail.llm.network import fit_network, fit_temperature
from shoptrail.llm.quality import (
    DIMENSIONS,
    fit_quality_model,
    fit_word_vectors,
    pool_word_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def example(seed):
    words = generate_text(seed).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return (low_quality_texts[seed % 3], 0) if seed % 2 else (" ".join(words), 1)


def probabilities(spark, model, texts):
    return np.array(
        [
            row[0]
            for row in documents(spark, texts)
            .select(model.probability("text"))
            .collect()
        ]
    )


def test_classifies_held_out_texts_and_returns_valid_probabilities_for_edge_cases(
    spark,
):
    texts, labels = zip(*map(example, range(240)))
    docs_df = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (240, 0), (241, None), (None, 1), (0, 1)],
    )
    model = fit_quality_model(
        docs_df.union(docs_df.limit(3)), labels_df, max_labelled_rows=200
    )
    held_out_texts, held_out_labels = zip(*map(example, range(1000, 1060)))
    assert (
        np.abs(probabilities(spark, model, held_out_texts) - held_out_labels).max()
        < 0.3
    )
    edge_case_probs = probabilities(
        spark, model, [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    )
    assert ((edge_case_probs >= 0) & (edge_case_probs <= 1)).all() and edge_case_probs[
        0
    ] == pytest.approx(edge_case_probs[1])


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = documents(spark, ["the cat sat", "the dog sat", "one fish swam", None])
    vectors = fit_word_vectors(docs_df)
    cat, dog, fish = pool_word_vectors(pa.array(["cat", "dog", "fish"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ fish) < 0.5
    assert np.array_equal(vectors, fit_word_vectors(docs_df.coalesce(1)))


def test_predicts_uniform_probability_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert probabilities(spark, model, ["text", None]).tolist() == [0.5, 0.5]


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    inputs = rng.choice([-1.0, 1.0], (6000, 2))
    true_probs = np.where(inputs[:, 0] == inputs[:, 1], 0.9, 0.2)
    network = fit_network(inputs, (rng.random(6000) < true_probs).astype(int))
    assert network.probabilities(inputs) == pytest.approx(true_probs, abs=0.04)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
