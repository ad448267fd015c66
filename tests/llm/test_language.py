"""Test language identification on held-out, unknown-language and edge-case texts."""

import numpy as np
import pytest

from shoptrail.llm.language import fit_language_model, drop_unidentified
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FOREIGN_TEXT = "съешь же ещё этих мягких французских булок да выпей чаю " * 3
TRAINING_ROWS = [
    (generate_text(seed, 5 + 3 * seed, language), language)
    for language in SYLLABLES
    for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "north"),
        ("123", "digits"),
        (FOREIGN_TEXT, None),
        TRAINING_ROWS[0],
    ]
    train_df = with_conflicting_columns(
        table(spark, "text string, lang string", TRAINING_ROWS + edge_case_rows)
    )
    return fit_language_model(
        train_df, centroids_per_language=3, sample_per_language=25
    )


def collect_predictions(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(model.predict("text")).collect()
    ]


def test_each_language_with_letters_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES) and all(
        model.languages.count(language) > 1 for language in SYLLABLES
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_identifies_language_of_held_out_texts_of_any_length(spark, model):
    cases = [
        (generate_text(1000 + num_words, num_words, language), language)
        for language in SYLLABLES
        for num_words in (3, 40, 100_000)
    ]
    predictions = collect_predictions(spark, model, [text.upper() for text, _ in cases])
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        (language, False) for _, language in cases
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    assert (
        collect_predictions(
            spark,
            model,
            [f"{generate_text(1, 20, 'south')} {generate_text(2, 5000, 'east')}"],
        )[0].lang
        == "east"
    )


def test_predicts_dominant_language_of_mixed_text_despite_class_imbalance(spark):
    majority_class_rows = [
        (generate_text(seed, 60), "north") for seed in range(100, 900)
    ]
    imbalanced_model = fit_language_model(
        table(spark, "text string, lang string", TRAINING_ROWS + majority_class_rows)
    )
    mixed_texts = [
        f"{generate_text(seed, 70)} {generate_text(seed, 30, 'south')}"
        for seed in range(2000, 2020)
    ]
    assert {
        prediction.lang
        for prediction in collect_predictions(spark, imbalanced_model, mixed_texts)
    } == {"north"}


def test_heavily_duplicated_language_is_trained_on_distinct_texts(spark):
    train_df = table(
        spark,
        "text string, lang string",
        TRAINING_ROWS + [(generate_text(0, 5, "east"), "east")] * 20_000,
    )
    model = fit_language_model(
        train_df, centroids_per_language=3, sample_per_language=25
    )
    assert model.languages.count("east") > 1
    predictions = collect_predictions(
        spark, model, [generate_text(seed, 40, "east") for seed in range(1000, 1020)]
    )
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        ("east", False)
    ] * 20


def test_unknown_language_is_rejected_but_reports_nearest_language(spark, model):
    [prediction] = collect_predictions(spark, model, [FOREIGN_TEXT])
    assert (
        prediction.rejected and prediction.lang in SYLLABLES and prediction.score < 0.2
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, collect_predictions(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 <= prediction.score <= 1
        else:
            assert prediction[:3] == ("und", 0, True)


def test_drop_unidentified_preserves_columns_and_duplicate_rows(spark, model):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (2, FOREIGN_TEXT),
        (3, None),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_rows_equal(identified_df.select("doc_id", "text"), rows[:3])


@pytest.mark.parametrize("rows", [[], [("123", "north")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_model(table(spark, "text string, lang string", rows))
    assert [
        prediction[:3] for prediction in collect_predictions(spark, model, ["word", ""])
    ] == [("und", 0, False), ("und", 0, True)]
