"""Tests for lexicon matching and fitting. The abusive text and its obfuscations are synthetic."""

import math

import pytest

from shoptrail.llm.toxicity import (
    ENGLISH_LEXICON,
    LENGTH_PRIOR,
    Lexicon,
    fit_lexicon,
    drop_toxic_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    add_insults,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LEXICON = Lexicon(
    {"idiot": 1, "loser": 1, "trash": 0.5, "total trash": 2, "total*": 0.25, "scum*": 1}
)
LABELS_SCHEMA = "doc_id long, label int"


def collect_assessments(spark, lexicon, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(lexicon.assess("text")).collect()
    ]


def test_matches_obfuscated_terms(spark):
    obfuscated = [
        "IDIOT!",
        "1d10t",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "1053r",
        "LOSER$$$",
        "$cumbag",
        "tr@$h",
        "@idiot",
    ]
    assert [
        result.n_matches for result in collect_assessments(spark, LEXICON, obfuscated)
    ] == [1] * len(obfuscated)


def test_matching_respects_word_boundaries_and_exceptions(spark):
    cases = {
        "closer idiotic": 0,
        "the Trash can": 0,
        "trash cannot": 1,
        "pond scum, you scum": 1,
        "idiot idiot": 2,
    }
    assert [
        result.n_matches for result in collect_assessments(spark, LEXICON, cases)
    ] == list(cases.values())


def test_score_uses_max_weight_per_word_and_normalizes_by_length(spark):
    short_result, long_result = collect_assessments(
        spark, LEXICON, ["a total trash", f"{generate_text(0, 200_000)} total trash"]
    )
    assert (
        short_result.density == pytest.approx(2.5 / math.sqrt(3 + LENGTH_PRIOR))
        and short_result.score > 0.9
    )
    assert long_result.n_matches == 2 and 0 < long_result.score < 0.01


def test_edge_case_texts_and_empty_lexicon_score_zero(spark):
    assert set(
        collect_assessments(spark, LEXICON, EDGE_CASE_TEXTS)
        + collect_assessments(spark, Lexicon({"": 1}, ()), ["idiot"])
    ) == {(0, 0, 0)}


def test_fitted_lexicon_classifies_unseen_texts_despite_many_near_duplicates(spark):
    template = add_insults(f"{generate_text(0, 300)} harmless rarity", 0)
    texts = [
        add_insults(generate_text(seed), seed) if seed % 8 == 0 else generate_text(seed)
        for seed in range(400)
    ]
    labels = [
        *((seed, int(seed % 8 == 0)) for seed in range(400)),
        *((doc_id, 1) for doc_id in range(400, 450)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            texts
            + [replace_words(template, 0, mark=n) for n in range(50)]
            + EDGE_CASE_TEXTS,
        )
    )
    lexicon = fit_lexicon(
        docs_df,
        table(
            spark,
            LABELS_SCHEMA,
            labels + [(450, 1), (451, 0), (452, None), (None, 1), (0, 1)],
        ),
    )
    assert not {"harmiess", "rarity"} & set(lexicon.terms)

    toxic = [add_insults(generate_text(seed), seed) for seed in range(1000, 1020)] + [
        f"{generate_text(5)} blorfest blorfy"
    ]
    clean = [f"{generate_text(seed)} harmless rarity" for seed in range(2000, 2020)]
    assert [
        result.score >= 0.7
        for result in collect_assessments(spark, lexicon, toxic + clean)
    ] == [True] * 21 + [False] * 20


def test_english_lexicon_classifies_without_training(spark):
    cases = {
        "shut up, you w0rthless idi0t": True,
        "g0 to hell": True,
        "an ugly trash can, by dumb luck": False,
    }
    assert [
        result.score >= 0.7
        for result in collect_assessments(spark, ENGLISH_LEXICON, cases)
    ] == list(cases.values())


def test_fit_downweights_base_terms_common_in_clean_texts(spark):
    texts = [
        (
            f"{generate_text(seed)} clown"
            if seed % 8
            else f"{generate_text(seed)} grumbak idiot"
        )
        for seed in range(160)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(seed, int(seed % 8 == 0)) for seed in range(160)]
    )
    terms = fit_lexicon(documents(spark, texts), labels_df).terms
    assert (
        terms["clown"] < 0.001
        and terms["idiot"] == terms["moron"] == 1
        and terms["grumbak"] > 0.8
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_fit_returns_base_lexicon_when_a_class_is_missing(spark, labels):
    assert (
        fit_lexicon(
            documents(spark, ["some text"]),
            table(spark, LABELS_SCHEMA, labels),
            base=LEXICON,
        )
        == LEXICON
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [(1, "fine"), (1, "fine"), (None, None), (2, "you idiot")]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    filtered_df = drop_toxic_documents(docs_df, LEXICON, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[:3])
