"""Tests for compression-based language identification, using synthetic languages."""

import pytest

from routeloom.llm.language import drop_rejected, fit_dictionaries, identify_languages
from tests.llm.support import SYLLABLES, generate_text, table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, language), language)
    for language in SYLLABLES
    for seed in range(80)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        table(
            spark,
            [*TRAINING_ROWS, ("unlabelled", None), (None, "xx"), ("123", "yy")],
            LABELLED_SCHEMA,
        )
    )


def collect_language_predictions(spark, texts, dictionaries):
    predictions = identify_languages(table(spark, enumerate(texts)), dictionaries)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            predictions, "doc_id", "lang_pred", "score", "rejected"
        )
    ]


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    cases = [
        (generate_text(("new", n), n, language), language)
        for language in SYLLABLES
        for n in (15, 200, 60_000)
    ]
    cases += [(text.upper(), language) for text, language in cases]
    predictions = collect_language_predictions(
        spark, [text for text, _ in cases], dictionaries
    )
    assert [(language, rejected) for language, _, rejected in predictions] == [
        (language, False) for _, language in cases
    ]
    assert all(0 < score < 1 for _, score, _ in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    assert (
        collect_language_predictions(
            spark,
            [f"{generate_text('a', 2_000)} {generate_text('b', 8_000, 'de')}"],
            dictionaries,
        )[0][0]
        == "de"
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        collect_language_predictions(spark, [None, "", "12 ½ _ ?! 😀"], dictionaries)
        == [("und", 0, True)] * 3
    )


def test_tie_returns_first_language_and_is_rejected(spark, dictionaries):
    assert collect_language_predictions(spark, ["中"], dictionaries) == [
        ("de", 0, True)
    ]


def test_handles_single_language_and_empty_models(spark, dictionaries):
    assert collect_language_predictions(
        spark, [generate_text("x", 50)], {"en": dictionaries["en"]}
    )[0][::2] == ("en", False)
    assert collect_language_predictions(
        spark, ["text"], fit_dictionaries(table(spark, [], LABELLED_SCHEMA))
    ) == [("und", 0, True)]


def test_fit_bounds_model_size_and_ignores_duplicates_and_row_order(
    spark, dictionaries
):
    training_df = table(
        spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 500, LABELLED_SCHEMA
    )
    assert fit_dictionaries(training_df) == dictionaries
    assert all(
        len(content.decode()) < 3 * 257
        for content in fit_dictionaries(training_df, samples=3).values()
    )
    with pytest.raises(ValueError, match="3 languages"):
        fit_dictionaries(training_df, max_languages=2)


def test_drop_rejected_preserves_duplicate_rows_and_all_columns(spark, dictionaries):
    rows = [
        (1, generate_text("a", 50)),
        (1, generate_text("a", 50)),
        (None, generate_text("b", 50, "fr")),
        (2, None),
    ]
    docs = with_colliding_columns(table(spark, rows), "score", "rejected")
    accepted_docs = drop_rejected(docs, dictionaries)
    assert accepted_docs.columns == docs.columns
    assert collect_sorted_tuples(accepted_docs, "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
