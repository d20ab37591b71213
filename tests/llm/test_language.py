import pytest

from pricewright.llm import reports
from pricewright.llm.language import LanguageModel, fit_language_model
from pricewright.sources.tables import read_table, create_small_table
from tests.llm import corpus

SCHEMA = "lang string, text string"
# Two synthetic languages with disjoint consonant sets.
LETTERS = {"north": "bdgkl", "south": "mnprs"}


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [
        (lang, corpus.generate_text(i, 200, letters))
        for lang, letters in LETTERS.items()
        for i in range(10)
    ]
    return create_small_table(
        spark, [*docs, (None, "xyz"), ("digits", "123"), ("north", None)], SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(labelled, model):
    assert sorted(model.dictionaries) == ["north", "south"]
    assert fit_language_model(labelled.union(labelled).repartition(3)) == model
    small_model = fit_language_model(labelled, dictionary_characters=1024)
    assert all(
        500 < len(content) <= 1030 for content in small_model.dictionaries.values()
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(labelled, max_languages=1)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, model):
    north_text, south_text = (
        corpus.generate_text(99, 60, letters) for letters in LETTERS.values()
    )
    mostly_south_text = f"{north_text} " * 20 + corpus.generate_text(
        98, 100_000, LETTERS["south"]
    )
    texts = [
        north_text,
        south_text.upper().replace(" ", "!! "),
        mostly_south_text,
        "жук ест щи",
        None,
        "",
        "12 + 3 ?",
    ]
    predictions_df = model.identify(
        corpus.with_clashing_columns(corpus.texts_table(spark, texts))
    )
    actual = predictions_df.orderBy("doc_id").collect()
    assert [row.lang_pred for row in actual] == [
        "north",
        "south",
        "south",
        "north",
        "und",
        "und",
        "und",
    ]
    assert [row.rejected for row in actual] == [False] * 3 + [True] * 4
    assert all(0 <= row.score <= 1 for row in actual)
    corpus.assert_clashing_columns_preserved(predictions_df)
    assert sorted(
        row.doc_id
        for row in model.drop_rejected(corpus.texts_table(spark, texts)).collect()
    ) == [0, 1, 2]


def test_classifies_mixed_text_by_majority_language_not_vocabulary_size(spark, model):
    texts = [
        f"{corpus.generate_text(97, n_words, LETTERS[majority_lang])} " * repeats
        + corpus.generate_text(96, 4 * n_words, LETTERS[minority_lang])
        for majority_lang, minority_lang in [("north", "south"), ("south", "north")]
        for n_words, repeats in [(20, 20), (60, 200)]
    ]
    actual = (
        model.identify(corpus.texts_table(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        ("north", False)
    ] * 2 + [("south", False)] * 2


def test_identical_dictionaries_tie_and_empty_model_returns_undetermined(spark):
    docs_df = corpus.texts_table(spark, ["some words here"])
    tied_model = LanguageModel({"b": b"some words here", "a": b"some words here"})
    assert tied_model.identify(docs_df).first()[2:] == ("a", 0.0, True)
    empty_model = fit_language_model(create_small_table(spark, [], SCHEMA))
    assert empty_model.identify(docs_df).first()[2:] == ("und", 0.0, True)


def test_held_out_accuracy_meets_threshold(spark, small_data):
    predictions_df = reports.document_languages(spark, small_data).join(
        read_table(spark, small_data, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in held_out)
        >= 0.96 * len(held_out)
        > 0
    )
