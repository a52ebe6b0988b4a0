"""Tests for language identification on held-out texts and edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_prose,
)
from tests.rows import values
from tillbook.llm import queries
from tillbook.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_prose(seed, 80, lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    return train_language_model(
        documents(
            spark, [*rows, (1, None, "none"), (2, "42", "digits"), (3, "text", None)]
        )
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == sorted(SYLLABLES)


def test_batch_predictions_match_individual_predictions(model):
    texts = ["", "er", "ge", "", "!", "he an", "СТ"]
    batch_scores = model.predict(pa.array(texts))["score"].tolist()
    assert batch_scores == pytest.approx(
        [model.predict(pa.array([text]))["score"][0] for text in texts], abs=1e-12
    )


def test_identifies_short_unseen_texts_regardless_of_label(spark, model):
    rows = [
        (seed, generate_prose(f"unseen{seed}", 6, lang).upper(), "wrong", lang)
        for seed in range(50)
        for lang in SYLLABLES
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert values(predictions_df, "avg(int(lang_pred = source)) >= 0.98") == [(True,)]


def test_held_out_accuracy_on_sample_data(spark, test_data):
    sf_dir = str(test_data / "sf0.01")
    held_out_df = queries.predicted_languages(spark, sf_dir).filter("held_out")
    joined_df = held_out_df.join(queries.read_documents(spark, sf_dir), "doc_id")
    assert values(
        joined_df, "count(*) > 200", "avg(int(lang_pred = lang)) >= 0.97"
    ) == [(True, True)]


def test_edge_case_texts_are_undetermined_iff_they_have_no_letters(odd):
    predictions_df = identify_languages(odd, train_language_model(odd))
    assert values(
        predictions_df, "doc_id", "lang_pred", "score", "row"
    ) == sort_nulls_first(
        (doc_id, *(("en", 1) if has_letter(text) else ("und", 0)), "mine")
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_ties_break_alphabetically_and_are_dropped_as_low_confidence(spark):
    docs = documents(
        spark,
        [
            (1, "same text", "b"),
            (2, "same text", "a"),
            (3, "ст но то", "ru"),
            (4, "1", "a"),
        ],
    )
    tied_model = train_language_model(docs)
    assert tied_model.predict(pa.array(["same text"]))["lang_pred"].tolist() == ["a"]
    assert values(drop_unidentified(docs, tied_model)) == [
        (3, "ст но то", "ru", "web", 8)
    ]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    odd, nothing, model
):
    untrained_model = train_language_model(nothing)
    assert set(
        values(identify_languages(odd, untrained_model), "lang_pred", "score")
    ) == {("und", 0)}
    assert drop_unidentified(odd, untrained_model).count() == sum(
        has_letter(row[1]) for row in make_edge_case_rows()
    )
    assert values(identify_languages(nothing, model)) == []


def test_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.language_id.MAX_MATRIX_CELLS", 2 << 17)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(documents(spark, [(1, "text", lang) for lang in "abc"]))
