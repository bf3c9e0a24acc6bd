"""Tests for language identification on two synthetic languages."""

import pytest

from loomstat.llm.language import LanguageModel
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_pandas, collect_sorted_rows, table

SCHEMA = "text string, lang string"


def forwards(seed, n_words=60):
    return random_text(seed, n_words, 400)


def backwards(seed, n_words=60):
    return forwards(seed, n_words)[::-1]


ROWS = [
    (generate_text(seed), generate_text.__name__)
    for generate_text in (forwards, backwards)
    for seed in range(200)
]


@pytest.fixture(scope="module")
def model():
    return LanguageModel.fit(
        table(SCHEMA, *ROWS, (None, "mute"), ("123", "digits"), ("words", None))
    )


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(model):
    assert (
        LanguageModel.fit(table(SCHEMA, *ROWS[::-1], *ROWS[:1] * 500).repartition(4))
        == model
    )
    small_model = LanguageModel.fit(
        table(SCHEMA, *ROWS), n_excerpts=4, excerpt_chars=10
    )
    assert [
        len(content.replace(b" ", b"")) in range(30, 41)
        for content in small_model.dictionaries.values()
    ] == [True] * 2


def test_identifies_unseen_texts_without_truncation(model):
    texts = [
        forwards("new"),
        backwards("new"),
        backwards("new"),
        f"{forwards('a', 5000)} {backwards('b', 100_000)}",
    ]
    predictions_df = model.identify(add_conflicting_columns(documents(texts)))
    assert to_sorted_pandas(predictions_df, "doc_id").language.tolist() == [
        "forwards",
        "backwards",
        "backwards",
        "backwards",
    ]
    assert predictions_df.where(
        "margin > 0.1 AND margin < 1"
    ).count() == 4 and conflicting_columns_preserved(predictions_df)


def test_low_margin_and_non_alphabetic_texts_are_undetermined(model):
    predictions_df = model.identify(documents([None, "", "12 + 3 😀", "Ж"]))
    expected = [
        (0, "und", 0, "und"),
        (1, "und", 0, "und"),
        (2, "und", 0, "und"),
        (3, "backwards", 0, "und"),
    ]
    assert collect_sorted_rows(predictions_df.drop("text")) == expected


def test_model_fitted_on_empty_table_predicts_undetermined():
    predictions_df = LanguageModel.fit(table(SCHEMA)).identify(
        documents(["some words"])
    )
    assert collect_sorted_rows(predictions_df.drop("text")) == [(0, "und", 0, "und")]
