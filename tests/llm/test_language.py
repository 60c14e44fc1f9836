"""Tests for language identification, evaluated on held-out texts."""

import numpy as np
import pytest

from meterbook.llm import language, queries
from tests.comparing import rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (i, generate_text(i, 300 if lang == "en" else 200, lang), lang)
    for lang in SYLLABLES
    for i in range(20)
]


@pytest.fixture(scope="module")
def filters(spark):
    mislabelled_row = (1, generate_text(99, 30, "ru"), "de")
    return language.train_language_filters(
        documents(
            spark,
            [
                *TRAINING_ROWS,
                mislabelled_row,
                (2, None, "xx"),
                (3, "1 2", "yy"),
                (4, "a", None),
            ],
        )
    )


def test_predicts_language_of_held_out_documents(spark, test_data):
    labelled_df = spark.read.parquet(f"{test_data}/sf0.01/documents.parquet")
    predictions = rows(
        queries.document_languages(spark, f"{test_data}/sf0.01")
        .join(labelled_df, "doc_id")
        .filter("held_out"),
        "lang",
        "lang_pred",
    )
    assert 150 < len(predictions) < 250 and sum(
        label == predicted for label, predicted in predictions
    ) >= 0.99 * len(predictions)


def test_classifies_short_uppercase_and_very_long_texts(spark, filters):
    cases = [
        (generate_text(100 + i, num_words, lang), lang)
        for lang in SYLLABLES
        for i, num_words in enumerate((2, 2, 200_000))
    ]
    docs = documents(
        spark,
        [
            (i, f"{text.upper()}!! 42" if i % 2 else text)
            for i, (text, _) in enumerate(cases)
        ],
    )
    predictions = rows(
        language.with_language(with_conflicting_columns(docs), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases] and all(
        0.7 < row[2] <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    filters,
):
    assert filters.languages[0] == "en" and len(filters.languages) == 3
    assert list(filters.predict(["", " 12 ½ ́ -", "中文"])) == [
        ("und", 0),
        ("und", 0),
        ("en", 0),
    ]


def test_batch_size_does_not_affect_filters_or_match_ratios(spark, monkeypatch):
    texts = [generate_text(1, 200), "", generate_text(2, 90, "de")]
    default_filters = language.train_language_filters(documents(spark, TRAINING_ROWS))
    expected_ratios = default_filters.shares(texts)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 101)
    monkeypatch.setattr(language, "_PENDING_COUNTS", 900)
    small_batch_filters = language.train_language_filters(
        documents(spark, TRAINING_ROWS)
    )
    assert (small_batch_filters.table == default_filters.table).all() and (
        small_batch_filters.shares(texts) == expected_ratios
    ).all()


def test_match_ratios_are_corrected_for_false_positives(spark):
    saturated_filters = language.train_language_filters(
        documents(spark, TRAINING_ROWS),
        language.FilterConfig(orders=(4,), slot_bits=10),
    )
    unknown_language_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 50_000))
    )
    assert (
        saturated_filters.false_positive_rates.min() > 0.2
        and saturated_filters.shares([unknown_language_text]).max() < 0.05
    )


def test_filter_keeps_only_texts_in_known_languages(spark, filters):
    texts = [
        generate_text(50, 40),
        generate_text(50, 40),
        generate_text(51, 40, "ru"),
        None,
        "",
        "### 123",
        "qxjz zjqx vvkq",
        "中文字",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert rows(language.filter_by_language(docs, filters)) == rows(docs)[:3]
    assert rows(
        language.filter_by_language(docs, filters, wanted=["ru"]), "doc_id"
    ) == [(2,)]


def test_filters_trained_without_labels_drop_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "some text"), (2, "12"), (3, None)])
    empty_filters = language.train_language_filters(docs)
    assert (
        rows(language.with_language(docs, empty_filters), "lang_pred", "score")
        == [("und", 0.0)] * 3
    )
    assert rows(language.filter_by_language(docs, empty_filters), "doc_id") == [(1,)]
