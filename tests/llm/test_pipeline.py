"""End-to-end tests for the five-stage corpus pipeline. The texts and email address are synthetic."""

import pytest

import corpus_pipeline
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

LEAKED_TEXT = generate_text(1000, 12)


@pytest.fixture
def folder(spark, tmp_path):
    create_literal_df(
        spark, [(1, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_every_stage_and_keeps_clean_documents(spark, folder):
    clean_rows = [
        (i, generate_text(i, 3000 if i == 0 else 80, lang), lang, "web")
        for i, lang in enumerate(["en", "de"] * 10)
    ]
    unlabelled_row = (None, generate_text(30, 80), None, None)
    dirty_rows = [
        (20, "1234 !!!", "en", "web"),
        (21, None, None, None),
        (22, clean_rows[0][1] + " more", "en", "web"),
        clean_rows[1],
        (23, f"{generate_text(23, 50)} {LEAKED_TEXT.upper()}.", "en", "web"),
        (24, f"{generate_text(24, 50)} jo@mail.example", "en", "web"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, unlabelled_row, *dirty_rows])
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == docs.columns
    expected = [
        unlabelled_row,
        *clean_rows,
        (24, f"{generate_text(24, 50)} [EMAIL]", "en", "web"),
    ]
    assert (
        rows(mixed_df.filter("copy = 1"), "doc_id", "text", "lang", "source")
        == expected
    )
    assert len(expected) < mixed_df.count() < 2 * len(expected)


def test_empty_corpus_produces_empty_output(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
