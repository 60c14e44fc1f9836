"""Tests that prefix token counts match the `tokenizers` library for every prefix."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterbook.errors import SettingsError
from meterbook.llm import queries, token_counts
from meterbook.llm.byte_pairs import PrefixCounter
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = token_counts.get_tokenizer_path()
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
COUNTER = PrefixCounter(TOKENIZER_PATH.read_text(encoding="utf-8"))

# Pre-tokenizer special cases, plus U+0558, which is a letter only in recent Unicode versions.
FRAGMENTS = [
    *" \n\t'srevlmtdA1.!é中😀\xa0\x1c\x85 ՘́",
    "  ",
    "'re",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
    "|>",
]


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
            "".join
        ),
        max_size=3,
    )
)
def test_prefix_counts_match_reference_tokenizer(texts):
    expected = [[count(text[: end + 1]) for end in range(len(text))] for text in texts]
    assert [counts.tolist() for counts in COUNTER.prefix_counts(texts)] == expected


@pytest.mark.parametrize("unit", ["a", "-", "=", "\n", " ", "ab", "0", "中", "ÃÂ"])
def test_prefix_counts_for_long_repetitive_input(unit):
    (counts,) = COUNTER.prefix_counts([unit * 20_000])
    prefix_lengths = [*range(1, 150), 4097, len(counts)]
    assert [counts[end - 1] for end in prefix_lengths] == [
        count((unit * 20_000)[:end]) for end in prefix_lengths
    ]


def test_chunking_long_text_does_not_change_counts(monkeypatch):
    text = "".join(random.Random(1).choices(FRAGMENTS, k=3000))
    (expected,) = COUNTER.prefix_counts([text])
    monkeypatch.setattr("meterbook.llm.byte_pairs._CHARACTERS_AT_ONCE", 5)
    assert [counts.tolist() for counts in COUNTER.prefix_counts([text, "", text])] == [
        [*expected],
        [],
        [*expected],
    ]


def test_prefix_lookup_and_budget_truncation_use_stored_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The internationalization isn't  done",
        generate_text(1, 40),
        generate_text(1, 40),
    ]
    counts_df = token_counts.with_prefix_counts(
        with_conflicting_columns(documents(spark, enumerate(texts))), TOKENIZER_PATH
    )
    result_df = counts_df.select(
        "doc_id",
        "n_tokens",
        token_counts.prefix_token_count(9),
        token_counts.truncate_to_budget(3),
    )

    def reference_truncate(text):
        return text and max(
            (text[:end] for end in range(len(text) + 1) if count(text[:end]) <= 3),
            key=len,
        )

    assert rows(result_df) == [
        (i, count(text), count(text and text[:9]), reference_truncate(text))
        for i, text in enumerate(texts)
    ]


def test_handles_text_longer_than_a_slice_and_empty_input(spark):
    text = generate_text(2, 250_000)
    assert rows(
        token_counts.with_prefix_counts(
            documents(spark, [(None, text)]), TOKENIZER_PATH
        ),
        "n_tokens",
    ) == [(count(text),)]
    assert (
        token_counts.with_prefix_counts(documents(spark, []), TOKENIZER_PATH).count()
        == 0
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(SettingsError, match="normalizer"):
        token_counts.with_prefix_counts(
            documents(spark, []), token_counts.get_tokenizer_path("word_bpe_49k.json")
        )


def test_token_budgets_query_counts_tokens_for_every_document(spark, test_data):
    texts = rows(
        spark.read.parquet(f"{test_data}/sf0.001/documents.parquet"), "doc_id", "text"
    )
    actual = rows(
        queries.token_budgets(spark, f"{test_data}/sf0.001"),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == [
        (i, len(text.encode()), count(text), count(text) > 1024) for i, text in texts
    ]
