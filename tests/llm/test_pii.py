"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries
from meterbook.llm.pii import boosting, candidates, examples
from meterbook.llm.pii.model import train_span_model
from meterbook.llm.pii.redaction import detect_pii_spans, redact, with_pii_spans
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_base_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(examples.generate_synthetic_examples(spark))


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@..+- (\n😀٣_0",
                "1.2",
                "256",
                "a@b.c",
                "4111 1111 1111 1111",
                "+1 555",
                "0000",
            ]
        ),
        max_size=16,
    )
)
def test_base_spans_match_reference_regexes(fragments):
    assert candidates.find_spans("".join(fragments))[0] == reference_base_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "a:", "+1", "a-", "a=b", "( "])
def test_long_repetitive_input_does_not_take_quadratic_time(model, unit):
    text = f"{unit * 100_000} , jo@mail.example"
    assert ("email", len(text) - 15, len(text)) in detect_pii_spans(text, model)


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = features[:, 0] * features[:, 1] > 0
    trees = boosting.fit_trees(features[:2000], labels[:2000])
    assert ((trees.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


def test_high_precision_and_recall_on_held_out_examples(model):
    predicted, expected = set(), set()
    for seed in range(10_000, 11_000):
        text, spans = examples.example(seed)
        base_spans = candidates.find_spans(text)[0]
        predicted |= {
            (seed, span)
            for span in detect_pii_spans(text, model)
            if span not in base_spans
        }
        expected |= {(seed, span) for span in spans if span not in base_spans}
    assert len(predicted & expected) >= 0.96 * len(predicted) and len(
        predicted & expected
    ) >= 0.93 * len(expected)


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "Write to jo.doe@mail.example or jo [at] mail [dot] example.": "Write to [EMAIL] or [EMAIL].",
        "😀 Call (202) 555-0147 or +1 (202) 555-0148 today": "😀 Call [PHONE] or [PHONE] today",
        "my card number 4000123412341235 expired": "my card number [CARD] expired",
        'set token = "9f8a7c61d2e34b5f60718293a4b5c6d7e8f90123" first': 'set token = "[SECRET]" first',
        "from 192.0.2.7@mail.example\nand 2001:db8::7a1f:42": "from [EMAIL]\nand [IP]",
    }
    non_pii_texts = [
        "your order number 4000123412341235 shipped",
        "see commit 9f8a7c61d2e34b5f60718293a4b5c6d7e8f90123 there",
        "Licensed under the Apache License, Version 2.0 (2004-01-15): enjoy, says page 12.",
        generate_text(1, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate([*cases, *non_pii_texts]))
    )
    redacted_rows = rows(redact(docs, model, length_column="n_chars"))
    assert [(row[1], row[4]) for row in redacted_rows[: len(cases)]] == [
        (text, len(text)) for text in cases.values()
    ]
    assert redacted_rows[len(cases) :] == rows(docs)[len(cases) :]


def test_untrained_model_returns_only_base_spans(spark):
    untrained_model = train_span_model(examples.generate_synthetic_examples(spark, 0))
    docs = documents(spark, [(None, "tel 202-555-0147 or 192.0.2.1")] * 2)
    assert (
        rows(with_pii_spans(docs, untrained_model), "spans")
        == [([("ip", 20, 29, None)],)] * 2
    )


def test_personal_data_query_reports_base_and_model_spans(spark, test_data):
    texts = dict(
        rows(
            spark.read.parquet(f"{test_data}/sf0.01/documents.parquet"),
            "doc_id",
            "text",
        )
    )
    actual = rows(queries.personal_data(spark, f"{test_data}/sf0.01"))
    assert [row[0] for row in actual] == list(texts) and any(
        "secret" in row[-1] for row in actual
    )
    for doc_id, *counts, digest, spans in actual:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(pii_type) for span in base_spans)
            for pii_type in candidates.BASE_PII_TYPES
        ]
        assert digest == hashlib.sha256(
            ",".join(base_spans).encode()
        ).hexdigest() and set(base_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]{2}", texts[doc_id])
