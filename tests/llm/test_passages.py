"""Tests for passage deduplication, benchmark decontamination and the hash functions they share."""

import numpy as np
import pytest

from meterbook.llm import decontamination, repeats
from meterbook.llm.words import WordIndex, rolling_hashes
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    symbols = np.random.default_rng(1).integers(0, 2**64, 20, np.uint64)
    expected = [
        sum(int(symbol) * 3**i for i, symbol in enumerate(symbols[start : start + 5]))
        % 2**64
        for start in range(16)
    ]
    assert rolling_hashes(symbols, 5, 3).tolist() == expected and not len(
        rolling_hashes(symbols, 30)
    )


def test_words_that_differ_in_any_byte_hash_differently():
    words = [
        b"a" * prefix_len + byte + b"a" * suffix_len
        for prefix_len in range(42)
        for suffix_len in (0, 1, 9)
        for byte in (b"b", b"\0")
    ]
    hashes = WordIndex([b" ".join(words), b"\n".join(words)]).hashes().reshape(2, -1)
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_duplicate_windows_merge_into_maximal_intervals(spark):
    texts = {
        1: "a b c d e f a b c",
        2: "x a b c\n d e y d e f",
        3: "a b c d e f",
        4: "c d e a b c X A b c",
        5: "a b",
        6: None,
        None: "a b c",
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (1, texts[1]), (3, "p q")])
    )
    assert rows(
        repeats.remove_duplicate_spans(docs, window=3),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ) == [
        (None, "a b c", 3, 0, []),
        (1, texts[1], 9, 0, []),
        (1, texts[1], 9, 0, []),
        (2, "x  y ", 10, 8, [(1, 6), (7, 10)]),
        (3, "", 2, 2, [(0, 2)]),
        (3, "", 6, 6, [(0, 6)]),
        (4, " X A b c", 10, 6, [(0, 6)]),
        (5, "a b", 2, 0, []),
        (6, None, 0, 0, []),
    ]


def test_span_removal_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b c", "en", "web"), (2, "a b c d", None, "books")])
    )
    deduplicated_df = repeats.remove_duplicate_spans(docs, window=3)
    assert deduplicated_df.columns == [*docs.columns, "n_removed"]
    assert rows(
        deduplicated_df,
        "doc_id",
        "text",
        "lang",
        "source",
        "row",
        "`row.text`",
        "n_words",
    ) == [
        (1, "a b c", "en", "web", "extra", "extra", 3),
        (2, " d", None, "books", "extra", "extra", 4),
    ]


def test_distinct_passages_with_colliding_word_hashes_are_both_kept(spark):
    # The second word was constructed to collide with the hash of the first.
    colliding_words = ["characterisation", "sqpqzniobHbtCspa"]
    assert len(set(WordIndex([" ".join(colliding_words).encode()]).hashes())) == 1
    docs = documents(
        spark,
        [
            (i, f"{generate_text(0, 25)} {word} {generate_text(1, 24)}")
            for i, word in enumerate(colliding_words * 2)
        ],
    )
    assert rows(repeats.remove_duplicate_spans(docs), "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 50),
        (3, 50),
    ]


@pytest.mark.parametrize("direct_buckets", [3, 100])
def test_keeps_only_first_occurrence_across_documents_and_partitions(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(repeats, "DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 1)
    passage = generate_text(0, 60)
    texts = [
        (-i, f"{generate_text(i, 200_000 if i == 7 else 20)} <{i} {passage} {i}>")
        for i in range(1, 400)
    ]
    actual = rows(
        repeats.remove_duplicate_spans(documents(spark, texts).repartition(5)),
        "doc_id",
        "n_removed",
    )
    assert actual == [(-399, 0), *[(-i, 60) for i in range(398, 0, -1)]]


@pytest.mark.parametrize("bytes_per_scan", [2**20, 100])
def test_benchmark_matching_ignores_ascii_case_and_punctuation(
    spark, monkeypatch, bytes_per_scan
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_SCAN", bytes_per_scan)
    benchmark_df = benchmark(
        spark,
        [
            (9, "one two three four"),
            (10, "Two, three, four!"),
            (10, "Two, three, four!"),
            (2, "Été"),
            (None, "p q"),
            (3, None),
            (4, "?"),
        ],
    )
    texts = [
        "Say ONE-two\nthree_four; go",
        "été Été",
        "one two",
        "three p q",
        None,
        "one two x three",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    contamination_df = decontamination.find_contamination(docs, benchmark_df, window=3)
    assert rows(
        contamination_df, "doc_id", "n_words", "n_hit", "hits", "item_ids", "clean_text"
    ) == [
        (0, 6, 4, [(1, 5)], ["10", "9"], "Say ; go"),
        (1, 2, 1, [(1, 2)], ["2"], "été "),
        (2, 2, 0, [], [], None),
        (3, 3, 2, [(1, 3)], [], "three "),
        (4, 0, 0, [], [], None),
        (5, 4, 0, [], [], None),
    ]


def test_decontamination_drops_documents_or_removes_spans(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, "keep this"), (1, "keep this"), (2, "a leak here"), (None, None)],
        )
    )
    benchmark_df = benchmark(spark, [(1, "leak")])
    assert rows(decontamination.drop_contaminated(docs, benchmark_df)) == rows(docs)[:3]
    cleaned_df = decontamination.remove_contaminated_spans(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns and rows(cleaned_df, "text") == [
        (None,),
        ("a  here",),
        ("keep this",),
        ("keep this",),
    ]
    assert rows(decontamination.drop_contaminated(docs, benchmark(spark, []))) == rows(
        docs
    )


def test_hash_collisions_are_not_reported_as_contamination(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "rolling_hashes",
        lambda symbols, width: symbols[width - 1 :] * 0,
    )
    contamination_df = decontamination.find_contamination(
        documents(spark, [(1, "a b c d")]), benchmark(spark, [(1, "b c"), (2, "d a")])
    )
    assert rows(contamination_df, "hits", "item_ids") == [([(1, 3)], ["1"])]
