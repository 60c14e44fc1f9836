"""Detect and remove benchmark text in training documents using a broadcast index of word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and line breaks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from meterbook.llm.batches import with_text_columns
from meterbook.llm.rows import wrap_rows_with_text, unwrap_rows
from meterbook.llm.words import (
    INTERVALS_SCHEMA,
    WordIndex,
    merge_intervals,
    build_translation_table,
    rolling_hashes,
)
from meterbook.sources.scratch import materialize

WINDOW_WORDS = 10

# Approximate amount of benchmark text per broadcast; larger benchmarks are sharded, with one scan per shard.
BENCHMARK_BYTES_PER_SCAN = 8 * 2**20

_BY_PUNCTUATION = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
_FINDINGS = f"n_words long, n_hit long, hits {INTERVALS_SCHEMA}, item_ids array<string>, clean_text string"
_SLOT_BITS = 24
_BYTES_PER_ITEM = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Flag the words in each document that are part of a benchmark n-gram match, without a shuffle.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Hash matches
    are verified word by word. Null texts have no words, in either input. Rows are processed independently,
    duplicate items count once, and items with a null id produce hits but are not listed.

    Args:
        benchmark: Rows of (item_id, text).

    Returns:
        The input rows with ``n_words``, ``n_hit``, the maximal (start, end) spans of matched words as ``hits``,
        the matched ``item_ids`` as sorted strings, and ``clean_text``: the text with those spans removed, or
        null if nothing matched.
    """
    df = docs.withColumns(
        {
            "hits": array().cast(INTERVALS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard_id, shard_df in enumerate(_split_benchmark(benchmark)):
        indexes_bc = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(_window_sets(shard_df.toArrow(), window))
        )
        df = with_text_columns(
            materialize(df) if shard_id else df,
            _ContaminationScanner(indexes_bc),
            _FINDINGS,
        )
    return df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, unchanged."""
    flagged_df = find_contamination(wrap_rows_with_text(docs), benchmark, window)
    return unwrap_rows(flagged_df.filter("n_hit = 0"), text=col("text"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows, with the words matched by :func:`find_contamination` removed from ``text``."""
    flagged_df = find_contamination(wrap_rows_with_text(docs), benchmark, window)
    return unwrap_rows(flagged_df, text=coalesce("clean_text", "text"))


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the items and hash them into shards whose measured size exceeds the limit by at most one item."""
    items = (
        benchmark.selectExpr("CAST(item_id AS string)", "CAST(text AS string)")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM
    num_shards = 1
    while True:
        shard_key = pmod(xxhash64("item_id", lit(num_shards), "text"), num_shards)
        shard_sizes_df = items.groupBy(shard_key).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_shard_bytes = shard_sizes_df.agg(F.max("size")).first()[0] or 0
        if max_shard_bytes <= BENCHMARK_BYTES_PER_SCAN:
            return [
                items.filter(shard_key == shard_id) for shard_id in range(num_shards)
            ]
        num_shards = math.ceil(num_shards * max_shard_bytes / BENCHMARK_BYTES_PER_SCAN)


class _NgramIndex:
    """Hash index that maps benchmark n-grams of one length to the items containing them."""

    def __init__(
        self,
        words: WordIndex,
        item_ids: Sequence[str | None],
        starts: np.ndarray,
        width: int,
    ) -> None:
        hashes = rolling_hashes(words.hashes(), width)[starts]
        order = np.argsort(hashes)
        self.width = width
        self._words = words
        self._item_ids = item_ids
        self._hashes = hashes[order]
        self._starts = starts[order]

    @cached_property
    def _is_taken(self) -> np.ndarray:
        """Bitmap of the indexed hash prefixes, used to rule out most n-grams with a single lookup."""
        bitmap = np.zeros(2**_SLOT_BITS, bool)
        bitmap[self._hashes >> 64 - _SLOT_BITS] = True
        return bitmap

    @cached_property
    def _items_with(self) -> Callable[[bytes, int, int], frozenset]:
        return lru_cache(2**16)(self._compare)

    def occurrences(
        self, words: WordIndex, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, frozenset]]:
        """Yield the start word index of each matching n-gram and the ids of the items containing it."""
        hashes = rolling_hashes(word_hashes, self.width)
        starts = np.flatnonzero(
            self._is_taken[(hashes >> 64 - _SLOT_BITS).view(np.int64)]
        )
        starts = starts[words.owners[starts] == words.owners[starts + self.width - 1]]
        lower_bounds, upper_bounds = (
            np.searchsorted(self._hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        for start, lo, hi in np.column_stack([starts, lower_bounds, upper_bounds])[
            lower_bounds < upper_bounds
        ].tolist():
            if matched_ids := self._items_with(words.phrase(start, self.width), lo, hi):
                yield start, matched_ids

    def _compare(self, phrase: bytes, first: int, end: int) -> frozenset:
        matches = (
            start
            for start in self._starts[first:end]
            if self._words.phrase(start, self.width) == phrase
        )
        return frozenset(self._item_ids[self._words.owners[start]] for start in matches)


def _window_sets(items: pa.Table, window: int) -> list[_NgramIndex]:
    words = WordIndex(
        items["text"].cast(pa.large_binary()).to_pylist(), _BY_PUNCTUATION
    )
    starts_by_width = {
        width: words.firsts[:-1][words.counts == width] for width in range(1, window)
    }
    starts_by_width[window] = words.window_starts(window)
    item_ids = items["item_id"].to_pylist()
    return [
        _NgramIndex(words, item_ids, starts, width)
        for width, starts in starts_by_width.items()
        if len(starts)
    ]


class _ContaminationScanner:
    """Text kernel that scans for one benchmark shard and merges its hits with those of earlier shards."""

    def __init__(self, pickled_indexes: Broadcast) -> None:
        self._pickled_sets = pickled_indexes

    @cached_property
    def _window_sets(self) -> list[_NgramIndex]:
        return cloudpickle.loads(self._pickled_sets.value)

    def __call__(self, texts: list[bytes], batch: pa.RecordBatch) -> tuple:
        words = WordIndex(texts, _BY_PUNCTUATION)
        word_hashes = words.hashes()
        spans_by_doc = [
            [(span["start"], span["end"]) for span in spans]
            for spans in batch.column("hits").to_pylist()
        ]
        id_sets_by_doc = [
            {frozenset(previous_ids)}
            for previous_ids in batch.column("item_ids").to_pylist()
        ]
        for ngram_index in self._window_sets:
            for word_idx, matched_ids in ngram_index.occurrences(words, word_hashes):
                doc_idx = words.owners[word_idx]
                start = int(word_idx - words.firsts[doc_idx])
                spans_by_doc[doc_idx].append((start, start + ngram_index.width))
                id_sets_by_doc[doc_idx].add(matched_ids)

        hits = [merge_intervals(spans) for spans in spans_by_doc]
        clean_texts = [
            (
                words.without(index, texts[index], spans).decode(errors="replace")
                if spans
                else None
            )
            for index, spans in enumerate(hits)
        ]
        item_ids = [
            sorted(set().union(*id_sets) - {None}) for id_sets in id_sets_by_doc
        ]
        return (
            words.counts,
            [sum(end - start for start, end in spans) for spans in hits],
            hits,
            item_ids,
            clean_texts,
        )
