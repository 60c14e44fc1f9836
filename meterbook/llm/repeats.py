"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

There is roughly one window per word, so windows are shuffled as compressed blocks rather than as rows.
Windows are compared on 96 bits from two hashes that use different bases and different word hashes.
For the 10**13 windows in 100 TB of text, the probability of any false match is about 1 in 1,000.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from meterbook.llm.batches import map_text_batches, iter_text_slices, with_text_columns
from meterbook.llm.rows import wrap_rows_with_text, unwrap_rows
from meterbook.llm.words import INTERVALS_SCHEMA, WordIndex, rolling_hashes, splitmix64
from meterbook.operators.joins import split_by_keys, spread_join
from meterbook.session import get_shuffle_partitions
from meterbook.sources.scratch import materialize

WINDOW_WORDS = 50

# Approximate amount of input text whose windows are assigned to each hash bucket.
TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Number of windows a task buffers for map-side deduplication before the shuffle.
WINDOWS_AT_ONCE = 2**20

# Maximum bucket count for a single-stage shuffle with one task per bucket.
DIRECT_BUCKETS = 2**15

_WINDOW = np.dtype(
    [("hash", "<u8"), ("check", "<u4"), ("doc_id", "<i8"), ("start", "<i4")]
)
_BLOCKS = "bucket int, is_repeat boolean, block binary"
_CHECK_BASE = 0xD6E8FEB86659FD93
_CHECK_SEED = 0xA0761D6478BD642F


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Repetition within a document
    is ignored, as are texts shorter than a window, null texts and rows with a null id. Rows that share
    an id are treated as one document. Even a passage found in a third of all documents does not cause
    skew, because a task sends only its first occurrence to the passage's hash bucket.

    Returns:
        (doc_id, removed) for each document with duplicate spans, as sorted (start, end) word offsets.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    route = _Route.among(
        max(
            math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
            get_shuffle_partitions(docs.sparkSession),
        )
    )

    # Sort so that a retried task deduplicates and emits exactly the same windows as the failed attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    by_hash = map_text_batches(
        sorted_texts,
        lambda batches: _partition_windows_by_hash(batches, window, route),
        _BLOCKS,
    )
    by_document = route.gathered(by_hash).applyInArrow(
        lambda blocks: _partition_duplicates_by_doc(blocks, route), _BLOCKS
    )
    return route.gathered(by_document).applyInArrow(
        lambda blocks: _merge_duplicate_windows(blocks, window),
        f"doc_id long, removed {INTERVALS_SCHEMA}",
    )


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`, preserving the surrounding whitespace.

    Most texts without duplicate spans are never shuffled. A null text stays null and has zero words.
    Rows that share an id have the same word positions removed, clipped to each row's length.

    Returns:
        The input rows with deduplicated ``text``, plus ``n_words``, ``n_removed`` and the ``removed`` spans.
    """
    spans = materialize(find_duplicate_spans(docs, window))
    texts = wrap_rows_with_text(docs, doc_id=col("doc_id").cast("long"))
    candidates, unmatched = split_by_keys(texts, spans, ["doc_id"], spans.count())
    with_spans = spread_join(candidates, spans, ["doc_id"], "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    cleaned = with_text_columns(
        with_spans,
        _remove_spans,
        f"text string, n_words long, n_removed long, removed {INTERVALS_SCHEMA}",
    )
    return unwrap_rows(
        cleaned,
        **{name: col(name) for name in ("text", "n_words", "n_removed", "removed")},
    )


class _Route(NamedTuple):
    """Partitioning scheme that shuffles windows to their buckets in one or two stages.

    With very many buckets, a task would emit only a window or two per bucket. Instead, it packs one block
    per range of ``span`` buckets and sends it to an arbitrary bucket in that range, where a second stage
    repartitions it together with many other blocks.
    """

    buckets: int
    span: int = 1

    @classmethod
    def among(cls, min_buckets: int) -> "_Route":
        """Create a route with at least ``min_buckets`` buckets."""
        span = math.isqrt(min_buckets) if min_buckets > DIRECT_BUCKETS else 1
        return cls(math.ceil(min_buckets / span) * span, span)

    def blocks(self, pending: np.ndarray, duplicates: np.ndarray) -> pa.Table:
        """Bucket pending windows by hash and duplicates by document, zeroing the duplicates' unneeded hashes."""
        duplicates = duplicates.copy()
        duplicates["hash"] = duplicates["check"] = 0
        return pa.concat_tables(
            [self._blocks(pending, "hash"), self._blocks(duplicates, "doc_id")]
        )

    def _blocks(self, windows: np.ndarray, key: str) -> pa.Table:
        key_hashes = splitmix64(windows[key].astype(np.uint64))
        buckets = pd.Series((key_hashes % np.uint64(self.buckets)).astype(np.int32))
        bucket_rows = buckets.groupby(
            buckets // self.span * self.span + int(key_hashes.sum()) % self.span
        ).indices
        packed = pa.array(
            (
                _serialise_windows(windows.take(indices))
                for indices in bucket_rows.values()
            ),
            pa.binary(),
        )
        columns = [
            pa.array(list(bucket_rows), pa.int32()),
            pa.repeat(key == "doc_id", len(bucket_rows)),
            packed,
        ]
        return pa.table(columns, ["bucket", "is_repeat", "block"])

    def gathered(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the blocks and group them by the final bucket of their windows."""
        grouped = blocks.repartitionById(
            min(self.buckets, DIRECT_BUCKETS), "bucket"
        ).groupBy("bucket")
        if self.span == 1:
            return grouped
        direct = _Route(self.buckets)
        return direct.gathered(
            grouped.applyInArrow(
                lambda table: direct.blocks(
                    *_deserialise_pending_and_duplicates(table)
                ),
                _BLOCKS,
            )
        )


def _partition_windows_by_hash(
    batches: Iterator[pa.RecordBatch], window: int, route: _Route
) -> Iterator[pa.RecordBatch]:
    """Partition windows by hash, except for duplicates detected map-side, which are partitioned by document."""
    for windows in _iter_hashed_windows(batches, window):
        is_duplicate = _is_duplicate(windows)
        yield from route.blocks(
            windows[~is_duplicate], windows[is_duplicate]
        ).to_batches()


def _partition_duplicates_by_doc(blocks: pa.Table, route: _Route) -> pa.Table:
    """Find the duplicate windows in a hash bucket and repartition them by document."""
    windows, known_duplicates = _deserialise_pending_and_duplicates(blocks)
    return route.blocks(
        windows[:0], np.concatenate([known_duplicates, windows[_is_duplicate(windows)]])
    )


def _merge_duplicate_windows(blocks: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into spans."""
    windows = _deserialise_windows(blocks)
    windows = windows.take(np.lexsort((windows["start"], windows["doc_id"])))
    doc_ids = windows["doc_id"]
    starts = windows["start"]
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > window)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    spans = pa.StructArray.from_arrays(
        [starts[is_first], starts[is_last] + window], ["start", "end"]
    )
    doc_ids, offsets = np.unique(doc_ids[is_first], return_index=True)
    return pa.table(
        {
            "doc_id": doc_ids,
            "removed": pa.ListArray.from_arrays([*offsets, len(spans)], spans),
        }
    )


def _iter_hashed_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    buffer = []
    for texts, batch in iter_text_slices(batches):
        words = WordIndex(texts)
        starts = words.window_starts(window)
        text_indices = words.owners[starts]
        windows = np.empty(len(starts), _WINDOW)
        windows["hash"] = rolling_hashes(words.hashes(), window)[starts]
        windows["check"] = (
            rolling_hashes(words.hashes(_CHECK_SEED), window, _CHECK_BASE)[starts] >> 32
        )
        windows["doc_id"] = batch.column("doc_id").to_numpy()[text_indices]
        windows["start"] = starts - words.firsts[text_indices]
        buffer.append(windows)
        if sum(map(len, buffer)) >= WINDOWS_AT_ONCE:
            chunk, buffer = np.concatenate(buffer), []
            yield chunk
    if sum(map(len, buffer)):
        yield np.concatenate(buffer)


def _is_duplicate(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hashes match a window with a smaller ``doc_id``."""
    mask = pd.Series(windows["hash"]).duplicated(keep=False).to_numpy(copy=True)
    candidates = pd.DataFrame(windows[mask])
    min_doc_ids = candidates.groupby(["hash", "check"], sort=False)["doc_id"].transform(
        "min"
    )
    mask[np.flatnonzero(mask)] = candidates["doc_id"] > min_doc_ids
    return mask


def _serialise_windows(windows: np.ndarray) -> bytes:
    """Transpose windows into byte planes and compress them. Ids and positions compress well in this layout."""
    return zstandard.compress(
        windows.view(np.uint8).reshape(len(windows), -1).T.tobytes(), 1
    )


def _deserialise_windows(blocks: pa.Table) -> np.ndarray:
    decompressed = (
        np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        for block in blocks["block"]
    )
    return np.frombuffer(
        b"".join(
            planes.reshape(_WINDOW.itemsize, -1).T.tobytes() for planes in decompressed
        ),
        _WINDOW,
    )


def _deserialise_pending_and_duplicates(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that still need checking and the known duplicates."""
    return _deserialise_windows(
        blocks.filter(pc.invert(blocks["is_repeat"]))
    ), _deserialise_windows(blocks.filter(blocks["is_repeat"]))


def _remove_spans(texts: list[bytes], batch: pa.RecordBatch) -> tuple:
    words = WordIndex(texts)
    removed = [
        [
            (span["start"], min(span["end"], word_count))
            for span in spans or ()
            if span["start"] < word_count
        ]
        for spans, word_count in zip(
            batch.column("removed").to_pylist(), words.counts.tolist()
        )
    ]
    cleaned_texts = [
        (
            words.without(index, text, removed[index]).decode(errors="replace")
            if has_text
            else None
        )
        for index, (text, has_text) in enumerate(
            zip(texts, batch.column("text").is_valid().to_pylist())
        )
    ]
    return (
        cleaned_texts,
        words.counts,
        [sum(end - start for start, end in spans) for spans in removed],
        removed,
    )
