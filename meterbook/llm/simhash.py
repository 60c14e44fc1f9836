"""Near-duplicate detection with SimHash (Charikar): similar texts get fingerprints with a small Hamming distance."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterbook.llm.batches import with_text_columns
from meterbook.llm.hamming import BITS, find_hamming_pairs
from meterbook.llm.rows import deduplicate_by_key, wrap_rows
from meterbook.operators.graph import connected_components
from meterbook.operators.joins import split_by_keys, spread_join, with_group_aggregates
from meterbook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash, the bitwise majority of its shingles' XXH64 hashes, as a signed integer.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts, and
    tied bits are zero. A text shorter than a shingle is one shingle; one with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a column with the :func:`fingerprint` of each full text. Null texts are treated as empty."""

    def kernel(texts: list[bytes], _: pa.RecordBatch) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    return with_text_columns(docs, kernel, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Only distinct fingerprints are searched and linked, so exact duplicates add no cost to those steps.
    All texts with no words form one group. Duplicate rows are preserved.

    Returns:
        (doc_id, text_hash, fingerprint, component_id) for each row. ``component_id`` is the group's smallest
        ``doc_id``, or null if all its ids are null. ``text_hash`` distinguishes rows that share an id.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return with_group_aggregates(
        members, ["group"], F.min("doc_id").alias("component_id")
    ).drop("group")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last. Identical rows are reduced to one.
    Most texts without duplicates are never shuffled.
    """
    doc_keys = _document_key_columns()
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), *doc_keys)
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy(*doc_keys, "group")
        .count()
    )
    flagged = with_group_aggregates(
        key_counts, ["group"], F.min(sort_key).alias("best")
    ).withColumn("goes", sort_key > col("best"))
    duplicate_keys = materialize(
        flagged.filter("goes OR count > 1").select(*doc_keys, "goes")
    )

    candidates, unique = split_by_keys(
        wrap_rows(docs, **doc_keys),
        duplicate_keys,
        list(doc_keys),
        duplicate_keys.count(),
    )
    retained = spread_join(
        candidates,
        duplicate_keys.filter("goes"),
        list(doc_keys),
        "left_anti",
        nulls_match=True,
    )
    return unique.unionByName(deduplicate_by_key(retained)).select("row.*")


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key columns, its fingerprint and ``group``, its component's representative fingerprint."""
    texts = docs.select("doc_id", "text").withColumns(_document_key_columns())
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    pairs = materialize(
        find_hamming_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    edges = pairs.select(
        explode(array("fingerprint", "other")).alias("node"), col("other").alias("tie")
    )
    groups = materialize(connected_components(edges).toDF("fingerprint", "group"))
    return spread_join(fingerprints, groups, ["fingerprint"], "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
