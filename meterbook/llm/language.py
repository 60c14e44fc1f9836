"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are interleaved, with one bit
per language in every slot, so a few lookups return a bitmask of all languages that contain an n-gram.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from meterbook.llm.batches import (
    CodePointTable,
    to_code_points,
    map_text_batches,
    iter_text_slices,
    with_text_columns,
)
from meterbook.llm.words import splitmix64
from meterbook.operators.bounded import collect_bounded
from meterbook.operators.joins import with_group_aggregates
from meterbook.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5

# The filters are sent to every task. At the default filter size, this many languages take 128 MB.
MAX_LANGUAGES = 1024

_GAP = ord(" ")
_GRAMS_AT_ONCE = 2**19
_PENDING_COUNTS = 2**19


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection and size settings for the per-language Bloom filters.

    Attributes:
        orders: The n-gram lengths. Short n-grams help with short texts and scripts with many characters.
        min_share: Minimum frequency of an n-gram among its language's n-grams of the same length. This
            caps a filter at ``len(orders) / min_share`` n-grams, regardless of corpus size.
        min_relative_share: Minimum ratio of that frequency to the n-gram's highest frequency in any other
            language. This excludes n-grams from quotations and mislabelled texts.
        slot_bits: Each filter has ``2 ** slot_bits`` slots, and each n-gram sets two of them.
    """

    orders: tuple[int, ...] = (1, 2, 4)
    min_share: float = 1e-5
    min_relative_share: float = 0.125
    slot_bits: int = 20

    def slots(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two slot indices for each n-gram hash."""
        slot_mask = 2**self.slot_bits - 1
        return ngram_hashes & slot_mask, (ngram_hashes >> 32) & slot_mask


def _normalise_character(character: str) -> int:
    """Return the normalised code point: lowercase letters, keep marks, and map everything else to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _GAP
    )


def _iter_ngram_hashes(
    texts: Sequence[str], orders: Sequence[int], normalisation_table: CodePointTable
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (order, n-gram hashes, source text indices) in chunks of bounded size.

    Words are delimited by single spaces. A space carries no language signal, so it is not emitted as a unigram.
    """
    symbols = normalisation_table[
        to_code_points("".join(f" {text} " for text in texts))
    ]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:] = (
        (symbols[1:] != _GAP) | (symbols[:-1] != _GAP) | (text_ids[1:] != text_ids[:-1])
    )
    all_symbols = symbols[keep_mask]
    all_text_ids = text_ids[keep_mask]

    for start in range(0, len(all_symbols), _GRAMS_AT_ONCE):
        chunk = slice(start, start + _GRAMS_AT_ONCE + max(orders) - 1)
        symbols = all_symbols[chunk].astype(np.uint64)
        text_ids = all_text_ids[chunk]
        hashes = np.zeros(len(symbols) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[order - 1 :]
            if order in orders:
                end_text_ids = text_ids[order - 1 :]
                is_valid = (
                    symbols != _GAP
                    if order == 1
                    else end_text_ids == text_ids[: len(hashes)]
                )
                is_valid[_GRAMS_AT_ONCE:] = False
                yield order, splitmix64(hashes[is_valid]).view(np.int64), end_text_ids[
                    is_valid
                ]


@dataclass(frozen=True)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: The language labels, in descending order of training data size.
        table: One row of slots per group of eight languages, where bit i belongs to the group's i-th language.
        false_positive_rates: The estimated false positive rate of each language's Bloom filter.
    """

    languages: Sequence[str]
    table: np.ndarray
    false_positive_rates: np.ndarray
    design: FilterConfig

    @cached_property
    def _folding(self) -> CodePointTable:
        return CodePointTable(_normalise_character)

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        mask_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.table), 8))
        totals = np.zeros(len(texts))
        for _, ngram_hashes, text_ids in _iter_ngram_hashes(
            texts, self.design.orders, self._folding
        ):
            first_slots, second_slots = self.design.slots(ngram_hashes)
            totals += np.diff(
                np.searchsorted(text_ids, np.arange(len(texts) + 1, dtype=np.int32))
            )
            for index, row in enumerate(self.table):
                mask_counts = np.bincount(
                    text_ids * 256 + (row.take(first_slots) & row.take(second_slots)),
                    minlength=256 * len(texts),
                )
                hits[:, index] += mask_counts.reshape(-1, 256) @ mask_to_bits
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )

    def predict(
        self, texts: Sequence[str], batch_size: int = 4096
    ) -> Iterator[tuple[str, float]]:
        """Yield the predicted language and score for each text; see :func:`with_language`."""
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            for text, scores in zip(batch, self.shares(batch)):
                if self.languages and any(map(str.isalpha, text)):
                    yield self.languages[scores.argmax()], scores.max()
                else:
                    yield UNDETERMINED, 0.0


def train_language_filters(
    labelled_df: DataFrame, config: FilterConfig = FilterConfig()
) -> LanguageFilters:
    """Train the filters from n-gram counts over the full ``text`` of every row with a ``lang`` label.

    Rows with no label or no letters do not contribute. If there are no other rows, the model has no languages.

    Raises:
        TooManyRowsError: If there are more than ``MAX_LANGUAGES`` labels.
    """
    examples_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    partial_counts_df = map_text_batches(
        examples_df,
        lambda batches: _count_ngrams(batches, config),
        "lang string, order long, gram long, count long",
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "order", "gram").agg(
            F.sum("count").alias("count")
        )
    )
    # Use a lower bound so that a few chance occurrences in a small sample cannot exclude an n-gram from other languages.
    share_lower_bound = F.pow(sqrt("count") - 1, 2) / col("total")
    selected_ngrams_df = (
        with_group_aggregates(
            counts_df, ["lang", "order"], F.sum("count").alias("total")
        )
        .withColumn("share", col("count") / col("total"))
        .filter(col("share") >= config.min_share)
        .withColumn(
            "top_share", F.max(share_lower_bound).over(Window.partitionBy("gram"))
        )
        .filter(col("share") >= col("top_share") * config.min_relative_share)
    )

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        is_set = np.zeros(2**config.slot_bits, bool)
        is_set[np.concatenate(config.slots(ngrams["gram"].to_numpy()))] = True
        training_size = ngrams["total"].to_numpy().max()
        return pa.table(
            {
                "lang": ngrams["lang"][:1],
                "size": [training_size],
                "bits": [np.packbits(is_set).tobytes()],
            }
        )

    filters_df = selected_ngrams_df.groupBy("lang").applyInArrow(
        build_bloom_filter, "lang string, size long, bits binary"
    )
    filters = sorted(
        collect_bounded(filters_df, "languages", MAX_LANGUAGES),
        key=lambda row: (-row.size, row.lang),
    )
    table = np.zeros(((len(filters) + 7) // 8, 2**config.slot_bits), np.uint8)
    false_positive_rates = []
    for index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        table[index // 8] |= bits << index % 8
        false_positive_rates.append(bits.mean() ** 2)
    return LanguageFilters(
        [row.lang for row in filters], table, np.array(false_positive_rates), config
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], config: FilterConfig
) -> Iterator[pa.RecordBatch]:
    """Count a task's n-grams, pre-aggregating in bounded memory before the shuffle."""
    normalisation_table, buffer, buffered_rows = (
        CodePointTable(_normalise_character),
        [],
        0,
    )

    def aggregate_buffer() -> pa.Table:
        grouped = pa.concat_tables(buffer).group_by(
            ["lang", "order", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    for texts, batch in iter_text_slices(batches):
        texts_by_language: dict[str, list[str]] = {}
        for text, language in zip(texts, batch.column("lang").to_pylist()):
            texts_by_language.setdefault(language, []).append(
                text.decode(errors="replace")
            )
        for language, language_texts in texts_by_language.items():
            for order, ngram_hashes, _ in _iter_ngram_hashes(
                language_texts, config.orders, normalisation_table
            ):
                ngram_hashes, counts = np.unique(ngram_hashes, return_counts=True)
                key_columns = {
                    "lang": pa.repeat(language, len(ngram_hashes)),
                    "order": pa.repeat(order, len(ngram_hashes)),
                }
                buffer.append(
                    pa.table({**key_columns, "gram": ngram_hashes, "count": counts})
                )
                buffered_rows += len(ngram_hashes)
                if buffered_rows > _PENDING_COUNTS:
                    buffer = [aggregate_buffer()]
                    if len(buffer[0]) > _PENDING_COUNTS // 2:
                        yield from buffer.pop().to_batches()
                    buffered_rows = sum(map(len, buffer))
    if buffer:
        yield from aggregate_buffer().to_batches()


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams in the full text, and ``score``, the fraction matched.

    Each row is classified independently, using only ``text``. Ties are broken by largest training data
    size, then by language name. A text that is null or has no letters is labelled ``und`` with a score
    of 0, as is every text if the model has no languages.
    """

    def predict_batch(texts: list[bytes], _: pa.RecordBatch) -> list[tuple]:
        return list(
            zip(*filters.predict([text.decode(errors="replace") for text in texts]))
        )

    return with_text_columns(docs, predict_batch, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) and scores at least ``min_score``.

    Rows are returned unchanged. Texts that are null or have no letters are always dropped. If the model
    has no languages, it cannot classify the remaining rows, so they are all kept.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = set(filters.languages if wanted is None else wanted) - {
        UNDETERMINED
    }

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in iter_text_slices(batches):
            predictions = filters.predict(
                [text.decode(errors="replace") for text in texts]
            )
            yield batch.filter(
                [
                    language in allowed_languages and bool(score >= min_score)
                    for language, score in predictions
                ]
            )

    return map_text_batches(docs, filter_batches, docs.schema)
