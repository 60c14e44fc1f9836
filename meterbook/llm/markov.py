"""Byte-level variable-order Markov models for short texts, trained in Spark with Witten-Bell smoothing.

Each n-gram is packed into one integer using nine bits per symbol, with the predicted symbol in the lowest
bits. Symbols are nonzero, so the integer also encodes the length; shifting out the last symbol gives the context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright, when

from meterbook.errors import SettingsError
from meterbook.llm.batches import iter_text_slices
from meterbook.sources.scratch import materialize

ORDER = 5
MIN_NGRAM_FREQUENCY = 4e-6

_SYMBOL_BITS = 9
_START, _END = 257, 258
_VOCAB_SIZE = 257


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return the packed highest-order n-gram ending at each byte and at each end-of-text symbol."""
    end_offsets = np.cumsum([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    symbols[end_offsets - 1] = _END
    ngrams, lagged_symbols = symbols.copy(), symbols
    for lag in range(1, order):
        lagged_symbols = np.roll(lagged_symbols, 1)
        lagged_symbols[end_offsets % len(symbols)] = _START
        ngrams |= lagged_symbols << _SYMBOL_BITS * lag
    return ngrams


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys) % len(keys)
    return np.where(keys[indices] == query_keys, values[indices], default)


@dataclass(frozen=True)
class MarkovModel:
    """An interpolated n-gram model.

    P(symbol | context) = discounted probability (``own_parts``) + backoff weight * P(symbol | shorter context).
    A context missing from the model backs off entirely to the shorter one, which makes the order variable.
    """

    order: int
    grams: np.ndarray
    own_parts: np.ndarray
    backoffs: np.ndarray

    def mean_log_likelihoods(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's mean natural log-likelihood per symbol, including the end-of-text symbol."""
        unique_ngrams, inverse_indices = np.unique(
            _extract_ngrams(texts, self.order), return_inverse=True
        )
        probabilities = np.full(len(unique_ngrams), 1 / _VOCAB_SIZE)
        for length in range(1, self.order + 1):
            ngrams = unique_ngrams & (1 << _SYMBOL_BITS * length) - 1
            probabilities *= _lookup_sorted(
                self.grams >> _SYMBOL_BITS, self.backoffs, ngrams >> _SYMBOL_BITS, 1.0
            )
            probabilities += _lookup_sorted(self.grams, self.own_parts, ngrams, 0.0)
        symbol_counts = np.array([len(text) + 1 for text in texts])
        return (
            np.add.reduceat(
                np.log(probabilities)[inverse_indices],
                np.cumsum(symbol_counts) - symbol_counts,
            )
            / symbol_counts
        )


def train_markov_models(
    examples: DataFrame, order: int = ORDER, min_frequency: float = MIN_NGRAM_FREQUENCY
) -> dict[bool, MarkovModel]:
    """Train one model per value of the boolean ``label`` column from n-gram counts over ``text``.

    Args:
        order: The maximum n-gram length, at most 7.
        min_frequency: N-grams with a lower relative frequency within a label are pruned, and their probability
            mass goes to the backoff. This caps a model at ``order / min_frequency`` entries for any corpus size.
    """
    if not 1 <= order <= 63 // _SYMBOL_BITS:
        raise SettingsError("the order of a Markov model must be between 1 and 7")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in iter_text_slices(batches):
            labels = np.repeat(
                batch.column("label").to_pylist(), [len(text) + 1 for text in texts]
            )
            all_ngrams = _extract_ngrams(texts, order)
            for label in (False, True):
                ngrams, counts = np.unique(
                    all_ngrams[labels == label], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    partial_counts_df = (
        examples.select("label", "text")
        .dropna()
        .mapInArrow(count_ngrams, "label boolean, gram long, count long")
    )
    suffixes = [
        col("gram").bitwiseAND(2 ** (_SYMBOL_BITS * length) - 1)
        for length in range(1, order + 1)
    ]
    all_orders_df = partial_counts_df.withColumn("gram", explode(array(*suffixes)))
    counts_df = materialize(
        all_orders_df.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    symbol_totals = dict(
        counts_df.filter(col("gram") <= _END).groupBy("label").sum("count").collect()
    )

    context_window = Window.partitionBy("label", shiftright("gram", _SYMBOL_BITS))
    denominator = F.sum(col("count") + 1).over(context_window)
    min_count = (
        when(col("label"), symbol_totals.get(True, 0)).otherwise(
            symbol_totals.get(False, 0)
        )
        * min_frequency
    )
    entries = (
        counts_df.withColumn(
            "own_part", when(col("count") >= min_count, col("count") / denominator)
        )
        .withColumn("backoff", 1 - F.sum("own_part").over(context_window))
        .dropna(subset="own_part")
        .toArrow()
        .sort_by("gram")
    )

    def build_model(label: bool) -> MarkovModel:
        label_entries = entries.filter(entries["label"].to_numpy() == label)
        return MarkovModel(
            order,
            *(
                label_entries[name].to_numpy()
                for name in ("gram", "own_part", "backoff")
            )
        )

    return {label: build_model(label) for label in (False, True)}
