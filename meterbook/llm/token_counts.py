"""Exact token counts for every prefix of a text, with helpers for truncating to a token budget."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from meterbook.errors import SettingsError
from meterbook.llm.batches import with_text_columns
from meterbook.llm.byte_pairs import PrefixCounter, find_unsupported_features

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return Path(directory, name)


def with_prefix_counts(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose i-th element is the token count of the first i characters.

    Each count matches encoding that prefix on its own, so counts can decrease as a word is completed.
    No BOS or EOS tokens are added, and a special token in the text counts as one token. A null or empty
    text has no tokens and no prefixes. Each row is processed independently, regardless of its length.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer in the ``tokenizers`` JSON format. Its definition
            is serialised with the tasks, so only the driver needs the file.

    Raises:
        SettingsError: If the tokenizer is not a byte-level BPE, or if it normalises text.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if unsupported := find_unsupported_features(definition):
        raise SettingsError(
            f"{tokenizer_path} is no plain byte-level BPE; see its {', '.join(unsupported)}"
        )
    return with_text_columns(
        docs, _PrefixCountKernel(definition), "n_tokens long, prefix_tokens array<int>"
    )


@dataclass
class _PrefixCountKernel:
    definition: str

    @cached_property
    def counter(self) -> PrefixCounter:
        return PrefixCounter(self.definition)

    def __call__(self, texts: list[bytes], _: pa.RecordBatch) -> tuple[list, list]:
        prefix_counts = self.counter.prefix_counts(
            [text.decode(errors="replace") for text in texts]
        )
        return [
            int(counts[-1]) if len(counts) else 0 for counts in prefix_counts
        ], prefix_counts


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters. Requires :func:`with_prefix_counts`."""
    return coalesce(
        get("prefix_tokens", least(lit(num_chars), size("prefix_tokens")) - 1), lit(0)
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens. Requires :func:`with_prefix_counts`."""
    valid_lengths = transform(
        "prefix_tokens",
        lambda token_count, index: when(token_count <= budget, index + 1),
    )
    max_length = when(col("n_tokens") <= budget, size("prefix_tokens")).otherwise(
        array_max(valid_lengths)
    )
    return coalesce(max_length, lit(0))


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix within ``budget`` tokens, preserving nulls. Requires :func:`with_prefix_counts`."""
    return left("text", max_prefix_length(budget))
