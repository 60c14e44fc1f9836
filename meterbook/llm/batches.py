"""Apply Python functions to text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * SLICE_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
TextKernel = Callable[[list[bytes], pa.RecordBatch], Sequence]


def map_text_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on a DataFrame of texts, supporting arbitrary column names.

    The JVM and Python each hold several copies of a batch, and Spark's default batch has 10,000 rows.
    To bound memory use, this sets a small batch byte limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    # Spark parses dots and backticks in column names, so use positional names and restore them in each batch.
    col_names = df.columns
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(col_names))))
    return renamed_df.mapInArrow(
        lambda batches: func(batch.rename_columns(col_names) for batch in batches),
        schema,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches into slices with about ``SLICE_BYTES`` of text each, never splitting a single text.

    Yields each slice's texts as UTF-8 bytes (empty for nulls) together with its rows.
    """
    for batch in batches:
        texts = batch.column(text).cast(pa.large_binary())
        slice_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
            // SLICE_BYTES
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts.tolist(), len(texts)]):
            yield [value or b"" for value in texts[start:end].to_pylist()], batch[
                start:end
            ]


def with_text_columns(
    df: DataFrame, kernel: TextKernel, columns_ddl: str, text: str = "text"
) -> DataFrame:
    """Append the columns that ``kernel`` computes from the text column, without a shuffle.

    Args:
        kernel: Takes one slice from :func:`iter_text_slices` and returns the values of each new column.
        columns_ddl: DDL schema of the new columns. Existing columns with the same names are replaced.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    added_indices = {
        name.lower(): i
        for i, name in enumerate(added_schema.names, start=len(df.columns))
    }
    projection = [
        *(added_indices.pop(name.lower(), i) for i, name in enumerate(df.columns)),
        *added_indices.values(),
    ]
    fields = [*df.schema, *added_schema]
    output_schema = StructType([fields[i] for i in projection])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in iter_text_slices(batches, text):
            arrays = [*batch.columns, *map(pa.array, kernel(texts, batch), arrow_types)]
            yield pa.record_batch([arrays[i] for i in projection], output_schema.names)

    return map_text_batches(df, append_columns, output_schema)


class CodePointTable:
    """Lazy lookup table that applies a per-character function to code point arrays, memoizing each result."""

    def __init__(self, func: Callable[[str], int]) -> None:
        self._function = func
        self._known = np.full(0x110000, -1, np.int32)

    def __getitem__(self, points: np.ndarray) -> np.ndarray:
        values = self._known.take(points)
        cache_misses = np.unique(points[values < 0])
        if not len(cache_misses):
            return values
        self._known[cache_misses] = [
            self._function(chr(code_point)) for code_point in cache_misses
        ]
        return self._known.take(points)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
