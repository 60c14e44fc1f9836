"""Lossless packing of wide rows to reduce shuffle size, and aggregation by full row content.

Spark uses about 12 bytes of offset and padding for every string in a row, and this overhead compresses
poorly. Each row's string columns are therefore packed into a single string for the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    is_valid_utf8,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from meterbook.functions.names import quoted
from meterbook.operators.joins import find_skewed_keys

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def pack_strings(string_cols: Sequence[str]) -> list[Column]:
    """Pack string columns into two columns that match across rows if and only if all inputs do (null-safe).

    The rare row that cannot be unpacked, because it contains reserved control characters or invalid UTF-8,
    also keeps its original values in an array.
    """
    quoted_cols = [quoted(name) for name in string_cols]
    concatenated = concat_ws(" ", *quoted_cols)
    needs_fallback = (
        concatenated.contains(_SEPARATOR)
        | concatenated.contains(_NULL_SENTINEL)
        | ~is_valid_utf8(concatenated)
    )
    values = array(*quoted_cols).cast("array<string>")
    packed = array_join(values, _SEPARATOR, _NULL_SENTINEL)
    return [packed.alias("_packed"), when(needs_fallback, values).alias("_verbatim")]


def unpack_strings(num_strings: int) -> Column:
    """Return an array of the ``num_strings`` values packed by :func:`pack_strings`."""
    parts = F.slice(split("_packed", _SEPARATOR), 1, num_strings)
    return coalesce(
        "_verbatim", transform(parts, lambda part: when(part != _NULL_SENTINEL, part))
    )


def shuffle_packed(
    df: DataFrame, keep: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle``, such as a sort, to packed rows. It may only use the string columns in ``keep``."""
    string_cols = [
        name for name, dtype in df.dtypes if name not in keep and dtype == "string"
    ]
    packed_df = df.select(
        *[quoted(name) for name in df.columns if name not in string_cols],
        *pack_strings(string_cols),
    )
    return _unpack_columns(shuffle(packed_df), string_cols, df.columns)


def aggregate_by_content(
    df: DataFrame, content_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Group by ``content_cols`` and compute ``agg_expr`` over the remaining columns.

    Uses range rather than hash partitioning so that similar rows stay together and compress well.
    Heavily duplicated rows would overload one task, so they are pre-aggregated before the shuffle.
    """
    string_cols = [
        name for name, dtype in df.dtypes if name in content_cols and dtype == "string"
    ]
    group_keys = [
        "_packed",
        "_verbatim",
        *[quoted(name) for name in content_cols if name not in string_cols],
    ]
    packed_cols = [
        *pack_strings(string_cols),
        *[quoted(name) for name in df.columns if name not in string_cols],
    ]
    content_hash = xxhash64(lit(0), *map(quoted, content_cols))
    skewed_hashes = find_skewed_keys(df, content_hash)
    is_skewed = content_hash.isin(skewed_hashes) if skewed_hashes else lit(False)
    agg_df = (
        df.filter(~is_skewed)
        .select(*packed_cols)
        .repartitionByRange(*group_keys)
        .groupBy(*group_keys)
        .agg(agg_expr)
    )
    if skewed_hashes:
        agg_df = agg_df.union(
            df.filter(is_skewed).select(*packed_cols).groupBy(*group_keys).agg(agg_expr)
        )
    return _unpack_columns(agg_df, string_cols, [*content_cols, agg_df.columns[-1]])


def _unpack_columns(
    df: DataFrame, string_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Restore the packed ``string_cols`` and select ``output_cols``."""
    unpack_exprs = {
        name: f"_values[{position}] AS {quoted(name)}"
        for position, name in enumerate(string_cols)
    }
    return df.withColumn("_values", unpack_strings(len(string_cols))).selectExpr(
        *[unpack_exprs.get(name, quoted(name)) for name in output_cols]
    )
