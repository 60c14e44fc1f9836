"""Column expressions for detecting changes between two versions of a row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    when,
)

from meterbook.functions.names import quoted


def value_changed(old: Column, new: Column) -> Column:
    """Return whether the values differ. The comparison is null-safe and sensitive to case, accents and whitespace."""
    return ~old.eqNullSafe(new)


def changed_fields(column_pairs: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return a generator expression with one (field, old_value, new_value) row per (old, new) pair that differs."""
    changes = [
        when(
            value_changed(old, new),
            struct(
                lit(field).alias("field"),
                old.alias("old_value"),
                new.alias("new_value"),
            ),
        )
        for field, (old, new) in column_pairs.items()
    ]
    return inline(array_compact(array(*changes)))


def changed_struct_fields(old: str, new: str, fields: Iterable[str]) -> Column:
    """Apply :func:`changed_fields` to the given fields of two struct columns, matched by name."""
    return changed_fields(
        {field: (col(old)[field], col(new)[field]) for field in fields}
    )


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns cast to strings.

    Spark's hash skips nulls, so (null, x) would collide with (x, null). To prevent this, each value is
    followed by a separator whose bytes cannot occur in a valid string.
    """
    hash_args = "".join(f", CAST({quoted(name)} AS string), -1" for name in columns)
    return expr(f"xxhash64({seed}{hash_args})")


def side_hashes_match(hash_col: Column, side_flag: Column) -> Column:
    """Return an aggregate that checks whether both sides of ``side_flag`` have the same multiset of hashes.

    Hashes are added for one side and subtracted for the other, in 32-bit halves to avoid long overflow.
    """
    sign = when(side_flag, 1).otherwise(-1)
    halves = (shiftright(hash_col, 32), shiftright(shiftleft(hash_col, 32), 32))
    high_matches, low_matches = (try_sum(sign * half).eqNullSafe(0) for half in halves)
    return high_matches & low_matches
