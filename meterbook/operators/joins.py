"""Equi-joins that handle data skew in the join keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from meterbook.functions.names import quoted
from meterbook.functions.text import plain
from meterbook.operators.unions import union_all
from meterbook.session import get_shuffle_partitions
from meterbook.sources.scratch import materialize

# Approximate row count at which a key is considered skewed, and the expected sample size for such a key.
CROWDED_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_CROWD = 100

# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 1000

TILE_ROWS = 512
MAX_UNTILED_FAN_OUT = 64

# Bloom filter sizing: the minimum key count worth filtering, the maximum number of 64-bit words per
# filter, and the key capacity at which a filter still rejects 80% of non-matching rows.
MIN_FILTERED_KEYS = 50_000
_MAX_FILTER_WORDS = 2**22
KEYS_PER_FILTER = 2**26

# Each key sets this many bits in a single word. Each bit position comes from six bits of the key's hash.
_BITS_PER_KEY = 3


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed key across tasks.

    Spark only splits a skewed join if both inputs were shuffled for it and its output partitioning
    is not reused. An aggregation on the same keys, upstream or downstream, silently disables this.
    Adding the key hash to the join condition gives the join its own partitioning, as well as a cheap
    sort prefix. A side that is under Spark's broadcast threshold is still broadcast.

    Args:
        left: The side that may be skewed. An inner join handles skew on either side.
        on: Column names common to both sides, in which case only the left columns are kept; or a
            mapping from left to right column references, in which case both are kept.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether to compare keys with null-safe equality.
    """
    if not isinstance(on, Mapping):
        right_aliases = {name: f"_right_key_{i}" for i, name in enumerate(on)}
        keys = {quoted(name): alias for name, alias in right_aliases.items()}
        right = right.withColumnsRenamed(right_aliases)
        return spread_join(left, right, keys, how, nulls_match=nulls_match).drop(
            *right_aliases.values()
        )

    left_key, right_key = _cast_keys_to_common_types(left, right, on)
    if (
        len(on) == 1
        and not nulls_match
        and isinstance(left.selectExpr(left_key).schema[0].dataType, IntegralType)
    ):
        # Bitwise NOT also gives a distinct partitioning, and keeps the key a single integer. Spark broadcasts
        # such a table at its actual size, whereas any other takes a full memory page on every executor.
        return left.join(right, expr(f"~{left_key} = ~{right_key}"), how)
    equality_op = "<=>" if nulls_match else "="
    key_condition = " AND ".join(
        f"{left_col} {equality_op} {right_col}" for left_col, right_col in on.items()
    )
    return left.join(
        right,
        expr(f"xxhash64({left_key}) = xxhash64({right_key}) AND {key_condition}"),
        how,
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left :func:`spread_join` with salting to handle right-side skew, which Spark cannot split.

    Right rows are repartitioned evenly, and those with a skewed key use their partition ID as the
    salt. Unlike a random salt, this is stable across task retries. Left rows with a skewed key are
    replicated once per salt value.
    """
    left_key, right_key = (
        expr(f"to_json(struct({key}))")
        for key in _cast_keys_to_common_types(left, right, on)
    )
    matchable_df = (
        right
        if nulls_match
        else right.filter(" AND ".join(f"{key} IS NOT NULL" for key in on.values()))
    )
    skewed_keys = find_skewed_keys(matchable_df, right_key)
    if not skewed_keys:
        return spread_join(left, right, on, "left", nulls_match=nulls_match)

    num_salts = get_shuffle_partitions(left.sparkSession)
    left_df = left.withColumn("_is_crowded", left_key.isin(skewed_keys)).withColumn(
        "_offered_salt",
        expr(f"explode(sequence(0, if(_is_crowded, {num_salts - 1}, 0)))"),
    )
    right_salt = when(
        right_key.isin(skewed_keys), spark_partition_id() % num_salts
    ).otherwise(0)
    right_df = right.repartition(num_salts).withColumn("_own_salt", right_salt)
    # Duplicate rows take so few bytes that Spark may broadcast them, so repartition the left side too.
    joined_df = spread_join(
        left_df.repartition(num_salts),
        right_df,
        {**on, "_offered_salt": "_own_salt"},
        "left",
        nulls_match=nulls_match,
    )
    # A skewed key always matches under at least one salt, so its unmatched replicas can be dropped.
    return joined_df.filter("_own_salt IS NOT NULL OR NOT _is_crowded").drop(
        "_is_crowded", "_offered_salt", "_own_salt"
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join on keys with many distinct rows on both sides, where the output far exceeds the input.

    Spark balances a join by input size, so such a key would overload a single task. Instead, each key's
    cross product is split into tiles of about ``TILE_ROWS`` rows per side and distributed across all tasks.
    """
    sides = {"_left": materialize(left), "_right": materialize(right)}
    left_tiles, right_tiles = (
        rows.groupBy(*on).agg(ceil(count("*") / TILE_ROWS).alias(f"{side}_tiles"))
        for side, rows in sides.items()
    )
    grid_df = materialize(left_tiles.join(right_tiles, list(on)))
    tile_keys = [*on, "_left_tile", "_right_tile"]

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return (
            spread_join(sides[side], grid_df, on)
            .withColumn(
                f"{side}_tile", pmod(xxhash64(*sides[side].columns), f"{side}_tiles")
            )
            .withColumn(
                f"{other_side}_tile",
                expr(f"explode(sequence(0, {other_side}_tiles - 1))"),
            )
            .drop("_left_tiles", "_right_tiles")
            .repartition(get_shuffle_partitions(left.sparkSession), *tile_keys)
        )

    return (
        assign_tiles("_left", "_right")
        .join(assign_tiles("_right", "_left").hint("merge"), tile_keys)
        .drop(*tile_keys[-2:])
    )


def fan_out_join(
    rows: DataFrame, fan_out_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner join that fans out ``rows``, using :func:`tiled_join` if any key has a high fan-out."""
    is_low_fan_out = (
        fan_out_df.groupBy(*on)
        .count()
        .filter(col("count") > MAX_UNTILED_FAN_OUT)
        .isEmpty()
    )
    return (spread_join if is_low_fan_out else tiled_join)(rows, fan_out_df, on)


def find_skewed_keys(df: DataFrame, key: Column) -> list:
    """Return the skewed values of ``key``, estimated from a sample, most frequent first."""
    sample_df = df.sample(_SAMPLED_ROWS_PER_CROWD / CROWDED_KEY_ROWS, seed=0)
    counts_df = (
        sample_df.groupBy(key.alias("key"))
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_CROWD)
    )
    return [row.key for row in counts_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS)]


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter rows before they are shuffled for a join with ``keys``. Matching rows are never dropped.

    The keys are aggregated into a bounded-size Bloom filter, which can be broadcast even when the keys
    are 100 times too large for that. Keys that exceed one filter's capacity are processed in batches,
    each with its own filter and scan. Both sides must have the same key types.
    """
    if key_count < MIN_FILTERED_KEYS:
        return rows
    num_batches = math.ceil(key_count / KEYS_PER_FILTER)
    if num_batches == 1:
        return split_by_keys(rows, keys, on, key_count)[0]
    batch_id = pmod(F.hash(*map(quoted, on)), num_batches)
    return union_all(
        materialize(
            split_by_keys(
                rows.filter(batch_id == i),
                keys.filter(batch_id == i),
                on,
                KEYS_PER_FILTER,
            )[0]
        )
        for i in range(num_batches)
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Uses a broadcast Bloom filter of bounded size. Matching is null-safe, and both sides must have the
    same key types.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = f"pmod({key_hash} >> {6 * _BITS_PER_KEY}, {min(key_count // 4 + 1, _MAX_FILTER_WORDS)})"
    bit_mask = " | ".join(
        f"(1L << int(({key_hash} >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
    )
    bloom_df = broadcast(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    might_contain = expr(f"{word_index} = _word AND (~_bits & ({bit_mask})) = 0")
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def name_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    normalize: Callable[[str], Column] = plain,
) -> DataFrame:
    """Left-join a lookup table on one or more normalized names, by default ignoring case and accents.

    Spaces are significant, nulls never match, and multiple matches produce one row each.
    """
    return rows.join(
        lookup_df,
        [
            normalize(left_col) == normalize(right_col)
            for left_col, right_col in on.items()
        ],
        "left",
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Avoids a window, which would process each group in one task."""
    return spread_join(df, df.groupBy(*by).agg(*agg_exprs), by, nulls_match=True)


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, on: Mapping[str, str]
) -> list[str]:
    """Return each side's keys as a SQL list cast to common types, since ints and longs hash differently."""
    common_dtypes = left.selectExpr(*on).union(right.selectExpr(*on.values())).dtypes
    return [
        ", ".join(
            f"CAST({key} AS {dtype})" for key, (_, dtype) in zip(keys, common_dtypes)
        )
        for keys in (on.keys(), on.values())
    ]
