"""Key-based table diff: added rows, removed rows and changed fields.

Most ledger keys do not change from one day to the next, so the diff runs in two passes:

1. Aggregate rows to counts and a hash per key. This shuffles only the keys, and partially aggregates
   hot keys within each task. Keys that match on both sides are dropped; a change is missed only in
   the event of a 64-bit hash collision.
2. Fetch the rows of the remaining keys and compare them value by value. A small key set is fetched
   with a join. For a large one, most rows are selected by Bloom filters alone, so modified rows are
   shuffled only once, and added and removed rows are not shuffled at all.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    size,
    stack,
    to_json,
    when,
    xxhash64,
)

from meterbook.errors import DuplicateKeyError
from meterbook.functions.changes import row_hash, side_hashes_match
from meterbook.functions.literals import literal_array
from meterbook.functions.names import column, quoted
from meterbook.operators.bounded import broadcast_if_small
from meterbook.operators.casting import replace_blanks_with_null, cast_columns_to_string
from meterbook.operators.joins import (
    MIN_FILTERED_KEYS,
    find_skewed_keys,
    prefilter_by_keys,
    split_by_keys,
    spread_join,
)
from meterbook.operators.packing import pack_strings, unpack_strings
from meterbook.operators.profile import find_duplicate_keys
from meterbook.operators.projection import require_columns, select_unique_columns
from meterbook.operators.unions import union_all, union_mixed_types
from meterbook.operators.value_sets import compare_gathered, compare_scattered
from meterbook.sources.scratch import materialize, materialize_in_small_tasks

IS_NEW = "_is_new"
ROW_COUNT_FIELD = "_row_count"

# Maximum rows per key to process in a single task. Keys with more rows are treated as hot keys.
MAX_GATHERED_ROWS = 1000

_VERSION = "_version"
_DIGEST = "_digest"
_IS_REPEATED = "greatest(_old_rows, _new_rows) > 1"
_IS_SHARED = "least(_old_rows, _new_rows) > 0"
_IS_HOT = f"_old_rows + _new_rows > {MAX_GATHERED_ROWS}"


class DuplicateKeyPolicy(Enum):
    """How to handle a key that is duplicated on either side."""

    FAIL = "fail"
    SET_ASIDE = "set_aside"
    VALUE_SETS = "value_sets"


@dataclass(frozen=True)
class DiffConfig:
    """Configuration for matching and comparing two tables.

    Attributes:
        keys: The columns that identify a row.
        null_key: Placeholder for nulls in key columns. If unset, null keys match each other and stay null.
        blank_is_null: Whether to treat empty strings as null, in both keys and values.
        carry: Columns copied from the new side onto each changed field. For a duplicate key, the row
            with the greatest values, compared in this column order, is used.
        repeated_keys: Whether to fail on duplicate keys, exclude them, or compare their sets of distinct values.
    """

    keys: tuple[str, ...]
    null_key: str | None = None
    blank_is_null: bool = False
    carry: tuple[str, ...] = ()
    repeated_keys: DuplicateKeyPolicy = DuplicateKeyPolicy.FAIL

    def normalize_keys(self, df: DataFrame) -> DataFrame:
        """Normalize the key columns for matching by applying ``blank_is_null`` and ``null_key``."""
        require_columns(df, self.keys, "the compared table")
        df = self.normalize_values(
            df, keep=[name for name in df.columns if name not in self.keys]
        )
        return (
            df
            if self.null_key is None
            else fill_null_keys(df, self.keys, self.null_key)
        )

    def normalize_values(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply ``blank_is_null`` to all columns except those in ``keep``."""
        return replace_blanks_with_null(df, keep) if self.blank_is_null else df


class KeyCounts(NamedTuple):
    """How many keys are looked at closely, stand on several rows, and changed on very many rows."""

    touched: int
    repeated: int
    hot: int


def fill_null_keys(df: DataFrame, keys: Sequence[str], fill_value: str) -> DataFrame:
    """Cast the key columns to string and replace nulls with ``fill_value``, so that null keys match."""
    string_keys_df = cast_columns_to_string(
        df, keep=[name for name in df.columns if name not in keys]
    )
    return string_keys_df.withColumns(
        {key: coalesce(column(key), lit(fill_value)) for key in keys}
    )


def find_unmatched_rows(
    rows: DataFrame, other: DataFrame, rules: DiffConfig
) -> DataFrame:
    """Return the rows whose key is missing from ``other``, with key columns first and duplicates preserved.

    Pass (new, old) for added rows and (old, new) for removed rows. The unmatched keys are computed
    first and used as a prefilter, so few other wide rows are shuffled.
    """
    left_keys, right_keys = (
        select_unique_columns(rules.normalize_keys(df), rules.keys).distinct()
        for df in (rows, other)
    )
    unmatched_keys = materialize(
        spread_join(left_keys, right_keys, rules.keys, "left_anti", nulls_match=True)
    )
    candidate_rows = prefilter_by_keys(
        rules.normalize_keys(rows), unmatched_keys, rules.keys, unmatched_keys.count()
    )
    unmatched_rows = spread_join(
        candidate_rows, unmatched_keys, rules.keys, "left_semi", nulls_match=True
    )
    return rules.normalize_values(
        select_unique_columns(unmatched_rows, [*rules.keys, *rows.columns])
    )


def matched_rows(old: DataFrame, new: DataFrame, rules: DiffConfig) -> DataFrame:
    """Join the old and new rows on the key, prefixing non-key columns with ``old_`` and ``new_``.

    Keys that are duplicated on either side have no one-to-one match and are excluded.
    """

    def prepare_side(df: DataFrame, prefix: str) -> DataFrame:
        rows = rules.normalize_values(rules.normalize_keys(df))
        unique_rows = spread_join(
            rows,
            find_duplicate_keys(rows, rules.keys),
            rules.keys,
            "left_anti",
            nulls_match=True,
        )
        prefixed_cols = [
            f"{quoted(c)} AS {quoted(prefix + c)}"
            for c in df.columns
            if c not in rules.keys
        ]
        return unique_rows.selectExpr(*map(quoted, rules.keys), *prefixed_cols)

    return spread_join(
        prepare_side(old, "old_"),
        prepare_side(new, "new_"),
        rules.keys,
        nulls_match=True,
    )


@dataclass(frozen=True)
class DiffResult:
    """The result of a diff. Its DataFrames are derived from the materialized rows of the changed keys.

    Attributes:
        touched_rows: Rows of changed keys, each with its key's row count on both sides. For an added or
            removed row, the count for its own side may be null.
        ordinary_rows: For large diffs only, the rows of most changed keys that exist on both sides and are neither
            hot nor excluded. Disjoint from ``touched_rows``, and may include a few rows of unchanged keys.
        identity: The columns that identify a row's comparison and key.
        fields: The compared columns, in the new side's order.
    """

    touched_rows: DataFrame
    ordinary_rows: DataFrame | None
    rules: DiffConfig
    identity: list[str]
    fields: list[str]
    old_columns: list[str]
    new_columns: list[str]
    key_counts: KeyCounts

    def added(self) -> DataFrame:
        """Return the full new rows whose key is missing from the old side, with key columns first."""
        return select_unique_columns(
            self._compared_rows("_old_rows = 0"), [*self.identity, *self.new_columns]
        )

    def removed(self) -> DataFrame:
        """Return the full old rows whose key is missing from the new side, with key columns first."""
        return select_unique_columns(
            self._compared_rows("_new_rows = 0"), [*self.identity, *self.old_columns]
        )

    def set_aside(self) -> DataFrame:
        """Return the rows excluded by ``DuplicateKeyPolicy.SET_ASIDE``, with a leading ``side`` column."""
        excluded_rows = self.touched_rows.filter(_excluded_key_condition(self.rules))
        labeled_rows = excluded_rows.withColumn(
            "side", when(col(IS_NEW), "new").otherwise("old")
        )
        return select_unique_columns(
            labeled_rows, ["side", *self.identity, *self.new_columns, *self.old_columns]
        )

    def modified(self) -> DataFrame:
        """Return one row per changed field of a matched key: field, old_value, new_value and the ``carry`` columns.

        For a duplicate key, multiple distinct values are formatted as a JSON array, and a change in row count is
        reported as the field ``_row_count``. A ``carry`` column missing from the new side is an empty string.
        """
        regular_rows = self._compared_rows(f"{_IS_SHARED} AND NOT {_IS_HOT}").drop(
            "_old_rows", "_new_rows"
        )
        if is_large := self.ordinary_rows is not None:
            regular_rows = regular_rows.unionByName(self.ordinary_rows)
        diffs = compare_gathered(
            self._value_rows(regular_rows, self.fields, by_range=is_large),
            count_rows=True,
        )
        if self.key_counts.hot:
            side_row_count = expr(f"if({IS_NEW}, _new_rows, _old_rows)")
            hot_key_rows = self._compared_rows(
                f"{_IS_SHARED} AND {_IS_HOT}"
            ).withColumn(ROW_COUNT_FIELD, side_row_count)
            hot_key_diffs = compare_scattered(
                self._value_rows(hot_key_rows, [*self.fields, ROW_COUNT_FIELD])
            )
            diffs = diffs.unionByName(hot_key_diffs)
        carry_cols = [
            (col("signature")[name] if name in self.new_columns else lit("")).alias(
                name
            )
            for name in self.rules.carry
        ]
        formatted_diffs = diffs.select(
            "key.*",
            get(self._field_names(), "position").alias("field"),
            _format_value_set("old_values").alias("old_value"),
            _format_value_set("new_values").alias("new_value"),
            *carry_cols,
        )
        return (
            materialize_in_small_tasks(formatted_diffs) if is_large else formatted_diffs
        )

    def field_position(self) -> Column:
        """Return a sort key that orders a key's changes by column position, with the row count last."""
        return array_position(self._field_names(), col("field"))

    def _field_names(self) -> Column:
        return literal_array([*self.fields, ROW_COUNT_FIELD])

    def _compared_rows(self, condition: str) -> DataFrame:
        return self.touched_rows.filter(
            f"{condition} AND NOT {_excluded_key_condition(self.rules)}"
        )

    def _value_rows(
        self, shared: DataFrame, fields: Sequence[str], *, by_range: bool = False
    ) -> DataFrame:
        """Reshape the rows of matched keys into the input schema of the value set comparisons.

        With ``by_range``, rows are packed and range-partitioned by key, which co-locates similar rows. This
        costs a sampling pass, but moves far fewer bytes than the downstream shuffle it replaces.
        """
        carry_cols = [name for name in self.rules.carry if name in self.new_columns]
        rows = shared.selectExpr(
            f"struct({_column_list_sql(self.identity)}) AS _key",
            f"struct({_column_list_sql(carry_cols)}) AS _signature",
            IS_NEW,
            *map(quoted, fields),
        )
        string_df = cast_columns_to_string(rows, keep=["_key", "_signature", IS_NEW])
        values = expr(f"CAST(array({_column_list_sql(fields)}) AS array<string>)")
        if by_range:
            string_df = string_df.select(
                "_key", "_signature", IS_NEW, *pack_strings(fields)
            ).repartitionByRange("_key")
            values = unpack_strings(len(fields))
        return string_df.select("_key", IS_NEW, values, "_signature").toDF(
            "key", "is_new", "values", "signature"
        )


def compare_tables(
    old: DataFrame, new: DataFrame, rules: DiffConfig, scope: Sequence[str] = ()
) -> DiffResult:
    """Compare two tables, separately for each value of the ``scope`` columns.

    The schemas may differ: only common columns are compared, as strings if their types differ.
    """
    require_columns(old, [*scope, *rules.keys], "the old table")
    require_columns(new, [*scope, *rules.keys], "the new table")
    combined_df = union_mixed_types(
        [new.withColumn(IS_NEW, lit(True)), old.withColumn(IS_NEW, lit(False))]
    )
    unmatched_cols = set(old.columns) ^ set(new.columns)
    result = compare_sides(combined_df, rules, scope, ignore=sorted(unmatched_cols))
    return replace(result, old_columns=old.columns, new_columns=new.columns)


def compare_sides(
    combined_df: DataFrame,
    rules: DiffConfig,
    scope: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> DiffResult:
    """Like :func:`compare_tables`, for a single DataFrame whose boolean ``IS_NEW`` column marks each row's side.

    Columns in ``ignore`` are kept in added and removed rows, but never count as modified.
    """
    identity = [*scope, *rules.keys]
    columns = [name for name in combined_df.columns if name != IS_NEW]
    fields = [name for name in columns if name not in {*identity, *ignore}]
    rows = rules.normalize_keys(combined_df)

    keys, counts = _find_changed_keys(
        [rows.withColumn(_DIGEST, row_hash(fields))], identity, rules
    )
    return DiffResult(
        *_materialize_changed_rows(rows, keys, identity, rules, counts),
        rules,
        identity,
        fields,
        columns,
        columns,
        counts,
    )


def compare_versions(
    history: DataFrame, pairs: DataFrame, rules: DiffConfig, version: str, baseline: str
) -> DiffResult:
    """Compare multiple pairs of table versions in one job.

    Args:
        history: The rows of all versions, identified by the ``version`` column.
        pairs: One row per comparison, giving its new ``version`` and its old ``baseline``. Any other
            column must also exist in ``history`` and restricts that comparison to rows with the same value.
    """
    scope = [name for name in pairs.columns if name not in (version, baseline)]
    identity = [*pairs.columns, *rules.keys]
    columns = history.columns
    fields = [name for name in columns if name not in identity]
    rows = rules.normalize_keys(history).withColumnRenamed(version, _VERSION)
    unpivot_sides = stack(lit(2), version, lit(True), baseline, lit(False)).alias(
        _VERSION, IS_NEW
    )

    unpivoted_pairs = pairs.select("*", unpivot_sides)
    pair_lookup = broadcast_if_small(unpivoted_pairs)
    version_cols = [*scope, _VERSION]
    hashes = select_unique_columns(
        rows.withColumn(_DIGEST, row_hash(fields)),
        [*version_cols, *rules.keys, _DIGEST],
    )
    hash_dfs = [hashes]
    if pair_lookup is not unpivoted_pairs:
        # A row can belong to several comparisons, so shuffle it before the join replicates it for each one.
        hash_dfs = _repartition_by_key(
            spread_join(hashes, pair_lookup, version_cols, "left_semi"),
            [*scope, *rules.keys],
        )
    keys, counts = _find_changed_keys(
        [spread_join(df, pair_lookup, version_cols) for df in hash_dfs], identity, rules
    )
    if pair_lookup is unpivoted_pairs or counts.touched < MIN_FILTERED_KEYS:
        # Prefilter here, because no other filter runs before a join that may shuffle the rows.
        key_cols = [*version_cols, *rules.keys]
        filter_keys = keys.select("*", unpivot_sides).withColumns(
            {c: column(c).cast(rows.schema[c].dataType) for c in key_cols}
        )
        rows, _ = split_by_keys(rows, filter_keys, key_cols, 2 * counts.touched)
    changed_dfs = _materialize_changed_rows(
        spread_join(rows, pair_lookup, version_cols), keys, identity, rules, counts
    )
    return DiffResult(*changed_dfs, rules, identity, fields, columns, columns, counts)


def _repartition_by_key(rows: DataFrame, key: Sequence[str]) -> list[DataFrame]:
    """Repartition by key. Skewed keys would overload a task, so their rows form a second, unshuffled DataFrame."""
    key_cols = [column(name) for name in key]
    if skewed_hashes := find_skewed_keys(rows, xxhash64(*key_cols)):
        is_skewed = xxhash64(*key_cols).isin(skewed_hashes)
        return [rows.filter(~is_skewed).repartition(*key_cols), rows.filter(is_skewed)]
    return [rows.repartition(*key_cols)]


def _find_changed_keys(
    hash_dfs: Sequence[DataFrame], identity: Sequence[str], rules: DiffConfig
) -> tuple[DataFrame, KeyCounts]:
    """Find the keys that are changed or excluded (``_is_touched``) or hot, with their row counts on both sides.

    ``hash_dfs`` contain the row hashes and must have disjoint keys.
    """
    is_new, observation = col(IS_NEW), Observation()
    agg_exprs = (
        count_if(~is_new).alias("_old_rows"),
        count_if(is_new).alias("_new_rows"),
        side_hashes_match(col(_DIGEST), is_new).alias("_is_same"),
    )
    key_stats = union_all(
        df.groupBy(*map(quoted, identity)).agg(*agg_exprs) for df in hash_dfs
    )
    is_touched = f"NOT _is_same OR {_excluded_key_condition(rules)}"
    observed_df = key_stats.observe(
        observation,
        expr(f"count_if({is_touched}) AS touched"),
        expr(f"count_if({_IS_REPEATED}) AS repeated"),
        expr(f"count_if({_IS_HOT} AND {_IS_SHARED} AND NOT _is_same) AS hot"),
    )
    flagged_df = observed_df.withColumn("_is_touched", expr(is_touched)).drop(
        "_is_same"
    )
    keys = materialize_in_small_tasks(flagged_df.filter(f"_is_touched OR {_IS_HOT}"))
    counts = KeyCounts(**observation.get)
    if counts.repeated and rules.repeated_keys is DuplicateKeyPolicy.FAIL:
        raise DuplicateKeyError(
            f"{counts.repeated} values of ({', '.join(rules.keys)}) stand on several rows"
        )
    return keys, counts


def _materialize_changed_rows(
    combined_df: DataFrame,
    keys: DataFrame,
    identity: Sequence[str],
    rules: DiffConfig,
    counts: KeyCounts,
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``touched_rows`` and ``ordinary_rows`` for :class:`DiffResult`, shuffling few rows in large diffs."""
    touched_keys = keys.filter("_is_touched").drop("_is_touched")
    if counts.touched < MIN_FILTERED_KEYS:
        touched_rows = spread_join(
            combined_df, touched_keys, identity, nulls_match=True
        )
        ordinary_rows = None
    else:
        candidate_rows = materialize_in_small_tasks(
            prefilter_by_keys(combined_df, touched_keys, identity, counts.touched)
        )
        special_keys = keys.filter(
            f"NOT {_IS_SHARED} OR {_IS_HOT} OR {_excluded_key_condition(rules)}"
        )
        special_rows, remaining_rows = split_by_keys(
            candidate_rows, special_keys, identity, special_keys.count()
        )
        touched_rows = _with_row_counts(special_rows, touched_keys, identity, rules)
        ordinary_rows = rules.normalize_values(remaining_rows, identity)
    return (
        rules.normalize_values(materialize_in_small_tasks(touched_rows), identity),
        ordinary_rows,
    )


def _with_row_counts(
    rows: DataFrame, keys: DataFrame, identity: Sequence[str], rules: DiffConfig
) -> DataFrame:
    """Join rows to the row counts in ``keys``, without shuffling most added and removed rows.

    Only the key columns are shuffled to find the keys that are neither added nor removed. A row rejected by
    a Bloom filter of those keys is definitely added or removed, and its side determines which.
    """
    one_sided_keys = keys.filter(
        f"NOT {_IS_SHARED} AND NOT {_excluded_key_condition(rules)}"
    )
    remaining_keys = spread_join(
        select_unique_columns(rows, identity),
        one_sided_keys,
        identity,
        "left_anti",
        nulls_match=True,
    )
    filter_keys = materialize_in_small_tasks(remaining_keys.distinct())
    key_count = filter_keys.count()
    candidate_rows, one_sided_rows = split_by_keys(
        rows, filter_keys, identity, key_count
    )
    candidate_keys, _ = split_by_keys(keys, filter_keys, identity, key_count)
    zero_counts = {
        "_old_rows": when(col(IS_NEW), 0),
        "_new_rows": when(~col(IS_NEW), 0),
    }
    return spread_join(
        candidate_rows, candidate_keys, identity, nulls_match=True
    ).unionByName(one_sided_rows.withColumns(zero_counts))


def _excluded_key_condition(rules: DiffConfig) -> str:
    return (
        _IS_REPEATED if rules.repeated_keys is DuplicateKeyPolicy.SET_ASIDE else "false"
    )


def _format_value_set(values_col: str) -> Column:
    """Return the only value of a single-element set, or otherwise the whole set as a JSON array."""
    return when(size(values_col) == 1, get(values_col, 0)).otherwise(
        to_json(values_col)
    )


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
