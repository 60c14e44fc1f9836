"""Data quality checks and approximate statistics for the archive, to run before relying on its changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last,
    lit,
    percentile_approx,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from meterbook.functions.literals import literal_array
from meterbook.layout import AUDIT_KEY
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.diff import MAX_GATHERED_ROWS
from meterbook.operators.joins import split_by_keys
from meterbook.operators.packing import pack_strings
from meterbook.operators.profile import (
    find_duplicate_keys,
    find_frequent_values,
    get_string_columns,
)
from meterbook.operators.ranking import top_n_per_group
from meterbook.plans.archive import (
    LINK_KEY,
    POINT_KEY,
    RULE_KEY,
    select_keyed_rows,
    list_snapshot_times,
)
from meterbook.plans.changelog import AUDIT_DIFF_CONFIG
from meterbook.sources.scratch import materialize, materialize_in_small_tasks

PREVIEW_COLUMNS = ("aggregation_name", "tag_id", "tag_name", "service_code")
DOMINANT_VALUE_COLUMNS = (
    "aggregation_code",
    "interface_code",
    "device_name",
    "updater",
)

# Columns that can cause duplicate audit keys, mapped to the aliases of their distinct counts.
_DUPLICATE_CAUSE_COUNTS = {
    "source_site": "site_count",
    "aggregation_code": "rule_count",
    "service_code": "service_count",
}

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def preview(snapshot: DataFrame, rows_per_site: int = 3) -> DataFrame:
    """Return a deterministic sample of rows for each site in a snapshot."""
    projected = snapshot.select("source_site", *PREVIEW_COLUMNS)
    sort_order = [asc_nulls_last(name) for name in PREVIEW_COLUMNS]
    top_rows = top_n_per_group(
        projected, ["source_site"], sort_order, rows_per_site, "preview_no"
    )
    return top_rows.select("source_site", "preview_no", *PREVIEW_COLUMNS)


def find_duplicate_audit_keys(archive: DataFrame) -> DataFrame:
    """Find audit keys duplicated within a snapshot, with counts of the sites, rules and services involved.

    Counting key hashes first filters out most unique keys. Rows from different sites, rules or services
    are already known to be distinct, so only the remaining rows are compared in full.
    """
    key_cols = ["snapshot_ts", *AUDIT_KEY]
    group_cols = [*key_cols, *_DUPLICATE_CAUSE_COUNTS]
    key_hash = xxhash64(*key_cols)
    normalized = replace_blanks_with_null(AUDIT_DIFF_CONFIG.normalize_keys(archive))

    def split_by_hash(df: DataFrame, hashes: DataFrame) -> list[DataFrame]:
        parts = split_by_keys(
            df.withColumn("_hash", key_hash), hashes, ["_hash"], hashes.count()
        )
        return [part.drop("_hash") for part in parts]

    def aggregate_by_key(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.sum("count").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            *[
                count_distinct(cause).cast("long").alias(name)
                for cause, name in _DUPLICATE_CAUSE_COUNTS.items()
            ],
        )

    dup_hashes = materialize_in_small_tasks(
        find_duplicate_keys(normalized.withColumn("_hash", key_hash), ["_hash"])
    )
    candidates, _ = split_by_hash(normalized.select(*group_cols), dup_hashes)
    groups = materialize_in_small_tasks(candidates.groupBy(*group_cols).count())
    extras = _count_extra_variants(
        normalized, groups.filter("count > 1"), group_cols
    ).withColumn("count", lit(0))
    variant_counts = groups.withColumn("variants", lit(1)).unionByName(extras)
    # Three distinct counts expand each row 4x and shuffle twice. Only hot keys need to be distributed that way.
    hot_rows, regular_rows = split_by_hash(
        variant_counts, dup_hashes.filter(col("row_count") > MAX_GATHERED_ROWS)
    )
    regular_totals = aggregate_by_key(
        regular_rows, lambda cause: size(collect_set(cause))
    )
    return regular_totals.union(aggregate_by_key(hot_rows, F.count_distinct)).filter(
        "row_count > 1"
    )


def _count_extra_variants(
    df: DataFrame, duplicate_groups: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the distinct rows beyond the first in each of ``duplicate_groups``, omitting groups with none."""
    duplicate_rows, _ = split_by_keys(
        df, duplicate_groups, group_cols, duplicate_groups.count()
    )
    string_cols = get_string_columns(df, exempt=group_cols)
    distinct_rows = (
        duplicate_rows.select("*", *pack_strings(string_cols))
        .drop(*string_cols)
        .distinct()
    )
    extra_variants = distinct_rows.groupBy(*group_cols).agg(
        (count("*") - 1).alias("variants")
    )
    return materialize_in_small_tasks(extra_variants.filter("variants > 0"))


def compute_key_overlap(archive: DataFrame) -> DataFrame:
    """Count the shared, removed and added audit keys for every pair of snapshots.

    To avoid pairwise joins, each key's presence is delta-encoded: +1 where it appears and -1 where it
    disappears, so the cumulative sum gives its presence. A 2D prefix sum of the products of those
    deltas, over both time axes, then counts the keys present in both snapshots.
    """
    timestamps = list_snapshot_times(archive)
    timeline = literal_array(timestamps, "timestamp_ntz")
    patterns = (
        AUDIT_DIFF_CONFIG.normalize_keys(archive.select("snapshot_ts", *AUDIT_KEY))
        .groupBy(*AUDIT_KEY)
        .agg(
            sort_array(collect_set(array_position(timeline, col("snapshot_ts")))).alias(
                "seen"
            )
        )
        .groupBy("seen")
        .count()
    )
    next_indices = transform("seen", lambda index: index + 1)
    edges = explode(
        concat(array_except("seen", next_indices), array_except(next_indices, "seen"))
    )
    sign = "if(array_contains(seen, old) = array_contains(seen, new), 1, -1)"
    products = (
        patterns.withColumn("old", edges)
        .withColumn("new", edges)
        .selectExpr("old", "new", f"{sign} * count")
    )
    all_indices = explode(literal_array(range(1, len(timestamps) + 1), "bigint"))
    grid = (
        archive.sparkSession.range(1, len(timestamps) + 1)
        .toDF("old")
        .withColumn("new", all_indices)
    )

    def lookup_timestamp(side: str) -> Column:
        return try_element_at(timeline, col(side).cast("int")).alias(f"{side}_ts")

    def count_exclusive_keys(side: str) -> Column:
        total_keys = F.max(when(col("old") == col("new"), col("keys"))).over(
            Window.partitionBy(side)
        )
        return (total_keys - col("keys")).alias(f"{side}_only_keys")

    return (
        grid.withColumn("keys", lit(0))
        .union(products)
        .groupBy("old", "new")
        .agg(F.sum("keys").alias("keys"))
        .withColumn(
            "keys", F.sum("keys").over(Window.partitionBy("new").orderBy("old"))
        )
        .withColumn(
            "keys", F.sum("keys").over(Window.partitionBy("old").orderBy("new"))
        )
        .select(
            lookup_timestamp("old"),
            lookup_timestamp("new"),
            col("keys").alias("shared_keys"),
            count_exclusive_keys("old"),
            count_exclusive_keys("new"),
        )
        .filter("old_ts < new_ts")
    )


def build_volume_alerts(archive: DataFrame, tolerance_percent: int = 20) -> DataFrame:
    """Compare each site's row count in every snapshot with its previous non-zero count."""
    group_cols = ["snapshot_ts", "source_site"]
    counts = materialize(
        archive.groupBy(*group_cols).agg(count("*").alias("row_count"))
    )
    all_timestamps = explode(
        literal_array(list_snapshot_times(counts), "timestamp_ntz")
    )
    expected = (
        counts.select("source_site")
        .distinct()
        .withColumn("snapshot_ts", all_timestamps)
    )
    site_window = Window.partitionBy("source_site").orderBy("snapshot_ts")
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = col("row_count")
    previous_count = col("previous_rows")
    status = (
        when(row_count == 0, "missing")
        .when(previous_count.isNull(), "first")
        .when(100 * row_count < (100 - tolerance_percent) * previous_count, "shrunk")
        .when(100 * row_count > (100 + tolerance_percent) * previous_count, "grown")
        .otherwise("ok")
    )
    return (
        expected.join(counts, group_cols, "left")
        .withColumn(
            "previous_rows", last(row_count, ignorenulls=True).over(preceding_window)
        )
        .fillna(0, subset="row_count")
        .withColumn("status", status)
    )


def approx_asset_counts(archive: DataFrame) -> DataFrame:
    """Estimate distinct points, rules and links per snapshot and site, with subtotals and a grand total.

    One scan of the archive builds HyperLogLog sketches per snapshot and site; the totals merge those sketches.
    """
    asset_keys = {
        "approx_points": POINT_KEY,
        "approx_rules": RULE_KEY,
        "approx_links": LINK_KEY,
    }

    def build_sketch(key_cols: Sequence[str]) -> Column:
        has_complete_key = expr(" AND ".join(f"{name} != ''" for name in key_cols))
        return hll_sketch_agg(when(has_complete_key, xxhash64(*key_cols)), _SKETCH_BITS)

    counts = (
        archive.groupBy("snapshot_ts", "source_site")
        .agg(
            count("*").alias("rows"),
            *[
                build_sketch(key_cols).alias(name)
                for name, key_cols in asset_keys.items()
            ],
        )
        .cube("snapshot_ts", "source_site")
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in asset_keys
            ],
        )
    )
    if archive.isEmpty():
        # cube() emits no grand total row for empty input.
        return create_literal_df(
            archive.sparkSession, [(None, None, 0, 0, 0, 0)], counts.schema
        )
    return counts


def approx_rule_size_quantiles(
    archive: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the ledger row count per rule for each snapshot."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        select_keyed_rows(archive, RULE_KEY)
        .groupBy("snapshot_ts", *RULE_KEY)
        .count()
        .groupBy("snapshot_ts")
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("rule_count"),
            F.max("count").alias("max_size"),
            percentile_approx("count", quantiles, accuracy=10_000).alias("approx_size"),
        )
        .select(
            "snapshot_ts",
            "rule_count",
            "max_size",
            inline(arrays_zip("pct", "approx_size")),
        )
        .select("snapshot_ts", "pct", "rule_count", "max_size", "approx_size")
    )


def find_dominant_values(
    archive: DataFrame,
    columns: Sequence[str] = DOMINANT_VALUE_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the rules, interfaces, data sources and accounts that appear in a large share of the rows."""
    frequent_values = find_frequent_values(
        replace_blanks_with_null(archive.select(*columns)), columns, min_share
    )
    return frequent_values.withColumnRenamed("value_rows", "approx_rows")
