"""Field-level diff of old and new rows for keys that may have many rows.

Both functions take rows of (key, is_new, values, signature), where ``values`` is an array with one
string per field. They return one row for each key and field whose sets of distinct values differ:
(key, signature, position, old_values, new_values). Both sets are sorted with nulls first, and the
signature is the maximum over the key's new rows. Rows are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterbook.operators.joins import spread_join
from meterbook.sources.scratch import materialize


def compare_gathered(rows: DataFrame, *, count_rows: bool = False) -> DataFrame:
    """Diff keys known to have few rows by collecting each key's rows into an array in a single shuffle.

    Keys present on only one side produce no output. With ``count_rows``, the old and new row counts
    are also compared, as an extra trailing field.
    """
    collected_rows = col("rows")

    def has_multiple_values(position: Column) -> Column:
        first_value = collected_rows[0]["values"][position]
        return exists(
            collected_rows, lambda row: ~row["values"][position].eqNullSafe(first_value)
        )

    def build_value_sets(position: Column) -> Column:
        def distinct_values(is_new: bool) -> Column:
            side_rows = F.filter(collected_rows, lambda row: row["is_new"] == is_new)
            return sort_array(
                array_distinct(
                    transform(side_rows, lambda row: row["values"][position])
                )
            )

        value_sets = distinct_values(False).alias("old_values"), distinct_values(
            True
        ).alias("new_values")
        return struct(position.alias("position"), *value_sets)

    num_fields = size(collected_rows[0]["values"])
    fields = transform(
        F.filter(
            transform(collected_rows[0]["values"], lambda _, position: position),
            has_multiple_values,
        ),
        build_value_sets,
    )
    if count_rows:
        count_values = [
            expr(f"array(string({side}_rows)) AS {side}_values")
            for side in ("old", "new")
        ]
        fields = concat(
            fields, array(struct(num_fields.alias("position"), *count_values))
        )
    row_counts = count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias(
        "new_rows"
    )
    # collect_list falls back to sort-based aggregation, where a leading hash avoids most struct comparisons.
    return (
        rows.groupBy(xxhash64("key"), "key")
        .agg(
            collect_list(struct("is_new", "values")).alias("rows"),
            _new_signature(),
            *row_counts,
        )
        .filter("least(old_rows, new_rows) > 0")
        .select("key", "signature", inline(fields))
        .filter("old_values != new_values")
    )


def compare_scattered(rows: DataFrame) -> DataFrame:
    """Diff keys with any number of rows by distributing each key's values across all tasks.

    Values are only collected into arrays for fields known to differ, where the output requires them.
    """
    field_keys = ["key", "position"]
    values_df = materialize(
        rows.select("key", "is_new", posexplode("values").alias("position", "value"))
        .groupBy(*field_keys, "value")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
    changed_fields_df = (
        values_df.filter("in_old != in_new").select(*field_keys).distinct()
    )

    def collect_values(flag_col: str) -> Column:
        # collect_list skips nulls, so wrap each value in a struct to preserve them.
        return sort_array(collect_list(when(col(flag_col), struct("value")))["value"])

    value_sets_df = (
        spread_join(values_df, changed_fields_df, field_keys, "left_semi")
        .groupBy(*field_keys)
        .agg(
            collect_values("in_old").alias("old_values"),
            collect_values("in_new").alias("new_values"),
        )
    )
    return rows.groupBy("key").agg(_new_signature()).join(value_sets_df, "key")


def _new_signature() -> Column:
    return F.max(when(col("is_new"), col("signature"))).alias("signature")
