"""Mix sources to target weights by systematic sampling, using only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from meterbook.llm.rows import deduplicate_by_key, unwrap_rows, wrap_rows
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import sort_with_salt
from meterbook.sources.scratch import materialize

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MIX_SIZE_RATIO = 1.5
MAX_COPIES = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(18, 12)"
_OFFSET_RESOLUTION = 10**9


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources_df = docs.select("source").distinct().withColumn("one", lit(1))
    ranked_df = _with_exclusive_prefix_sum(
        sources_df,
        "one",
        [],
        [col("source").cast("string").cast("binary").asc_nulls_last()],
    )
    return ranked_df.select(
        "source",
        get(lit([*map(float, cycle)]), col("before") % len(cycle)).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    mix_size: float = MIX_SIZE_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``mix_size`` times the total word count is allocated to sources by weight. Each source is
    capped at ``max_copies`` times its own word count, and the excess is redistributed to the others. All
    documents in a source have the same expected number of copies. These are summed cumulatively from a
    random per-source offset, and a document is sampled once for each integer its interval crosses.
    Documents are sorted by size, so a source deviates from its target by less than its longest document.

    A null source is treated like any other, and a null text has zero words. Sources with no words or no
    positive weight are not sampled. Duplicate rows are each eligible for sampling. The result is
    deterministic for the same rows and seed.

    Args:
        weights: Rows of (source, weight). Multiple weights for the same source are summed.

    Returns:
        (doc_id, source, text_hash, size, source_size, target, copies) for each row, with sizes in words.
    """
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(_WORD_PATTERN)), lit(0)
    ).cast("long")
    doc_sizes_df = materialize(
        docs.select(
            *[column.alias(name) for name, column in _document_key_columns().items()],
            word_count.alias("size")
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted_sources_df = materialize(
        spread_join(
            source_sizes_df, source_weights_df, ["source"], "left", nulls_match=True
        )
    )

    sampling_rates_df = _with_word_targets(
        weighted_sources_df, mix_size, max_copies
    ).withColumns(
        {
            "expected": coalesce(try_divide("target", "source_size"), lit(0)).cast(
                _DECIMAL_TYPE
            ),
            "offset": (
                pmod(xxhash64(lit(seed), "source"), _OFFSET_RESOLUTION)
                / _OFFSET_RESOLUTION
            ).cast(_DECIMAL_TYPE),
        }
    )
    doc_rates_df = spread_join(
        doc_sizes_df, sampling_rates_df, ["source"], nulls_match=True
    )
    sort_keys = ["size", xxhash64(lit(seed), "doc_id"), "doc_id", "text_hash"]
    num_copies = expr("int(floor(offset + before + expected) - floor(offset + before))")
    cumulative_df = _with_exclusive_prefix_sum(
        doc_rates_df, "expected", ["source"], sort_keys
    )
    return cumulative_df.select(
        *doc_sizes_df.columns, "source_size", "target", num_copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mix_size: float = MIX_SIZE_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Sample and replicate rows according to :func:`plan_mix`, numbering the copies from 1 in ``copy``.

    Rows with the same id, source and text are treated as duplicates and share one sequence of copy numbers.
    """
    key_columns = _document_key_columns()
    plan_df = plan_mix(docs, weights, mix_size, max_copies, seed).filter("copies > 0")
    copy_counts_df = plan_df.groupBy(to_json(struct(*key_columns)).alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    # A single string key lets the join reuse the aggregation's partitioning, so documents are shuffled only once.
    join_key = to_json(
        struct(*[column.alias(name) for name, column in key_columns.items()])
    )
    sampled_df = deduplicate_by_key(wrap_rows(docs, key=join_key)).join(
        copy_counts_df, "key"
    )
    exploded_df = sampled_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return unwrap_rows(exploded_df, copy=col("copy"))


def _document_key_columns() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "text_hash": xxhash64("text"),
    }


def _with_word_targets(
    sources_df: DataFrame, mix_size: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no more sources reach their cap."""
    word_cap = col("source_size") * float(max_copies)
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = isnotnull("weight") & (allocation >= word_cap)
        total_words, capped_words, uncapped_weight, num_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = when(isnotnull("weight"), least(allocation, word_cap)).otherwise(
                0.0
            )
            return sources_df.select("source", "source_size", target.alias("target"))
        allocation = (
            (mix_size * total_words - (capped_words or 0))
            * col("weight")
            / uncapped_weight
        )
        prev_num_capped = num_capped


def _with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows in each group.

    Rows are range-partitioned so that a group need not fit in one task. Only the per-partition totals
    of a group are shuffled to a single task.
    """
    partitioned_df = materialize(
        sort_with_salt(df, [*group_by, *order_by]).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("range")
    ) - col("total")
    totals_df = partitioned_df.groupBy(*group_by, "range").agg(
        F.sum(value_col).alias("total")
    )
    offsets_df = totals_df.select(*group_by, "range", partition_offset.alias("carried"))

    local_window = (
        Window.partitionBy(*group_by, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumn(
        "before", F.sum(value_col).over(local_window) - col(value_col)
    )
    prefix_sum = col("before") + col("carried").cast(
        local_sums_df.schema["before"].dataType
    )
    return (
        spread_join(local_sums_df, offsets_df, [*group_by, "range"], nulls_match=True)
        .withColumn("before", prefix_sum)
        .drop("carried")
    )
