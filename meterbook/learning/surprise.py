"""Rank a day's changes by anomaly score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    lit,
    log2,
    struct,
    zeroifnull,
)

from meterbook.layout import AUDIT_KEY
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import add_row_numbers
from meterbook.sources.scratch import materialize

# Feature name -> (context column, outcome column). Each feature scores the outcome's rarity given the context.
FREQUENCY_FEATURES = {
    "field_at_site": ("source_site", "subject"),
    "account_at_site": ("source_site", "updater"),
    "field_for_account": ("updater", "subject"),
}


def rank_unusual_changes(history: DataFrame, day: date | None) -> DataFrame:
    """Rank the changes in the snapshots of ``day`` by surprisal, using earlier days as the baseline.

    Frequencies count one edit per run, rule, subject and account, so that a single edit to a large
    rule does not skew the baseline. A change's subject is its field, falling back to its change type.

    Returns:
        The rank as ``place``, followed by the day's change history columns, the ``surprise`` in bits
        summed over all features, and the top contributing feature as ``broken_habit``.
    """
    changes_df = materialize(history).withColumn(
        "subject", coalesce("field", "change_type")
    )
    change_date = col("snapshot_ts").cast("date")
    target_date = lit(day).cast("date")
    target_df = changes_df.filter(change_date == target_date)
    key_cols = ["source_site", "subject", "updater"]
    baseline_df = materialize(
        changes_df.filter(change_date < target_date)
        .groupBy(*key_cols)
        .agg(count_distinct("snapshot_ts", "aggregation_name").alias("edits"))
    )

    scores_df = target_df.select(*key_cols).distinct()
    for name, (context_col, outcome_col) in FREQUENCY_FEATURES.items():
        for group_cols, count_col in (
            ([context_col], "in_setting"),
            ([context_col, outcome_col], "alike"),
        ):
            counts_df = baseline_df.groupBy(*group_cols).agg(
                F.sum("edits").alias(count_col)
            )
            scores_df = spread_join(
                scores_df, counts_df, group_cols, "left", nulls_match=True
            )
        # Apply additive smoothing (pseudo-count 0.5) so that unseen outcomes get a nonzero probability.
        probability = (zeroifnull("alike") + 0.5) / (zeroifnull("in_setting") + 1)
        scores_df = scores_df.withColumn(name, -log2(probability)).drop(
            "in_setting", "alike"
        )
    top_feature = greatest(
        *[
            struct(col(name).alias("bits"), lit(name).alias("name"))
            for name in FREQUENCY_FEATURES
        ]
    )
    surprisal = sum(map(col, FREQUENCY_FEATURES)).alias("surprise")
    scores_df = materialize(
        scores_df.select(
            *key_cols, surprisal, top_feature["name"].alias("broken_habit")
        )
    )

    order_by = [
        desc("surprise"),
        "source_site",
        "snapshot_ts",
        *AUDIT_KEY,
        "subject",
        "updater",
        "update_time",
    ]
    ranked_df = add_row_numbers(
        spread_join(target_df, scores_df, key_cols, nulls_match=True), order_by, "place"
    )
    return ranked_df.select("place", *history.columns, "surprise", "broken_habit")
