"""Suggest points that are likely missing from a rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
)

from meterbook.functions.text import blank_to_null, plain, plain_label
from meterbook.operators.joins import spread_join, tiled_join
from meterbook.operators.ranking import top_n_per_group
from meterbook.plans.entities import (
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_links,
    point_rows,
)
from meterbook.sources.scratch import materialize

# Pseudo-count given to the parent group's rate when smoothing a subgroup's rate.
_PRIOR_WEIGHT = 2

_MACHINE_KEY = ("site_id", "machine")


def suggest_rule_points(
    rules: DataFrame,
    rule_points: DataFrame,
    points: DataFrame,
    equipment: DataFrame,
    per_rule: int = 5,
    min_score: float = 0.3,
) -> DataFrame:
    """Return each rule's top-scoring unlinked points on the machines that it already meters.

    A point's kind combines its medium, name tokens and equipment type. Each kind on a machine that a
    rule meters is one observation: the rule either includes that kind or does not. The score is the
    inclusion rate among similar rules across all sites: those with the same business code, smoothed
    toward the rate for all rules with the same medium when observations are few.

    Returns:
        site_id, rule_id, place, tag_id, tag_name, equipment_id, a score from 0 to 1, and the number
        of supporting observations as similar_cases.
    """
    links_df = materialize(get_distinct_links(rule_points))
    kinds_df = materialize(_with_point_kinds(points, equipment))
    labeled_df = materialize(
        spread_join(
            _label_candidate_kinds(links_df, kinds_df),
            _get_rule_families(rules),
            SITE_RULE_KEY,
        )
    )

    def smoothed_rate(group: str, prior: Column) -> Column:
        return (col(f"{group}_taken") + _PRIOR_WEIGHT * prior) / (
            col(f"{group}_cases") + _PRIOR_WEIGHT
        )

    scored_df = labeled_df
    for group in ("medium", "figure"):
        counts_df = labeled_df.groupBy(group, "kind").agg(
            count_if("is_taken").alias(f"{group}_taken"),
            count("*").alias(f"{group}_cases"),
        )
        scored_df = spread_join(scored_df, counts_df, [group, "kind"], nulls_match=True)
    scored_df = scored_df.withColumn(
        "score", smoothed_rate("figure", smoothed_rate("medium", lit(0)))
    )

    # Unlinked points with the same machine and kind tie on score, so at most per_rule of them can be returned.
    join_keys = [*_MACHINE_KEY, "kind"]
    unlinked_df = kinds_df.join(
        rule_points.select(*SITE_POINT_KEY).distinct(), SITE_POINT_KEY, "left_anti"
    )
    top_unlinked_df = top_n_per_group(
        unlinked_df, join_keys, ["tag_id"], per_rule, "place"
    ).drop("place")

    candidates_df = spread_join(
        scored_df.filter(col("score") >= min_score), top_unlinked_df, join_keys
    )
    suggestions_df = top_n_per_group(
        candidates_df, SITE_RULE_KEY, [desc("score"), "tag_id"], per_rule, "place"
    )
    return suggestions_df.selectExpr(
        *SITE_RULE_KEY,
        "place",
        "tag_id",
        "tag_name",
        "equipment_id",
        "score",
        "medium_cases AS similar_cases",
    )


def _with_point_kinds(points: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return each point with its ``machine`` and ``kind``.

    Point names are prefixed with the machine name, so a point without equipment is grouped with points
    that share its prefix. The kind includes all name tokens except those in the equipment name.
    """
    attribute_cols = [
        "equipment_id",
        "tag_name",
        "business_attribute",
        "general_attribute",
    ]
    deduped_df = (
        point_rows(points, *attribute_cols)
        .groupBy(*SITE_POINT_KEY)
        .agg(F.max(struct(*attribute_cols)).alias("point"))
        .select(*SITE_POINT_KEY, "point.*")
        .withColumn("stem", blank_to_null(regexp_extract("tag_name", "(?s)^(.*_)", 1)))
    )
    prefix_lookup_df = deduped_df.groupBy("site_id", "stem").agg(
        F.min("equipment_id").alias("likely_id")
    )
    imputed_df = spread_join(
        deduped_df, prefix_lookup_df, ["site_id", "stem"], "left"
    ).withColumn("id", coalesce("equipment_id", "likely_id"))
    machines_df = equipment.groupBy("site_id", "id").agg(
        *[F.max(name).alias(name) for name in ("equipment_name", "equipment_type")]
    )

    machine = coalesce(
        col("id").cast("string"), "stem", concat(lit("point "), "tag_id")
    )
    words = array_except(_words("tag_name"), _words("equipment_name")).alias("words")
    kind = to_json(
        struct(
            plain_label("business_attribute").alias("medium"),
            "general_attribute",
            words,
            "equipment_type",
        )
    )
    joined_df = spread_join(imputed_df, machines_df, ["site_id", "id"], "left")
    return joined_df.select(
        *SITE_POINT_KEY,
        "tag_name",
        "equipment_id",
        machine.alias("machine"),
        kind.alias("kind"),
    )


def _words(col_name: str) -> Column:
    return regexp_extract_all(plain(coalesce(col_name, lit(""))), lit(r"\p{L}+"), 0)


def _get_rule_families(rules: DataFrame) -> DataFrame:
    """Return each rule's medium and business code (``figure``); a rule without a code forms its own group."""
    fallback_key = concat_ws("/", *SITE_RULE_KEY)
    return (
        rules.withColumnRenamed("id", "rule_id")
        .groupBy(*SITE_RULE_KEY)
        .agg(
            F.max(plain_label("business_attribute")).alias("medium"),
            coalesce(F.max(blank_to_null("business_code")), fallback_key).alias(
                "figure"
            ),
        )
    )


def _label_candidate_kinds(links_df: DataFrame, kinds_df: DataFrame) -> DataFrame:
    """List the point kinds on each machine that a rule meters, flagging those it includes with ``is_taken``."""
    linked_df = (
        spread_join(links_df, kinds_df, SITE_POINT_KEY)
        .select(*SITE_RULE_KEY, "machine", "kind")
        .distinct()
    )
    rule_machines_df = linked_df.drop("kind").distinct()
    candidates_df = tiled_join(
        rule_machines_df,
        kinds_df.select(*_MACHINE_KEY, "kind").distinct(),
        _MACHINE_KEY,
    )
    return candidates_df.join(
        linked_df.withColumn("is_taken", lit(True)), linked_df.columns, "left"
    )
