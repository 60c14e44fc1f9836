"""Set and graph analysis of each site's rules, based on the points they cover."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    min_by,
    struct,
    when,
    zeroifnull,
)

from meterbook.operators.graph import (
    connected_components,
    compute_node_heights,
    find_nearest_origins,
)
from meterbook.operators.joins import spread_join
from meterbook.operators.sets import (
    group_identical_sets,
    find_nested_sets,
    find_similar_sets,
)
from meterbook.plans.entities import (
    SITE_POINT_KEY,
    SITE_RULE_KEY,
    get_distinct_links,
    point_rows,
)
from meterbook.sources.scratch import materialize

FAILED_VERIFICATION = 2

_RULE_COLUMN_RENAMES = {
    "scope": "site_id",
    "set_id": "rule_id",
    "set_a": "rule_a",
    "set_b": "rule_b",
}


def _to_set_members(df: DataFrame) -> DataFrame:
    return df.toDF("scope", "set_id", "item")


def _to_graph_memberships(rule_points: DataFrame) -> DataFrame:
    """Convert links to graph memberships, where rules are nodes connected by shared points."""
    rule_key = struct(*SITE_RULE_KEY).alias("node")
    point_key = struct(*SITE_POINT_KEY).alias("tie")
    return materialize(get_distinct_links(rule_points).select(rule_key, point_key))


def identical_rules(rule_points: DataFrame) -> DataFrame:
    """Return rules that cover exactly the same points as another rule at the same site."""
    return (
        group_identical_sets(_to_set_members(get_distinct_links(rule_points)))
        .filter("copies > 1")
        .select("scope", "set_id", "first_id", "copies", "size")
        .toDF(*SITE_RULE_KEY, "first_rule_id", "group_size", "point_count")
    )


def overlapping_rules(
    rule_points: DataFrame, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return same-site rule pairs whose point sets have a Jaccard similarity of at least ``min_similarity``."""
    a_in_b = expr("shared = size_a")
    b_in_a = expr("shared = size_b")
    overlap_kind = (
        when(a_in_b & b_in_a, "equal").when(a_in_b, "a_in_b").when(b_in_a, "b_in_a")
    )
    size_renames = {
        "size_a": "points_a",
        "size_b": "points_b",
        "shared": "shared_points",
    }
    return (
        find_similar_sets(
            _to_set_members(get_distinct_links(rule_points)), min_similarity
        )
        .withColumn("overlap_kind", overlap_kind.otherwise("partial"))
        .withColumnsRenamed({**_RULE_COLUMN_RENAMES, **size_renames})
    )


def find_rules_with_similar_equipment(
    rule_points: DataFrame, points: DataFrame, min_similarity: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return same-site rule pairs that meter similar sets of equipment, regardless of which points they use."""
    point_equipment = point_rows(points, "equipment_id").dropna().distinct()
    rule_equipment = (
        spread_join(get_distinct_links(rule_points), point_equipment, SITE_POINT_KEY)
        .drop("tag_id")
        .distinct()
    )
    pairs = find_similar_sets(_to_set_members(rule_equipment), min_similarity)
    return pairs.select("scope", "set_a", "set_b", "similarity").withColumnsRenamed(
        _RULE_COLUMN_RENAMES
    )


def rule_nesting_levels(rule_points: DataFrame) -> DataFrame:
    """Return each rule's contained rule count, parent and level in the hierarchy of totals and subtotals."""
    sets, subset_pairs = find_nested_sets(
        _to_set_members(get_distinct_links(rule_points))
    )
    group_key = ["scope", "first_id"]

    group_sizes = sets.filter("set_id = first_id").selectExpr(
        "scope", "set_id AS set_a", "copies"
    )
    contained_counts = (
        spread_join(subset_pairs, group_sizes, ["scope", "set_a"])
        .groupBy("scope", col("set_b").alias("first_id"))
        .agg(F.sum("copies").alias("contained_rules"))
    )
    parents = subset_pairs.groupBy("scope", col("set_a").alias("first_id")).agg(
        min_by("set_b", struct("size_b", "set_b")).alias("parent_rule_id")
    )
    edges = subset_pairs.selectExpr(
        "struct(scope, set_b AS first_id) AS parent",
        "struct(scope, set_a AS first_id) AS child",
    )
    levels = compute_node_heights(edges).select(
        "node.*", col("height").alias("nesting_level")
    )
    hierarchy = contained_counts.join(levels, group_key).join(
        parents, group_key, "full"
    )
    return spread_join(sets, hierarchy, group_key, "left").select(
        col("scope").alias("site_id"),
        col("set_id").alias("rule_id"),
        col("size").alias("point_count"),
        zeroifnull("contained_rules").alias("contained_rules"),
        "parent_rule_id",
        zeroifnull("nesting_level").alias("nesting_level"),
    )


def rule_clusters(rule_points: DataFrame) -> DataFrame:
    """Assign each rule to its connected component, where rules are connected by shared points."""
    memberships = _to_graph_memberships(rule_points)
    clustered = materialize(
        spread_join(
            memberships, connected_components(memberships), ["node"], "left"
        ).select(
            "node.*",
            "tie.tag_id",
            coalesce("component", "node")["rule_id"].alias("cluster"),
        )
    )
    cluster_key = ["site_id", "cluster"]
    cluster_stats = clustered.groupBy(*cluster_key).agg(
        F.min("rule_id").alias("cluster_id"),
        count_distinct("rule_id").alias("cluster_rules"),
        count_distinct("tag_id").alias("cluster_points"),
    )
    return spread_join(
        clustered.drop("tag_id").distinct(), cluster_stats, cluster_key
    ).drop("cluster")


def fault_review_order(rule_points: DataFrame, points: DataFrame) -> DataFrame:
    """Return each rule's distance, in shared-point hops, from the nearest point that failed verification."""
    memberships = _to_graph_memberships(rule_points)
    failed_points = point_rows(
        points.filter(col("verify_status") == FAILED_VERIFICATION)
    ).distinct()
    origins = failed_points.select(
        struct(*SITE_POINT_KEY).alias("tie"), col("tag_id").alias("origin")
    )
    return (
        memberships.select("node")
        .distinct()
        .join(find_nearest_origins(memberships, origins), "node", "left")
        .select("node.*", "hops", col("origin").alias("nearest_failed_point"))
    )
