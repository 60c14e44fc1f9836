"""Set equality, similarity and containment joins that avoid collecting sets or self-joining on every item.

Sets are represented as distinct rows of (scope, set_id, item). Sets are only compared within the same
scope.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from meterbook.operators.joins import (
    TILE_ROWS,
    fan_out_join,
    spread_join,
    tiled_join,
    with_group_aggregates,
)
from meterbook.operators.ranking import ceil_share, add_row_numbers
from meterbook.operators.unions import union_all
from meterbook.sources.scratch import materialize


def group_identical_sets(members_df: DataFrame) -> DataFrame:
    """Group identical sets, returning (scope, set_id, size, first_id, copies) for each set.

    ``first_id`` is the lowest ID among the ``copies`` sets with the same items. Candidates are matched by size
    and digest, then verified item by item. Sets with a hash collision are regrouped using a new seed.
    """
    return _group_identical_sets(materialize(members_df))


def _item_digest(seed: int) -> Column:
    return bit_xor(xxhash64(lit(seed), "item"))


def _group_identical_sets(members_df: DataFrame) -> DataFrame:
    set_keys, verified_dfs = ["scope", "set_id"], []
    for seed in count():
        sets_df = members_df.groupBy(*set_keys).agg(
            F.count("*").alias("size"), _item_digest(seed).alias("digest")
        )
        candidates_df = materialize(
            with_group_aggregates(
                sets_df, ["scope", "size", "digest"], F.min("set_id").alias("first_id")
            )
        )
        candidate_items_df = spread_join(
            members_df, candidates_df.filter("set_id != first_id"), set_keys
        )
        unmatched_df = spread_join(
            candidate_items_df,
            members_df.withColumnRenamed("set_id", "first_id"),
            ["scope", "first_id", "item"],
            "left_anti",
        )
        collisions_df = materialize(unmatched_df.select(*set_keys).distinct())
        if collisions_df.isEmpty():
            break
        verified_dfs.append(
            spread_join(candidates_df, collisions_df, set_keys, "left_anti")
        )
        members_df = materialize(
            spread_join(members_df, collisions_df, set_keys, "left_semi")
        )
    grouped_df = with_group_aggregates(
        union_all([candidates_df, *verified_dfs]),
        ["scope", "first_id"],
        F.count("*").alias("copies"),
    )
    return grouped_df.select("scope", "set_id", "size", "first_id", "copies")


def find_similar_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find every pair of sets whose Jaccard similarity is at least ``threshold``.

    Deduplicates identical sets, then applies prefix filtering: with items ordered by ascending frequency,
    two similar sets must share an item in their prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection"), so a frequent item alone generates no candidate pairs.

    Returns:
        A DataFrame of (scope, set_a, set_b, size_a, size_b, shared, similarity) with set_a < set_b.
    """
    sets_df, items_df = _deduplicate_sets(members_df)
    ranked_df = materialize(
        add_row_numbers(items_df, ["holders", "item"], "place", by=["scope", "set_id"])
    )
    # Two sets meet the threshold if and only if their overlap is at least this fraction of their summed sizes.
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = ceil_share("size_a + size_b", overlap_ratio)

    def select_prefix(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        """Select the items ranked early enough in their set to be the first match of a sufficient overlap."""
        remaining_df = ranked_df.withColumn("rest", expr("size - place + 1"))
        prefix_df = remaining_df.filter(
            col("rest") >= ceil_share("size", min_overlap_ratio)
        )
        return prefix_df.selectExpr(
            "scope",
            "item",
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"rest AS rest_{side}",
        )

    smaller_df = select_prefix("a", 2 * overlap_ratio)
    larger_df = select_prefix("b", threshold)
    candidates_df = (
        _choose_pair_join(items_df, "holders")(smaller_df, larger_df, ["scope", "item"])
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(least("rest_a", "rest_b") >= min_overlap)
        .select("scope", "set_a", "set_b", "size_a", "size_b")
        .distinct()
    )
    similar_df = _with_intersection_size(candidates_df, items_df).filter(
        col("shared") >= min_overlap
    )
    identical_df = sets_df.filter("set_id = first_id AND copies > 1").selectExpr(
        "scope",
        "set_id AS set_a",
        "set_id AS set_b",
        "size AS size_a",
        "size AS size_b",
        "size AS shared",
    )
    pairs_df = _expand_to_identical_sets(similar_df.unionByName(identical_df), sets_df)
    return pairs_df.withColumn(
        "similarity", expr("shared / (size_a + size_b - shared)")
    )


def find_nested_sets(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find all pairs in which one set is a proper subset of the other.

    A superset must contain the subset's rarest item, so only sets containing that item are candidates.

    Returns:
        The sets as returned by :func:`group_identical_sets`, and rows of (scope, set_a, set_b, size_b)
        where a is a proper subset of b. In these pairs, identical sets are represented by their ``first_id``.
    """
    sets_df, items_df = _deduplicate_sets(members_df)
    rarest_df = items_df.groupBy(
        "scope", col("set_id").alias("set_a"), col("size").alias("size_a")
    ).agg(min_by("item", struct("holders", "item")).alias("item"))
    index_df = items_df.selectExpr("scope", "item", "set_id AS set_b", "size AS size_b")
    candidates_df = _choose_pair_join(items_df, "holders")(
        rarest_df, index_df, ["scope", "item"]
    ).filter("size_a < size_b")
    subsets_df = _with_intersection_size(candidates_df.drop("item"), items_df).filter(
        "shared = size_a"
    )
    return sets_df, materialize(subsets_df.select("scope", "set_a", "set_b", "size_b"))


def _deduplicate_sets(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all sets, and the items of each distinct set with its size and the item's frequency (``holders``)."""
    members_df = materialize(members_df)
    sets_df = materialize(_group_identical_sets(members_df))
    canonical_df = sets_df.filter("set_id = first_id").select("scope", "set_id", "size")
    items_df = spread_join(members_df, canonical_df, ["scope", "set_id"])
    item_counts_df = with_group_aggregates(
        items_df, ["scope", "item"], F.count("*").alias("holders")
    )
    return sets_df, materialize(item_counts_df)


def _with_intersection_size(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size by looking up the smaller set's items in the other."""
    shared_items_df = items_df.filter("holders > 1").select("scope", "set_id", "item")
    a_items_df = fan_out_join(
        shared_items_df.toDF("scope", "set_a", "item"),
        materialize(candidates_df),
        ["scope", "set_a"],
    )
    intersection_df = spread_join(
        a_items_df,
        shared_items_df.toDF("scope", "set_b", "item"),
        ["scope", "set_b", "item"],
    )
    return intersection_df.groupBy(*candidates_df.columns).agg(
        F.count("*").alias("shared")
    )


def _choose_pair_join(
    df: DataFrame, group_size_col: str
) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame]:
    """Choose the join for pairing rows within groups: tiled if any group exceeds ``TILE_ROWS`` rows."""
    return (
        spread_join
        if df.filter(col(group_size_col) > TILE_ROWS).isEmpty()
        else tiled_join
    )


def _expand_to_identical_sets(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets into pairs of all sets identical to them, with the lower ID first."""
    join_func = _choose_pair_join(sets_df, "copies")
    id_mapping_df = sets_df.select("scope", "first_id", "set_id")
    for side in "ab":
        pairs_df = join_func(
            pairs_df,
            id_mapping_df.toDF("scope", f"set_{side}", f"id_{side}"),
            ["scope", f"set_{side}"],
        )

    def select_by_lower_id(col_if_a: str, col_if_b: str) -> Column:
        return when(col("id_a") < col("id_b"), col(col_if_a)).otherwise(col(col_if_b))

    return pairs_df.filter("set_a != set_b OR id_a < id_b").select(
        "scope",
        least("id_a", "id_b").alias("set_a"),
        greatest("id_a", "id_b").alias("set_b"),
        select_by_lower_id("size_a", "size_b").alias("size_a"),
        select_by_lower_id("size_b", "size_a").alias("size_b"),
        "shared",
    )
