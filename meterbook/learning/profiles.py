"""Cluster equipment by the distribution of its metered media."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from meterbook.functions.text import plain_label
from meterbook.operators.joins import spread_join, with_group_aggregates
from meterbook.operators.ranking import add_row_numbers
from meterbook.plans.entities import SITE_EQUIPMENT_KEY
from meterbook.sources.scratch import materialize


def cluster_equipment_profiles(
    points: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster equipment with k-means, using each medium's share of its points as features.

    Returns:
        site_id, equipment_id, point_rows, cluster_no, and the exact squared_distance over all media
        from the equipment's profile to its cluster centroid.
    """
    medium = plain_label("business_attribute").alias("medium")
    counts_df = materialize(
        points.dropna(subset="equipment_id")
        .groupBy(*SITE_EQUIPMENT_KEY, medium)
        .count()
    )
    counts_df = counts_df.dropna(subset="medium")
    clustered_df = materialize(_assign_clusters(counts_df, num_clusters, seed))
    shares_df = spread_join(counts_df, clustered_df, SITE_EQUIPMENT_KEY).withColumn(
        "share", expr("count / point_rows")
    )

    # Each profile's shares sum to 1, so the sum of shares in a cluster equals the cluster size.
    totals_df = shares_df.groupBy("cluster_no", "medium").agg(
        F.sum("share").alias("total")
    )
    centroids_df = with_group_aggregates(
        totals_df,
        ["cluster_no"],
        F.sum("total").alias("machines"),
        expr("sum(total * total) / pow(sum(total), 2) AS mean_norm"),
    ).withColumn("mean", expr("total / machines"))

    # |p - m|^2 = sum(p * (p - 2m)) + |m|^2, so the sum only needs the profile's nonzero entries.
    squared_distance = expr(
        "greatest(sum(share * (share - 2 * mean)) + max(mean_norm), 0)"
    )
    return (
        spread_join(shares_df, materialize(centroids_df), ["cluster_no", "medium"])
        .groupBy(*SITE_EQUIPMENT_KEY, "point_rows", "cluster_no")
        .agg(squared_distance.alias("squared_distance"))
    )


def _assign_clusters(counts_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means with one dimension per medium. Vectors are sparse, so rare media add little overhead."""
    media_df = add_row_numbers(
        counts_df.select("medium").distinct(), ["medium"], "number"
    )
    entries = array_sort(
        collect_list(struct(expr("int(number - 1) AS dimension"), "count"))
    )
    shares = transform("entries.count", lambda count: count / col("point_rows"))
    features_df = materialize(
        spread_join(counts_df, media_df, ["medium"])
        .groupBy(*SITE_EQUIPMENT_KEY)
        .agg(F.sum("count").alias("point_rows"), entries.alias("entries"))
        .withColumn(
            "features",
            _sparse_vector(media_df.count(), col("entries.dimension"), shares),
        )
        .drop("entries")
    )

    if features_df.isEmpty():
        result_df = features_df.withColumn("cluster_no", lit(0))
    else:
        result_df = (
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no")
            .fit(features_df)
            .transform(features_df)
        )
    return result_df.select(*SITE_EQUIPMENT_KEY, "point_rows", "cluster_no")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in function for it."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
