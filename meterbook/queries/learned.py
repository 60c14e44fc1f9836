"""Machine learning queries: classification, clustering, recommendation and anomaly ranking."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.learning import edit_risk, media, profiles, suggestions, surprise
from meterbook.plans.archive import list_snapshot_times
from meterbook.plans.changelog import change_history
from meterbook.sources.folder import ParquetSource


def point_medium_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing medium values with a classifier trained on point names."""
    return media.classify_media(ParquetSource(spark, data_dir).table("points"))


def equipment_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equipment by its mix of media and report each item's distance from its cluster."""
    return profiles.cluster_equipment_profiles(
        ParquetSource(spark, data_dir).table("points")
    )


def rule_edit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's predicted probability of an edit before the latest run, with the actual outcome."""
    return edit_risk.predict_rule_edit_risk(ParquetSource(spark, data_dir).archive())


def rule_point_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unlinked points for each rule, based on similar rules across all sites."""
    tables = ParquetSource(spark, data_dir).tables(
        "rules", "rule_points", "points", "equipment"
    )
    return suggestions.suggest_rule_points(**tables)


def unusual_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest day's changes by how anomalous they are for their site, field and updater."""
    archive_df = ParquetSource(spark, data_dir).archive()
    latest_ts = max(list_snapshot_times(archive_df), default=None)
    return surprise.rank_unusual_changes(
        change_history(archive_df), latest_ts and latest_ts.date()
    )
