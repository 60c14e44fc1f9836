"""Streaming jobs that run until all available data in the source directory is processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs.importing import import_archive
from meterbook.jobs.warehouse import Warehouse
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS
from meterbook.schemas import ARCHIVE_SCHEMA, RULE_POINTS_SCHEMA, RULES_SCHEMA
from meterbook.sources.folder import ParquetSource
from meterbook.streaming.alerts import VerificationAlertStream
from meterbook.streaming.changelog import ChangelogStream
from meterbook.streaming.ledger import LedgerStream
from meterbook.streaming.rules import (
    EditActivityStream,
    EditorSessionStream,
    RuleStateStream,
)

# Process a backlog in bounded micro-batches so that an interruption loses little progress.
# The alert stream needs complete snapshots, so it does not use this limit.
FILES_PER_BATCH = 10_000


def incremental_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive's new snapshots and write a changelog for each one."""
    warehouse = Warehouse.at(spark, output_dir)
    import_archive(ParquetSource(spark, data_dir).archive(), warehouse)
    stream = ChangelogStream(warehouse)
    return stream.catch_up(stream.arrivals())


def stream_calc_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build calculation ledger rows by joining streamed rule-point links to the static tables."""
    source = ParquetSource(spark, data_dir)
    static_tables = source.tables(
        *[name for name in CALC_LEDGER_INPUTS if name != "rule_points"]
    )
    links_df = source.stream("rule_points", RULE_POINTS_SCHEMA, FILES_PER_BATCH)
    return LedgerStream(Warehouse.at(spark, output_dir), static_tables).catch_up(
        links_df
    )


def stream_rule_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each rule's latest state from snapshot rows that may arrive out of order."""
    snapshots_df = ParquetSource(spark, data_dir).stream(
        "ledger_snapshots", ARCHIVE_SCHEMA, FILES_PER_BATCH
    )
    return RuleStateStream(Warehouse.at(spark, output_dir)).catch_up(snapshots_df)


def stream_edit_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule edits per site and hourly window from streamed snapshot rows."""
    snapshots_df = ParquetSource(spark, data_dir).stream(
        "ledger_snapshots", ARCHIVE_SCHEMA, FILES_PER_BATCH
    )
    return EditActivityStream(Warehouse.at(spark, output_dir)).catch_up(snapshots_df)


def stream_editor_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize streamed rule updates by site and account."""
    rules_df = ParquetSource(spark, data_dir).stream(
        "rules", RULES_SCHEMA, FILES_PER_BATCH
    )
    return EditorSessionStream(Warehouse.at(spark, output_dir)).catch_up(rules_df)


def stream_verification_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a point used by a rule loses its verified status."""
    snapshots_df = ParquetSource(spark, data_dir).stream(
        "ledger_snapshots", ARCHIVE_SCHEMA
    )
    return VerificationAlertStream(Warehouse.at(spark, output_dir)).catch_up(
        snapshots_df
    )
