"""Human-readable changelog reports: three delimited sections with display headers, plus notices."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, try_element_at

from meterbook.functions.literals import literal_map
from meterbook.functions.names import quoted
from meterbook.layout import (
    ADDED,
    COLUMN_NAMES,
    DISPLAY_HEADERS,
    EMPTY_NOTICES,
    MISSING_SITE_NOTICE,
    MODIFIED,
    REMOVED,
    SECTION_NAMES,
    STALE_SITE_NOTICE,
)
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.diff import DiffResult
from meterbook.operators.packing import shuffle_packed
from meterbook.operators.ranking import sort_with_salt
from meterbook.operators.unions import union_all
from meterbook.schemas import build_string_schema
from meterbook.sources import filesystem
from meterbook.sources.delimited import (
    read_headers,
    read_delimited_with_labels,
    with_display_headers,
    write_lines,
)
from meterbook.sources.snapshots import Manifest

logger = logging.getLogger(__name__)


def apply_display_names(
    lines_df: DataFrame, headers: Mapping[str, str], fields: Mapping[str, str]
) -> DataFrame:
    """Rename columns using ``headers`` and map the values of the ``field`` column to display names using ``fields``."""
    display_name = coalesce(try_element_at(literal_map(fields), "field"), "field")
    return with_display_headers(lines_df.withColumn("field", display_name), headers)


def build_report_sections(
    diff: DiffResult,
    entries_df: DataFrame,
    headers: Mapping[str, str] = DISPLAY_HEADERS,
) -> dict[str, DataFrame]:
    """Build the sorted report section for each change type. The added and removed sections contain full rows.

    Args:
        entries_df: Stored changelog entries for ``diff``, reused to avoid recomputing the field comparison.
    """
    key_cols = [quoted(name) for name in diff.identity]
    modified_df = entries_df.filter(col("change_type") == MODIFIED).orderBy(
        *key_cols, diff.field_position()
    )

    def sort_by_key(full_rows_df: DataFrame) -> DataFrame:
        return shuffle_packed(
            full_rows_df, diff.identity, lambda df: sort_with_salt(df, key_cols)
        )

    return {
        MODIFIED: apply_display_names(modified_df, headers, fields=headers),
        ADDED: with_display_headers(sort_by_key(diff.added()), headers),
        REMOVED: with_display_headers(sort_by_key(diff.removed()), headers),
    }


def get_section_path(spark: SparkSession, report_dir: str, change_type: str) -> str:
    """Return the path of the report section for a change type."""
    return f"{report_dir}/{filesystem.encode_name_for_jvm(spark, SECTION_NAMES[change_type])}"


def finalize_report(
    spark: SparkSession,
    report_dir: str,
    counts: Mapping[str, int],
    manifests: Iterable[Manifest],
) -> None:
    """Write a placeholder notice for each empty section and log the row count per section.

    Sites that were unreadable in the compared snapshots are listed under ``unreadable_sites``, so that
    stale data is not mistaken for no changes, or missing data for a mass deletion.
    """
    for change_type in SECTION_NAMES:
        if not counts[change_type]:
            write_lines(
                spark,
                get_section_path(spark, report_dir, change_type),
                [[DISPLAY_HEADERS["notice"]], [EMPTY_NOTICES[change_type]]],
            )
    unreadable_sites = [
        (
            manifest.snapshot_ts,
            name,
            (
                MISSING_SITE_NOTICE
                if name in manifest.missing_sites
                else STALE_SITE_NOTICE
            ),
        )
        for manifest in manifests
        for name in manifest.notes.get("unreadable_sites", [])
    ]
    if unreadable_sites:
        logger.warning(
            "these sites could not be read: %s",
            ", ".join(f"{name} at {ts}" for ts, name, _ in unreadable_sites),
        )
        header = [
            "snapshot_ts",
            DISPLAY_HEADERS["source_site"],
            DISPLAY_HEADERS["notice"],
        ]
        write_lines(
            spark, f"{report_dir}/unreadable_sites", [header, *unreadable_sites]
        )
    logger.info(
        "%d rows added, %d rows removed, %d fields modified",
        counts[ADDED],
        counts[REMOVED],
        counts[MODIFIED],
    )


def read_reports(spark: SparkSession, report_dirs: Mapping[datetime, str]) -> DataFrame:
    """Read the snapshots' reports using internal column names, prepending ``snapshot_ts`` and ``section_name``."""
    label_schema = "snapshot_ts timestamp_ntz, section_name string"
    labels_by_path = {
        get_section_path(spark, report_dir, change_type): (ts, name)
        for ts, report_dir in report_dirs.items()
        for change_type, name in SECTION_NAMES.items()
    }
    labels_by_header = defaultdict(dict)
    for path, (header,) in read_headers(spark, list(labels_by_path)).items():
        labels_by_header[header][path] = labels_by_path[path]
    empty_df = create_literal_df(
        spark, [], f"{label_schema}, {build_string_schema(DISPLAY_HEADERS)}"
    )
    section_dfs = [
        read_delimited_with_labels(spark, labels, label_schema, header)
        for header, labels in labels_by_header.items()
    ]
    return union_all(
        [
            empty_df,
            *[
                with_display_headers(section_df, COLUMN_NAMES)
                for section_df in section_dfs
            ],
        ]
    )
