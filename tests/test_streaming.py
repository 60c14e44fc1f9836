"""Tests that streaming results match the batch SQL regardless of micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterbook.jobs.audit import AuditSettings
from meterbook.jobs.importing import import_archive
from meterbook.plans.archive import filter_snapshots
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS
from meterbook.queries import streams_sql
from meterbook.schemas import ARCHIVE_SCHEMA, RULE_POINTS_SCHEMA, RULES_SCHEMA
from meterbook.sources.folder import ParquetSource, read_parquet_stream
from meterbook.streaming import alerts
from meterbook.streaming.changelog import ChangelogStream
from meterbook.streaming.ledger import LedgerStream
from meterbook.streaming.rules import (
    EditActivityStream,
    EditorSessionStream,
    RuleStateStream,
)
from meterbook.streaming.state import SegmentedState
from tests.comparing import assert_matches_sql, read_csv_rows, rows
from tests.made_up import (
    SNAPSHOT_TIMES,
    make_arrow_table,
    generate_messy_tables,
    table,
    write_tables,
)

TABLES = generate_messy_tables(seed=3)
STREAM_SCHEMAS = {
    "ledger_snapshots": ARCHIVE_SCHEMA,
    "rule_points": RULE_POINTS_SCHEMA,
    "rules": RULES_SCHEMA,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes records to a new file in the landing directory and returns that directory's stream."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def land_records(table_name, records):
        pq.write_table(
            make_arrow_table(table_name, records),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return read_parquet_stream(spark, str(landing_dir), STREAM_SCHEMAS[table_name])

    return land_records


def split_into_shuffled_batches(table_name):
    shuffled = random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
    return [shuffled[start::3] for start in range(3)]


def fail_before_checkpoint_commit(job, stream_df, monkeypatch):
    """Fail a micro-batch after all its writes but before the checkpoint commit, so it is replayed on restart."""
    process_batch = job.absorb

    def process_batch_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "absorb", process_batch_and_fail)
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("stream", "name", "statement"),
    [
        (RuleStateStream, "ledger_snapshots", streams_sql.STREAM_RULE_UPSERT),
        (EditActivityStream, "ledger_snapshots", streams_sql.STREAM_EDIT_ACTIVITY),
        (EditorSessionStream, "rules", streams_sql.STREAM_EDITOR_SESSIONS),
    ],
    ids=["rule states", "edit activity", "editor sessions"],
)
def test_result_is_independent_of_order_batching_and_replays(
    warehouse, land, data_dir, monkeypatch, stream, name, statement
):
    first, second, third = split_into_shuffled_batches(name)
    stream(warehouse).catch_up(land(name, first))
    fail_before_checkpoint_commit(stream(warehouse), land(name, second), monkeypatch)
    assert_matches_sql(
        stream(warehouse).catch_up(land(name, third)), statement, data_dir
    )


def test_late_update_merges_two_sessions(warehouse, land):
    def land_updates(*minutes):
        times = [datetime(2025, 1, 1) + timedelta(minutes=minute) for minute in minutes]
        return land(
            "rules",
            [{"site_id": 1, "updater": "ann", "update_time": time} for time in times],
        )

    job = EditorSessionStream(warehouse)
    assert rows(job.catch_up(land_updates(0, 60)), "update_count") == [(1,), (1,)]
    assert rows(job.catch_up(land_updates(30)), "update_count") == [(3,)]


def test_small_batches_keep_write_amplification_and_segment_count_low(spark, warehouse):
    job = RuleStateStream(warehouse)

    def process_and_count_stored_rows(start, end, batch_id):
        string_exprs = [f"string(id) AS {name}" for name in job.columns[2:]]
        job.absorb(
            spark.range(start, end).selectExpr(
                "TIMESTAMP_NTZ '2025-01-01' AS snapshot_ts",
                "'N' AS source_site",
                *string_exprs,
            ),
            batch_id,
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).rglob("*.parquet")
        )

    assert [
        process_and_count_stored_rows(0, 50_000, 0),
        process_and_count_stored_rows(7, 8, 1),
    ] == [50_000, 50_001]
    assert [process_and_count_stored_rows(-i, 1 - i, i) for i in range(2, 9)][
        -1
    ] < 50_030
    assert len(job.rules.table.sections()) <= 4 and job.read().count() == 50_007


def test_ledger_stream_writes_rows_exactly_once_across_restarts(
    spark, warehouse, land, data_dir
):
    static_tables = ParquetSource(spark, data_dir).tables(*CALC_LEDGER_INPUTS)
    for batch in split_into_shuffled_batches("rule_points"):
        ledger_df = LedgerStream(warehouse, static_tables).catch_up(
            land("rule_points", batch)
        )
    assert_matches_sql(ledger_df, streams_sql.STREAM_CALC_LEDGER, data_dir)
    assert Path(warehouse.path("streams/calc_ledger/rows/site_id=1")).is_dir()


def test_alert_stream_persists_statuses_and_emits_no_duplicates(
    warehouse, land, data_dir, monkeypatch
):
    def land_snapshots(*indices):
        times = [SNAPSHOT_TIMES[index] for index in indices]
        return land(
            "ledger_snapshots",
            [r for r in TABLES["ledger_snapshots"] if r["snapshot_ts"] in times],
        )

    def fail_state_write(*_):
        raise OSError("stopped between the alerts and the statuses")

    job = alerts.VerificationAlertStream(warehouse)
    fail_before_checkpoint_commit(job, land_snapshots(0, 1), monkeypatch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(SegmentedState, "add", fail_state_write)
        job.catch_up(land_snapshots(2))
    job.catch_up(land_snapshots(3, 4))
    after_redelivery_df = job.catch_up(land_snapshots(1, 2))
    assert not after_redelivery_df.isEmpty()
    assert_matches_sql(
        after_redelivery_df, streams_sql.STREAM_VERIFICATION_ALERTS, data_dir
    )


def test_changelog_is_independent_of_snapshot_batching_and_replays(
    spark, warehouse, data_dir, monkeypatch
):
    archive_df = ParquetSource(spark, data_dir).archive()
    job = ChangelogStream(warehouse)
    import_archive(filter_snapshots(archive_df, *SNAPSHOT_TIMES[:2]), warehouse)
    fail_before_checkpoint_commit(job, job.arrivals(), monkeypatch)
    import_archive(archive_df, warehouse)
    assert_matches_sql(
        job.catch_up(job.arrivals(2)), streams_sql.INCREMENTAL_CHANGELOG, data_dir
    )


def test_late_snapshot_is_audited_after_commit_without_revising_existing_entries(
    spark, warehouse
):
    first, late, last = (datetime(2025, 3, day, 8, 40) for day in (1, 2, 3))
    records = [
        {"snapshot_ts": ts, "source_site": "N", "creator": str(ts.day)}
        for ts in (first, late, last)
    ]
    job = ChangelogStream(warehouse)
    uncommitted = list(
        job.snapshots.write(
            table(spark, "ledger_snapshots", records),
            [first, late, last],
            "source_site",
        )
    )

    def run_audit():
        return rows(
            job.catch_up(job.arrivals()),
            "snapshot_ts",
            "baseline_ts",
            "old_value",
            "new_value",
        )

    job.snapshots.commit(uncommitted[0])
    job.snapshots.commit(uncommitted[2])
    assert run_audit() == [(last, first, "1", "3")]
    job.snapshots.commit(uncommitted[1])
    assert run_audit() == [(late, first, "1", "2"), (last, first, "1", "3")]


def test_changelog_stream_skips_and_reports_unreadable_site(spark, warehouse):
    job = ChangelogStream(warehouse, AuditSettings(skip_unreadable_sites=True))
    for day, sites, notes in ((1, "NS", {}), (2, "N", {"unreadable_sites": ["Old_S"]})):
        summary_df = table(
            spark,
            "ledger_snapshots",
            [{"source_site": site, "tag_id": site} for site in sites],
        )
        job.snapshots.publish(
            summary_df.drop("snapshot_ts"),
            datetime(2025, 3, day),
            "source_site",
            notes=notes,
        )
    assert rows(job.catch_up(job.arrivals())) == []
    report_rows = read_csv_rows(
        f"{job.report_folder(datetime(2025, 3, 2))}/unreadable_sites"
    )
    assert report_rows[1:] == [["2025-03-02T00:00:00", "Old_S", "读取失败，没有数据"]]
