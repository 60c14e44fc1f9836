"""Tests for the changelog, history and import jobs and their warehouse output."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from meterbook.errors import NotFoundError, SchemaError, StoreError
from meterbook.jobs import archive as archive_jobs
from meterbook.jobs import importing
from meterbook.jobs.audit import (
    AuditSettings,
    audit_exports,
    audit_snapshot,
    compare_rows_by_key,
    write_site_reports,
)
from meterbook.jobs.exports import export_ledger_report
from meterbook.jobs.importing import import_archive, import_reports, read_archive
from meterbook.jobs.retention import apply_snapshot_retention
from meterbook.jobs.warehouse import Warehouse
from meterbook.operators import bounded
from meterbook.operators.casting import replace_blanks_with_null
from meterbook.operators.deltas import rebuild_snapshot, row_deltas
from meterbook.plans.archive import select_audit_pair, filter_snapshots
from meterbook.queries.changes import daily_changelog
from meterbook.sources.folder import ParquetSource
from meterbook.sources.sites import SOURCE_ERRORS
from tests.comparing import read_csv_rows, rows
from tests.made_up import SNAPSHOT_TIMES, generate_messy_tables, table

OLD = datetime(2025, 3, 7, 8, 40)
NEW = datetime(2025, 3, 8, 8, 40)
RUN_TIME = datetime(2025, 3, 8, 9, 0, 5)


def make_archive_df(spark, old_rows, new_rows):
    records = [{"snapshot_ts": OLD, **row} for row in old_rows] + [
        {"snapshot_ts": NEW, **row} for row in new_rows
    ]
    return table(
        spark,
        "ledger_snapshots",
        [{"source_site": "North", "tag_id": "1", **row} for row in records],
    )


def publish(warehouse, archive_df, snapshot_ts, **notes):
    summary_df = filter_snapshots(archive_df, snapshot_ts).drop("snapshot_ts")
    warehouse.snapshots("calc_ledger").publish(
        summary_df, snapshot_ts, "source_site", notes=notes
    )


@pytest.fixture(scope="module")
def messy_archive(spark):
    return table(
        spark, "ledger_snapshots", generate_messy_tables(seed=2)["ledger_snapshots"]
    )


def test_audit_writes_three_changelog_sections_to_timestamped_directory(
    spark, warehouse, caplog
):
    archive_df = make_archive_df(
        spark,
        [{}],
        [{"updater": "ann", "description": "d"}, {"tag_id": "2"}, {"tag_id": "2"}],
    )
    publish(warehouse, archive_df, NEW)
    with pytest.raises(NotFoundError, match="an earlier one"):
        audit_snapshot(warehouse, RUN_TIME)
    publish(warehouse, archive_df, OLD)
    audit_snapshot(warehouse, RUN_TIME)

    changelog_dir = Path(
        warehouse.path("changelogs/calc_ledger_changes_20250308_090005")
    )
    assert read_csv_rows(changelog_dir / "修改明细") == [
        [
            "基地",
            "聚合名称",
            "采集点ID",
            "变更类型",
            "变更字段",
            "旧值",
            "新值",
            "更新人",
            "更新时间",
        ],
        ["未知", "未知", "1", "修改", "描述", "", "d", "ann", ""],
        ["未知", "未知", "1", "修改", "更新人", "", "ann", "ann", ""],
    ]
    assert [
        (len(row), row[2]) for row in read_csv_rows(changelog_dir / "新增记录")
    ] == [(49, "采集点ID"), (49, "2"), (49, "2")]
    assert read_csv_rows(changelog_dir / "删除记录") == [["提示"], ["本次无删除记录"]]
    assert "1 keys stand on several rows" in caplog.text


def test_audit_can_skip_unreadable_sites(spark, warehouse):
    archive_df = make_archive_df(
        spark, [{}, {"source_site": "South", "tag_id": "2"}], [{}]
    )
    publish(warehouse, archive_df, OLD)
    publish(warehouse, archive_df, NEW, unreadable_sites=["Old_South"])
    assert (
        rows(
            audit_snapshot(
                warehouse, RUN_TIME, AuditSettings(skip_unreadable_sites=True)
            )
        )
        == []
    )


def test_audit_raises_on_missing_file_rows_or_key_column(spark, warehouse):
    def run_audit(timestamps, archive_df):
        files_df = table(
            spark,
            "snapshot_files",
            [{"file_name": f"calc_ledger_{t:%Y%m%d%H%M%S}.xlsx"} for t in timestamps],
        )
        audit_exports(files_df, archive_df, warehouse, RUN_TIME)

    with pytest.raises(NotFoundError, match="fewer than two"):
        run_audit([NEW], make_archive_df(spark, [{}], [{}]))
    with pytest.raises(NotFoundError, match="no summary of the snapshot of 2025-03-07"):
        run_audit([OLD, NEW], make_archive_df(spark, [], [{}]))
    with pytest.raises(SchemaError, match="tag_id"):
        run_audit([OLD, NEW], make_archive_df(spark, [{}], [{}]).drop("tag_id"))


def test_write_site_reports_is_idempotent_and_sorts_by_line_number(spark, tmp_path):
    archive_df = make_archive_df(
        spark, [{}], [{"tag_id": str(n)} for n in (9, 10, 1, 2)]
    )
    for _ in range(2):
        write_site_reports(select_audit_pair(archive_df), f"{tmp_path}/reports")
    site_dir = tmp_path / "reports/by_source_site=North"
    added, removed = (
        read_csv_rows(site_dir / f"by_section_name={name}")[1:]
        for name in ("新增记录", "删除记录")
    )
    assert [(row[0], row[3]) for row in added] == [("1", "10"), ("2", "2"), ("3", "9")]
    assert [row[-1] for row in removed] == ["本次无删除记录"]


def test_rows_with_duplicate_keys_are_quarantined(spark, warehouse):
    audit_pair = select_audit_pair(
        make_archive_df(
            spark, [{}, {}, {"tag_id": "2"}], [{}, {"tag_id": "2", "creator": "bo"}]
        )
    )
    assert rows(
        compare_rows_by_key(audit_pair, warehouse, ["tag_id"]), "tag_id", "field"
    ) == [("2", "creator")]
    quarantined_df = warehouse.table("quarantine/repeated_keys").read()
    assert rows(quarantined_df, "side", "tag_id") == [
        ("new", "1"),
        ("old", "1"),
        ("old", "1"),
    ]


def test_unparseable_values_are_quarantined_with_original_text(spark, warehouse):
    typed_df = archive_jobs.load_typed_ledger(
        make_archive_df(spark, [{"tag_num": "3.0", "is_enable": "yes"}], []), warehouse
    )
    assert rows(typed_df, "tag_id", "tag_num", "tag_name", "bad_columns") == [
        (1, None, None, "is_enable,tag_num")
    ]
    quarantined_df = warehouse.table("quarantine/unfit_values").read()
    assert rows(quarantined_df, "column_name", "original_text") == [
        ("is_enable", "yes"),
        ("tag_num", "3.0"),
    ]


def test_backfill_rerun_overwrites_snapshot_changes(messy_archive, warehouse):
    all_changes = rows(archive_jobs.backfill_changes(messy_archive, warehouse))
    assert (
        rows(
            archive_jobs.backfill_changes(messy_archive, warehouse, [SNAPSHOT_TIMES[1]])
        )
        == all_changes
    )
    partition_df = warehouse.table("archive/change_history").read([SNAPSHOT_TIMES[1]])
    assert (
        rows(partition_df)
        == [row for row in all_changes if row[1] == SNAPSHOT_TIMES[1]]
        != []
    )


def test_incremental_link_master_merge_matches_full_merge(
    spark, messy_archive, warehouse
):
    full_merge_rows = rows(
        archive_jobs.merge_link_master(messy_archive, Warehouse.at(spark))
    )
    initial_rows = rows(
        archive_jobs.merge_link_master(
            filter_snapshots(messy_archive, *SNAPSHOT_TIMES[:2]), warehouse
        )
    )

    with pytest.raises(SOURCE_ERRORS):
        failing_df = messy_archive.withColumn(
            "verify_status", raise_error("lost").cast("string")
        )
        archive_jobs.merge_link_master(failing_df, warehouse)
    assert rows(warehouse.table("archive/link_master").read()) == initial_rows

    archive_jobs.merge_link_master(
        filter_snapshots(messy_archive, SNAPSHOT_TIMES[2]), warehouse
    )
    for _ in range(2):
        assert (
            rows(archive_jobs.merge_link_master(messy_archive, warehouse))
            == full_merge_rows
        )


def test_link_master_merge_rejects_late_arriving_snapshot(spark, warehouse):
    archive_jobs.merge_link_master(make_archive_df(spark, [], [{}]), warehouse)
    with pytest.raises(StoreError, match="time order"):
        archive_jobs.merge_link_master(make_archive_df(spark, [{}], []), warehouse)


def test_link_master_merge_scales_to_year_of_hourly_snapshots_for_twelve_sites(
    spark, warehouse
):
    archive_df = spark.range(12 * 8760).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, int(id div 12)) AS snapshot_ts",
        "string(id % 12) AS source_site",
        "string(id div 1200) AS verify_status",
        *[
            f"'x' AS {name}"
            for name in (
                "aggregation_code",
                "tag_id",
                "aggregation_name",
                "business_info1",
            )
        ],
    )
    for _ in range(2):
        master_df = archive_jobs.merge_link_master(archive_df, warehouse)
        assert (
            rows(master_df, "last_seen", "update_count")
            == [(datetime(2025, 12, 31, 23), 87)] * 12
        )


def test_import_archive_handles_more_sections_than_max_list_rows(
    messy_archive, warehouse, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_LIST_ROWS", len(SNAPSHOT_TIMES))
    assert import_archive(messy_archive, warehouse) == SNAPSHOT_TIMES
    assert rows(read_archive(warehouse)) == rows(messy_archive)


def test_retention_keeps_morning_and_last_known_snapshots_and_is_resumable(
    spark, warehouse
):
    expected = {
        (1, 8, 30): {"N": "dropped", "S": "morning"},
        (1, 8, 50): {"N": "morning"},
        (1, 12, 0): {"N": "dropped", "S": "dropped"},
        (1, 23, 0): {"N": "dropped", "S": "last_known"},
        (3, 1, 0): {"N": "recent"},
    }
    sections = [
        (datetime(2025, 3, *ts_parts), site, 1, status)
        for ts_parts, sites in expected.items()
        for site, status in sites.items()
    ]
    records = [
        {"snapshot_ts": ts, "source_site": site, "tag_id": site, "creator": str(ts)}
        for ts, site, _, _ in sections
    ]
    import_archive(table(spark, "ledger_snapshots", records), warehouse)
    store = warehouse.snapshots("calc_ledger")
    retained = [section[:2] for section in sections if section[3] != "dropped"]

    # Simulate an earlier run that was interrupted after dropping one section.
    store.drop_sections(datetime(2025, 3, 1, 12), ["S"])
    for _ in range(2):
        assert rows(apply_snapshot_retention(store)) == sections
        assert (
            rows(
                read_archive(warehouse, with_thinned=True), "snapshot_ts", "source_site"
            )
            == retained
        )
    assert len(list(store.dropped_folders())) == 4
    assert rows(audit_snapshot(warehouse, RUN_TIME), "field", "old_value") == [
        ("creator", "2025-03-01 08:50:00")
    ]


def test_deltas_are_recomputed_when_snapshot_is_changed_or_removed(spark, warehouse):
    def write_and_collect_deltas(*new_rows):
        deltas_df = archive_jobs.write_deltas(
            make_archive_df(spark, [{}], new_rows), warehouse
        )
        return rows(deltas_df, "snapshot_ts", "source_site", "copies_change")

    assert write_and_collect_deltas({}) == [(OLD, "North", 1)]
    assert write_and_collect_deltas({}, {"source_site": "Late"}) == [
        (OLD, "North", 1),
        (NEW, "Late", 1),
    ]
    assert write_and_collect_deltas() == [(OLD, "North", 1)]


def test_full_rows_are_read_only_from_compared_snapshots(
    spark, messy_archive, warehouse, tmp_path
):
    archive_dir = tmp_path / "ledger_snapshots.parquet"
    messy_archive.write.parquet(str(archive_dir), partitionBy="snapshot_ts")
    table(
        spark, "snapshot_files", generate_messy_tables(seed=2)["snapshot_files"]
    ).write.parquet(f"{tmp_path}/snapshot_files.parquet")
    # Add files with a corrupt column chunk to all but the last two partitions, so reading their full rows fails.
    for partition_dir in sorted(archive_dir.glob("snapshot_ts=*"))[:-2]:
        for file in partition_dir.glob("*.parquet"):
            chunk = pq.read_metadata(file).row_group(0).column(5)
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            content = bytearray(file.read_bytes())
            content[start : start + chunk.total_compressed_size] = bytes(
                chunk.total_compressed_size
            )
            file.with_name(f"broken-{file.name}").write_bytes(content)

    archive_df = ParquetSource(spark, str(tmp_path)).archive()
    with pytest.raises(SOURCE_ERRORS):
        archive_df.collect()
    assert not daily_changelog(spark, str(tmp_path)).isEmpty()
    assert not archive_jobs.backfill_changes(
        archive_df, warehouse, SNAPSHOT_TIMES[-1:]
    ).isEmpty()


def test_every_snapshot_can_be_rebuilt_from_incremental_deltas(
    messy_archive, warehouse
):
    archive_jobs.write_deltas(
        filter_snapshots(messy_archive, SNAPSHOT_TIMES[1]), warehouse
    )
    partial_deltas_df = archive_jobs.write_deltas(
        filter_snapshots(messy_archive, *SNAPSHOT_TIMES[:2]), warehouse
    )
    deltas_df = archive_jobs.write_deltas(messy_archive, warehouse)
    assert set(partial_deltas_df.inputFiles()) < set(deltas_df.inputFiles())
    for ts in SNAPSHOT_TIMES:
        assert rows(rebuild_snapshot(deltas_df, ts)) == rows(
            filter_snapshots(messy_archive, ts).drop("snapshot_ts")
        )


def test_deltas_handle_many_snapshots_and_large_duplicate_counts(spark):
    timestamps = [datetime(2025, 1, 1, 0, minute) for minute in range(40)]
    ts_expr = "make_timestamp_ntz(2025, 1, 1, 0, int(least(id, 39)), 0)"
    history_df = spark.range(250_040).selectExpr(
        f"{ts_expr} AS snapshot_ts", "'a' AS v"
    )
    deltas_df = row_deltas(history_df, timestamps)
    assert rows(deltas_df) == [(timestamps[0], "a", 1), (timestamps[39], "a", 250_000)]
    assert rebuild_snapshot(deltas_df, timestamps[39]).count() == 250_001


def test_deltas_are_not_committed_when_rebuild_validation_fails(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        archive_jobs,
        "row_deltas",
        lambda df, timestamps, **_: row_deltas(df, timestamps[:1]),
    )
    with pytest.raises(StoreError, match="do not rebuild"):
        archive_jobs.write_deltas(
            make_archive_df(spark, [{}], [{"creator": "bo"}]), warehouse
        )
    assert warehouse.table("archive/deltas").version_number() == 0


def test_report_export_import_round_trip(spark, messy_archive, warehouse, tmp_path):
    snapshot_df = filter_snapshots(messy_archive, SNAPSHOT_TIMES[0])
    export_ledger_report(
        snapshot_df,
        table(spark, "sites", []),
        f"{tmp_path}/old/calc_ledger_20250305084000",
    )
    assert [
        import_reports(f"{tmp_path}/old", warehouse).imported for _ in range(2)
    ] == [SNAPSHOT_TIMES[:1], []]
    assert rows(read_archive(warehouse)) == rows(replace_blanks_with_null(snapshot_df))


def test_import_rejects_invalid_reports_and_quarantines_malformed_records(
    warehouse, tmp_path
):
    # These synthetic reports intentionally include records with too few and too many fields.
    reports = {
        "calc_ledger_20250307084000": "\ufefftag_id,base_name,aggregation_name\r\n007,NA,x\r\nshort\r\n1,2,3,4\r\n",
        "calc_ledger_20250308084000": "base_name,aggregation_name\na,b\n",
        "calc_ledger_20251399000000": "tag_id,base_name,aggregation_name\n1,2,3\n",
    }
    for name, text in reports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "report.csv").write_bytes(text.encode())
    (tmp_path / "calc_ledger_20250309084000").mkdir()

    result = import_reports(str(tmp_path), warehouse)

    expected_reasons = [
        "its header lacks tag_id",
        "its header lacks base_name, aggregation_name, tag_id",
    ]
    assert (result.imported, list(result.rejected.values())) == (
        [OLD],
        expected_reasons,
    )
    assert rows(read_archive(warehouse), "tag_id", "base_name", "aggregation_name") == [
        ("007", "NA", "x")
    ]
    quarantined_rows = rows(
        warehouse.table("quarantine/malformed_records").read(), "_malformed_record"
    )
    assert [text.strip() for (text,) in quarantined_rows] == [
        "1,2,3,4",
        "short",
    ] and result.malformed_records == 2


def test_invalid_header_rejects_only_the_affected_report(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(importing, "REPORTS_AT_ONCE", 3)
    valid_csv = "tag_id,base_name,aggregation_name\n1,2,3\n"
    reordered_csv = "base_name,tag_id,aggregation_name\n1,2,3\n"
    for day, second_csv in enumerate(
        [valid_csv, "base_name,aggregation_name\n1,2\n", reordered_csv, ""], start=1
    ):
        report_dir = tmp_path / f"a b+c/calc_ledger_2025030{day}084000"
        report_dir.mkdir(parents=True)
        (report_dir / "a.csv").write_text(valid_csv + "4,5,6\n")
        (report_dir / "b.csv").write_text(second_csv)

    result = import_reports(f"{tmp_path}/a b+c", warehouse)
    assert list(result.rejected.values()) == [
        "its header lacks tag_id",
        "its files differ in their headers",
    ]
    assert [ts.day for ts in result.imported] == [1, 4] and read_archive(
        warehouse
    ).count() == 5
