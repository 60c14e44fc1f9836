"""Tests for the staging, export, publish and refresh jobs under source failures and reruns."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from meterbook.errors import NotFoundError, StageError, UnreadableSiteError
from meterbook.jobs import refresh
from meterbook.jobs.dictionaries import DictionarySpec, sync_dictionaries
from meterbook.jobs.exports import (
    ColumnSettings,
    export_ledger_report,
    export_point_ledgers,
)
from meterbook.jobs.ledgers import build_calc_ledger, build_equipment_master
from meterbook.jobs.publishing import (
    read_calc_section,
    read_calc_summary,
    publish_calc_snapshot,
    publish_point_snapshot,
)
from meterbook.jobs.staging import read_staged, reload_site, sync_staging
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS, POINT_LEDGER_INPUTS
from meterbook.queries.ledgers import equipment_master
from meterbook.sources.folder import ParquetSource
from meterbook.sources.sites import SOURCE_ERRORS, Site, get_site_ids
from tests.comparing import read_csv_rows, rows
from tests.made_up import table, write_tables

RUN_TIME = datetime(2025, 3, 9, 8, 40)
NORTH = Site(1, "North", "out/n")
SOUTH = Site(2, "Old_South", "out/s")


@pytest.fixture
def source_named(spark, tmp_path):
    """Return a factory for sources in which both sites have one linked point with the given tag name."""

    def make_source(tag_name):
        source_dir = write_tables(
            tmp_path / tag_name[:20],
            sites=[site._asdict() for site in (NORTH, SOUTH)],
            points=[
                {"site_id": site_id, "id": 1, "tag_name": tag_name}
                for site_id in (1, 2)
            ],
            rule_points=[
                {"site_id": site_id, "tag_id": 1, "business_info1": tag_name}
                for site_id in (1, 2)
            ],
            equipment=[{"site_id": site_id, "id": 1} for site_id in (1, 2)],
        )
        return ParquetSource(spark, source_dir)

    return make_source


@dataclass(frozen=True)
class FailingSiteSource:
    """Source wrapper that simulates a lost connection while reading the SOUTH site's points."""

    source: ParquetSource

    def site_rows(self, name, sites):
        df = self.source.site_rows(name, sites)
        if name != "points":
            return df
        error_col = when(
            col("site_id") == SOUTH.site_id, raise_error("connection lost")
        )
        return df.withColumn("tag_code", error_col.cast("string"))


def test_partial_site_failure_preserves_all_its_staged_tables(
    source_named, warehouse, caplog
):
    table_names = ["points", "rule_points"]
    sync_staging(source_named("old"), [NORTH, SOUTH], warehouse, table_names)
    failures = sync_staging(
        FailingSiteSource(source_named("new")), [NORTH, SOUTH], warehouse, table_names
    )
    assert list(failures) == [SOUTH] and "site 2 (Old_South) failed" in caplog.text
    assert rows(warehouse.staged("points").read(), "site_id", "tag_name") == [
        (1, "new"),
        (2, "old"),
    ]
    assert rows(
        warehouse.staged("rule_points").read(), "site_id", "business_info1"
    ) == [(1, "new"), (2, "old")]


def test_staging_raises_when_all_sites_fail(source_named, warehouse):
    with pytest.raises(SOURCE_ERRORS, match="connection lost"):
        sync_staging(
            FailingSiteSource(source_named("a")), [SOUTH], warehouse, ["points"]
        )


def test_oversized_values_are_logged_but_not_truncated(source_named, warehouse, caplog):
    sync_staging(source_named("w" * 201), [NORTH], warehouse, ["points"])
    assert "1 rows of points have a value over 200 characters" in caplog.text
    assert rows(warehouse.staged("points").read(), "tag_name") == [("w" * 201,)]


def test_reload_overwrites_one_site_and_is_idempotent(spark, source_named, warehouse):
    sync_staging(source_named("old"), [NORTH, SOUTH], warehouse, ["points"])
    for _ in range(2):
        reload_site(spark.sql("SELECT 7 AS id"), warehouse, "points", 1)
    assert rows(warehouse.staged("points").read(), "site_id", "id", "tag_name") == [
        (1, "7", None),
        (2, "1", "old"),
    ]
    assert rows(read_staged(warehouse, "points", sites=[2], columns=["tag_name"])) == [
        ("old",)
    ]


def test_dictionary_sync_continues_after_a_failure(source_named, warehouse):
    conflicting_spec = DictionarySpec(
        "workshop_codes", renames={"workshop": "base_name"}
    )
    failures = sync_dictionaries(
        source_named("a"), warehouse, [conflicting_spec, DictionarySpec("sites")]
    )
    assert (
        list(failures) == ["workshop_codes"]
        and warehouse.dictionary("sites").read().count() == 2
    )


def test_site_ledger_is_overwritten_when_it_becomes_empty(
    source_named, warehouse, caplog
):
    caplog.set_level(logging.INFO, "meterbook")
    tables = source_named("a").tables(*CALC_LEDGER_INPUTS)
    build_calc_ledger(tables, warehouse, [NORTH, SOUTH])
    tables["rule_points"] = tables["rule_points"].filter("site_id = 1")
    assert rows(build_calc_ledger(tables, warehouse, [NORTH, SOUTH]), "site_id") == [
        (1,)
    ]
    assert "rows of calc_ledger: {1: 1, 2: 0}" in caplog.text


def test_read_failure_preserves_previous_equipment_master(spark, warehouse):
    build_equipment_master([spark.sql("SELECT 1 AS id")], warehouse)
    with pytest.raises(SOURCE_ERRORS):
        build_equipment_master(
            [spark.range(2).select(raise_error("lost").alias("id"))], warehouse
        )
    assert rows(warehouse.equipment_master().read()) == [("1",)]


def test_each_site_is_exported_or_reported(source_named, warehouse, caplog):
    tables = source_named("a").tables(*POINT_LEDGER_INPUTS)
    traversal_site = SOUTH._replace(export_dir="../outside")
    empty_site = Site(3, "V", "out")
    no_dir_site = Site(4, "H")
    columns = ColumnSettings({"tag_name": "名称"}, ["名称", "unknown", "point_id"])

    for _ in range(2):
        exports = export_point_ledgers(
            tables,
            [NORTH, traversal_site, empty_site, no_dir_site],
            warehouse,
            RUN_TIME,
            columns,
        )

    assert read_csv_rows(
        warehouse.path("out/n/point_ledger_1_North_20250309084000")
    ) == [["名称", "point_id"], ["a", "1"]]
    assert read_csv_rows(warehouse.path(exports.names[empty_site])) == [
        ["名称", "point_id"]
    ]
    assert (
        list(exports.failures) == [traversal_site]
        and not Path(warehouse.path("../outside")).exists()
    )
    assert "site 4 (H) has no export folder" in caplog.text

    publish_point_snapshot(exports, warehouse, RUN_TIME)
    snapshots = warehouse.snapshots("point_ledger")
    assert [rows(snapshots.read(RUN_TIME, site_id)) for site_id in (1, 3)] == [
        [(1, "North", "1_North", "a", "1")],
        [],
    ]


def test_point_snapshot_is_not_published_without_exports(source_named, warehouse):
    tables = source_named("a").tables(*POINT_LEDGER_INPUTS)
    exports = export_point_ledgers(tables, [Site(1, "North")], warehouse, RUN_TIME)
    assert rows(publish_point_snapshot(exports, warehouse, RUN_TIME)) == []
    assert warehouse.snapshots("point_ledger").times() == []


def test_snapshot_manifest_records_unreadable_sites(spark, warehouse):
    ledger = warehouse.ledger("calc_ledger")
    ledger.replace(spark.sql("SELECT 2L AS site_id, 'x' AS tag_id"))
    manifest = publish_calc_snapshot(
        lambda sites: ledger.read(get_site_ids(sites)),
        [NORTH, SOUTH],
        warehouse,
        RUN_TIME,
    )
    assert (manifest.row_count, manifest.notes) == (1, {"unreadable_sites": ["North"]})
    assert rows(read_calc_summary(warehouse, RUN_TIME)) == [("x", "South")]
    assert rows(read_calc_section(warehouse, RUN_TIME, 2)) == [("x",)]
    with pytest.raises(NotFoundError):
        read_calc_section(warehouse, RUN_TIME, 1)


def test_report_preserves_site_order_across_part_files(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        [site, f"{n:03}"]
        for site in ("South", "North", "Elsewhere")
        for n in range(100)
    ]
    snapshot_df = table(
        spark,
        "ledger_snapshots",
        [{"source_site": s, "tag_id": n} for s, n in reversed(lines)],
    )
    sites_df = table(
        spark,
        "sites",
        [
            {"site_id": 1, "site_name": "Old_South"},
            {"site_id": 2, "site_name": "North"},
        ],
    )

    for _ in range(2):
        index_df = export_ledger_report(
            snapshot_df,
            sites_df,
            f"{tmp_path}/report",
            {"source_site": "来源", "tag_id": "ID"},
        )

    assert len(list(tmp_path.glob("report/*.csv"))) > 1
    assert read_csv_rows(tmp_path / "report") == [["来源", "ID"], *lines]
    assert rows(index_df, "line_no", "source_site", "tag_id") == [
        (n, *line) for n, line in enumerate(lines, 1)
    ]


def test_restart_resumes_from_originally_staged_data(
    spark, source_named, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    def make_sources(tag_name):
        return refresh.RefreshSources(
            [NORTH, SOUTH], source_named(tag_name), source_named(tag_name)
        )

    job = refresh.RefreshJob(make_sources("first"), warehouse, RUN_TIME)
    archive_df = table(
        spark,
        "ledger_snapshots",
        [{"snapshot_ts": datetime(2025, 3, 8), "source_site": "North"}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StageError, match=r"stage 4 \(point ledger\)"
    ):
        patch.setattr(refresh, "publish_point_snapshot", raise_disk_full)
        job.run_and_audit(archive=archive_df)
    assert (
        warehouse.snapshots("calc_ledger").times() == []
        and not Path(warehouse.path("changelogs")).exists()
    )

    reload_site(spark.sql("SELECT 'reloaded' AS tag_name"), warehouse, "points", 1)
    restarted_job = replace(job, sources=make_sources("second"))
    changelogs = [
        rows(restarted_job.run_and_audit(archive=archive_df), "tag_id", "change_type")
        for _ in range(2)
    ]

    assert (
        changelogs[0]
        == changelogs[1]
        == [("1", "新增"), ("1", "新增"), ("未知", "删除")]
    )
    assert len(list(Path(warehouse.path("changelogs")).iterdir())) == 1
    for ledger_name in ("calc_ledger", "point_ledger"):
        assert (
            rows(warehouse.snapshots(ledger_name).read(RUN_TIME), "tag_name")
            == [("first",)] * 2
        )
    assert set(
        rows(restarted_job.run().filter("stage BETWEEN 3 AND 5"), "row_count")
    ) == {(1,)}


def test_refresh_handles_site_failure_recovery_staleness_and_removal(
    source_named, warehouse
):
    source = source_named("a")
    healthy_sources = refresh.RefreshSources([NORTH, SOUTH], source, source)
    failing_sources = replace(healthy_sources, site_tables=FailingSiteSource(source))
    run_times = [datetime(2025, 3, day, 8, 40) for day in (1, 2, 3)]

    with pytest.raises(StageError, match=r"stage 1 \(staging\)"):
        refresh.RefreshJob(failing_sources, warehouse, run_times[0]).run()
    assert rows(warehouse.staged("points").read(), "site_id") == [(1,)]
    counts_df = refresh.RefreshJob(healthy_sources, warehouse, run_times[0]).run()
    assert rows(counts_df.filter("stage >= 5"), "site_id", "row_count") == [
        (None, 2),
        (1, 1),
        (2, 1),
    ]

    refresh.RefreshJob(failing_sources, warehouse, run_times[1]).run_and_audit()
    notes = warehouse.snapshots("calc_ledger").manifest(run_times[1]).notes
    assert notes == {"unreadable_sites": ["Old_South"], "stale_sites": ["Old_South"]}
    report_rows = read_csv_rows(
        warehouse.path(
            "changelogs/calc_ledger_changes_20250302_084000/unreadable_sites"
        )
    )
    assert report_rows[1:] == [
        ["2025-03-02T08:40:00", "Old_South", "读取失败，沿用此前的数据"]
    ]

    refresh.RefreshJob(
        replace(healthy_sources, sites=[NORTH]), warehouse, run_times[2]
    ).run()
    for stored_table in (
        warehouse.staged("points"),
        warehouse.ledger("calc_ledger"),
        warehouse.ledger("point_ledger"),
    ):
        assert rows(stored_table.read(), "site_id") == [(1,)]


def test_equipment_master_is_not_rebuilt_when_a_site_is_unreadable(
    spark, warehouse, tmp_path
):
    def append_equipment(equipment_id):
        equipment_df = table(
            spark,
            "equipment",
            [{"site_id": site_id, "id": equipment_id} for site_id in (1, 2)],
        )
        equipment_df.write.parquet(
            f"{tmp_path}/equipment.parquet", mode="append", partitionBy="site_id"
        )

    table(spark, "sites", [site._asdict() for site in (NORTH, SOUTH)]).write.parquet(
        f"{tmp_path}/sites.parquet"
    )
    append_equipment(1)
    equipment_master(spark, str(tmp_path), warehouse.root)
    append_equipment(2)
    (tmp_path / "equipment.parquet/site_id=2/cut.parquet").write_text(
        "a file that is broken on purpose"
    )
    with pytest.raises(UnreadableSiteError, match="Old_South"):
        equipment_master(spark, str(tmp_path), warehouse.root)
    assert rows(warehouse.equipment_master().read(), "id") == [("1",), ("1",)]
