"""Tests for settings files and the CLI."""

import json
from datetime import datetime, time
from pathlib import Path

import pytest

from meterbook.cli import main
from meterbook.errors import SettingsError
from meterbook.jobs.audit import read_changelog
from meterbook.settings import Settings
from meterbook.streaming.changelog import ChangelogStream
from tests.comparing import read_csv_rows, rows
from tests.made_up import write_tables

EXAMPLE = Path(__file__).parents[1] / "examples" / "settings.json"


def test_example_settings_read_passwords_from_environment(spark, monkeypatch):
    monkeypatch.delenv("SITE_DB_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="SITE_DB_PASSWORD is not set"):
        Settings.load(spark, str(EXAMPLE))
    # Dummy password for testing only.
    for name in ("SITE_DB_PASSWORD", "DICTIONARY_DB_PASSWORD", "LEDGER_DB_PASSWORD"):
        monkeypatch.setenv(name, 'a"b')

    settings = Settings.load(spark, str(EXAMPLE))

    south_db = settings.sources().site_tables.databases[2]
    assert (
        south_db.url.startswith("jdbc:mysql://south.example:3307/")
        and south_db.options["password"] == 'a"b'
    )
    assert (settings.audit().daily_run, settings.spec().names[:2]) == (
        time(8, 40),
        ["rule", "point"],
    )


def test_two_day_pipeline_run_with_custom_columns(spark, tmp_path):
    example_config = json.loads(EXAMPLE.read_text(encoding="utf-8"))
    config = {
        name: example_config[name] for name in ("calc_ledger", "point_export", "audit")
    }
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {**config, "output_dir": f"{tmp_path}/out", "tables_dir": f"{tmp_path}/in"}
        )
    )

    def run_command(command, day, medium):
        write_tables(
            tmp_path / "in",
            sites=[{"site_id": 1, "site_name": "North", "export_dir": "north"}],
            points=[{"site_id": 1, "id": 7, "business_attribute": medium}],
            rule_points=[{"site_id": 1, "tag_id": 7}],
        )
        return main(
            [command, str(settings_path), "--run-time", f"2025-03-0{day}T08:40"]
        )

    assert [
        run_command("refresh", 1, "air"),
        run_command("audit", 1, "air"),
        run_command("daily", 2, "gas"),
    ] == [0, 1, 0]

    changelog_df = read_changelog(
        Settings.load(spark, str(settings_path)).warehouse(),
        datetime(2025, 3, 2, 8, 40),
    )
    assert rows(changelog_df) == [
        ("North", "未知", "7", "修改", "medium", "air", "gas", None, None)
    ]
    exported_rows = read_csv_rows(
        tmp_path / "out/north/point_ledger_1_North_20250302084000"
    )
    assert exported_rows == [["采集点ID", "采集点名称", "设备名称"], ["7", "", ""]]


def test_watch_audits_imported_reports(spark, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"output_dir": f"{tmp_path}/out"}))
    for day, updater in ((1, "ann"), (2, "bo")):
        report_path = tmp_path / f"old/calc_ledger_2025030{day}084000/report.csv"
        report_path.parent.mkdir(parents=True)
        report_path.write_text(
            f"base_name,aggregation_name,tag_id,updater,source_site\nN,Total,1,{updater},N\n"
        )

    assert [
        main(["import-reports", str(settings_path), f"{tmp_path}/old"]),
        main(["watch", str(settings_path)]),
    ] == [0, 0]

    changelog_df = ChangelogStream(
        Settings.load(spark, str(settings_path)).warehouse()
    ).read()
    assert rows(changelog_df, "field", "old_value", "new_value") == [
        ("updater", "ann", "bo")
    ]


def test_watch_processes_only_complete_reports_matching_pattern(spark, tmp_path):
    settings_path = tmp_path / "settings.json"
    landing_dir = tmp_path / "inbox"
    reports_config = {
        "path": str(landing_dir),
        "pattern": "【合并】*",
        "done_marker": "_SUCCESS",
    }
    settings_path.write_text(
        json.dumps({"output_dir": f"{tmp_path}/out", "reports": reports_config})
    )
    input_reports = {
        "【合并】_20250301084000": "N,Total,1,old",
        "【合并】_20250302084000": "N,Total,1,new\nN,Total,2,added",
        "【合并】_20251399000000": "N,Total,3,x",
        "calc_ledger_20250303084000": "N,Total,4,x",
    }
    for name, lines in input_reports.items():
        (landing_dir / name).mkdir(parents=True)
        (landing_dir / name / "report.csv").write_text(
            f"基地,聚合名称,采集点ID,描述\n{lines}\n", encoding="utf-8"
        )
        if "0302" not in name:
            (landing_dir / name / "_SUCCESS").touch()

    assert (
        main(["watch", str(settings_path)]) == 0
        and not (tmp_path / "out/reports").exists()
    )
    (landing_dir / "【合并】_20250302084000/_SUCCESS").touch()
    assert [
        main([command, str(settings_path)]) for command in ("watch", "watch", "thin")
    ] == [0, 0, 0]

    (report_dir,) = (tmp_path / "out/reports").iterdir()
    assert read_csv_rows(report_dir / "修改明细")[1:] == [
        ["N", "Total", "1", "修改", "描述", "old", "new", "", ""]
    ]
    header, added_row = read_csv_rows(report_dir / "新增记录")
    assert len(header) == 49 and dict(zip(header, added_row))["描述"] == "added"
    assert read_csv_rows(report_dir / "删除记录") == [["提示"], ["本次无删除记录"]]


def test_cli_lists_queries_and_writes_result_to_csv(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in", rule_points=[{"site_id": 1, "tag_id": 7}])
    assert main(["list"]) == 0 and "dangling_references" in capsys.readouterr().out
    assert (
        main(["query", "dangling_references", data_dir, "--csv", f"{tmp_path}/out"])
        == 0
    )
    assert read_csv_rows(tmp_path / "out")[1:] == [
        ["1", "rule_points.tag_id", "7", "1"]
    ]
