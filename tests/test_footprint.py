"""Sort, shuffle and per-task memory footprint of jobs that process wide rows. All test data is synthetic."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length

from meterbook import session
from meterbook.jobs.changelog_reports import build_report_sections
from meterbook.jobs.importing import import_reports, read_archive
from meterbook.jobs.ledgers import build_calc_ledger
from meterbook.layout import ADDED, LEDGER_COLUMNS, REMOVED
from meterbook.operators import diff, joins
from meterbook.operators.bounded import create_literal_df
from meterbook.operators.deltas import rebuild_snapshot, row_deltas
from meterbook.operators.profile import profile_completeness
from meterbook.plans.changelog import build_changelog_entries
from meterbook.plans.ledgers import CALC_LEDGER_INPUTS
from meterbook.queries import history, learned, snapshots, steps, streams
from meterbook.sources.delimited import read_headers, write_delimited
from tests.comparing import rows
from tests.made_up import EDGE_CASE_TEXTS, table, write_tables
from tests.measuring import (
    count_large_shuffles,
    get_peak_writer_memory,
    get_parquet_size_bytes,
    recorded_tasks,
)

OLD = datetime(2025, 3, 7, 8, 40)
NEW = datetime(2025, 3, 8, 8, 40)


@pytest.fixture
def as_if_huge(spark_settings, monkeypatch):
    """Force small diffs onto the code path used for millions of changes."""
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (joins, diff):
        monkeypatch.setattr(module, "MIN_FILTERED_KEYS", 0)


def test_partitioned_report_write_does_not_sort(spark, tmp_path):
    report_df = spark.range(1000).selectExpr("id % 5 AS site", "id")
    with recorded_tasks(spark, tmp_path) as tasks:
        write_delimited(report_df, f"{tmp_path}/report", ["site"])
    assert get_peak_writer_memory(tasks) == 0


def test_small_tasks_restores_config_when_last_context_exits(spark, spark_settings):
    def raise_in_context():
        with session.small_tasks(spark):
            raise OSError

    spark_settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    original_conf = spark.conf.getAll
    with session.small_tasks(spark), ThreadPoolExecutor() as pool:
        assert isinstance(pool.submit(raise_in_context).exception(), OSError)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            session.SMALL_TASK_BYTES
        )
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4k"
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "repeated_keys",
    [diff.DuplicateKeyPolicy.VALUE_SETS, diff.DuplicateKeyPolicy.SET_ASIDE],
)
def test_large_diff_path_matches_small_diff_path(spark, monkeypatch, repeated_keys):
    def run_diff():
        dfs = (
            create_literal_df(spark, side, "k string, `v.1` string, n int")
            for side in (old_rows, new_rows)
        )
        changes = diff.compare_tables(
            *dfs, diff.DiffConfig(("k",), carry=("n",), repeated_keys=repeated_keys)
        )
        return [
            rows(df)
            for df in (
                changes.modified(),
                changes.added(),
                changes.removed(),
                changes.set_aside(),
            )
        ]

    texts = [*EDGE_CASE_TEXTS, "\x1f", "\x1e"]
    unchanged = [(f"same {i}", "x", 0) for i in range(300)] + [
        (key, "x", 0) for key in ("calm", "hot")
    ] * 600
    old_rows, new_rows = (
        [(str(i), texts[(i + shift) % len(texts)], shift) for i in range(300)]
        for shift in (0, 1)
    )
    old_rows += [*unchanged, ("gone", "x", 0), ("doubled", "x", 0), (None, "a", 0)]
    new_rows += [
        *unchanged,
        ("come", "x", 0),
        *[("doubled", "x", 0)] * 2,
        (None, "b", 0),
        ("hot", "y", 0),
    ]
    expected = run_diff()
    for module in (joins, diff):
        monkeypatch.setattr(module, "MIN_FILTERED_KEYS", 0)
    # With a filter this small, most unchanged keys pass as false positives.
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", 1)
    assert run_diff() == expected


@pytest.fixture
def edited_archive(tmp_path):
    """Two snapshots, each with 1,000 links and 1 MB of synthetic text. The updater changes on every link."""
    texts = [random.Random(i).randbytes(500).hex() for i in range(1000)]
    base_link = {"source_site": "North", "aggregation_name": "Total"}
    archive = [
        {
            **base_link,
            "snapshot_ts": snapshot_ts,
            "tag_id": str(i),
            "description": text,
            "updater": updater,
        }
        for snapshot_ts, updater in ((OLD, "ann"), (NEW, "bo"))
        for i, text in enumerate(texts)
    ]
    return write_tables(tmp_path, ledger_snapshots=archive)


def test_changelog_stream_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            streams.incremental_changelog(spark, edited_archive),
            "field",
            "old_value",
            "new_value",
        )
    assert (
        actual == [("updater", "ann", "bo")] * 1000
        and count_large_shuffles(tasks, 500_000) == 1
    )


def test_gzipped_report_import_is_lossless_and_does_not_sort(
    spark, tmp_path, warehouse
):
    header = ("base_name", "aggregation_name", "tag_id")
    report_path = f"{tmp_path}/报表 1/calc_ledger_20250307084000"
    report_df = create_literal_df(
        spark,
        [("N", text, "007") for text in EDGE_CASE_TEXTS],
        " string, ".join(header) + " string",
    )
    write_delimited(report_df, report_path, gzipped=True)
    assert list(tmp_path.rglob("*.csv.gz")) and read_headers(spark, [report_path]) == {
        report_path: {header}
    }
    with recorded_tasks(spark, tmp_path) as tasks:
        assert import_reports(f"{tmp_path}/报表 1", warehouse).imported == [OLD]
    assert rows(read_archive(warehouse), *header) == rows(report_df.replace("", None))
    # Broadcasting the list of report directories uses one memory page. A sort would allocate a second.
    assert (
        get_peak_writer_memory(tasks)
        < 2 * spark._jsc.sc().env().memoryManager().pageSizeBytes()
    )


def test_row_deltas_shuffle_fewer_bytes_than_raw_text(spark, tmp_path):
    exprs = [
        f"left(sha(concat(id div 20, '{name}')), id div 20 * {i} % 17)"
        for i, name in enumerate(LEDGER_COLUMNS)
    ]
    archive_df = spark.range(20_000).selectExpr(
        f"TIMESTAMP_NTZ '{OLD}'", "string(id)", *exprs[1:]
    )
    archive_df = archive_df.toDF("snapshot_ts", *LEDGER_COLUMNS)
    with recorded_tasks(spark, tmp_path) as tasks:
        assert row_deltas(archive_df, [OLD]).count() == 20_000
    text_bytes = archive_df.agg(F.sum(length(concat(*LEDGER_COLUMNS)))).first()[0]
    assert sum(task.bytes_shuffled for task in tasks) < text_bytes / 3


def test_row_deltas_distinguish_rows_with_colliding_packed_encodings(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "CROWDED_KEY_ROWS", 100)
    # Synthetic values, including the packed encoding's control characters and deliberately invalid UTF-8.
    values = [None, b"", b"a", b"\x1e", b"\x1f", b"a\x1f", b"\xff", b"\xfe"]
    input_rows = [(a, b, 1) for a in values for b in values] + [
        (b"many", None, None)
    ] * 500
    input_df = create_literal_df(spark, input_rows, "a binary, b binary, n int")
    archive_df = input_df.selectExpr(
        f"TIMESTAMP_NTZ '{OLD}' AS snapshot_ts",
        "string(a) AS `a.1`",
        "n",
        "string(b) AS b",
    )
    deltas_df = row_deltas(archive_df, [OLD])
    assert rows(deltas_df, "copies_change") == [(1,)] * len(values) ** 2 + [(500,)]
    assert rows(
        rebuild_snapshot(deltas_df, OLD).selectExpr("binary(`a.1`)", "binary(b)", "n")
    ) == rows(input_df)


def test_snapshot_retention_writes_archive_without_sort(
    spark, tmp_path, edited_archive
):
    with recorded_tasks(spark, tmp_path) as tasks:
        outcomes = rows(
            snapshots.snapshot_retention(spark, edited_archive),
            "outcome",
            "stored_rows",
        )
    assert (
        outcomes == [("morning", 1000), ("recent", 1000)]
        and get_peak_writer_memory(tasks, min_rows=100) == 0
    )


def test_snapshot_scan_writes_archive_without_sort(spark, tmp_path, edited_archive):
    with recorded_tasks(spark, tmp_path) as tasks:
        assert steps.snapshot_scan(spark, edited_archive).count() == 2000
    assert get_peak_writer_memory(tasks) == 0


def test_task_writes_all_partitions_when_open_writer_limit_is_exceeded(spark, tmp_path):
    num_sites = session.MAX_OPEN_SECTIONS + 8
    archive = [
        {"snapshot_ts": OLD, "source_site": str(i % num_sites), "tag_id": str(i)}
        for i in range(200)
    ]
    stored_df = steps.snapshot_scan(
        spark, write_tables(tmp_path, ledger_snapshots=archive)
    )
    assert rows(stored_df) == rows(table(spark, "ledger_snapshots", archive))


def test_duplicate_diff_keys_shuffles_unique_keys_once(spark, tmp_path):
    unique_rows = [{"tag_id": str(i)} for i in range(20_000)]
    duplicate_rows = [
        {"tag_id": "twice", "description": text, "service_code": "S"}
        for text in ("a", "b", "b")
    ]
    hot_key_rows = [
        {"tag_id": "hot", "service_code": str(i % 3), "description": str(i % 2)}
        for i in range(1200)
    ]
    links = [
        {"snapshot_ts": OLD, "source_site": "North", **link}
        for link in unique_rows + duplicate_rows + hot_key_rows
    ]
    data_dir = write_tables(tmp_path, ledger_snapshots=links)
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = [
            row[3:] for row in rows(snapshots.duplicate_diff_keys(spark, data_dir))
        ]
    assert actual == [("hot", 1200, 6, 1, 0, 3), ("twice", 3, 2, 1, 0, 1)]
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * len(links)


def test_unusual_change_ranking_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(learned.unusual_change_ranking(spark, edited_archive), "place")
    assert (
        actual == [(rank,) for rank in range(1, 1001)]
        and count_large_shuffles(tasks, 500_000) == 1
    )


def test_backfill_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            history.changelog_backfill(spark, edited_archive),
            "previous_ts",
            "field",
            "new_value",
        )
    assert (
        actual == [(OLD, "updater", "bo")] * 1000
        and count_large_shuffles(tasks, 500_000) == 1
    )


def test_backfill_handles_too_many_snapshot_pairs_to_broadcast(
    spark, edited_archive, as_if_huge, monkeypatch
):
    monkeypatch.setattr(diff, "broadcast_if_small", lambda df: df)
    assert (
        rows(history.changelog_backfill(spark, edited_archive), "field", "new_value")
        == [("updater", "bo")] * 1000
    )


def test_most_changed_rules_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            history.most_changed_rules(spark, edited_archive),
            "aggregation_name",
            "change_count",
        )
    assert actual == [("Total", 1000)] and count_large_shuffles(tasks, 500_000) == 1


def test_changes_by_updater_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            history.changes_by_updater(spark, edited_archive),
            "updater",
            "modified_fields",
        )
    assert actual == [("bo", 1000)] and count_large_shuffles(tasks, 500_000) == 1


def test_daily_snapshot_publish_does_not_sort(spark, tmp_path, warehouse):
    ledger_df = spark.range(1200).selectExpr(
        "id % 12 AS site_id", "string(id) AS tag_id"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        manifest = warehouse.snapshots("calc_ledger").publish(ledger_df, NEW, "site_id")
    assert (
        manifest.section_rows == {str(site): 100 for site in range(12)}
        and get_peak_writer_memory(tasks) == 0
    )


def test_ledger_write_partitioned_by_site_does_not_sort(spark, tmp_path, warehouse):
    ledger_df = spark.range(1200).selectExpr(
        "id % 12 AS site_id", "string(id) AS tag_id"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.ledger("calc_ledger").replace(ledger_df)
    assert (
        rows(warehouse.ledger("calc_ledger").read()) == rows(ledger_df)
        and get_peak_writer_memory(tasks) == 0
    )


def test_field_churn_shuffles_changed_rows_once(
    spark, tmp_path, edited_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            history.field_churn(spark, edited_archive), "field", "change_count"
        )
    assert actual == [("updater", 1000)] and count_large_shuffles(tasks, 500_000) == 1


def test_distinct_count_of_large_file_is_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 2**17)
    values_df = spark.range(20_000, numPartitions=1).selectExpr(
        "1 AS day", "sha2(string(id), 256) AS text"
    )
    values_df.write.option("parquet.block.size", 2**16).parquet(f"{tmp_path}/values")
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            profile_completeness(
                spark.read.parquet(f"{tmp_path}/values"), ["day"], ["text"]
            )
        )
    assert (
        actual == [(1, "text", 20_000, 0, 0, 20_000, 1.0)]
        and max(task.rows_read for task in tasks) < 5000
    )


@pytest.fixture
def renamed_archive(tmp_path):
    """Two snapshots, each with 1,000 links and 1 MB of synthetic text. The rule is renamed between snapshots."""
    texts = [random.Random(i).randbytes(500).hex() for i in range(1000)]
    archive = [
        {
            "source_site": "North",
            "snapshot_ts": snapshot_ts,
            "aggregation_name": name,
            "tag_id": str(i),
            "description": text,
        }
        for snapshot_ts, name in ((OLD, "Total"), (NEW, "Sum"))
        for i, text in enumerate(texts)
    ]
    return write_tables(tmp_path, ledger_snapshots=archive)


def test_changelog_stream_shuffles_added_and_removed_rows_only_for_sorting(
    spark, tmp_path, renamed_archive, as_if_huge
):
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            streams.incremental_changelog(spark, renamed_archive),
            "aggregation_name",
            "change_type",
        )
    assert actual == [("Sum", ADDED)] * 1000 + [("Total", REMOVED)] * 1000
    assert sum(task.bytes_shuffled for task in tasks) < 3_000_000


@pytest.mark.parametrize(
    "repeated_keys",
    [diff.DuplicateKeyPolicy.VALUE_SETS, diff.DuplicateKeyPolicy.SET_ASIDE],
)
def test_filter_false_positives_are_not_reported_as_added_or_removed(
    spark, monkeypatch, repeated_keys
):
    for module in (joins, diff):
        monkeypatch.setattr(module, "MIN_FILTERED_KEYS", 0)
    # At this size, the filters reject some non-matching keys and pass others as false positives.
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", 16)
    unchanged = [(f"same {i}", "x") for i in range(500)]
    removed = [(f"gone {i}", "x") for i in range(200)]
    added = [(None, "x"), *[(f"come {i}", "x") for i in range(200)]]
    duplicates = [("twice", "x")] * 2
    sides = [*unchanged, *removed, ("edited", "a")], [
        *unchanged,
        *added,
        *duplicates,
        ("edited", "b"),
    ]
    dfs = (create_literal_df(spark, side, "k string, v string") for side in sides)
    changes = diff.compare_tables(
        *dfs, diff.DiffConfig(("k",), repeated_keys=repeated_keys)
    )
    expected_added = (
        added
        if repeated_keys is diff.DuplicateKeyPolicy.SET_ASIDE
        else added + duplicates
    )
    assert Counter(rows(changes.added())) == Counter(expected_added) and Counter(
        rows(changes.removed())
    ) == Counter(removed)
    assert rows(changes.modified()) == [("edited", "v", "a", "b")]


def test_report_sort_of_added_rows_shuffles_fewer_bytes_than_raw_text(spark, tmp_path):
    exprs = [
        f"left(sha(concat(id div 20, '{name}')), id div 20 * {i} % 17)"
        for i, name in enumerate(LEDGER_COLUMNS)
    ]
    new_df = (
        spark.range(10_000)
        .selectExpr("string(99999 - id)", *exprs[1:])
        .toDF(*LEDGER_COLUMNS)
    )
    edge_case_rows = [
        (f"0{i}", *[text] * len(exprs[1:]))
        for i, text in enumerate([*EDGE_CASE_TEXTS, "\x1f", "\x1e"])
    ]
    new_df = new_df.union(
        create_literal_df(spark, edge_case_rows, new_df.schema.toNullable())
    )
    changes = diff.compare_tables(
        new_df.limit(0), new_df, diff.DiffConfig((LEDGER_COLUMNS[0],))
    )
    added_df = build_report_sections(changes, build_changelog_entries(changes))[ADDED]
    with recorded_tasks(spark, tmp_path) as tasks:
        added_rows = added_df.collect()
    assert added_rows == sorted(new_df.collect())
    text_bytes = sum(len(value or "") for row in added_rows for value in row)
    assert sum(task.bytes_shuffled for task in tasks) < text_bytes / 6


def test_imported_report_is_smaller_than_default_parquet(spark, tmp_path, warehouse):
    report_df = spark.range(5000, numPartitions=1).selectExpr(
        "'N' AS base_name",
        "sha(string(id)) AS aggregation_name",
        "string(id) AS tag_id",
    )
    report_df.write.parquet(f"{tmp_path}/plain")
    write_delimited(report_df, f"{tmp_path}/reports/calc_ledger_20250307084000")
    import_reports(f"{tmp_path}/reports", warehouse)
    assert rows(read_archive(warehouse), *report_df.columns) == rows(report_df)
    assert get_parquet_size_bytes(
        tmp_path / "warehouse"
    ) < 0.75 * get_parquet_size_bytes(tmp_path / "plain")


def test_row_in_two_snapshot_pairs_is_shuffled_once(spark, tmp_path):
    links_df = spark.range(5000).selectExpr(
        "'N' AS source_site", "'N' AS base_name", "'Total' AS aggregation_name", "id"
    )
    archive_df = links_df.crossJoin(spark.range(1, 7).toDF("day")).selectExpr(
        "* EXCEPT (id, day)",
        "make_timestamp_ntz(2025, 3, int(day), 8, 40, 0) AS snapshot_ts",
        "string(id) AS tag_id",
        "if(id = 7 AND day = 6, 'bo', 'ann') AS updater",
    )
    archive_df.write.partitionBy("snapshot_ts").parquet(
        f"{tmp_path}/ledger_snapshots.parquet"
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        actual = rows(
            learned.unusual_change_ranking(spark, str(tmp_path)),
            "place",
            "tag_id",
            "new_value",
        )
    assert (
        actual == [(1, "7", "bo")]
        and sum(task.rows_shuffled for task in tasks) < 1.1 * 6 * 5000
    )


def test_compare_versions_preaggregates_skewed_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED_KEY_ROWS", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "id % 3 AS day", "string(NULL) AS k", "'x' AS v"
    )
    versions_df = skewed_df.union(
        spark.range(3).selectExpr("id", "'rare'", "string(id div 2)")
    )
    pairs_df = create_literal_df(spark, [(1, 0), (2, 1)], "day bigint, eve bigint")
    config = diff.DiffConfig(("k",), repeated_keys=diff.DuplicateKeyPolicy.VALUE_SETS)
    with recorded_tasks(spark, tmp_path) as tasks:
        changes = diff.compare_versions(versions_df, pairs_df, config, "day", "eve")
    assert changes.key_counts == (1, 2, 0) and rows(changes.modified()) == [
        (2, 1, "rare", "v", "0", "1")
    ]
    assert sum(task.rows_shuffled for task in tasks) < 1000


def test_links_of_skewed_rule_are_written_by_multiple_tasks(
    spark, tmp_path, warehouse, as_if_huge, spark_settings, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 2**14)
    spark_settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    tables = {name: table(spark, name, []) for name in CALC_LEDGER_INPUTS}
    tables["rules"] = table(
        spark, "rules", [{"site_id": 1, "id": 0, "aggregation_name": "Total"}]
    )
    business_info_exprs = [f"string(id) AS business_info{n}" for n in (1, 2, 3)]
    tables["rule_points"] = spark.range(30_000, numPartitions=8).selectExpr(
        "1L AS site_id",
        "if(id % 3 = 0, 0, id) AS aggregation_relation_id",
        "id AS tag_id",
        *business_info_exprs,
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        ledger_df = build_calc_ledger(tables, warehouse)
    assert Counter(rows(ledger_df, "aggregation_name")) == {
        ("Total",): 10_000,
        (None,): 20_000,
    }
    assert max(task.rows_written for task in tasks) < 5000
