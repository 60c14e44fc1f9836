"""Tests for stored tables, snapshots and delimited files."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from meterbook.errors import NotFoundError, SchemaError, StoreError
from meterbook.operators.bounded import create_literal_df
from meterbook.plans.catalog import build_snapshot_catalog
from meterbook.sources import filesystem
from meterbook.sources.delimited import read_delimited, write_delimited
from meterbook.sources.folder import list_files
from meterbook.sources.sites import SOURCE_ERRORS
from tests.comparing import read_csv_rows, rows
from tests.made_up import EDGE_CASE_TEXTS

MONDAY = datetime(2025, 3, 3, 8, 40)
TUESDAY = datetime(2025, 3, 4, 8, 40)


def site_rows(spark, *values):
    return create_literal_df(spark, values, "site_id bigint, v string")


def make_failing_df(spark):
    return spark.range(4).select(
        col("id").alias("site_id"), raise_error("lost").cast("string").alias("v")
    )


@pytest.fixture
def table(spark, warehouse):
    stored_table = warehouse.table("t", "site_id")
    stored_table.replace(site_rows(spark, (1, "a"), (2, "b"), (3, "c")))
    return stored_table


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, table):
    untouched_files = table.read([3]).inputFiles()
    original_df = table.read()
    table.replace(site_rows(spark, (1, "new")), sections=[1, 2])
    assert rows(table.read()) == [(1, "new"), (3, "c")]
    assert table.read([3]).inputFiles() == untouched_files
    assert (table.read([2]).columns, rows(table.read([2]))) == (["site_id", "v"], [])
    assert (
        rows(original_df)
        == rows(table.read(version=1))
        == [(1, "a"), (2, "b"), (3, "c")]
    )


def test_table_can_be_overwritten_from_itself_or_with_empty_df(table):
    table.replace(table.read().filter("site_id = 1"))
    assert rows(table.read()) == [(1, "a")] and len(table.superseded_folders()) == 1
    table.replace(table.read().limit(0))
    assert (table.read().columns, rows(table.read())) == (["site_id", "v"], [])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(SOURCE_ERRORS):
        table.replace(make_failing_df(spark))
    assert len(rows(table.read())) == 3


def test_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(StoreError, match="not being replaced"):
        table.replace(site_rows(spark, (2, "stray")), sections=[1])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.replace(spark.sql("SELECT 1L site_id, 5 extra"), sections=[1])
    assert rows(table.read([1, 2])) == [(1, None, 5), (2, "b", None)]
    with pytest.raises(SchemaError, match="another type"):
        table.replace(spark.sql("SELECT 1L site_id, 5 v"), sections=[1])


def test_reading_missing_partition_or_table_raises(warehouse, table):
    with pytest.raises(NotFoundError, match="no section for: 9"):
        table.read([9])
    with pytest.raises(NotFoundError, match="no table"):
        warehouse.table("other").read()


@pytest.mark.parametrize("has_unicode_names", [True, False])
def test_partition_values_support_special_characters_in_any_locale(
    spark, warehouse, monkeypatch, has_unicode_names
):
    monkeypatch.setattr(filesystem, "has_unicode_names", lambda _: has_unicode_names)
    names = ["", "007", "a/b=c", "100%", "%2F", "东 *", "{x}", "a:b+c", "_hidden"]
    stored_table = warehouse.table("odd [一]", "name")
    stored_table.replace(create_literal_df(spark, list(zip(names)), "name string"))
    assert [rows(stored_table.read([name])) for name in names] == [
        [(name,)] for name in names
    ]
    manifest = warehouse.snapshots("ledger").publish(
        stored_table.read(), MONDAY, "name"
    )
    assert manifest.section_rows == dict.fromkeys(names, 1)
    assert (
        all(path.name.isascii() for path in Path(warehouse.root).rglob("*"))
        != has_unicode_names
    )


def test_snapshot_can_be_read_in_full_or_by_partition(spark, warehouse):
    store = warehouse.snapshots("ledger")
    manifest = store.publish(
        site_rows(spark, (1, ""), (1, None), (2, "b")), MONDAY, "site_id", [1, 2, 3]
    )
    assert (manifest.row_count, manifest.section_rows) == (3, {"1": 2, "2": 1, "3": 0})
    assert rows(store.read(MONDAY)) == [(1, None), (1, ""), (2, "b")]
    assert (rows(store.read(MONDAY, 2)), rows(store.read(MONDAY, 3))) == (
        [(2, "b")],
        [],
    )
    with pytest.raises(NotFoundError, match="no section 4"):
        store.read(MONDAY, 4)


def test_snapshots_are_immutable_and_published_atomically(spark, warehouse):
    store = warehouse.snapshots("ledger")
    store.publish(site_rows(spark, (1, "first")), MONDAY, "site_id")
    store.publish(site_rows(spark, (1, "second")), MONDAY, "site_id")
    with pytest.raises(SOURCE_ERRORS):
        store.publish(make_failing_df(spark), TUESDAY, "site_id")
    assert rows(store.read_history(store.times())) == [(MONDAY, 1, "first")]
    with pytest.raises(NotFoundError):
        store.read(TUESDAY)


def test_snapshot_write_raises_on_row_count_mismatch(spark, warehouse):
    history_df = create_literal_df(
        spark, [(MONDAY, 1), (TUESDAY, 1)], "snapshot_ts timestamp_ntz, site_id int"
    )
    with pytest.raises(StoreError, match="wrote 2 rows .* but read back 1"):
        warehouse.snapshots("ledger").write(history_df, [MONDAY], "site_id")


def test_builds_snapshot_catalog_from_manifest_filenames(spark, warehouse):
    for ledger_name, snapshot_ts in (
        ("calc_ledger", TUESDAY),
        ("calc_ledger", MONDAY),
        ("point_ledger", MONDAY),
    ):
        warehouse.snapshots(ledger_name).publish(
            site_rows(spark), snapshot_ts, "site_id"
        )
    files_df = list_files(
        spark, warehouse.snapshots("calc_ledger").manifest_folder, "calc_*"
    )
    catalog_df = build_snapshot_catalog(files_df, extension=".json")
    assert rows(catalog_df, "recency", "snapshot_ts") == [(1, TUESDAY), (2, MONDAY)]


def test_delimited_text_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\ufeffmark", "nul\0", '"', "\r", "\n", "z" * 100_000]
    input_rows = [(first, last) for first in texts for last in texts[:-1]]
    write_delimited(
        create_literal_df(spark, input_rows, "`第 1` string, b string"),
        str(tmp_path / "out"),
    )
    actual_rows = read_delimited(
        spark, [str(tmp_path / "out")], ["第 1", "b"]
    ).collect()
    assert sorted(map(repr, map(tuple, actual_rows))) == sorted(
        repr((a or None, b or None)) for a, b in input_rows
    )
    assert sorted(read_csv_rows(tmp_path / "out")[1:]) == sorted(
        [a or "", b or ""] for a, b in input_rows
    )


def test_read_delimited_raises_on_header_mismatch(spark, tmp_path):
    Path(tmp_path, "part-0.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SOURCE_ERRORS):
        read_delimited(spark, [str(tmp_path)], ["a", "b"]).collect()
