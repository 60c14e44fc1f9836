"""Tests for JDBC sources and sinks, using an in-memory Derby database embedded in the Spark JVM."""

import json
import uuid
from dataclasses import replace
from decimal import Decimal

import pytest

from meterbook.cli import main
from meterbook.errors import NotFoundError, SchemaError, SettingsError
from meterbook.jobs.dictionaries import DictionarySpec, sync_dictionaries
from meterbook.jobs.staging import sync_staging
from meterbook.operators.bounded import create_literal_df
from meterbook.sources.jdbc import Database, SiteDatabases
from meterbook.sources.sites import Site
from tests.comparing import rows
from tests.made_up import write_tables


@pytest.fixture
def new_database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return lambda: Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )


def test_site_settings_override_defaults(spark):
    # These are dummy credentials for this test.
    defaults = {
        "url": "jdbc:x://{host}:{port}/db",
        "port": 1,
        "options": {"user": "u", "password": "hush"},
    }
    database = Database.from_settings(
        spark, defaults, {"host": "h", "port": 2, "options": {"user": "own"}}
    )
    assert (database.url, database.options) == (
        "jdbc:x://h:2/db",
        {"user": "own", "password": "hush"},
    )
    assert "hush" not in repr(database)
    with pytest.raises(SettingsError, match="host"):
        Database.from_settings(spark, defaults)


def test_batched_overwrite_round_trips_through_partitioned_read(spark, new_database):
    database = new_database()
    input_rows = [
        (None, "no id"),
        *[(i, None if i % 2 else f"é{i}") for i in range(250)],
    ]
    database.replace_table("points", spark.sql("SELECT 'earlier' AS other"))
    database.replace_table(
        "points",
        create_literal_df(spark, input_rows, "id bigint, name string"),
        batch_size=100,
    )
    result_df = database.table("points")
    assert rows(result_df) == input_rows
    assert result_df.rdd.getNumPartitions() == 4


def test_oversized_value_raises_before_table_is_dropped(spark, new_database):
    database = new_database()
    database.replace_table("t", spark.sql("SELECT 'abc' AS name"), width=3)
    with pytest.raises(SchemaError, match="name has values over 3"):
        database.replace_table("t", spark.sql("SELECT 'abcd' AS name"), width=3)
    assert rows(database.table("t")) == [("abc",)]


def test_sync_staging_reads_each_site_from_its_own_database(
    spark, new_database, warehouse
):
    first_db = new_database()
    second_db = replace(new_database(), table_names={"points": "local_points"})
    first_db.replace_table("points", spark.sql("SELECT 1 AS id, true AS flag"))
    second_db.replace_table("points", spark.sql("SELECT '01' AS id, 'x' AS extra"))
    source = SiteDatabases(
        spark,
        {
            1: first_db,
            2: second_db,
            3: Database(spark, "jdbc:derby:memory:unreachable"),
        },
    )

    failures = sync_staging(
        source, [Site(1, "A"), Site(2, "B"), Site(3, "C")], warehouse, ["points"]
    )

    assert list(failures) == [Site(3, "C")]
    assert rows(warehouse.staged("points").read()) == [
        (1, "1", "1", None),
        (2, "01", None, "x"),
    ]


def test_sync_dictionaries_preserves_types_and_skips_missing_tables(
    spark, new_database, warehouse, caplog
):
    database = replace(new_database(), table_names={"media": "energy.media"})
    database.replace_table("media", spark.sql("SELECT 1 AS id, 1.2345 AS `unit-price`"))

    specs = [DictionarySpec("absent"), DictionarySpec("media", renames={"id": "编号"})]
    assert sync_dictionaries(database, warehouse, specs) == {}

    assert warehouse.dictionary("media").read().first().asDict() == {
        "编号": 1,
        "unitprice": Decimal("1.2345"),
    }
    assert "absent is skipped" in caplog.text
    with pytest.raises(NotFoundError):
        database.table("absent")


def test_copy_to_database_writes_per_site_ledger_tables(
    spark, new_database, warehouse, tmp_path
):
    database = new_database()
    ledger_df = spark.sql("SELECT 1L AS site_id, 'x' AS v")
    for name in ("calc_ledger", "point_ledger"):
        warehouse.ledger(name).replace(ledger_df, sections=[1, 2])
    warehouse.equipment_master().replace(ledger_df.drop("site_id"))
    tables_dir = write_tables(
        tmp_path / "in", sites=[Site(1, "Far North")._asdict(), Site(2, "B")._asdict()]
    )
    settings = {
        "output_dir": warehouse.root,
        "tables_dir": tables_dir,
        "ledger_database": {"url": database.url},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))

    assert main(["copy-to-database", str(tmp_path / "settings.json")]) == 0

    table_names = [
        "calc_ledger_1_FarNorth",
        "point_ledger_1_FarNorth",
        "equipment_master",
        "calc_ledger_2_B",
    ]
    assert [rows(database.table(name)) for name in table_names] == [
        [("x",)],
        [("x",)],
        [("x",)],
        [],
    ]
