"""Small synthetic tables for tests. Any invalid values are intentional."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.layout import EQUIPMENT_COLUMNS, POINT_COLUMNS, SUMMARY_COLUMNS

Rows = Sequence[Mapping[str, object]]

_COLUMNS = {
    "sites": "site_id site_name export_dir",
    "points": """site_id id tag_name tag_code tag_desc ori_tag_name equipment_id device_id general_attribute
        business_attribute classification verify_status""",
    "rules": """site_id id aggregation_name aggregation_code business_code application_agency
        business_attribute aggregation_dimension datasource_num equipment_num tag_num description creator
        updater create_time update_time""",
    "rule_points": "site_id aggregation_relation_id tag_id business_info1 business_info2 business_info3",
    "interfaces": """site_id id interface_name interface_code interface_type interface_url service_type
        interface_topic""",
    "services": """site_id agg_relation_id interface_id service_name service_code is_enable statistics_type
        statistics_mode""",
    "equipment": f"site_id id {' '.join(EQUIPMENT_COLUMNS)}",
    "data_sources": "site_id id device_name",
    "workshop_codes": "base_name workshop workshop_code",
    "business_attributes": """id name unit sort_no energy_factor unit_price loss_rate is_energy valid_from
        changed_at aliases extra_json""",
    "snapshot_files": "file_name modified_at size_bytes",
}
_TYPES = {
    **dict.fromkeys(
        ["verify_status", "datasource_num", "equipment_num", "tag_num"], pa.int32()
    ),
    **dict.fromkeys(
        ["create_time", "update_time", "changed_at", "modified_at"], pa.timestamp("us")
    ),
    **dict.fromkeys(["is_enable", "is_energy"], pa.bool_()),
    "size_bytes": pa.int64(),
    "sort_no": pa.int16(),
    "energy_factor": pa.decimal128(10, 4),
    "unit_price": pa.decimal128(12, 4),
    "loss_rate": pa.float64(),
    "valid_from": pa.date32(),
    "aliases": pa.list_(pa.string()),
}


def _get_column_type(column: str) -> pa.DataType:
    return pa.int64() if column.endswith("id") else _TYPES.get(column, pa.string())


SCHEMAS = {
    table: pa.schema((c, _get_column_type(c)) for c in names.split())
    for table, names in _COLUMNS.items()
}
SCHEMAS["ledger_snapshots"] = pa.schema(
    [
        ("snapshot_ts", pa.timestamp("us")),
        *[(name, pa.string()) for name in SUMMARY_COLUMNS],
    ]
)
_POINT_SUMMARY_COLUMNS = (
    "site_name",
    "point_id",
    *POINT_COLUMNS,
    "device_id",
    *EQUIPMENT_COLUMNS,
    "source_device_name",
)
SCHEMAS["point_ledger_snapshots"] = pa.schema(
    [
        ("snapshot_ts", pa.timestamp("us")),
        *[(name, _get_column_type(name)) for name in _POINT_SUMMARY_COLUMNS],
    ]
)

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "a",
        "A",
        " a",
        "é",
        "007",
        "3.0",
        "NA",
        "null",
        "未知",
        "#x",
        "\\",
        'say "hi"',
        '""',
    ],
    *[
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "tab\t",
        "end\\",
        "🔧",
        "，",
        '["a"]',
        "x" * 201,
        "y" * 256,
    ],
]
SNAPSHOT_TIMES = [
    datetime(2025, 3, 5, 8, 40),
    datetime(2025, 3, 6, 8, 40, 0, 250000),
    datetime(2025, 3, 7, 8, 30),
    datetime(2025, 3, 7, 8, 50),
    datetime(2025, 3, 8, 9, 0),
]
SITES = [
    {"site_id": 1, "site_name": "Nörth", "export_dir": "out/a b"},
    {"site_id": 2, "site_name": "Old_South", "export_dir": "out/a b"},
    {"site_id": 3, "site_name": "New_South", "export_dir": ""},
    {
        "site_id": 4,
        "site_name": "东[1] 100% of a name too long for a sheet",
        "export_dir": "out/{东}*",
    },
    {"site_id": 6, "site_name": "Vacant", "export_dir": "out"},
]

_MEDIA = [
    None,
    "",
    " ",
    "Steam",
    "steam ",
    "Stem",
    "Stëam",
    "电力",
    "电力力",
    "电",
    "Eau glacée",
    "eau glace",
]
_SITE_NAMES = [None, "", "north", "Nörth", "Nörth ", "OLD_SOUTH", "未知"]
_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
_TIMES = [
    None,
    *[_DST_GAP_TIME + timedelta(minutes=m) for m in (0, 30, 60.0001, 75, 200)],
]
_TIME_TEXTS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2025-02-30 01:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01",
]
_TIME_TEXTS += [
    "2025-03-09 02:30:00",
    "2025-03-09 02:30:00.000000",
    "1969-12-31 23:59:59.500000",
]
_NUMBER_TEXTS = [
    None,
    "",
    "1",
    "1",
    "0",
    "2",
    "-3",
    "007",
    "3.0",
    " 3",
    "+3",
    "3\n",
    "40000",
    "9" * 20,
    "٣",
]

_SOURCE_VALUES = {
    "site_id": [1, 1, 1, 2, 3, 4, 5],
    "business_attribute": [*_MEDIA, *["Steam"] * 12],
    "name": [None, "", "Steam", "STEAM", "电力", "eau glacee"],
    "base_name": _SITE_NAMES,
    "workshop": [None, "", "Séchage", "sechage", "一车间"],
    "tag_name": [None, "Étuve 1_Température", "PLC_电能", "plain"],
    "tag_desc": [*EDGE_CASE_TEXTS, "Relevé du matin", "RELEVÉ"],
    "business_code": [None, "", "B1", "B1", "B2", "b1"],
    "equipment_type": [None, "", "Pump", "Oven"],
    "equipment_code": [
        None,
        "--",
        "EQ-1",
        "eq 1",
        "ÉQ1",
        *[f"EQ-{n}" for n in range(2, 30)],
    ],
    "statistics_type": [None, "hour", "day", "day", "Day"],
    "statistics_mode": [None, "sum", "sum", "Sum"],
    "updater": [None, "", "ann", "Ann"],
}
_VALUES_BY_TYPE = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.int64(): [None, -1, *range(12)],
    pa.int32(): [None, 0, 1, 1, 1, 2, 3],
    pa.int16(): [None, 7],
    pa.bool_(): [None, False, True, True],
    pa.timestamp("us"): _TIMES,
    pa.decimal128(10, 4): [None, Decimal("1.0050"), Decimal("-1.0050")],
    pa.decimal128(12, 4): [None, Decimal("99999999.9999")],
    pa.float64(): [None, 0.1],
    pa.date32(): [None, date(2020, 2, 29)],
    pa.list_(pa.string()): [None, [], ["介质", None, 'a "b"\n']],
}
_ARCHIVE_VALUES = {
    "source_site": ["Nörth", "Nörth", "South", "a/b=c", "007"],
    "base_name": [None, "", "未知", "Nörth"],
    "aggregation_name": [None, "", "Total", "total", "总量"],
    "aggregation_code": [None, "", "R1", "R2", "R3"],
    "tag_id": [None, "", "1", "2", "3", "03"],
    "service_code": [None, "", "S1", "S2"],
    "verify_status": [None, "", "0", "1", "1", "1", "2"],
    **dict.fromkeys(
        ["equipment_id", "is_enable", "datasource_num", "equipment_num", "tag_num"],
        _NUMBER_TEXTS,
    ),
    **dict.fromkeys(["create_time", "update_time"], _TIME_TEXTS),
}
_FILE_NAMES = [
    *[f"calc_ledger_{ts:%Y%m%d%H%M%S}.xlsx" for ts in SNAPSHOT_TIMES],
    *[
        "calc_ledger_copy_20250307085000.xlsx",
        "calc_ledger_20250230000000.xlsx",
        "calc_ledger_.xlsx",
    ],
    *[
        "calc_ledger_00000101000000.xlsx",
        "Calc_ledger_20250309000000.xlsx",
        "calc_ledger_20250309000060.xlsx",
    ],
    *[
        "point_ledger_20250309023000.xlsx",
        "point_ledger_a20250309023000.xlsx",
        "point_ledger_1.XLSX",
    ],
    *["point_ledger_20250310120000.xlsx", "point_ledger_2025031012000٣.xlsx"],
]
_ROW_COUNTS = {
    "workshop_codes": 12,
    "business_attributes": 8,
    "rule_points": 110,
    "points": 120,
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build the named input table as an Arrow table. Columns omitted from a row are null."""
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_records(columns: str, *values: Sequence[object]) -> Rows:
    """Build one dict per sequence of values, keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    schema = from_arrow_schema(SCHEMAS[name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(make_arrow_table(name, rows), schema)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not passed are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables(seed: int) -> dict[str, Rows]:
    """Generate all tables from small value pools so that nulls, duplicates, ties and collisions are common."""
    rng = random.Random(seed)

    def generate_source_row(name: str) -> dict:
        return {
            f.name: rng.choice(_SOURCE_VALUES.get(f.name, _VALUES_BY_TYPE[f.type]))
            for f in SCHEMAS[name]
        }

    tables = {
        name: [generate_source_row(name) for _ in range(_ROW_COUNTS.get(name, 60))]
        for name in _COLUMNS
    }
    for rows in tables.values():
        rows += rng.sample(rows, 3)
    # Random data rarely has two rules summing the same point into the same interface, so add that case explicitly.
    sum_service = {
        "site_id": 1,
        "interface_id": 1,
        "is_enable": True,
        "statistics_type": "day",
        "statistics_mode": "sum",
    }
    tables["services"] += [
        {**sum_service, "agg_relation_id": rule_id} for rule_id in (None, 1, 2, 2, 3, 4)
    ]
    file_listing = [
        {"file_name": name, "modified_at": _DST_GAP_TIME, "size_bytes": 1}
        for name in _FILE_NAMES
    ]
    tables["ledger_snapshots"] = _generate_messy_archive(rng)
    tables["point_ledger_snapshots"] = [
        {
            **generate_source_row("point_ledger_snapshots"),
            "snapshot_ts": ts,
            "site_name": rng.choice(["", "未知", "Nörth"]),
        }
        for ts in [_DST_GAP_TIME, datetime(2025, 3, 10, 12)] * 40
    ]
    return {**tables, "sites": SITES, "snapshot_files": file_listing}


def _generate_messy_archive(rng: random.Random) -> list[dict]:
    """Generate snapshots as small random mutations of one base ledger. The third snapshot is missing a site."""

    def sample_values(columns: Sequence[str]) -> dict:
        return {
            column: rng.choice(_ARCHIVE_VALUES.get(column, EDGE_CASE_TEXTS))
            for column in columns
        }

    base_ledger = [sample_values(SUMMARY_COLUMNS) for _ in range(90)]
    rows = []
    for snapshot_ts in SNAPSHOT_TIMES:
        for row in base_ledger:
            mutated_row = {
                **row,
                **sample_values(rng.sample(SUMMARY_COLUMNS, rng.choice([0, 0, 1, 9]))),
            }
            if (snapshot_ts, mutated_row["source_site"]) != (
                SNAPSHOT_TIMES[2],
                "South",
            ):
                rows += [{"snapshot_ts": snapshot_ts, **mutated_row}] * rng.choice(
                    [0, 1, 1, 1, 1, 1, 1, 2]
                )
    return rows
