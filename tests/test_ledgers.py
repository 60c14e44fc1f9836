"""Tests for ledger join semantics: key matching, unmatched rows and fan-out."""

import pytest

from meterbook.errors import SchemaError
from meterbook.plans.ledgers import (
    CALC_LEDGER_INPUTS,
    calc_ledger,
    build_point_ledger_export,
    point_ledger,
)
from meterbook.plans.search import search_points
from tests.comparing import rows
from tests.made_up import table


def inputs(spark, **table_rows):
    """Build all ledger input tables, with site_id defaulting to 1."""
    rows_by_table = {
        name: [{"site_id": 1, **row} for row in table_rows.get(name, [])]
        for name in CALC_LEDGER_INPUTS
    }
    return {name: table(spark, name, rows_by_table[name]) for name in rows_by_table}


def make_rule_point(rule_id, point_id, **extra_fields):
    return {"aggregation_relation_id": rule_id, "tag_id": point_id, **extra_fields}


def test_point_join_matches_within_site_and_keeps_unmatched_links(spark):
    tables = inputs(
        spark,
        rule_points=[
            make_rule_point(1, 1),
            make_rule_point(1, 1, site_id=2),
            make_rule_point(1, 1, site_id=3),
            make_rule_point(1, None),
        ],
        points=[
            {"id": 1, "tag_name": "one"},
            {"site_id": 2, "id": 1, "tag_name": "two"},
            {"tag_name": "no id"},
        ],
    )
    actual = rows(calc_ledger(tables), "site_id", "tag_id", "tag_name")
    assert actual == [(1, None, None), (1, "1", "one"), (2, "1", "two"), (3, "1", None)]


def test_service_join_fans_out_links_only_for_existing_rules(spark):
    tables = inputs(
        spark,
        rule_points=[make_rule_point(rule_id, rule_id) for rule_id in (1, 2, 3)],
        rules=[{"id": 1}, {"id": 2}],
        services=[
            {"agg_relation_id": rule_id, "is_enable": enabled}
            for rule_id, enabled in ((2, True), (2, False), (3, True))
        ],
    )
    assert rows(calc_ledger(tables), "tag_id", "is_enable") == [
        ("1", None),
        ("2", "0"),
        ("2", "1"),
        ("3", None),
    ]


def test_media_join_ignores_case_and_accents_but_not_spaces(spark):
    media = ["Café", "cafe ", "steam"]
    tables = inputs(
        spark,
        rule_points=[make_rule_point(i, None) for i in range(3)],
        rules=[
            {"id": i, "business_attribute": medium} for i, medium in enumerate(media)
        ],
        business_attributes=[
            {"id": i, "name": name} for i, name in enumerate(["cafe", "Steam", "steam"])
        ],
    )
    actual = rows(calc_ledger(tables), "rule_attribute", "rule_attribute_id")
    assert actual == [("Café", "0"), ("cafe ", None), ("steam", "1"), ("steam", "2")]


def test_workshop_code_is_looked_up_per_site(spark):
    tables = inputs(
        spark,
        rule_points=[make_rule_point(1, 1)],
        points=[{"id": 1, "equipment_id": 5}],
        equipment=[{"id": 5, "base_name": "SOUTH", "workshop": "Paint"}],
        workshop_codes=[
            {"base_name": s, "workshop": "paint", "workshop_code": s[0]}
            for s in ("North", "South")
        ],
    )
    assert rows(calc_ledger(tables), "base_name", "workshop_code") == [("SOUTH", "S")]


def test_dictionary_missing_join_key_raises_schema_error(spark):
    tables = inputs(spark)
    with pytest.raises(SchemaError, match="workshop_codes lacks the columns: workshop"):
        calc_ledger(
            {**tables, "workshop_codes": tables["workshop_codes"].drop("workshop")}
        )


def test_point_ledger_and_export_differ_in_device_id_and_null_key_handling(spark):
    tables = inputs(
        spark,
        points=[{"id": 1, "equipment_id": 10, "device_id": 20}, {"id": 2}],
        equipment=[
            {"id": 10, "equipment_name": "Pump"},
            {"equipment_name": "Unassigned"},
        ],
    )
    columns = ("point_id", "device_id", "equipment_name")
    assert rows(point_ledger(tables), *columns) == [
        ("1", "10", "Pump"),
        ("2", None, None),
    ]
    assert rows(build_point_ledger_export(tables), *columns) == [
        ("1", "20", "Pump"),
        ("2", None, "Unassigned"),
    ]


def test_search_requires_every_term_to_match_some_field(spark):
    tables = inputs(
        spark,
        points=[
            {"id": 1, "equipment_id": 1, "tag_desc": "x" * 5000 + " Température (a.b)"},
            {"id": 2, "equipment_id": 1},
        ],
        equipment=[{"id": 1, "equipment_name": "Étuve"}],
    )
    matches_df = search_points(
        tables, ["ETUVE temperature", "(a.b)", "(a+b)", "etuve absent"]
    )
    assert rows(matches_df, "search_text", "point_id", "hit_fields") == [
        ("(a.b)", "1", "tag_desc"),
        ("ETUVE temperature", "1", "tag_desc,equipment_name"),
    ]
