"""Tests for the ML models, evaluated on held-out data."""

import logging
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product
from math import log2
from statistics import mean

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from meterbook.learning.edit_risk import predict_rule_edit_risk
from meterbook.learning.media import classify_media
from meterbook.learning.profiles import cluster_equipment_profiles
from meterbook.learning.suggestions import suggest_rule_points
from meterbook.learning.surprise import FREQUENCY_FEATURES, rank_unusual_changes
from meterbook.plans.changelog import change_history
from meterbook.plans.history import EDITABLE_RULE_FIELDS
from meterbook.sources.folder import ParquetSource
from tests.comparing import rows, run_sql
from tests.made_up import SNAPSHOT_TIMES, generate_messy_tables, table


@pytest.fixture
def generated(spark, test_data):
    return ParquetSource(spark, str(test_data / "sf0.1"))


def test_media_classifier_is_accurate_on_held_out_points(generated, caplog):
    caplog.set_level(logging.INFO, "meterbook")
    predictions = classify_media(generated.table("points")).collect()
    assert (
        mean(
            row.known_medium == row.predicted_medium
            for row in predictions
            if row.known_medium
        )
        > 0.8
    )
    assert all(row.predicted_medium and 0 <= row.confidence <= 1 for row in predictions)
    assert "held-out points" in caplog.text


def test_held_out_labels_do_not_leak_into_training(spark):
    train_rows = [
        (1, "kWh", " Électricité"),
        (2, "kWh", "electricite"),
        (3, "flow", "Water"),
        (None, "flow", "x"),
    ]
    test_rows = [
        (5, "kWh", "water"),
        (5, "kWh", "water"),
        (6, "flow", ""),
        (7, None, None),
    ]
    points = [
        {"site_id": 1, "id": i, "tag_name": name, "business_attribute": m}
        for i, name, m in train_rows + test_rows
    ]
    actual = rows(
        classify_media(table(spark, "points", points)),
        "point_id",
        "known_medium",
        "predicted_medium",
    )
    assert actual == [
        *[(5, "water", "electricite")] * 2,
        (6, None, "water"),
        (7, None, "electricite"),
    ]


@pytest.mark.parametrize(
    ("medium", "expected"), [("Air", ("air", 1.0)), (None, (None, 0.0))]
)
def test_media_classifier_handles_too_few_labels(spark, medium, expected):
    points_df = table(
        spark,
        "points",
        [
            {"site_id": 1, "id": 1, "business_attribute": medium},
            {"site_id": 1, "id": 2},
        ],
    )
    assert set(rows(classify_media(points_df), "predicted_medium", "confidence")) == {
        expected
    }


def test_media_classifier_learns_hundreds_of_classes(spark):
    labels = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=2)]
    points = [
        {
            "site_id": 1,
            "id": 10 * label_idx + sample_idx,
            "tag_name": f"pump_{label}",
            "business_attribute": label,
        }
        for label_idx, label in enumerate(labels)
        for sample_idx in range(10)
    ]
    assert rows(
        classify_media(table(spark, "points", points)),
        "known_medium",
        "predicted_medium",
    ) == sorted(zip(labels * 2, labels * 2))


def compute_squared_distances(profiles):
    media = {medium for profile in profiles.values() for medium in profile}
    centroid = {
        medium: mean(profile.get(medium, 0) for profile in profiles.values())
        for medium in media
    }
    return {
        key: sum((p.get(medium, 0) - centroid[medium]) ** 2 for medium in media)
        for key, p in profiles.items()
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_have_exact_distances_and_explain_most_variance(
    spark, test_data, scale
):
    sql = """
        SELECT site_id, equipment_id, medium, count(*) / sum(count(*)) OVER (PARTITION BY site_id, equipment_id)
        FROM (SELECT *, trim(lower(strip_accents(business_attribute)), ' ') AS medium FROM points)
        WHERE medium != '' AND equipment_id IS NOT NULL GROUP BY site_id, equipment_id, medium
    """
    profiles = defaultdict(dict)
    for site_id, equipment_id, medium, share in map(
        dict.values, run_sql(sql, test_data / scale).to_pylist()
    ):
        profiles[site_id, equipment_id][medium] = share
    points_df = ParquetSource(spark, str(test_data / scale)).table("points")
    assignments = {
        (row.site_id, row.equipment_id): row
        for row in cluster_equipment_profiles(points_df).collect()
    }

    assert assignments.keys() == profiles.keys()
    for cluster in range(8):
        members = {
            key: profiles[key]
            for key, row in assignments.items()
            if row.cluster_no == cluster
        }
        distances = {key: assignments[key].squared_distance for key in members}
        assert distances == pytest.approx(compute_squared_distances(members), abs=1e-9)
    assert (
        sum(row.squared_distance for row in assignments.values())
        <= sum(compute_squared_distances(profiles).values()) / 2
    )


def test_identical_profiles_share_a_cluster(spark):
    media = {
        1: ["Air", "gas"],
        2: ["air ", "air", "GAS", "gas"],
        3: ["gas", "", None],
        4: [" "],
        None: ["air"],
    }
    points = [
        {"site_id": 1, "equipment_id": i, "business_attribute": m}
        for i, ms in media.items()
        for m in ms
    ]
    actual = rows(cluster_equipment_profiles(table(spark, "points", points)))
    assert [(row[1], row[2], row[4]) for row in actual] == [
        (1, 2, 0),
        (2, 4, 0),
        (3, 1, 0),
    ]
    assert actual[0][3] == actual[1][3] != actual[2][3]
    assert rows(cluster_equipment_profiles(table(spark, "points", []))) == []


def test_rare_media_form_separate_clusters(spark):
    equipment_media = [[f"common {n}" for n in range(100)]] * 30 + [
        [f"rare {n}"] for n in range(6)
    ] * 20
    points = [
        {"site_id": 1, "equipment_id": i, "business_attribute": m}
        for i, ms in enumerate(equipment_media)
        for m in ms
    ]
    actual = rows(
        cluster_equipment_profiles(table(spark, "points", points)),
        "cluster_no",
        "squared_distance",
    )
    assert (
        len({cluster for cluster, _ in actual}) == 7
        and sum(distance for _, distance in actual) < 1e-9
    )


def test_rare_value_of_high_cardinality_feature_affects_edit_risk(spark):
    agencies = [*[f"usual {n}" for n in range(1100)] * 2, "restless", "calm"]
    snapshot_rows = [
        {
            "snapshot_ts": datetime(2025, 3, day),
            "aggregation_code": str(i),
            "application_agency": agency,
            "description": str(day * (agency == "restless")),
        }
        for i, agency in enumerate(agencies)
        for day in (1, 2)
    ]
    snapshot_rows += [
        {
            "snapshot_ts": datetime(2025, 3, day),
            "aggregation_code": agency,
            "application_agency": agency,
        }
        for agency in ("restless", "unheard of")
        for day in (2, 3)
    ]
    archive_df = table(
        spark,
        "ledger_snapshots",
        [{"source_site": "N", **row} for row in snapshot_rows],
    )
    risks = dict(rows(predict_rule_edit_risk(archive_df), "aggregation_code", "risk"))
    assert risks["restless"] > 1.1 * risks["unheard of"]


def test_edit_risk_auc_exceeds_threshold(generated):
    predictions = predict_rule_edit_risk(generated.archive()).collect()
    edited, unedited = (
        [row.risk for row in predictions if row.was_edited == label]
        for label in (True, False)
    )
    assert mean((a > b) + (a == b) / 2 for a in edited for b in unedited) > 0.6
    assert all(0 < row.risk < 1 for row in predictions)


def test_latest_snapshot_is_used_only_for_labels(spark):
    def predict_risks(latest_description, days=(1, 2, 3)):
        snapshot_rows = [
            {
                "snapshot_ts": datetime(2025, 3, day),
                "source_site": "N",
                "aggregation_code": f"{agency}{i}",
                "application_agency": agency,
                "description": (
                    latest_description if day == 3 else str(day * (agency == "Trial"))
                ),
            }
            for day in days
            for agency in ("Costing", "Trial")
            for i in range(5)
        ]
        return rows(
            predict_rule_edit_risk(table(spark, "ledger_snapshots", snapshot_rows)),
            "aggregation_code",
            "was_edited",
            "risk",
        )

    baseline = predict_risks("0")
    edited = predict_risks("new")
    assert [row[2] for row in baseline] == pytest.approx(
        [row[2] for row in edited], abs=1e-12
    )
    assert (baseline[0][1], edited[0][1]) == (False, True) and baseline[0][
        2
    ] < baseline[-1][2]
    assert predict_risks("0", days=(2, 3)) == []


def test_edit_labels_on_messy_data_match_brute_force(spark):
    archive = generate_messy_tables(seed=5)["ledger_snapshots"]
    rows_by_key = defaultdict(list)
    for row in archive:
        rows_by_key[
            row["source_site"], row["aggregation_code"], row["snapshot_ts"]
        ].append(row)
    state = {
        key: [max(r[f] or "" for r in group) for f in EDITABLE_RULE_FIELDS]
        for key, group in rows_by_key.items()
    }
    previous_ts, latest_ts = SNAPSHOT_TIMES[-2:]
    expected = [
        (site, code, state[site, code, previous_ts] != state[site, code, latest_ts])
        for site, code, snapshot_ts in state
        if code and snapshot_ts == latest_ts and (site, code, previous_ts) in state
    ]
    actual = rows(predict_rule_edit_risk(table(spark, "ledger_snapshots", archive)))
    assert [row[:3] for row in actual] == sorted(expected) and all(
        0 < row[3] < 1 for row in actual
    )


def test_suggestions_recover_held_out_links(generated):
    tables = generated.tables("rules", "rule_points", "points", "equipment")
    links_df = tables["rule_points"]
    is_held_out = pmod(xxhash64("site_id", "tag_id"), lit(20)) == 0
    held_out = set(
        rows(
            links_df.filter(is_held_out), "site_id", "aggregation_relation_id", "tag_id"
        )
    )
    suggestions = suggest_rule_points(
        **{**tables, "rule_points": links_df.filter(~is_held_out)}, min_score=0
    ).collect()
    high_score_hits, low_score_hits = (
        [
            (row.site_id, row.rule_id, row.tag_id) in held_out
            for row in suggestions
            if (row.score >= 0.3) == is_high_score
        ]
        for is_high_score in (True, False)
    )
    assert sum(high_score_hits) > len(held_out) / 3 and mean(
        high_score_hits
    ) > 5 * mean(low_score_hits)
    assert max(Counter((row.site_id, row.rule_id) for row in suggestions).values()) == 5


@pytest.mark.parametrize(
    ("machine", "names"),
    [
        (9, {1: "Pump_Energy", 2: "Pump_Reactive", 3: "Pump_Alarm"}),
        (9, {1: "Pump_Inlet_Flow", 2: "Pump_Outlet_Flow", 3: "Pump_Bypass_Flow"}),
        (None, {1: "Pump_Energy", 2: "Pump_Reactive", 3: "Pump_Alarm"}),
    ],
    ids=["by the name's end", "by the name's middle", "without equipment"],
)
def test_suggests_points_linked_by_peer_rules_at_other_sites(spark, machine, names):
    sites = range(1, 7)
    rows_by_table = {
        "rules": [{"site_id": site, "id": 1, "business_code": "B"} for site in sites],
        "rule_points": [
            {"site_id": site, "aggregation_relation_id": 1, "tag_id": point_id}
            for site in sites
            for point_id in ([1, 1, None] if site == 6 else [1, 2])
        ],
        "points": [
            {"site_id": s, "id": i, "equipment_id": machine, "tag_name": n}
            for s in sites
            for i, n in names.items()
        ],
        "equipment": [],
    }
    suggestions_df = suggest_rule_points(
        **{name: table(spark, name, records) for name, records in rows_by_table.items()}
    )
    assert rows(suggestions_df, "site_id", "rule_id", "place", "tag_name") == [
        (6, 1, 1, names[2])
    ]


def test_anomalous_change_is_ranked_first(spark):
    snapshot_rows = [
        {
            "snapshot_ts": datetime(2025, 3, day),
            "aggregation_name": f"r{n}",
            "updater": "ann",
            "tag_num": str(day),
        }
        for day in range(1, 6)
        for n in range(4)
    ]
    snapshot_rows[-1]["interface_url"] = "elsewhere"
    history_df = change_history(
        table(
            spark,
            "ledger_snapshots",
            [{"source_site": "N", **row} for row in snapshot_rows],
        )
    )
    ranked = rows(
        rank_unusual_changes(history_df, date(2025, 3, 5)), "place", "field", "surprise"
    )
    assert [row[:2] for row in ranked] == [
        (1, "interface_url"),
        *[(rank, "tag_num") for rank in range(2, 6)],
    ]
    assert ranked[0][2] > 5 * ranked[1][2]


def test_surprise_scores_on_messy_data_match_brute_force(spark):
    history_df = change_history(
        table(
            spark, "ledger_snapshots", generate_messy_tables(seed=5)["ledger_snapshots"]
        )
    )
    scoring_date = SNAPSHOT_TIMES[-1].date()

    def get_features(row):
        return {
            "source_site": row.source_site,
            "subject": row.field or row.change_type,
            "updater": row.updater,
        }

    changes = history_df.collect()
    prior_changes = [row for row in changes if row.snapshot_ts.date() < scoring_date]
    edits = {
        (
            row.snapshot_ts,
            row.aggregation_name,
            *get_features(row).values(),
        ): get_features(row)
        for row in prior_changes
    }.values()

    def compute_surprisal(change, context_col, outcome_col):
        matches = [
            edit[outcome_col] == change[outcome_col]
            for edit in edits
            if edit[context_col] == change[context_col]
        ]
        return -log2((sum(matches) + 0.5) / (len(matches) + 1))

    ranked = sorted(
        rank_unusual_changes(history_df, scoring_date).collect(),
        key=lambda row: row.place,
    )
    scores = [row.surprise for row in ranked]
    assert [row.place for row in ranked] == list(
        range(1, len(changes) - len(prior_changes) + 1)
    )
    assert scores == sorted(scores, reverse=True)
    assert scores == pytest.approx(
        [
            sum(
                compute_surprisal(get_features(row), *cols)
                for cols in FREQUENCY_FEATURES.values()
            )
            for row in ranked
        ]
    )
