"""Tests that check approximate aggregates and samples against exact results."""

from collections import Counter
from math import ceil

import pytest

from meterbook.queries import overviews, snapshots
from tests.comparing import rows, run_sql
from tests.made_up import generate_messy_tables, write_tables


@pytest.fixture(params=["generated", "messy"])
def data_dir(request, test_data, tmp_path):
    return (
        str(test_data / "sf0.1")
        if request.param == "generated"
        else write_tables(tmp_path, **generate_messy_tables(4))
    )


def exact(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_approx_asset_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT snapshot_ts, source_site, count(*), count(DISTINCT source_site || '|' || point),
               count(DISTINCT source_site || '|' || rule), count(DISTINCT source_site || '|' || rule || '|' || point)
        FROM (SELECT *, nullif(tag_id, '') AS point, nullif(aggregation_code, '') AS rule FROM ledger_snapshots)
        GROUP BY CUBE (snapshot_ts, source_site)
    """
    expected = {row[:2]: row[2:] for row in exact(query, data_dir)}
    actual = {
        row[:2]: row[2:] for row in rows(snapshots.approx_asset_counts(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for group, (row_count, *distinct_counts) in expected.items():
        assert actual[group] == (
            row_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )


def test_approx_rule_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT snapshot_ts, list(size ORDER BY size) FROM (
            SELECT snapshot_ts, count(*) AS size FROM ledger_snapshots WHERE aggregation_code != ''
            GROUP BY snapshot_ts, source_site, aggregation_code
        ) GROUP BY ALL
    """
    sizes_by_snapshot = dict(exact(query, data_dir))
    actual = rows(snapshots.approx_rule_size_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (ts, pct) for ts in sorted(sizes_by_snapshot) for pct in (25, 50, 90, 99)
    ]
    for ts, pct, rule_count, max_size, estimate in actual:
        sizes = sizes_by_snapshot[ts]
        allowed_sizes = [
            size
            for rank, size in enumerate(sizes, 1)
            if abs(rank - len(sizes) * pct / 100) <= len(sizes) / 200 + 1
        ]
        assert (rule_count, max_size) == (
            len(sizes),
            sizes[-1],
        ) and estimate in allowed_sizes


def test_audit_sample_draws_two_percent_of_each_stratum(spark, data_dir):
    points = set(
        exact(
            "SELECT site_id, id, max(verify_status) FROM points WHERE id NOTNULL GROUP BY ALL",
            data_dir,
        )
    )
    stratum_sizes = Counter((site, status) for site, _, status in points)
    sample = rows(overviews.audit_sample(spark, data_dir))
    assert len({row[:3] for row in sample} & points) == len(sample)
    assert Counter((site, *rest) for site, _, *rest in sample) == {
        (*stratum, size, ceil(size / 50)): ceil(size / 50)
        for stratum, size in stratum_sizes.items()
    }
