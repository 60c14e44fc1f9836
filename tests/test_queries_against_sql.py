"""Check that every query with a DuckDB reference statement returns exactly the same result as that statement."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterbook.cli import get_named_queries
from meterbook.layout import SITE_TABLES
from tests.comparing import assert_matches_sql
from tests.made_up import SCHEMAS, SITES, generate_messy_tables, write_tables

QUERIES = get_named_queries()


def _find_sql_statement(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _find_sql_statement(name))
}

# These queries take a separate code path on empty input, as there is nothing to compare, publish or iterate over.
EMPTY_INPUT_QUERIES = """
    daily_refresh_and_audit daily_changelog changelog_site_reports changelog_backfill link_master_merge
    snapshot_delta_store snapshot_key_overlap ledger_report_export approx_dominant_values rule_clusters
    fault_review_order rule_nesting_levels incremental_changelog stream_verification_alerts snapshot_retention
    point_ledger_changelog snapshot_baselines
""".split()

# These queries read partition columns from a streaming source, return them, or filter on them.
PARTITIONED_INPUT_QUERIES = """
    stream_calc_ledger stream_rule_upsert stream_edit_activity stream_editor_sessions stream_verification_alerts
    ledger_as_of latest_snapshot daily_changelog point_ledger_changelog link_master_merge snapshot_delta_store
    snapshot_retention changelog_backfill calc_ledger site_staging_sync
""".split()

CASES = [
    *[(dataset, name) for dataset in ("generated", "messy") for name in SQL_STATEMENTS],
    *[("partitioned", name) for name in PARTITIONED_INPUT_QUERIES],
    *[("empty", name) for name in EMPTY_INPUT_QUERIES],
]


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]
    # Ordered windows that run in so few tasks are only allowed for the per-_range totals in add_row_numbers.
    assert not re.search(
        r"windowspecdefinition\((ledger#\d+, )?(?!_range#)\w+#\w+ (ASC|DESC)", plan
    )


def partitioned(spark, source_dir, target_dir):
    """Copy a data directory, partitioning site tables by site and archives by snapshot time (and site, for links)."""
    partition_cols = dict.fromkeys(SITE_TABLES, ["site_id"])
    partition_cols |= {
        "ledger_snapshots": ["snapshot_ts", "source_site"],
        "point_ledger_snapshots": ["snapshot_ts"],
    }
    for name in SCHEMAS:
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(
            f"{target_dir}/{name}.parquet", partitionBy=partition_cols.get(name)
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, test_data, tmp_path_factory):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        "generated": str(test_data / "sf0.001"),
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), sites=SITES),
    }
    data_dirs["partitioned"] = partitioned(
        spark, data_dirs["messy"], tmp_path_factory.mktemp("partitioned")
    )

    def check_query(dataset, query_name):
        result_df = QUERIES[query_name](spark, data_dirs[dataset])
        assert_scalable_plan(result_df)
        assert_matches_sql(
            result_df,
            SQL_STATEMENTS[query_name],
            data_dirs["messy" if dataset == "partitioned" else dataset],
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    df_class = type(spark.range(0))
    pool = ThreadPoolExecutor(6)
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        # Many queries write a table and return it read back, so also check each plan at write time.
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_scalable_plan(df) or original_write(df)),
        )
        yield {case: pool.submit(check_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
