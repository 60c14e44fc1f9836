"""Topologically sort tool calls in chats of any length, preserving the original order where possible.

A call keeps its original position (``place``) unless it depends on a later call. In that case it inherits
that call's ``anchor``, with a ``lag`` one greater than that call's. The sort key is (anchor, lag, place).
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, lit

from meterbook.operators.joins import spread_join
from meterbook.operators.unions import union_all
from meterbook.sources.scratch import materialize

# Number of consecutive positions per block; the calls in a block are sorted together.
BLOCK_PLACES = 2**16


def resolve_call_order(calls: DataFrame) -> DataFrame:
    """Compute the topological sort key of each call.

    Each pass sorts every block as far as its cross-block dependencies are resolved. The number of passes is
    the number of blocks that the longest dependency chain crosses, and no task holds more than one block.

    Args:
        calls: Rows of (place, needs): a call's unique position and the positions of the calls it depends on.

    Returns:
        (place, anchor, lag) for each call, excluding calls that are in a cycle or depend on one.
    """
    null_long = lit(None).cast("long")
    pending_df = calls.select(
        "place",
        explode_outer("needs").alias("needed"),
        null_long.alias("anchor"),
        null_long.alias("lag"),
    )
    resolved_dfs = []
    while True:
        blocks = pending_df.withColumn(
            "block", expr(f"place div {BLOCK_PLACES}")
        ).groupBy("block")
        resolved_dfs.append(
            materialize(
                blocks.applyInArrow(
                    _topological_sort_block, "place long, anchor long, lag long"
                )
            )
        )
        unresolved_df = spread_join(
            pending_df, resolved_dfs[-1], ["place"], "left_anti"
        )
        updated_df = materialize(
            spread_join(
                unresolved_df,
                resolved_dfs[-1].toDF("needed", "new_anchor", "new_lag"),
                ["needed"],
                "left",
            )
        )
        if updated_df.filter("new_anchor IS NOT NULL").isEmpty():
            return union_all(resolved_dfs)
        pending_df = updated_df.selectExpr(
            "place",
            "needed",
            "nvl(anchor, new_anchor) AS anchor",
            "nvl(lag, new_lag) AS lag",
        )


def _topological_sort_block(needs: pa.Table) -> pa.Table:
    """Run Kahn's algorithm on one block. Each edge carries its dependency's anchor and lag if already resolved."""
    sort_keys = {place: (place, 0) for place in needs["place"].to_pylist()}
    in_degree = dict.fromkeys(sort_keys, 0)
    dependents = defaultdict(list)
    for place, dep, anchor, lag in zip(
        *(needs[name].to_pylist() for name in ("place", "needed", "anchor", "lag"))
    ):
        if anchor is not None:
            sort_keys[place] = max(sort_keys[place], (anchor, lag + 1))
        elif dep is not None:
            in_degree[place] += 1
            dependents[dep].append(place)

    ready = [place for place, degree in in_degree.items() if not degree]
    for place in ready:
        anchor, lag = sort_keys[place]
        for dependent in dependents[place]:
            sort_keys[dependent] = max(sort_keys[dependent], (anchor, lag + 1))
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                ready.append(dependent)
    row_type = pa.struct(dict.fromkeys(("place", "anchor", "lag"), pa.int64()))
    return pa.Table.from_struct_array(
        pa.array([(place, *sort_keys[place]) for place in ready], row_type)
    )
