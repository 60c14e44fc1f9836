"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

Queries and data vectors are assigned to pivots. Per-cell statistics bound the score a vector can reach for
each query group, and a vector is replicated only to the groups where it is a candidate. Each group is split
into tiles of bounded size, so a skewed cell is spread over many tasks. If the vectors are not clustered, the
bounds prune little and the join degrades to comparing every query with every vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, size, xxhash64
from pyspark.sql.types import IntegralType

from meterbook.errors import SettingsError
from meterbook.llm import voronoi
from meterbook.llm.words import splitmix64
from meterbook.operators.ranking import top_n_per_group
from meterbook.session import get_shuffle_partitions

NEIGHBOURS = 20

# Maximum sample size for fitting the pivots. The choice of pivots affects performance, never the result.
PIVOT_SAMPLE = 8192
MAX_PIVOTS = 1024

# Approximate size limit for each side of a tile.
TILE_BYTES = 32 * 2**20

_MIN_TILE_ROWS = 256
_SCORES_AT_ONCE = 2**21
_TILE = ["group", "query_slice", "data_slice"]


def find_nearest_neighbours(
    queries: DataFrame, data: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, or all if there are fewer.

    Both inputs have the columns (vec_id, embedding). A query never matches a row with its own id, and ties
    are broken by the smaller id. Rows are dropped if the id or the vector is null, or a component is null
    or not finite. Shorter vectors are zero-padded. Data rows are not deduplicated, and queries with the
    same id share one ranking.

    Returns:
        (query_id, rank, vec_id, score), ranked from 1. If both inputs hold integers, the score is an exact
        long that saturates on overflow; otherwise it is a double.
    """
    if k < 1:
        raise SettingsError("ask for at least one neighbour")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "long" if is_integral else "double"
    queries, data = _filter_valid_vectors(queries, element_type), _filter_valid_vectors(
        data, element_type
    )

    plan = plan_join(queries, data, k)
    tile_schema = f"group long, query_slice long, data_slice long, vec_id long, embedding array<{element_type}>"
    num_partitions = get_shuffle_partitions(data.sparkSession)
    query_tiles = (
        queries.mapInArrow(plan.deal_queries, tile_schema)
        .repartition(num_partitions, *_TILE)
        .groupBy(*_TILE)
    )
    data_tiles = (
        data.mapInArrow(plan.deal_data, tile_schema)
        .repartition(num_partitions, *_TILE)
        .groupBy(*_TILE)
    )
    dimensions = plan.dimensions
    score_schema = f"query_id long, vec_id long, score {element_type}"
    tiles = query_tiles.cogroup(data_tiles)
    tile_top_k = tiles.applyInArrow(
        lambda left, right: _find_top_k_in_tile(left, right, dimensions, k),
        score_schema,
    )
    ranked = top_n_per_group(
        tile_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS long)", f"CAST(embedding AS array<{number}>)"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = components
    return matrix


@dataclass(frozen=True)
class JoinPlan:
    """The assignment of queries and data vectors to tiles.

    Attributes:
        group_of: The group index of each cell.
        query_slices: The number of query slices in each group.
        data_slices: The number of data slices in each group.
    """

    dimensions: int
    cells: voronoi.QueryCells
    group_of: np.ndarray
    query_slices: np.ndarray
    data_slices: np.ndarray

    def deal_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign each query to the group of its nearest enclosing cell and replicate it to every data slice."""
        for batch in filter(len, batches):
            angles = _query_angles(
                _to_matrix(batch.column("embedding"), self.dimensions),
                self.cells.pivots,
            )
            query_groups = self.group_of[
                np.where(self.cells.enclose(angles), angles, np.inf).argmin(axis=1)
            ]
            for group in np.unique(query_groups):
                rows = batch.filter(query_groups == group)
                for data_slice in range(self.data_slices[group]):
                    yield _with_tile_key(
                        rows,
                        group,
                        _assign_slices(rows, self.query_slices[group]),
                        data_slice,
                    )

    def deal_data(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each data vector to every query slice of the groups where it is a candidate."""
        for batch in filter(len, batches):
            is_candidate = self.cells.need(
                _to_matrix(batch.column("embedding"), self.dimensions)
            )
            for group in np.unique(self.group_of[is_candidate.any(axis=0)]):
                rows = batch.filter(is_candidate[:, self.group_of == group].any(axis=1))
                for query_slice in range(self.query_slices[group]):
                    yield _with_tile_key(
                        rows,
                        group,
                        query_slice,
                        _assign_slices(rows, self.data_slices[group]),
                    )


def _query_angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the angles to the pivots. A zero query ties with every vector, so it gets pi to disable pruning."""
    return np.where(
        vectors.any(axis=1)[:, None], voronoi.compute_angles(vectors, pivots), np.pi
    )


def _assign_slices(rows: pa.RecordBatch, num_slices: int) -> np.ndarray:
    """Assign each row to a slice by hashing its id, which keeps the assignment deterministic across task retries."""
    return (
        splitmix64(rows.column("vec_id").to_numpy().view(np.uint64))
        % np.uint64(num_slices)
    ).astype(np.int64)


def _with_tile_key(rows: pa.RecordBatch, *tile_key: np.ndarray | int) -> pa.RecordBatch:
    key_columns = [np.full(len(rows), part, np.int64) for part in tile_key]
    return pa.record_batch([*key_columns, *rows.columns], [*_TILE, *rows.column_names])


def plan_join(queries: DataFrame, data: DataFrame, k: int) -> JoinPlan:
    """Choose the pivots, summarise both inputs by cell, and compute each cell's bound and each group's tiles.

    Only bounded data is collected to the driver: the pivot sample, plus one summary row and the top
    ``k + 1`` data vectors per cell.
    """
    sizes = [
        df.agg(count("*"), F.max(size("embedding"))).first() for df in (queries, data)
    ]
    (query_count, _), (data_count, _) = sizes
    dimensions = max(max_size or 1 for _, max_size in sizes)
    max_tile_rows = TILE_BYTES // (8 * dimensions)
    sample_rows = min(max(max_tile_rows, _MIN_TILE_ROWS), PIVOT_SAMPLE)
    sample = data.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()["embedding"]
    pivots = voronoi.choose_pivots(
        _to_matrix(sample, dimensions), min(math.isqrt(data_count) + 1, MAX_PIVOTS)
    )

    summary = (
        _assign_cells(queries, pivots)
        .groupBy("cell")
        .agg(count("*"), F.max("angle"), F.max("length"))
    )
    cell_ids, counts, radii, max_norms = (
        column.to_numpy() for column in summary.toArrow().sort_by("cell").columns
    )
    lower_bounds = _compute_score_lower_bounds(
        _assign_cells(data, pivots), pivots, cell_ids, radii, k
    )
    # Scores that saturate the long range tie with each other, so disable pruning where that can happen.
    lower_bounds[abs(lower_bounds) >= 2**62 / np.maximum(max_norms, 1)] = -np.inf
    cells = voronoi.QueryCells(pivots[cell_ids], counts, radii, lower_bounds)

    balanced_tile_rows = math.isqrt(
        query_count * data_count // get_shuffle_partitions(data.sparkSession)
    )
    tile_rows = max(min(balanced_tile_rows, max_tile_rows), _MIN_TILE_ROWS)
    cell_groups = cells.groups(tile_rows)
    group_sizes = (
        np.bincount(cell_groups, counts),
        _count_candidates_per_group(data, cells, cell_groups, dimensions),
    )
    slice_counts = (
        np.ceil(rows / tile_rows).astype(int).clip(1) for rows in group_sizes
    )
    return JoinPlan(dimensions, cells, cell_groups, *slice_counts)


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return each vector's id, nearest cell, angle to that cell's pivot and norm."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch.column("embedding"), pivots.shape[1])
            angles = _query_angles(matrix, pivots)
            columns = [
                batch.column("vec_id"),
                angles.argmin(axis=1),
                angles.min(axis=1),
                voronoi.lengths(matrix),
            ]
            yield pa.record_batch(columns, ["vec_id", "cell", "angle", "length"])

    return vectors.mapInArrow(
        assign_batches, "vec_id long, cell long, angle double, length double"
    )


def _compute_score_lower_bounds(
    assignments: DataFrame,
    pivots: np.ndarray,
    query_cell_ids: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute each query cell's score lower bound from ``k + 1`` vectors, since one may be the query itself."""
    ranked = top_n_per_group(
        assignments,
        ["cell"],
        [expr("length * cos(angle)").desc(), "vec_id"],
        k + 1,
        "place",
    )
    top_vectors = ranked.toArrow().sort_by(
        [("cell", "ascending"), ("place", "ascending")]
    )
    top_vectors = top_vectors.take(
        np.unique(top_vectors["vec_id"].to_numpy(), return_index=True)[1]
    )
    cells, angles, norms = (
        top_vectors[name].to_numpy() for name in ("cell", "angle", "length")
    )
    pivot_angles = voronoi.compute_angles(pivots[query_cell_ids], pivots)
    return np.array(
        [
            voronoi.compute_score_lower_bound(radius, row[cells] + angles, norms, k + 1)
            for radius, row in zip(radii, pivot_angles)
        ]
    )


def _count_candidates_per_group(
    data: DataFrame, cells: voronoi.QueryCells, cell_groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Count the data vectors that remain candidates for each group after pruning."""
    groups = np.unique(cell_groups)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_candidate = cells.need(_to_matrix(batch.column("embedding"), dimensions))
            counts = [
                is_candidate[:, cell_groups == group].any(axis=1).sum()
                for group in groups
            ]
            yield pa.record_batch({"group": groups, "rows": np.array(counts, np.int64)})

    totals = (
        data.mapInArrow(count_candidates, "group long, rows long")
        .groupBy("group")
        .sum("rows")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=len(groups)
    )


def _find_top_k_in_tile(
    queries: pa.Table, data: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` data vectors for each query within one tile."""
    data = data.sort_by("vec_id")
    data_ids = data["vec_id"].to_numpy()
    vectors = _to_matrix(data["embedding"], dimensions)
    norms = voronoi.lengths(vectors)
    results = [
        pa.table(
            {"query_id": data_ids[:0], "vec_id": data_ids[:0], "score": vectors[:0, 0]}
        )
    ]
    for batch in (
        queries.to_batches(_SCORES_AT_ONCE // len(data) + 1) if len(data) else ()
    ):
        query_ids = batch.column("vec_id").to_numpy()
        scores = _inner_products(
            _to_matrix(batch.column("embedding"), dimensions), vectors, norms
        )
        is_not_self = query_ids[:, None] != data_ids
        scores[~is_not_self] = scores.min(initial=0)
        kth_score = np.partition(scores, -min(k, len(data)), axis=1)[
            :, [-min(k, len(data))]
        ]
        is_better = scores > kth_score
        is_tied = (scores == kth_score) & is_not_self
        remaining_slots = k - is_better.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_better
            | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
        )
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows],
                    "vec_id": data_ids[columns],
                    "score": scores[rows, columns],
                }
            )
        )
    return pa.concat_tables(results)


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> np.ndarray:
    """Compute pairwise inner products as doubles, which is exact for integers below 2**53.

    Integer products that may be larger are recomputed with Python ints and clamped to the int64 range.
    """
    products = queries.astype(float) @ vectors.T.astype(float)
    if vectors.dtype == float:
        return products
    rows, columns = np.nonzero(np.outer(voronoi.lengths(queries), norms) >= 2**52)
    products[rows, columns] = 0
    exact = products.astype(np.int64)
    limits = np.iinfo(np.int64)
    for row, column in zip(rows, columns):
        product = math.sumprod(queries[row].tolist(), vectors[column].tolist())
        exact[row, column] = min(max(product, limits.min), limits.max)
    return exact
