"""Find all pairs of 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to
distance - m + 1, every matching pair is within the threshold in at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space"). Thresholds are chosen per fingerprint to minimise the estimated cost,
which skips partitions where it falls in a hot bucket. Estimates affect only performance, never the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, desc, explode, expr, lit

from meterbook.errors import SettingsError
from meterbook.operators.joins import spread_join
from meterbook.sources.scratch import materialize

BITS = 64
LARGEST_DISTANCE = 15

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16

# Maximum number of hot buckets whose sizes are sent to tasks; the rest are assumed to be of average size.
CROWDED_BUCKETS = 2**16

_ALL_BITS = -1
_PROBES_AT_ONCE = 2**20


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Returns:
        Distinct rows of (fingerprint, other), where ``other`` is the smaller value. Nulls are ignored.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise SettingsError(
            f"the bit distance must be between 0 and {LARGEST_DISTANCE}"
        )
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    plan = plan_search(distinct_df, max_distance)
    probes_df = distinct_df.mapInArrow(
        plan.probes, "mask long, bucket long, fingerprint long"
    )
    index_df = _assign_buckets(distinct_df, plan.indexed_masks()).withColumnRenamed(
        "fingerprint", "other"
    )
    is_within_distance = (
        bit_count(col("fingerprint").bitwiseXOR(col("other"))) <= max_distance
    )
    candidates_df = spread_join(probes_df, index_df, ["mask", "bucket"])
    return (
        candidates_df.filter(expr("other < fingerprint") & is_within_distance)
        .select("fingerprint", "other")
        .distinct()
    )


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, with bucket size statistics for cost estimation."""

    mask: int
    usual_size: float = 0.0
    crowded: np.ndarray | Sequence[int] = ()
    crowded_sizes: np.ndarray | Sequence[int] = ()

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        bits = [1 << bit for bit in range(BITS) if self.mask >> bit & 1]
        xor_masks = (
            sum(subset)
            for num_flips in range(threshold + 1)
            for subset in combinations(bits, num_flips)
        )
        return np.fromiter(xor_masks, np.uint64).view(np.int64)

    def costs(self, fingerprints: np.ndarray, max_threshold: int) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost, with one row per threshold -1, 0, 1, ..."""
        width = (self.mask % 2**BITS).bit_count()
        probe_counts = [
            _hamming_ball_size(width, threshold)
            for threshold in range(-1, max_threshold + 1)
        ]
        costs = np.outer(
            probe_counts, np.full(len(fingerprints), PROBE_COST + self.usual_size)
        )
        buckets = fingerprints & self.mask
        if len(self.crowded) <= probe_counts[-1]:
            for bucket, size in zip(self.crowded, self.crowded_sizes):
                distances = np.bitwise_count((buckets ^ bucket).view(np.uint64))
                costs[1:] += size * (distances <= np.arange(max_threshold + 1)[:, None])
        else:
            for flip in self.flips(max_threshold):
                indices = np.searchsorted(self.crowded, buckets ^ flip) % len(
                    self.crowded
                )
                sizes = np.take(self.crowded_sizes, indices) * (
                    np.take(self.crowded, indices) == buckets ^ flip
                )
                costs[np.bitwise_count(flip.view(np.uint64)) + 1 :] += sizes
        return costs


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions of a search, used to generate the probes for each fingerprint."""

    partitions: Sequence[BitPartition]
    max_distance: int

    def indexed_masks(self) -> list[int]:
        """Return the partition masks, plus the full mask if skew could make exhaustive probing cheaper."""
        masks = {partition.mask for partition in self.partitions}
        total_hot_size = sum(
            sum(partition.crowded_sizes) for partition in self.partitions
        )
        return sorted(
            masks | {_ALL_BITS}
            if total_hot_size > self._cost_of_every_value()
            else masks
        )

    def _cost_of_every_value(self) -> int:
        return PROBE_COST * _hamming_ball_size(BITS, self.max_distance)

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the buckets to probe for each fingerprint.

        A fingerprint that hits hot buckets in every partition falls back to probing every value within
        ``max_distance``. This bounds the work per fingerprint, no matter how many others are similar to it.
        """
        has_full_index = _ALL_BITS in self.indexed_masks()
        for batch in batches:
            fingerprints = batch.column("fingerprint").to_numpy()
            costs = [
                partition.costs(fingerprints, self.max_distance)
                for partition in self.partitions
            ]
            thresholds, total_costs = allocate_thresholds(costs, self.max_distance)
            use_exhaustive = has_full_index & (
                total_costs > self._cost_of_every_value()
            )
            yield from _generate_probes(
                fingerprints[use_exhaustive], BitPartition(_ALL_BITS), self.max_distance
            )
            for partition, partition_thresholds in zip(self.partitions, thresholds):
                for threshold in range(self.max_distance + 1):
                    yield from _generate_probes(
                        fingerprints[
                            (partition_thresholds == threshold) & ~use_exhaustive
                        ],
                        partition,
                        threshold,
                    )


def _generate_probes(
    fingerprints: np.ndarray, partition: BitPartition, threshold: int
) -> Iterator[pa.RecordBatch]:
    if not len(fingerprints):
        return
    flips = partition.flips(threshold)
    for chunk in np.array_split(
        fingerprints, math.ceil(len(fingerprints) * len(flips) / _PROBES_AT_ONCE)
    ):
        buckets = ((chunk & partition.mask)[:, None] ^ flips).ravel()
        masks = np.full(len(buckets), partition.mask)
        yield pa.record_batch(
            {
                "mask": masks,
                "bucket": buckets,
                "fingerprint": np.repeat(chunk, len(flips)),
            }
        )


def allocate_thresholds(
    costs: Sequence[np.ndarray], max_distance: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Find the lowest-cost thresholds that guarantee full recall, by dynamic programming over the partitions.

    Thresholds start at -1, and a budget of exactly ``max_distance + 1`` increments is allocated among them.

    Args:
        costs: The result of :meth:`BitPartition.costs` for each partition.

    Returns:
        One array of per-fingerprint thresholds for each partition, and the total cost per fingerprint.
    """
    budget = max_distance + 1
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            min_costs[allocated::-1] + partition_costs[: allocated + 1]
            for allocated in range(budget + 1)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(min_costs.shape[1], budget)
    thresholds = []
    for backpointer in reversed(backpointers):
        allocated = backpointer[remaining, np.arange(len(remaining))]
        thresholds.insert(0, allocated - 1)
        remaining = remaining - allocated
    return [remaining - 1, *thresholds], min_costs[budget]


def plan_search(fingerprints: DataFrame, max_distance: int) -> SearchPlan:
    """Partition the bits and detect hot buckets using statistics over all distinct fingerprints."""
    count = fingerprints.count()
    cooccurrences = np.zeros(BITS * BITS)
    for cell, total in (
        fingerprints.mapInArrow(_count_bit_cooccurrences, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .collect()
    ):
        cooccurrences[cell] = total
    masks = group_correlated_bits(
        cooccurrences.reshape(BITS, BITS) / max(count, 1),
        _partition_count(count, max_distance),
    )

    avg_bucket_size = count / 2 ** (BITS // len(masks))
    bucket_sizes_df = (
        _assign_buckets(fingerprints, masks)
        .groupBy("mask", "bucket")
        .agg(F.count("*").alias("size"))
    )
    hot_buckets_df = bucket_sizes_df.filter(
        col("size") > 2 * avg_bucket_size + PROBE_COST
    ).orderBy(desc("size"), "mask", "bucket")
    hot_buckets = np.array(
        sorted(hot_buckets_df.take(CROWDED_BUCKETS)), np.int64
    ).reshape(-1, 3)
    return SearchPlan(
        [
            BitPartition(
                mask, avg_bucket_size, *hot_buckets[hot_buckets[:, 0] == mask, 1:].T
            )
            for mask in masks
        ],
        max_distance,
    )


def _count_bit_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each pair of bits, count the fingerprints in a task that have both set."""
    cooccurrences = np.zeros((BITS, BITS))
    for batch in batches:
        bits = (
            batch.column("fingerprint").to_numpy()[:, None] >> np.arange(BITS) & 1
        ).astype(float)
        cooccurrences += bits.T @ bits
    cells = np.flatnonzero(cooccurrences)
    yield pa.record_batch(
        {"cell": cells, "count": cooccurrences.ravel()[cells].astype(np.int64)}
    )


def group_correlated_bits(joint_probs: np.ndarray, num_partitions: int) -> list[int]:
    """Greedily group the most correlated bits into masks of roughly equal width.

    This concentrates skew in a few partitions, which a fingerprint can then skip.

    Args:
        joint_probs: For each pair of bits, the fraction of fingerprints that have both set.
    """
    means = np.diag(joint_probs)
    std_products = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    # A constant bit carries no information, so treat it as perfectly correlated with every other bit.
    correlation = np.divide(
        abs(joint_probs - np.outer(means, means)),
        std_products,
        out=np.ones_like(joint_probs),
        where=std_products > 0,
    )
    unassigned, masks = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        masks.append(int(np.bitwise_or.reduce(np.int64(1) << np.array(group))))
    return masks


def _partition_count(count: int, max_distance: int) -> int:
    """Choose the cheapest partition count: narrow partitions need fewer probes, wide ones have smaller buckets."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        thresholds = (
            (max_distance + 1 + index) // num_partitions - 1
            for index in range(num_partitions)
        )
        return sum(_hamming_ball_size(width, threshold) for threshold in thresholds) * (
            PROBE_COST + count / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _assign_buckets(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    mask = explode(array(*[lit(mask).cast("long") for mask in masks]))
    return fingerprints.withColumn("mask", mask).withColumn(
        "bucket", expr("fingerprint & mask")
    )
