"""Spark session creation, task size tuning and concurrent job submission."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Spark sizes tasks by compressed bytes, and a ledger row is about 30x larger in memory than on disk.
SMALL_TASK_BYTES = 16 * 2**20

# Maximum output partitions a task writes concurrently. Beyond this, it falls back to sorting its remaining rows.
MAX_OPEN_SECTIONS = 32

# Split a join partition that exceeds this multiple of the median size. Spark's defaults require 5x and 256 MB.
MAX_JOIN_SKEW = 2

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_JOIN_SKEW = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Per session: the reference count of active small_tasks contexts and the original settings to restore.
_small_task_blocks: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_settings_lock = Lock()

SESSION_SETTINGS = {
    # AQE splits skewed join partitions at runtime; see operators.joins.spread_join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which generated code for wide rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh generates far more than the 100 classes Spark caches by default. They also compile
    # faster without per-session class loaders, which the jobs do not need.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("meterbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap task sizes so wide rows fit in memory, and enable partitioned writes without a sort.

    Skewed join partitions are split once they exceed the cap. Size settings already below it are unchanged.
    Contexts may overlap across threads; the original session settings are restored when the last one exits.
    """
    with _settings_lock:
        ref_count, original_settings = _small_task_blocks.get(spark) or (
            0,
            _swap_settings(spark, _get_small_task_settings(spark)),
        )
        _small_task_blocks[spark] = ref_count + 1, original_settings
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, original_settings = _small_task_blocks.pop(spark)
            if ref_count > 1:
                _small_task_blocks[spark] = ref_count - 1, original_settings
            else:
                _swap_settings(spark, original_settings)


def _get_small_task_settings(spark: SparkSession) -> dict[str, str]:
    size_overrides = {
        key: str(SMALL_TASK_BYTES)
        for key in _TASK_SIZES
        if _parse_byte_size(spark.conf.get(key)) > SMALL_TASK_BYTES
    }
    skew_factor = min(float(spark.conf.get(_JOIN_SKEW)), MAX_JOIN_SKEW)
    return {
        **size_overrides,
        _JOIN_SKEW: str(skew_factor),
        _OPEN_FILES: spark.conf.get(_OPEN_FILES, str(MAX_OPEN_SECTIONS)),
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"([0-9]+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _swap_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Apply settings and return their previous values. ``None`` resets a setting to Spark's default."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous_settings


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so small jobs don't leave executors idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
