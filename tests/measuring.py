"""Helpers for collecting task I/O, shuffle and memory metrics from a Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int
    peak_memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, scratch: Path) -> Iterator[list[Task]]:
    """Record metrics for the tasks run in the ``with`` block. The yielded list is populated on exit."""
    sc = spark._jsc.sc()
    log_dir = scratch / "events"
    tasks = []
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = spark._jvm.java.net.URI(log_dir.as_uri())
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_bytes().splitlines():
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and "Task Metrics" in (
            event := json.loads(line)
        ):
            metrics = event["Task Metrics"]
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                    metrics["Peak Execution Memory"],
                )
            )


def get_peak_writer_memory(tasks: list[Task], min_rows: int = 1) -> int:
    """Return the peak execution memory (sorts, aggregations) among tasks that wrote at least ``min_rows`` rows."""
    return max(task.peak_memory for task in tasks if task.rows_written >= min_rows)


def count_large_shuffles(tasks: list[Task], min_bytes: int) -> int:
    """Count the stages that wrote at least ``min_bytes`` of shuffle data."""
    bytes_by_stage = sum(
        (Counter({task.stage: task.bytes_shuffled}) for task in tasks), Counter()
    )
    return sum(size >= min_bytes for size in bytes_by_stage.values())


def get_parquet_size_bytes(folder: Path) -> int:
    """Return the total size of the Parquet part files under ``folder``."""
    return sum(file.stat().st_size for file in folder.rglob("part-*.parquet"))
