"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import json
import logging
import re
import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from meterbook.errors import StoreError

logger = logging.getLogger(__name__)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Return a random file or directory name that is unique across runs."""
    return uuid.uuid4().hex


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_unicode_names(spark: SparkSession) -> bool:
    """Return whether the JVM was started in a UTF-8 locale. Otherwise it corrupts non-ASCII local file names."""
    return (
        getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding", "UTF-8")
        == "UTF-8"
    )


def encode_name_for_jvm(spark: SparkSession, name: str) -> str:
    """Percent-encode the non-ASCII characters in a name if the JVM does not support them."""
    return (
        name
        if name.isascii() or has_unicode_names(spark)
        else quote(name, safe=string.printable)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return a table's partition columns from its Hive-style directory names, outermost first."""
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/*=*")
    statuses = fs.globStatus(pattern)
    if not statuses or not statuses[0].isDirectory():
        return []
    partition_dir = statuses[0].getPath().getName()
    return [
        partition_dir.partition("=")[0],
        *get_partition_columns(spark, f"{folder}/{partition_dir}"),
    ]


def make_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a single-line JSON file."""
    with published_when_done(spark, path) as staging_path:
        write_text(spark, staging_path, json.dumps(content, ensure_ascii=False))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``StoreError`` rather than overwriting an existing target."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise StoreError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise StoreError(f"could not move {source} to {target}")


@contextmanager
def published_when_done(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden sibling staging path and rename it on success to ``target``, which must not exist."""
    if exists(spark, target):
        raise StoreError(f"{target} already exists")
    parent, separator, _ = target.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_draft-{generate_unique_name()}"
    yield staging_path
    move(spark, staging_path, target)


def write_atomic_if_absent(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Atomically create ``target`` using the ``write`` callback. Skip if it exists, so retries are idempotent."""
    if exists(spark, target):
        logger.info("%s is there already", target)
    else:
        with published_when_done(spark, target) as staging_path:
            write(staging_path)


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent``. Only the new directory is deleted on application exit."""
    temp_dir = f"{parent.rstrip('/')}/meterbook-{generate_unique_name()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_temp_directory(spark: SparkSession, folder: str) -> None:
    """Delete a directory this application created with :func:`create_temp_directory`. Other paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
