"""File utilities for any Hadoop-compatible file system available to Spark."""

import time
from bisect import bisect_left
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from brewatlas.errors import InputError


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise `InputError` unless the path or glob pattern matches a file or directory."""
    file_system, pattern = _resolve_path(spark, path)
    if not file_system.globStatus(pattern):
        raise InputError(f"{what} does not exist: {path}")


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return sorted(entry.getPath().getName() for entry in entries)


def count_sequential_paths(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Count existing paths numbered from 0 without gaps, using exponential search to avoid a directory listing."""
    upper_bound = 1
    while exists(spark, path_of(upper_bound - 1)):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1),
        True,
        upper_bound // 2,
        key=lambda i: not exists(spark, path_of(i)),
    )


def get_total_size(spark: SparkSession, path: str) -> int:
    file_system, pattern = _resolve_path(spark, path)
    return sum(
        file_system.getContentSummary(entry.getPath()).getLength()
        for entry in file_system.globStatus(pattern)
    )


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a path's total size and latest modification time, used to detect replaced files."""
    file_system, pattern = _resolve_path(spark, path)
    latest_mtime = max(
        entry.getModificationTime() for entry in file_system.globStatus(pattern)
    )
    return f"{get_total_size(spark, path)} bytes, changed at {latest_mtime}"


def make_dir(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not make the new folder {path}")
    file_system.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory to its final path, which must not already exist."""
    file_system, source_path = _resolve_path(spark, source)
    if not file_system.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def rename_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a fully written directory. Return True on success, or False if another writer created the target first."""
    file_system, source_path = _resolve_path(spark, source)
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    empty_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 0)
    try:
        context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source_path, _resolve_path(spark, target)[1], empty_options)
    except Py4JJavaError:
        if not exists(spark, target):
            raise
        return False
    return True


def set_sequential_mtimes(spark: SparkSession, folder: str, after_ms: int) -> int:
    """Set increasing mtimes in file name order, since file streams read in mtime order. Return the last mtime."""
    mtime_ms = max(after_ms, time.time_ns() // 10**6)
    for name in names(spark, folder):
        mtime_ms += 1
        file_system, hadoop_path = _resolve_path(spark, f"{folder}/{name}")
        file_system.setTimes(hadoop_path, mtime_ms, -1)
    return mtime_ms


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def get_or_create_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a small text file, creating it with `text` if it does not exist."""
    if (existing_text := read_text_file(spark, path)) is not None:
        return existing_text
    write_text_atomic(spark, path, text)
    return text


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
