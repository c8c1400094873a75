"""File operations and JSON metadata helpers built on the Hadoop FileSystem API."""

import json
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_names(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the `names` that exist in `folder`, without listing the whole directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a directory or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. `target` must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def concatenate(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Stream `sources` in order into `target`, which must not exist. The sources are kept."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    target_fs, target_path = _get_fs_and_path(spark, target)
    with closing(target_fs.create(target_path, False)) as output_stream:
        for source in sources:
            source_fs, source_path = _get_fs_and_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                copy_bytes(input_stream, output_stream, 1 << 20)


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any direct child of an existing directory, or None if it is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in Spark's file metadata URLs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def url(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL, with scheme and host, so other programs can resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON value to `path`, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json`. Return None if the file is missing or incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
