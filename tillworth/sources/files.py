"""Helpers for directories, marker files and small JSON documents on Spark's configured Hadoop file system."""

import json
import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a fully qualified URI that PyArrow can use on executors."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


def list_dirs_with_marker(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that contain a file named `marker`."""
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def make_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent`. Only that directory is deleted when Spark shuts down."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class OwnedDirectory:
    """A new directory with a unique name, which its creator can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, serializing dates as ISO strings."""
    text = json.dumps(document, indent=2, default=str)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, or return None if it is missing or was left empty by an interrupted write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes() or "null")
