"""Test helpers for simulating a crash mid-write and checking a job's reads, writes and Spark job count."""

import os
import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def stopped_while_writing(path_pattern: str):
    """Fail a Parquet write to a matching path and assert that the enclosed job raises.

    The failed write leaves a truncated file and no success marker.
    """
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, *args, **kwargs):
        if not re.search(path_pattern, path):
            return original_write(writer, path, *args, **kwargs)
        Path(path).mkdir(parents=True, exist_ok=True)
        # Simulate a truncated Parquet file.
        Path(path, "part-00000.parquet").write_bytes(b"PAR1")
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def list_data_files(directory: str) -> set[Path]:
    """Return the Parquet files under a directory.

    Spark generates new file names for every write, so an unchanged set means nothing was written.
    """
    return set(Path(directory).rglob("*.parquet"))


def corrupt_parquet_files(paths: Iterable[Path]) -> int:
    """Zero out the row data of Parquet files so that reads fail, and return the number of files.

    Footers, file sizes and timestamps are preserved.
    """
    paths = list(paths)
    for path in paths:
        content = path.read_bytes()
        file_stat = path.stat()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    return len(paths)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
