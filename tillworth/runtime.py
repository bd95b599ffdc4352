"""Utilities for shared staging storage, lineage truncation and concurrent Spark actions."""

import atexit
import functools
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworth.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

_staging_roots: dict[str, str] = {}
_current_scope: ContextVar[ExitStack | None] = ContextVar("staging scope", default=None)


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillworth-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return _get_local_temp_dir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def _get_staging_root(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _staging_roots:
        _staging_roots[shared_dir] = files.make_temp_dir(
            spark, shared_dir, prefix="staging"
        )
    return _staging_roots[shared_dir]


def new_scratch_path(spark: SparkSession, label: str = "run") -> str:
    """Return a new path in the shared directory for results with no output location. It lasts until Spark shuts down."""
    return files.OwnedDirectory(spark, _get_staging_root(spark), label).path


def new_staging_path(spark: SparkSession) -> str:
    """Like `new_scratch_path`, but for an intermediate table deleted by the innermost `staging_scope`, if any."""
    staging_dir = files.OwnedDirectory(spark, _get_staging_root(spark), "table")
    if scope := _current_scope.get():
        scope.callback(staging_dir.remove)
    return staging_dir.path


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged within a block or decorated job on exit. Its results must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet, by default in the shared directory, and read it back so repeated scans do not recompute it.

    Unlike a cache, the table survives executor loss, and each scan reads only the columns it needs.
    """
    spark = df.sparkSession
    path = path or new_staging_path(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fills_all_cores(df: DataFrame) -> bool:
    """Return whether a stored table has more partitions than the default parallelism."""
    return df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism so that expensive per-row work uses every core.

    An input that already has enough partitions is not shuffled.
    """
    return (
        df
        if fills_all_cores(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
