"""Parquet tables that are written incrementally in batches.

Each batch is an immutable directory that is committed by its success marker. An interrupted job therefore
leaves no partially applied batch, and a replayed batch is detected by its name. Each table supports only
one writer at a time.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from tillworth.operators.joins import filter_by_batch_keys
from tillworth.runtime import staging_scope
from tillworth.sources import files
from tillworth.sources.tables import (
    SUCCESS_MARKER,
    to_struct_type,
    is_write_complete,
    create_local_df,
    write_table,
)

# Number of batches compacted into one bundle, and of bundles compacted into one at the next level.
COMPACTION_FACTOR = 8
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 2**16
# A keyed table writes a new snapshot once its deltas reach this fraction of the last snapshot's row count.
SNAPSHOT_THRESHOLD_RATIO = 0.5


def among(column: str, values_df: DataFrame) -> Column:
    """Build an IN predicate on `column` for file pruning, from a bounded set of integers such as days."""
    return expr(
        f"{column} IN ({', '.join(str(value) for (value,) in values_df.distinct().collect()) or 'NULL'})"
    )


class BatchLog:
    """An append-only table of named batches, stored in order as `base_dir/NUMBER_NAME`.

    Reads that span many batches use compacted bundles, which are written lazily, so the number of directories
    scanned grows logarithmically with the number of batches. Each bundle is passed through
    `compaction_transform` and partitioned by the `bundle_by` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: StructType | str,
        compaction_transform: Callable[[DataFrame], DataFrame] = lambda df: df.hint(
            "rebalance"
        ),
        bundle_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._schema = to_struct_type(schema)
        self._arrange = compaction_transform
        self._bundle_by = bundle_by
        batch_dirs = files.list_dirs_with_marker(spark, base_dir, SUCCESS_MARKER)
        self.paths = {
            dir_name.partition("_")[2]: f"{base_dir}/{dir_name}"
            for dir_name in batch_dirs
        }

    @property
    def names(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return list(self.paths)

    def append(
        self, batch_name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a batch, unless one with this name is already committed."""
        if batch_name not in self.paths:
            path = f"{self._folder}/{len(self.paths):010d}_{batch_name}"
            write_table(df, path, partition_by)
            self.paths[batch_name] = path

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        dfs = [
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(self._schema.names)
            for path in paths
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self._spark, [], self._schema)
        )

    def batch(self, batch_name: str) -> DataFrame:
        """Read a single batch."""
        return self._scan([self.paths[batch_name]])

    def _bundle(self, start: int, num_batches: int) -> str:
        if num_batches == 1:
            return self.paths[self.names[start]]
        path = f"{self._folder}/_bundles/{start:010d}_{num_batches}"
        step = num_batches // COMPACTION_FACTOR
        if not is_write_complete(self._spark, path):
            child_paths = [
                self._bundle(child_start, step)
                for child_start in range(start, start + num_batches, step)
            ]
            write_table(self._arrange(self._scan(child_paths)), path, self._bundle_by)
        return path

    def read(self, start: int = 0, end: int | None = None) -> DataFrame:
        """Read the batches from index `start` (inclusive) to `end` (exclusive). Defaults to all batches."""
        paths = []
        end = len(self.paths) if end is None else end
        while start < end:
            num_batches = 1
            while num_batches * COMPACTION_FACTOR <= end - start:
                num_batches *= COMPACTION_FACTOR
            paths.append(self._bundle(start, num_batches))
            start += num_batches
        return self._scan(paths)

    def before(self, batch_name: str) -> DataFrame:
        """Read the batches older than `batch_name`, or all batches if it is not committed yet."""
        return self.read(
            end=self.names.index(batch_name) if batch_name in self.paths else None
        )

    def folders_before(self, end: int) -> list[str]:
        """Return the paths of the batches and bundles that start before batch index `end`."""
        bundle_dirs = files.list_dirs_with_marker(
            self._spark, f"{self._folder}/_bundles", SUCCESS_MARKER
        )
        bundle_paths = [
            f"{self._folder}/_bundles/{name}"
            for name in bundle_dirs
            if int(name.partition("_")[0]) < end
        ]
        return list(self.paths.values())[:end] + bundle_paths


class _BatchMetadata(NamedTuple):
    """Metadata encoded in the name of a keyed table's batch. `rows` is an upper bound on the row count."""

    kind: str
    rows: int
    buckets: int
    name: str


class KeyedTable:
    """A merge-on-read table in which each key's current rows come from the latest batch that wrote the key.

    The table consists of a snapshot, bucketed by key hash, and the deltas written since. A batch reads only
    the buckets of its keys and writes rows only for those keys. A new snapshot is written when the deltas
    reach `SNAPSHOT_THRESHOLD_RATIO` of the previous snapshot's size, or on every batch if `tiny` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: StructType | str,
        keys: Sequence[str],
        tiny: bool = False,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self._schema = to_struct_type(schema)
        self._keys = list(keys)
        self._tiny = tiny
        self._rows_per_bucket = rows_per_bucket
        storage_schema = (
            StructType([*self._schema]).add("_version", "long").add("bucket", "integer")
        )
        self._log = BatchLog(
            spark, base_dir, storage_schema, lambda df: self._sorted(self._newest(df))
        )

    @property
    def _versions(self) -> list[_BatchMetadata]:
        fields = (entry.split("_", 3) for entry in self._log.names)
        return [
            _BatchMetadata(kind, int(num_rows), int(num_buckets), name)
            for kind, num_rows, num_buckets, name in fields
        ]

    @property
    def _snapshot(self) -> int:
        """The batch index of the latest snapshot."""
        return max(
            (
                index
                for index, version in enumerate(self._versions)
                if version.kind == "snapshot"
            ),
            default=0,
        )

    @property
    def names(self) -> list[str]:
        """The names of the applied batches, oldest first."""
        return [version.name for version in self._versions]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), num_buckets).cast("int")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("bucket", *self._keys)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self._keys).orderBy(desc("_version"))
        )
        return (
            versioned_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age")
        )

    def _current(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot_index = self._snapshot
        end = len(self._log.names)
        df = filter_fn(self._log.read(snapshot_index, min(snapshot_index + 1, end)))
        if snapshot_index + 1 < end:
            delta_df = filter_fn(self._log.read(snapshot_index + 1, end))
            df = self._newest(delta_df).unionByName(
                df.join(delta_df, self._keys, "left_anti")
            )
        return df.select(self._schema.names)

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        return self._current(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, scanning only their buckets."""
        num_buckets = self._versions[-1].buckets if self.names else 1
        bucket_filter = (
            among("bucket", keys_df.select(self._bucket(num_buckets)))
            if num_buckets > 1
            else lit(True)
        )
        return self._current(
            lambda df: filter_by_batch_keys(
                df.filter(bucket_filter), keys_df, self._keys
            )
        )

    def _store(self, version: _BatchMetadata, df: DataFrame) -> None:
        df = df.selectExpr(
            *self._schema.names, f"bigint({len(self.names)}) AS _version"
        )
        df = df.withColumn("bucket", self._bucket(version.buckets))
        is_partitioned = version.kind == "snapshot" and version.buckets > 1
        df = self._sorted(df.hint("rebalance", "bucket") if is_partitioned else df)
        self._log.append(
            "_".join(map(str, version)), df, "bucket" if is_partitioned else None
        )

    def _store_whole(self, batch_name: str, df: DataFrame, num_rows: int) -> None:
        num_buckets = min(
            max(math.ceil(num_rows / self._rows_per_bucket), 1), MAX_BUCKETS
        )
        self._store(_BatchMetadata("snapshot", num_rows, num_buckets, batch_name), df)

    @staging_scope()
    def open_with(self, build_fn: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot, unless the table already has a batch."""
        if not self.names:
            initial_df = build_fn()
            self._store_whole("opening", initial_df, initial_df.count())

    def merge(
        self,
        batch_name: str,
        keys_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch, unless one with this name has already been applied.

        `update_fn` receives the current rows for at least the keys in `keys_df`. It must return the rows for
        every key that it receives or inserts.
        """
        if batch_name in self.names:
            return
        active_versions = self._versions[self._snapshot :]
        batch_size = 0 if self._tiny else keys_df.count()
        if (
            active_versions
            and batch_size + sum(delta.rows for delta in active_versions[1:])
            < SNAPSHOT_THRESHOLD_RATIO * active_versions[0].rows
        ):
            self._store(
                _BatchMetadata(
                    "changes", batch_size, active_versions[0].buckets, batch_name
                ),
                update_fn(self.lookup(keys_df)),
            )
        else:
            snapshot_size = (
                self._log.batch(self._log.names[self._snapshot]).count()
                if active_versions and not self._tiny
                else 0
            )
            self._store_whole(
                batch_name,
                update_fn(self.read()),
                snapshot_size
                + sum(delta.rows for delta in active_versions[1:])
                + batch_size,
            )

    def add(self, batch_name: str, increments_df: DataFrame) -> None:
        """Upsert a batch by adding its non-key columns to the stored values."""
        sums = [
            F.sum(column).alias(column)
            for column in self._schema.names
            if column not in self._keys
        ]
        self.merge(
            batch_name,
            increments_df,
            lambda current_df: current_df.unionByName(increments_df, True)
            .groupBy(self._keys)
            .agg(*sums),
        )

    def compact(self) -> list[str]:
        """Compact the table into a snapshot without superseded rows, and return the obsolete directories.

        To purge the superseded rows permanently, delete those directories' Parquet files but keep their
        success markers.
        """
        if self._snapshot + 1 < len(self.names):
            self._store_whole(
                f"compaction{len(self.names)}", self.read(), self.read().count()
            )
        return self._log.folders_before(self._snapshot)
