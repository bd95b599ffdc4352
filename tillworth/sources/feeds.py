"""Change detection and incremental file tracking for inputs."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from tillworth.runtime import materialize
from tillworth.sources.batches import BatchLog

# Sentinel timestamp that is earlier than any file's modification time.
MIN_TIMESTAMP_MICROS = -(2**62)
_MODIFICATION_TIME_SQL = "unix_micros(_metadata.file_modification_time)"


def get_file_versions(df: DataFrame) -> DataFrame | None:
    """Return each source file's path, size, modification time and row count, or None if `df` is not a file scan.

    For Parquet files, only the footers are read.
    """
    try:
        metadata_df = df.select(df.metadataColumn("_metadata"))
    except AnalysisException:
        return None
    versions_df = metadata_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        f"{_MODIFICATION_TIME_SQL} AS modified",
    )
    return versions_df.groupBy(versions_df.columns).count()


def digest(df: DataFrame) -> str:
    """Compute an order-independent fingerprint of the rows."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def compute_input_fingerprint(df: DataFrame) -> str:
    """Fingerprint an input by its file versions, or by its rows if it is not a file scan."""
    versions_df = get_file_versions(df)
    return digest(df if versions_df is None else versions_df)


class IncrementalSource:
    """An input that is read incrementally across runs, with consumed files tracked in `state_dir`.

    `fresh` contains all rows of new and modified files, and skips every file older than those. It may
    include rows that were already consumed, and is the entire input if that is not a file scan, so
    processing it must be idempotent.
    """

    def __init__(self, rows: DataFrame, state_dir: str) -> None:
        self._rows = rows
        self._new_files = get_file_versions(rows)
        self.fresh_since: int | None = MIN_TIMESTAMP_MICROS
        if self._new_files is not None:
            self._consumed = BatchLog(
                rows.sparkSession, state_dir, self._new_files.schema
            )
            if self._consumed.names:
                self._new_files = materialize(
                    self._new_files.subtract(self._consumed.read())
                )
                (self.fresh_since,) = self._new_files.agg(F.min("modified")).first()
        self.fresh = self.modified_since(self.fresh_since)

    def modified_since(self, timestamp_micros: int | None) -> DataFrame:
        """Return the rows of files modified at or after the timestamp, or no rows for None. Older files are pruned."""
        return (
            self._rows
            if timestamp_micros == MIN_TIMESTAMP_MICROS
            else self._rows.filter(
                expr(_MODIFICATION_TIME_SQL) >= lit(timestamp_micros)
            )
        )

    def mark_consumed(self) -> None:
        """Record that all of `fresh` has been processed."""
        if self._new_files is not None and not self.fresh.isEmpty():
            self._consumed.append(f"run{len(self._consumed.names)}", self._new_files)
