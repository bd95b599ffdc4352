"""Multi-file ingestion and its outputs: accepted rows, a quarantine table and a per-file load ledger."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, input_file_name, lit, xxhash64
from pyspark.sql.types import StructType

from tillworth.runtime import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed file contents, with the three views that a load publishes.

    Every row in `rows` has the file's `key`, `file_name` and `status`. Each file has one status row with a
    null `row_no`. Record rows have a `row_no`, the typed columns and, if rejected, a `reason` and the
    `raw` text.
    """

    rows: DataFrame
    key: str
    columns: Sequence[str]

    def parsed_once(self) -> Self:
        """Return a materialized copy, so that reading multiple views does not reparse the files."""
        return replace(self, rows=materialize(self.rows))

    def accepted(self) -> DataFrame:
        """Return the valid, typed records."""
        return self.rows.filter("row_no IS NOT NULL AND reason IS NULL").select(
            self.key, *self.columns
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid files and rejected records, each with its rejection reason."""
        invalid_df = self.rows.filter("status <> 'ok' OR reason IS NOT NULL")
        return invalid_df.selectExpr(
            self.key, "file_name", "row_no", "coalesce(reason, status) AS reason", "raw"
        )

    def ledger(self, unit: str) -> DataFrame:
        """Return one row per file with its status and the counts `accepted_{unit}` and `rejected_{unit}`."""
        return self.rows.groupBy(self.key, "status").agg(
            expr(f"count(row_no) - count(reason) AS accepted_{unit}"),
            expr(f"count(reason) AS rejected_{unit}"),
        )


def to_file_table(
    files_df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Project files to (id, name, content). The ID is a hash of the file URI, so it is stable across runs."""
    content = col("content").cast(schema[-1].dataType)
    return files_df.select(
        xxhash64("address"), "address", content, *extra_columns
    ).toDF(*schema.names, *extra_columns)


def _select_path_and_content(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(input_file_name().alias("address"), "content")


def _list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return the `address` of every file in Spark's listing, parallelized to keep the list out of the query plan."""
    spark = scan_df.sparkSession
    jvm = spark._jvm
    input_files = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles())
    java_list = jvm.java.util.ArrayList(
        jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(input_files)
    )
    paths_rdd = spark._jsc.parallelize(java_list)
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("address")


def read_files(
    spark: SparkSession,
    path: str | list[str],
    glob_pattern: str,
    schema: StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the files matching `glob_pattern`, one per row. The caller must read files over `max_bytes` separately."""
    scan_df = spark.read.load(path, "binaryFile", pathGlobFilter=glob_pattern)
    small_files_df = (
        scan_df if max_bytes is None else scan_df.filter(col("length") <= max_bytes)
    )
    # Spark lists zero-byte files but does not scan them, and they still need to be reported.
    empty_files_df = _list_scanned_files(scan_df).join(
        _select_path_and_content(scan_df).select("address"), "address", "left_anti"
    )
    return to_file_table(
        _select_path_and_content(small_files_df).unionByName(
            empty_files_df.withColumn("content", lit(b""))
        ),
        schema,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    glob_pattern: str,
    schema: StructType,
    files_per_batch: int,
    max_bytes: int,
) -> DataFrame:
    """Stream files in the same format as `read_files`, emitting each file once.

    Files that are empty or larger than `max_bytes` produce no row. They appear only in the stream's checkpoint.
    """
    options = {"pathGlobFilter": glob_pattern, "maxFilesPerTrigger": files_per_batch}
    scan_df = spark.readStream.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    return to_file_table(
        _select_path_and_content(scan_df.filter(col("length") <= max_bytes)), schema
    )
