"""Utilities for reading Parquet tables with a declared schema and publishing them."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworth.runtime import run_concurrently
from tillworth.sources import files
from tillworth.sources.schemas import INVOICE_LINES_SCHEMA, SHEET_LINES_SCHEMA

# Marker files for a fully written table and a completed multi-table job, respectively.
SUCCESS_MARKER = "_SUCCESS"
COMPLETE_MARKER = "_COMPLETE"
# Replaced output is archived in this sibling directory, which Spark readers ignore.
ARCHIVE_DIR = "_replaced"
# Maximum files per micro-batch, so little work is lost if a stream stops while processing a backlog.
FILES_PER_BATCH = 10_000


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of `columns` (case-insensitive)."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, raising on missing columns instead of filling them with nulls."""
    require_columns(spark.read.parquet(path), schema.names, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines, including `loaded_at` if present. Lines loaded from workbooks lack that column."""
    return read_table(
        spark,
        path,
        (
            INVOICE_LINES_SCHEMA
            if "loaded_at" in spark.read.parquet(path).columns
            else SHEET_LINES_SCHEMA
        ),
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`. At least one file must already exist."""
    require_columns(spark.read.parquet(path), schema.names, path)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).selectExpr(*schema.names)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted parameters) as a local relation, which needs no Spark tasks."""
    struct_type = to_struct_type(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _archive_paths(spark: SparkSession, parent: str, names: Iterable[str]) -> None:
    archive_path = (
        f"{parent}/{ARCHIVE_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    for name in names:
        if files.exists(spark, f"{parent}/{name}"):
            files.move(spark, f"{parent}/{name}", f"{archive_path}/{name}")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a Parquet table, archiving any existing output at `path`. The success marker is written last."""
    parent, _, name = path.rpartition("/")
    _archive_paths(df.sparkSession, parent, [name])
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, partitionBy=partition_by)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a `write_table` call to `path` completed successfully."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def register_job_settings(spark: SparkSession, output: str, **settings: object) -> None:
    """Save an incremental job's settings on its first run, and raise `ValueError` if a later run's differ."""
    path = f"{output}/_SETTINGS"
    current_settings = {name: str(value) for name, value in settings.items()}
    saved_settings = files.read_json(spark, path)
    if saved_settings is None:
        files.write_json(spark, path, current_settings)
    elif saved_settings != current_settings:
        raise ValueError(
            f"{output} was begun with other inputs or settings: {saved_settings}"
        )


@contextmanager
def replacing(spark: SparkSession, output: str, names: Sequence[str]) -> Iterator[str]:
    """Yield a staging directory for the named entries, and move them into `output` on success.

    If the block raises, `output` is left unchanged. All old entries are archived before any new one is
    moved in, so even an interrupted swap never exposes a mix of results from two runs.
    """
    staging_dir = files.OwnedDirectory(spark, output, "_incoming")
    try:
        yield staging_dir.path
    except BaseException:
        staging_dir.remove()
        raise
    _archive_paths(spark, output, names)
    for name in names:
        files.make_dirs(spark, f"{staging_dir.path}/{name}")
        files.move(spark, f"{staging_dir.path}/{name}", f"{output}/{name}")
    staging_dir.remove()


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write the tables concurrently, each to `folder/NAME`."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()),
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` using the schema of `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_tables(output: str, **tables: DataFrame) -> DataFrame:
    """Replace `output/NAME` for all tables together, and return the first one read back from storage."""
    first_name, first_df = next(iter(tables.items()))
    with replacing(first_df.sparkSession, output, list(tables)) as staging_path:
        write_tables(staging_path, **tables)
    return read_with_schema_of(first_df, f"{output}/{first_name}")


def write_split_by_null(
    df: DataFrame, path: str, column: str, non_null_path: str
) -> DataFrame:
    """Split `df` by whether `column` is null, writing both outputs in a single pass.

    Null rows go to `path`, without `column`. The other rows go to `non_null_path` and are returned from there.
    """
    spark = df.sparkSession
    null_partition_path = f"{non_null_path}/{column}=__HIVE_DEFAULT_PARTITION__"
    write_table(df, non_null_path, partition_by=column)
    if files.exists(spark, null_partition_path):
        files.move(spark, null_partition_path, path)
        files.move(
            spark, f"{non_null_path}/{SUCCESS_MARKER}", f"{path}/{SUCCESS_MARKER}"
        )
    else:
        write_table(df.drop(column).limit(0), path)
    return read_with_schema_of(df, non_null_path)


def publish_partitions(
    df: DataFrame, output: str, table: str, column: str, partition_value: object = None
) -> DataFrame:
    """Overwrite a table partitioned by `column`, or only its `partition_value` partition, and return the full table."""
    with replacing(
        df.sparkSession,
        output,
        [table if partition_value is None else f"{table}/{column}={partition_value}"],
    ) as staging_path:
        write_table(df, f"{staging_path}/{table}", partition_by=column)
    return read_with_schema_of(df, f"{output}/{table}").select(df.columns)
