"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworth.runtime import staging_scope
from tillworth.sources.tables import is_write_complete, write_table


def run_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch(batch_name, batch_df)` for each micro-batch, resuming from `output/checkpoint`.

    Returns once all available input is processed, or runs indefinitely if `trigger_interval` is set (e.g. `5 minutes`).
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )

    @staging_scope()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(f"batch{batch_id}", batch_df)

    query = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def list_batch_files(spark: SparkSession, output: str, batch_name: str) -> DataFrame:
    """Return the `address` of each file the checkpoint lists for a batch, including files that produced no rows."""
    batch_id = int(batch_name.removeprefix("batch"))
    source_log_df = spark.read.json(
        f"{output}/checkpoint/sources/0/{batch_id}{{,.compact}}",
        "path string, batchId long",
    )
    return source_log_df.filter(source_log_df.batchId == batch_id).selectExpr(
        "path AS address"
    )


def load_or_build_static_table(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Load a static table, building it on the stream's first run and reusing it across restarts."""
    if not is_write_complete(spark, path):
        write_table(build_fn(), path)
    return spark.read.parquet(path)
