"""Jobs that hard-delete erased customers.

A table's current data is the latest complete version in `output/TABLE`. A purge writes a new version without the
erased customers before removing the previous one, so an interrupted run never loses other customers' rows.
"""

import warnings
from collections.abc import Callable
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillworth.models.parameters import ValueModels
from tillworth.operators.joins import attach_by_key
from tillworth.operators.predictive import predictive_cltv
from tillworth.operators.versions import get_latest_updates
from tillworth.plans.stores import customer_table, score_table
from tillworth.runtime import run_concurrently, staging_scope
from tillworth.sources import files
from tillworth.sources.tables import SUCCESS_MARKER, create_local_df, write_table

_AUDIT_SCHEMA = """table_name string, rows_before long, rows_purged long, rows_after long, customers_purged long,
    customers_left long"""


class StaleVersionWarning(UserWarning):
    """A version from an earlier run may still contain erased customers. Jobs delete only what they wrote."""


def get_current_version(spark: SparkSession, table: str) -> str | None:
    """Return the path of a table's latest complete version, or None if there is none."""
    complete_versions = files.list_dirs_with_marker(spark, table, SUCCESS_MARKER)
    return f"{table}/{complete_versions[-1]}" if complete_versions else None


def _versions(spark: SparkSession, table: str) -> list[str]:
    return files.list_dirs(spark, table) if files.exists(spark, table) else []


def _write_version(df: DataFrame, table: str) -> files.OwnedDirectory:
    next_version = max(
        (int(name.partition("-")[0]) + 1 for name in _versions(df.sparkSession, table)),
        default=0,
    )
    version_dir = files.OwnedDirectory(df.sparkSession, table, f"{next_version:06d}")
    with ExitStack() as on_failure:
        on_failure.callback(version_dir.remove)
        write_table(df, version_dir.path)
        on_failure.pop_all()
    return version_dir


def _persist_erasures(updates: DataFrame, table: str) -> DataFrame:
    """Persist and return the erasures not superseded by a later update, including those from earlier runs."""
    spark = updates.sparkSession
    changes_df = updates.select("master_id", "changed_at", "update_id", "is_deleted")
    if previous_path := get_current_version(spark, table):
        changes_df = changes_df.unionByName(spark.read.parquet(previous_path))
    return spark.read.parquet(
        _write_version(get_latest_updates(changes_df).filter("is_deleted"), table).path
    )


def _purge_table(
    source: Callable[[], DataFrame],
    erasures: DataFrame,
    table: str,
    key: str,
    unlink: bool,
) -> tuple[int, ...]:
    """Initialize the table from `source` if needed, purge erased customers, and return the audit counts."""
    spark = erasures.sparkSession
    with ExitStack() as cleanup:
        if not get_current_version(spark, table):
            # This initial copy is also removed if the purge fails; the next run recreates it.
            cleanup.callback(_write_version(source(), table).remove)
        current_df = spark.read.parquet(get_current_version(spark, table))
        flagged_df = attach_by_key(
            current_df,
            erasures.selectExpr(f"master_id AS {key}", "true AS erased"),
            [key],
            "left",
        )
        audit_exprs = [
            "nvl(sum(count), 0)",
            "nvl(sum(count) FILTER (WHERE erased), 0)",
            "count(erased)",
            f"count({key})",
        ]
        total_rows, purged_rows, purged_customers, total_customers = (
            flagged_df.groupBy(key, "erased").count().selectExpr(*audit_exprs).first()
        )
        if purged_rows:
            unlinked_df = flagged_df.withColumn(key, when(isnull("erased"), col(key)))
            _write_version(
                (unlinked_df if unlink else flagged_df.filter("erased IS NULL")).drop(
                    "erased"
                ),
                table,
            )
        else:
            cleanup.pop_all()
    return (
        total_rows,
        purged_rows,
        total_rows if unlink else total_rows - purged_rows,
        purged_customers,
        total_customers - purged_customers,
    )


def _report_stale_versions(
    spark: SparkSession, output: str, stale_paths: list[str]
) -> None:
    files.write_json(spark, f"{output}/_TO_REMOVE", stale_paths)
    if stale_paths:
        message = f"to complete the erasures, remove the Parquet files in the folders that {output}/_TO_REMOVE lists"
        warnings.warn(message, StaleVersionWarning, stacklevel=3)


@staging_scope()
def run_purge(
    customers: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    models: ValueModels,
    output: str,
    analysis_date: date | None = None,
) -> DataFrame:
    """Delete erased customers from the stored `customers`, `updates` and `scores`, and null their key in `orders`.

    The inputs initialize the four tables on the first run; later runs read only new erasures from `updates`.
    Tombstones are kept in `erasures`, so a late-arriving older update cannot restore a customer. Versions from
    earlier runs are not deleted, but reported via a warning and `_TO_REMOVE`. Returns audit counts per table.
    """
    spark = customers.sparkSession
    erasures = _persist_erasures(updates, f"{output}/erasures")
    tables = {
        "customers": (lambda: customers, "master_id"),
        "updates": (lambda: updates, "master_id"),
        "scores": (
            lambda: predictive_cltv(customers, analysis_date, models=models),
            "customer_id",
        ),
        "orders": (lambda: orders, "master_id"),
    }
    purge_tasks = [
        partial(
            _purge_table,
            source,
            erasures,
            f"{output}/{name}",
            key,
            unlink=name == "orders",
        )
        for name, (source, key) in tables.items()
    ]
    audit_rows = [
        (name, *counts)
        for name, counts in zip(
            tables, run_concurrently(spark, *purge_tasks), strict=True
        )
    ]

    version_paths = {
        f"{output}/{name}/{version}"
        for name in tables
        for version in _versions(spark, f"{output}/{name}")
    }
    _report_stale_versions(
        spark,
        output,
        sorted(
            version_paths
            - {get_current_version(spark, f"{output}/{name}") for name in tables}
        ),
    )
    return create_local_df(spark, audit_rows, _AUDIT_SCHEMA)


def run_compaction(output: str) -> DataFrame:
    """Compact the upserted `customers` or the streamed `scores` table, dropping superseded and erased rows.

    Returns the directories that still contain such rows, which are also reported via a warning and `_TO_REMOVE`.
    """
    spark = SparkSession.active()
    stale_paths = [
        path
        for table in (customer_table, score_table)
        for path in table(spark, output).compact()
    ]
    _report_stale_versions(spark, output, stale_paths)
    return create_local_df(spark, [(path,) for path in stale_paths], "folder string")
