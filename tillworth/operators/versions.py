"""Deduplication and version resolution for customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize
from tillworth.sources.schemas import CUSTOMERS_SCHEMA


def to_baseline_updates(customers: DataFrame) -> DataFrame:
    """Convert customer rows to baseline updates that sort before any real update."""
    return customers.selectExpr(
        "bigint(NULL) AS update_id",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "false AS is_deleted",
        *CUSTOMERS_SCHEMA.names,
    )


def get_latest_updates(updates: DataFrame, key: str = "master_id") -> DataFrame:
    """Return each customer's latest update by `changed_at`, breaking ties by the highest `update_id`.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    latest_record = max_by(struct("*"), struct("changed_at", "update_id"))
    return updates.groupBy(key).agg(latest_record.alias("winner")).select("winner.*")


def drop_deleted_customers(latest_updates: DataFrame) -> DataFrame:
    """Return the customers whose latest update is not a delete, with that update's id."""
    return latest_updates.filter("NOT is_deleted").select(
        *CUSTOMERS_SCHEMA.names, "update_id"
    )


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all inserts, updates and deletes to the customer table."""
    latest_updates = get_latest_updates(updates)
    unchanged_df = to_baseline_updates(
        customers.join(latest_updates, "master_id", "left_anti")
    )
    return drop_deleted_customers(unchanged_df.unionByName(latest_updates))


def deduplicate_customers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate customer records by id, and return the valid rows and the rejected records.

    Exact duplicates collapse to one row. Records with a null id, and all records of an id with conflicting
    values, are rejected with a `reason`.
    """
    record = struct(*CUSTOMERS_SCHEMA.names)
    grouped_df = materialize(
        records.filter("master_id IS NOT NULL")
        .groupBy("master_id")
        .agg(
            F.min(record).alias("record"),
            (F.min(record) == F.max(record)).alias("agreed"),
        )
    )
    conflicting_ids_df = grouped_df.filter("NOT agreed").selectExpr(
        "master_id", "'conflicting_id' AS reason"
    )
    missing_id_df = records.filter("master_id IS NULL").withColumn(
        "reason", lit("missing_id")
    )
    rejected_df = attach_by_key(records, conflicting_ids_df, ["master_id"]).unionByName(
        missing_id_df
    )
    return grouped_df.filter("agreed").select("record.*"), rejected_df
