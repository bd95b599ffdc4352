"""Streaming jobs for customer exports and customer updates."""

from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworth.models.parameters import ValueModels
from tillworth.operators.customers import compute_customer_limits
from tillworth.operators.features import (
    accepted,
    validate_customers,
    nullify_rejected_features,
)
from tillworth.operators.outliers import Limits
from tillworth.operators.predictive import with_cltv
from tillworth.operators.segments import segment_by_cuts, compute_segment_cuts
from tillworth.operators.versions import get_latest_updates
from tillworth.plans.stores import score_table
from tillworth.runtime import materialize, run_concurrently
from tillworth.sources import files
from tillworth.sources.batches import BatchLog
from tillworth.sources.customer_csv import parse_exports, add_skipped_files
from tillworth.sources.intake import ParsedFiles
from tillworth.sources.tables import register_job_settings
from tillworth.streaming.runner import run_stream, list_batch_files


def _build_export_tables(parsed: ParsedFiles) -> dict[str, DataFrame]:
    return {
        "customers": parsed.accepted(),
        "quarantine": parsed.quarantine(),
        "file_ledger": parsed.ledger("records"),
    }


def stream_export_load(
    export_stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives.

    Appends to `customers` and `quarantine`, and returns `file_ledger`, which holds the load result per file.
    """
    spark = export_stream.sparkSession
    tables = _build_export_tables(parse_exports(export_stream))
    logs = {
        table: BatchLog(spark, f"{output}/{table}", df.schema)
        for table, df in tables.items()
    }

    def process_batch(batch_name: str, exports_df: DataFrame) -> None:
        parsed = parse_exports(
            add_skipped_files(
                exports_df,
                list_batch_files(exports_df.sparkSession, output, batch_name),
            )
        )
        parsed.rows.persist()
        try:
            batch_tables = _build_export_tables(parsed)
            run_concurrently(
                spark,
                *(
                    partial(logs[table].append, batch_name, df)
                    for table, df in batch_tables.items()
                ),
            )
        finally:
            parsed.rows.unpersist()

    run_stream(export_stream, output, process_batch, every)
    return logs["file_ledger"].read()


def _load_or_compute_thresholds(
    customers: DataFrame, models: ValueModels, analysis_date: date, path: str
) -> dict[str, Any]:
    """Load the outlier limits and segment cut points, computing and saving them on the first run."""
    thresholds = files.read_json(customers.sparkSession, path)
    if thresholds is None:
        limits = compute_customer_limits(customers)
        scores_df = with_cltv(
            accepted(validate_customers(customers, analysis_date, limits)), models
        )
        thresholds = {
            "limits": limits,
            "cuts": compute_segment_cuts(
                materialize(scores_df.select("cltv")), ["cltv"]
            )["cltv"],
        }
        files.write_json(customers.sparkSession, path, thresholds)
    return thresholds


def stream_update_scoring(
    update_stream: DataFrame,
    customers: DataFrame,
    models: ValueModels,
    output: str,
    analysis_date: date,
    every: str | None = None,
) -> DataFrame:
    """Score updated and new customers on arrival, using outlier limits and segment cut points from `customers`.

    Upserts into `scores` and returns the current scores. A deleted or unscorable customer is stored as a
    tombstone so that an out-of-order update cannot restore their score. Their previous score is not
    carried over when the table is compacted.
    """
    register_job_settings(
        customers.sparkSession, output, models=models, analysis_date=analysis_date
    )
    thresholds = _load_or_compute_thresholds(
        customers, models, analysis_date, f"{output}/scoring_basis.json"
    )
    limits = {name: Limits(*values) for name, values in thresholds["limits"].items()}
    scores_table = score_table(update_stream.sparkSession, output)

    def process_batch(batch_name: str, updates_df: DataFrame) -> None:
        validated_df = validate_customers(
            get_latest_updates(updates_df), analysis_date, limits
        )
        features_df = nullify_rejected_features(
            validated_df.withColumn("reason", expr("if(is_deleted, 'erased', reason)"))
        )
        new_scores_df = with_cltv(features_df, models).withColumn(
            "cltv_segment", segment_by_cuts("cltv", thresholds["cuts"])
        )
        scores_table.merge(
            batch_name,
            updates_df.withColumnRenamed("master_id", "customer_id"),
            lambda existing_df: get_latest_updates(
                existing_df.unionByName(new_scores_df.select(existing_df.columns)),
                "customer_id",
            ),
        )

    run_stream(update_stream, output, process_batch, every)
    return scores_table.read().filter("frequency IS NOT NULL").drop("changed_at")
