"""Queries that ingest workbooks and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.plans.historical import run_historical_from_workbooks
from tillworth.plans.intake import run_export_load, run_workbook_load
from tillworth.plans.predictive import run_predictive_from_exports
from tillworth.queries import inputs
from tillworth.queries.inputs import ANALYSIS_DATE, SHEET_NAME
from tillworth.runtime import new_scratch_path
from tillworth.sources.workbooks import parse_workbooks


def ingest_invoice_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed invoice lines from the first trading year's sheet of every valid workbook."""
    return run_workbook_load(
        inputs.workbooks(spark, data_dir), new_scratch_path(spark), SHEET_NAME
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's load status and its accepted and rejected row counts."""
    return parse_workbooks(inputs.workbooks(spark, data_dir), SHEET_NAME).ledger("rows")


def historical_cltv_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical CLTV and segments for the customers across all workbooks."""
    return run_historical_from_workbooks(
        inputs.workbooks(spark, data_dir), new_scratch_path(spark), SHEET_NAME
    )


def ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed customer records from every valid CSV export."""
    return run_export_load(inputs.exports(spark, data_dir), new_scratch_path(spark))


def predictive_cltv_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models to the customers in the CSV exports and return their predicted CLTV and segments."""
    return run_predictive_from_exports(
        inputs.exports(spark, data_dir), new_scratch_path(spark), ANALYSIS_DATE
    )
