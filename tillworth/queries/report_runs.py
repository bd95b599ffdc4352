"""Queries that run a report end to end and list its output tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.plans.report_runs import (
    run_historical_report,
    run_historical_report_from_workbooks,
    run_predictive_report,
)
from tillworth.queries import inputs
from tillworth.runtime import new_scratch_path


def historical_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical report and list its eight output tables with row counts."""
    return run_historical_report(inputs.lines(spark, data_dir), new_scratch_path(spark))


def historical_report_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical report on the branch workbooks and list its eight tables with row counts and control totals."""
    workbooks = inputs.workbooks(spark, data_dir)
    return run_historical_report_from_workbooks(
        workbooks, new_scratch_path(spark), inputs.SHEET_NAME
    )


def predictive_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the predictive report and list its ten output tables with row counts."""
    customers = inputs.customers(spark, data_dir)
    return run_predictive_report(
        customers, new_scratch_path(spark), inputs.ANALYSIS_DATE
    )
