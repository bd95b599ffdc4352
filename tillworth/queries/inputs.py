"""Readers for the input tables, each stored as `NAME.parquet` in a data directory, and shared query settings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.runtime import ensure_min_partitions
from tillworth.sources import schemas
from tillworth.sources.tables import read_table, stream_table

# The start of the web shop's first trading year, the worksheet for that year, and the backtest cutoff dates.
FIRST_TRADING_YEAR_START = date(2009, 12, 1)
SHEET_NAME = "Year 2009-2010"
BACKTEST_CUT_OFFS = (date(2011, 3, 1), date(2011, 6, 1), date(2011, 9, 1))

# The retail chain's forecast start date, and the pre-fitted models for queries that do not fit their own.
ANALYSIS_DATE = date(2021, 6, 1)
SAVED_MODELS = ValueModels(
    BetaGeo(r=6, alpha=160, a=0.35, b=4.5), GammaGamma(p=2.9, q=1.7, v=2.8)
)

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES_SCHEMA,
    "invoice_workbooks": schemas.WORKBOOK_FILES_SCHEMA,
    "omnichannel_customers": schemas.CUSTOMERS_SCHEMA,
    "customer_csv_files": schemas.CSV_FILES_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATES_SCHEMA,
    "channel_orders": schemas.ORDERS_SCHEMA,
}


def _read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_table(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web shop's raw invoice lines."""
    return _read_input(spark, data_dir, "invoice_lines")


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch workbooks, one file per row."""
    return ensure_min_partitions(_read_input(spark, data_dir, "invoice_workbooks"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail chain's per-customer order summaries."""
    return _read_input(spark, data_dir, "omnichannel_customers")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' CSV exports, one file per row."""
    return _read_input(spark, data_dir, "customer_csv_files")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the updates to the customer summaries."""
    return _read_input(spark, data_dir, "customer_updates")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders placed after the customer summary snapshot."""
    return _read_input(spark, data_dir, "channel_orders")
