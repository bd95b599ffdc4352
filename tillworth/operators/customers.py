"""Prepare per-customer order summaries: cap outliers, add omnichannel totals and parse dates."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, isnan

from tillworth.functions.dates import parse_timestamp
from tillworth.operators.outliers import Limits, cap_outliers, compute_outlier_limits
from tillworth.sources.schemas import CUSTOMER_MEASURE_COLUMNS

DATE_COLUMN_PATTERN = "date"
# Days from the latest order to the analysis date.
ANALYSIS_OFFSET_DAYS = 2


def select_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose name contains a match for the regular expression."""
    return df.select([name for name in df.columns if re.search(pattern, name)])


def _find_string_columns(df: DataFrame, pattern: str) -> list[str]:
    return [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and re.search(pattern, name)
    ]


def parse_date_columns(
    df: DataFrame, pattern: str = DATE_COLUMN_PATTERN, strict: bool = False
) -> DataFrame:
    """Parse string columns matching `pattern` as timestamps. Invalid values become null, or raise if `strict`."""
    return df.withColumns(
        {
            name: parse_timestamp(col(name), strict)
            for name in _find_string_columns(df, pattern)
        }
    )


def unreadable_dates(
    df: DataFrame, key: str = "master_id", pattern: str = DATE_COLUMN_PATTERN
) -> DataFrame:
    """Return one row per value that `parse_date_columns` cannot parse, with its key and column name."""
    unpivoted = df.unpivot(
        key, _find_string_columns(df, pattern), "column_name", "date_text"
    )
    return unpivoted.filter(
        col("date_text").isNotNull() & parse_timestamp(col("date_text")).isNull()
    )


def compute_customer_limits(customers: DataFrame) -> dict[str, Limits]:
    """Compute outlier limits for the order count and spend columns, over all customers before filtering."""
    return compute_outlier_limits(customers, CUSTOMER_MEASURE_COLUMNS)


def with_omnichannel_totals(customers: DataFrame) -> DataFrame:
    """Add order and spend totals across online and offline. A total is null if either channel is null."""
    return customers.withColumns(
        {
            f"{measure}_total": expr(
                f"{measure}_total_ever_online + {measure}_total_ever_offline"
            )
            for measure in ("order_num", "customer_value")
        }
    )


def drop_zero_value(customers: DataFrame) -> DataFrame:
    """Drop customers with zero spend, unless they also have zero orders."""
    return customers.filter(
        "customer_value_total IS DISTINCT FROM 0 OR order_num_total = 0"
    )


def keep_repeat_customers(df: DataFrame, column: str = "order_num_total") -> DataFrame:
    """Keep the customers with more than one order."""
    return df.filter((col(column) > 1) & ~isnan(column))


def standardise_customers(
    customers: DataFrame, limits: Mapping[str, Limits] | None = None
) -> DataFrame:
    """Cap outliers, add totals and parse dates. By default `limits` is computed from `customers`."""
    capped = cap_outliers(customers, limits or compute_customer_limits(customers))
    return parse_date_columns(with_omnichannel_totals(capped))


def prepare_customers(
    customers: DataFrame, limits: Mapping[str, Limits] | None = None
) -> DataFrame:
    """Standardise customers and drop those with orders but zero spend."""
    return drop_zero_value(standardise_customers(customers, limits))


def latest_order_date(df: DataFrame, column: str = "last_order_date") -> DataFrame:
    """Return a single row with the latest order date. `column` may hold date strings or timestamps."""
    dates = parse_date_columns(df.select(column), re.escape(column))
    return dates.agg(F.max(column).cast("date").alias("latest_order_date"))


def derive_analysis_date(
    df: DataFrame,
    column: str = "last_order_date",
    offset_days: int = ANALYSIS_OFFSET_DAYS,
) -> DataFrame:
    """Return a single row with the latest order date and the `analysis_date`, `offset_days` later."""
    latest = latest_order_date(df, column)
    return latest.withColumn(
        "analysis_date", date_add("latest_order_date", offset_days)
    )


def default_analysis_date(customers: DataFrame) -> date | None:
    """Return the analysis date derived from `customers`, or None if no last order date can be parsed."""
    return derive_analysis_date(customers).first().analysis_date
