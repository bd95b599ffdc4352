"""Queries that profile and prepare customer data and build the model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworth.functions.dates import weeks_between
from tillworth.operators import customers as steps
from tillworth.operators import features, outliers, profiling, ranking
from tillworth.operators.features import FEATURES
from tillworth.plans.intake import run_customer_preparation
from tillworth.queries import inputs, sql_parts
from tillworth.queries.inputs import ANALYSIS_DATE
from tillworth.queries.lines import CLEAN_INVOICE_LINES_SQL
from tillworth.runtime import new_scratch_path
from tillworth.sources.schemas import CUSTOMER_MEASURE_COLUMNS

RAW_CUSTOMERS = "SELECT * FROM omnichannel_customers"
_DATES = (
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
)


def _capped_sql(rows: str, limits_source: str) -> str:
    capped_columns = ", ".join(
        f"{sql_parts.cap_upper_sql(limits_source, name)} AS {name}"
        for name in CUSTOMER_MEASURE_COLUMNS
    )
    return f"SELECT * REPLACE ({capped_columns}) FROM ({rows})"


def _with_totals_sql(rows: str) -> str:
    return f"""
SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
    customer_value_total_ever_online + customer_value_total_ever_offline AS customer_value_total
FROM ({rows})"""


def _parsed_dates_sql(rows: str) -> str:
    parsed_columns = ", ".join(
        f"{sql_parts.parse_timestamp_sql(name)} AS {name}" for name in _DATES
    )
    return f"SELECT * REPLACE ({parsed_columns}) FROM ({rows})"


def _with_features_sql(rows: str, limits_source: str) -> str:
    return f"""
SELECT *, {sql_parts.weeks("first_order_date", "last_order_date")} AS recency_cltv_week,
    {sql_parts.weeks("first_order_date", "TIMESTAMP '2021-06-01'")} AS t_weekly
FROM ({_parsed_dates_sql(_with_totals_sql(_capped_sql(rows, limits_source)))})"""


def scorable_customers_sql(
    rows: str = RAW_CUSTOMERS, limits_source: str = RAW_CUSTOMERS
) -> str:
    """Build SQL for the customers in `rows` who are eligible for scoring, with all their columns and features."""
    return f"""
SELECT *, master_id AS customer_id, order_num_total::BIGINT AS frequency,
    customer_value_total / order_num_total AS monetary_cltv_avg
FROM ({_with_features_sql(rows, limits_source)})
WHERE order_num_total > 1 AND order_num_total = floor(order_num_total) AND customer_value_total > 0
    AND recency_cltv_week BETWEEN 0 AND t_weekly"""


PREVIEW_CUSTOMERS_SQL = f"{RAW_CUSTOMERS} ORDER BY master_id LIMIT 5"


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw customer records, ordered by ID."""
    return ranking.preview(inputs.customers(spark, data_dir))


DESCRIBE_CUSTOMERS_SQL = sql_parts.describe_sql(RAW_CUSTOMERS, CUSTOMER_MEASURE_COLUMNS)


def describe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for the uncapped order count and spend columns."""
    return profiling.describe_numeric(inputs.customers(spark, data_dir))


OUTLIER_THRESHOLDS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, *,
    (SELECT count(*) FROM omnichannel_customers WHERE isfinite({name}) AND {name} < low_limit) AS rows_below,
    (SELECT count(*) FROM omnichannel_customers WHERE isfinite({name}) AND {name} > up_limit) AS rows_above
FROM ({sql_parts.outlier_limits_sql(RAW_CUSTOMERS, name)})"""
    for name in CUSTOMER_MEASURE_COLUMNS
)


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier thresholds and outlier counts for each order count and spend column."""
    customers = inputs.customers(spark, data_dir)
    return outliers.outlier_thresholds(
        customers, steps.compute_customer_limits(customers)
    )


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier thresholds in a single pass."""
    return outliers.approx_outlier_thresholds(
        inputs.customers(spark, data_dir), CUSTOMER_MEASURE_COLUMNS
    )


CAP_OUTLIERS_SQL = _capped_sql(RAW_CUSTOMERS, RAW_CUSTOMERS)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each customer's order counts and spend at the upper outlier thresholds."""
    customers = inputs.customers(spark, data_dir)
    return outliers.cap_outliers(customers, steps.compute_customer_limits(customers))


OMNICHANNEL_TOTALS_SQL = _with_totals_sql(RAW_CUSTOMERS)


def omnichannel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with combined online and offline totals."""
    return steps.with_omnichannel_totals(inputs.customers(spark, data_dir))


DROP_ZERO_VALUE_SQL = f"""
SELECT * FROM ({OMNICHANNEL_TOTALS_SQL})
WHERE customer_value_total IS NULL OR customer_value_total <> 0 OR order_num_total = 0"""


def drop_zero_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with omnichannel totals, excluding those with orders but zero spend."""
    return steps.drop_zero_value(omnichannel_totals(spark, data_dir))


KEEP_REPEAT_CUSTOMERS_SQL = f"""
SELECT * FROM ({OMNICHANNEL_TOTALS_SQL}) WHERE order_num_total > 1 AND NOT isnan(order_num_total)"""


def keep_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered more than once, with their omnichannel totals."""
    return steps.keep_repeat_customers(omnichannel_totals(spark, data_dir))


DATE_COLUMNS_SQL = "SELECT COLUMNS('date') FROM omnichannel_customers"


def date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer columns whose names match the date column pattern."""
    return steps.select_matching_columns(
        inputs.customers(spark, data_dir), steps.DATE_COLUMN_PATTERN
    )


PARSE_DATE_COLUMNS_SQL = _parsed_dates_sql(RAW_CUSTOMERS)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with their date columns parsed as timestamps."""
    return steps.parse_date_columns(inputs.customers(spark, data_dir))


UNREADABLE_DATES_SQL = " UNION ALL ".join(
    f"""
SELECT master_id, '{name}' AS column_name, {name} AS date_text
FROM omnichannel_customers WHERE {name} IS NOT NULL AND {sql_parts.parse_timestamp_sql(name)} IS NULL"""
    for name in _DATES
)


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable date string with its customer ID and column name."""
    return steps.unreadable_dates(inputs.customers(spark, data_dir))


ACTIVE_WEEKS_SQL = f"""
SELECT master_id, {sql_parts.weeks("first_order_date", "last_order_date")} AS active_weeks
FROM ({PARSE_DATE_COLUMNS_SQL})"""


def active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of weeks between each customer's first and last order."""
    weeks_active = weeks_between(col("first_order_date"), col("last_order_date"))
    return parse_date_columns(spark, data_dir).select(
        "master_id", weeks_active.alias("active_weeks")
    )


LATEST_ORDER_DATE_SQL = f"SELECT max(last_order_date)::DATE AS latest_order_date FROM ({PARSE_DATE_COLUMNS_SQL})"


def latest_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date across all customers."""
    return steps.latest_order_date(inputs.customers(spark, data_dir))


ANALYSIS_DATE_SQL = (
    f"SELECT *, latest_order_date + 2 AS analysis_date FROM ({LATEST_ORDER_DATE_SQL})"
)


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order date and the analysis date, which is two days later."""
    return steps.derive_analysis_date(inputs.customers(spark, data_dir))


PREPARE_CUSTOMERS_SQL = f"""
SELECT * FROM ({_parsed_dates_sql(_with_totals_sql(CAP_OUTLIERS_SQL))})
WHERE customer_value_total IS NULL OR customer_value_total <> 0 OR order_num_total = 0"""


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer table with capped outliers, omnichannel totals and parsed dates."""
    return run_customer_preparation(
        inputs.customers(spark, data_dir), new_scratch_path(spark)
    )


SCHEMA_INFO_SQL = f"""
SELECT column_name,
    CASE WHEN column_name LIKE '%date%' THEN 'timestamp_ntz' WHEN column_name LIKE '%total%' THEN 'double'
        ELSE 'string' END AS data_type,
    non_null_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({PREPARE_CUSTOMERS_SQL}))
      ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)"""


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in the prepared customer table."""
    return profiling.schema_info(
        steps.prepare_customers(inputs.customers(spark, data_dir))
    )


RFM_FEATURES_SQL = (
    f"SELECT customer_id, {', '.join(FEATURES)} FROM ({scorable_customers_sql()})"
)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the RFM features for each repeat customer."""
    return features.rfm_features(inputs.customers(spark, data_dir), ANALYSIS_DATE)


DESCRIBE_FEATURES_SQL = sql_parts.describe_sql(RFM_FEATURES_SQL, FEATURES)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for the RFM features."""
    return profiling.describe_numeric(rfm_features(spark, data_dir))


REJECTED_CUSTOMERS_SQL = f"""
SELECT master_id,
    CASE WHEN order_num_total IS NULL OR customer_value_total IS NULL THEN 'missing_number'
        WHEN first_order_date IS NULL OR last_order_date IS NULL THEN 'bad_date'
        WHEN order_num_total <> floor(order_num_total) THEN 'fractional_orders'
        WHEN order_num_total <= 1 THEN 'not_repeat'
        WHEN customer_value_total <= 0 THEN 'no_spend'
        ELSE 'dates_out_of_order' END AS reason
FROM ({_with_features_sql(RAW_CUSTOMERS, RAW_CUSTOMERS)})
WHERE master_id NOT IN (SELECT customer_id FROM ({RFM_FEATURES_SQL}))"""


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers excluded from scoring, each with a rejection reason."""
    return features.get_rejected_customers(
        features.validate_customers(inputs.customers(spark, data_dir), ANALYSIS_DATE)
    )


INVOICE_RFM_FEATURES_SQL = f"""
WITH totals AS (
    SELECT customer_id, count(DISTINCT invoice) AS invoices, round(sum(total_price), 4) AS spend,
        min(invoice_date) AS first_date, max(invoice_date) AS last_date
    FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY ALL),
features AS (
    SELECT customer_id, {sql_parts.weeks("first_date", "last_date")} AS recency_cltv_week,
        {sql_parts.weeks("first_date", "(SELECT max(last_date)::DATE + 2 FROM totals)")} AS t_weekly,
        ({sql_parts.cap_upper_sql("FROM totals", "invoices")})::BIGINT AS frequency,
        {sql_parts.cap_upper_sql("FROM totals", "spend")} AS capped_spend
    FROM totals)
SELECT * EXCLUDE (capped_spend), capped_spend / frequency AS monetary_cltv_avg
FROM features WHERE frequency > 1 AND capped_spend > 0"""


def invoice_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the RFM features for each repeat web shop customer from invoice lines."""
    return features.invoice_rfm_features(inputs.lines(spark, data_dir))
