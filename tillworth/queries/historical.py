"""Historical CLTV queries, covering individual steps, the full job and its variants."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.operators import historical as steps
from tillworth.operators import segments
from tillworth.operators.historical import METRICS, TOTAL_COLUMNS
from tillworth.operators.lines import clean_lines
from tillworth.plans.historical import run_historical
from tillworth.queries import inputs, sql_parts
from tillworth.queries.lines import CANCELLED, CLEAN_INVOICE_LINES_SQL, COMPLETE
from tillworth.reports import historical as reports
from tillworth.runtime import materialize, new_scratch_path


def totals_sql(clean_lines_sql: str, group_column: str = "") -> str:
    """Build SQL that aggregates clean lines into customer totals, optionally also grouped by `group_column`."""
    return f"""
SELECT {group_column and group_column + ","} customer_id, count(DISTINCT invoice) AS total_transaction,
    sum(quantity)::BIGINT AS total_unit, round(sum(quantity * price), 4) AS total_price
FROM ({clean_lines_sql}) GROUP BY ALL"""


def customer_cltv_sql(clean_lines_sql: str, group_column: str = "") -> str:
    """Build SQL that computes customer totals, churn rate, metrics and segments from clean lines."""
    metrics_sql = f"""
SELECT *, avg((total_transaction = 1)::INT) OVER market AS churn_rate,
    total_price / total_transaction AS average_order_value,
    total_transaction / count(*) OVER market AS purchase_frequency,
    0.10 * total_price AS profit_margin,
    total_price / count(*) OVER market AS customer_value,
    0.10 * total_price ** 2 / nullif(count_if(total_transaction = 1) OVER market, 0) AS cltv
FROM ({totals_sql(clean_lines_sql, group_column)}) WINDOW market AS ({group_column and "PARTITION BY " + group_column})"""
    return sql_parts.with_segment_sql(metrics_sql, "cltv", within=group_column)


_CUSTOMER_CLTV_SQL = customer_cltv_sql(CLEAN_INVOICE_LINES_SQL)


def _totals_with_metrics_sql(*metrics: str) -> str:
    return f"SELECT customer_id, {', '.join([*TOTAL_COLUMNS, *metrics])} FROM ({_CUSTOMER_CLTV_SQL})"


def _compute_historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.historical_cltv(inputs.lines(spark, data_dir))


CUSTOMER_TOTALS_SQL = totals_sql(CLEAN_INVOICE_LINES_SQL)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's invoice count, total units and total spend."""
    return steps.customer_totals(clean_lines(inputs.lines(spark, data_dir)))


REPEAT_CHURN_RATE_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (total_transaction > 1) AS repeat_customers,
    repeat_customers / nullif(customers, 0) AS repeat_rate, 1 - repeat_rate AS churn_rate
FROM ({CUSTOMER_TOTALS_SQL})"""


def repeat_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate and the churn rate."""
    return steps.repeat_churn_rate(customer_totals(spark, data_dir))


TOTALS_WITH_RATES_SQL = f"""
SELECT *, count(*) OVER () AS customers, count(*) FILTER (total_transaction > 1) OVER () AS repeat_customers,
    repeat_customers / customers AS repeat_rate, 1 - repeat_rate AS churn_rate
FROM ({CUSTOMER_TOTALS_SQL})"""


def totals_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with the overall customer count, repeat rate and churn rate."""
    return steps.with_rates(materialize(customer_totals(spark, data_dir)))


AVERAGE_ORDER_VALUE_SQL = _totals_with_metrics_sql("average_order_value")


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with average order value (spend per invoice)."""
    return steps.average_order_value(customer_totals(spark, data_dir))


PURCHASE_FREQUENCY_SQL = _totals_with_metrics_sql("purchase_frequency")


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with purchase frequency (invoice count divided by the number of customers)."""
    totals = totals_with_rates(spark, data_dir)
    return steps.purchase_frequency(totals).select(
        "customer_id", *TOTAL_COLUMNS, "purchase_frequency"
    )


PROFIT_MARGIN_SQL = _totals_with_metrics_sql("profit_margin")


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with the profit on each customer's spend."""
    return steps.profit_margin(customer_totals(spark, data_dir))


CUSTOMER_VALUE_SQL = _totals_with_metrics_sql(
    "average_order_value * purchase_frequency AS customer_value"
)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with customer value (average order value times purchase frequency)."""
    totals = totals_with_rates(spark, data_dir)
    return steps.customer_value(totals).select(
        "customer_id", *TOTAL_COLUMNS, "customer_value"
    )


CHURN_ADJUSTED_CLTV_SQL = _totals_with_metrics_sql("churn_rate", "cltv")


def churn_adjusted_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with churn rate and CLTV, without segments."""
    totals = totals_with_rates(spark, data_dir)
    return steps.with_value_metrics(totals).select(
        "customer_id", *TOTAL_COLUMNS, "churn_rate", "cltv"
    )


SPEND_QUARTILES_SQL = sql_parts.with_segment_sql(CUSTOMER_TOTALS_SQL, "total_price")


def spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into quartiles by total spend, which, unlike CLTV, ranks negative balances last."""
    return segments.quantile_segment(
        materialize(customer_totals(spark, data_dir)), "total_price"
    )


SPEND_QUARTILE_SUMMARY_SQL = sql_parts.segment_statistics_sql(
    SPEND_QUARTILES_SQL, "segment", TOTAL_COLUMNS, TOTAL_COLUMNS[:2]
)


def spend_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and sum of the customer totals for each spend quartile."""
    return segments.segment_summary(spend_quartiles(spark, data_dir), TOTAL_COLUMNS)


HISTORICAL_CLTV_SQL = f"SELECT * EXCLUDE (churn_rate) FROM ({_CUSTOMER_CLTV_SQL})"


def historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of each customer's totals, CLTV and segment."""
    return run_historical(inputs.lines(spark, data_dir), new_scratch_path(spark))


HISTORICAL_SEGMENT_SUMMARY_SQL = sql_parts.segment_statistics_sql(
    _CUSTOMER_CLTV_SQL, "segment", METRICS, TOTAL_COLUMNS[:2]
)


def historical_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and sum of every metric for each segment."""
    return reports.summarise_segments(_compute_historical_cltv(spark, data_dir))


TOP_HISTORICAL_CLTV_SQL = f"""
SELECT row_number() OVER (ORDER BY cltv DESC NULLS LAST, customer_id)::INT AS place,
    customer_id, total_transaction, total_price, cltv, segment
FROM ({_CUSTOMER_CLTV_SQL}) QUALIFY place <= 5"""


def top_historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by historical CLTV."""
    return reports.top_customers(_compute_historical_cltv(spark, data_dir))


CLTV_DECILE_CONCENTRATION_SQL = f"""
WITH ranked AS ({sql_parts.with_decile_sql(f"FROM ({_CUSTOMER_CLTV_SQL}) WHERE cltv IS NOT NULL", "cltv")})
SELECT decile, count(*) AS customers, min(cltv) AS min_cltv, max(cltv) AS max_cltv,
    sum(total_price) / nullif((SELECT sum(total_price) FROM ranked), 0) AS revenue_share,
    sum(cltv) / nullif((SELECT sum(cltv) FROM ranked), 0) AS cltv_share
FROM ranked GROUP BY decile"""


def cltv_decile_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer decile's share of total revenue and CLTV."""
    return reports.decile_concentration(churn_adjusted_cltv(spark, data_dir))


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT segment, stock_code, round(sum(quantity * price), 4) AS revenue, sum(quantity)::BIGINT AS units,
        count(DISTINCT customer_id) AS buyers
    FROM ({CLEAN_INVOICE_LINES_SQL}) JOIN ({_CUSTOMER_CLTV_SQL}) USING (customer_id)
    WHERE segment IS NOT NULL GROUP BY ALL)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code)::INT AS place,
    stock_code, revenue, units, buyers
FROM products QUALIFY place <= 10"""


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each segment."""
    return reports.segment_top_products(inputs.lines(spark, data_dir))


HISTORICAL_CLTV_BY_COUNTRY_SQL = f"""
SELECT country, customer_id, total_transaction, total_price, churn_rate, cltv, segment
FROM ({customer_cltv_sql(CLEAN_INVOICE_LINES_SQL, "country")})"""


def historical_cltv_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer CLTV and segments separately for each country."""
    return reports.cltv_by_country(inputs.lines(spark, data_dir))


_NET_VALUES_SQL = f"""
WITH returns AS (
    SELECT customer_id, sum(abs(quantity) * price) AS returned
    FROM invoice_lines WHERE {CANCELLED} AND {COMPLETE} GROUP BY ALL)
SELECT customer_id, total_price AS gross_price, round(coalesce(returned, 0), 4) AS returned_price,
    round(greatest(gross_price - returned_price, 0), 4) AS net_price,
    0.10 * net_price ** 2 / nullif(count_if(total_transaction = 1) OVER (), 0) AS cltv
FROM ({CUSTOMER_TOTALS_SQL}) LEFT JOIN returns USING (customer_id)"""

HISTORICAL_CLTV_NET_OF_RETURNS_SQL = sql_parts.with_segment_sql(_NET_VALUES_SQL, "cltv")


def historical_cltv_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLTV and segments after subtracting each customer's cancellations."""
    return reports.cltv_net_of_returns(inputs.lines(spark, data_dir))


def _clip_sql(column: str) -> str:
    limits_sql = sql_parts.outlier_limits_sql("FROM clean", column)
    return f"least(greatest({column}, (SELECT low_limit FROM ({limits_sql}))), (SELECT up_limit FROM ({limits_sql})))"


HISTORICAL_CLTV_CAPPED_LINES_SQL = f"""
WITH clean AS ({CLEAN_INVOICE_LINES_SQL}),
capped AS (
    SELECT customer_id, invoice, quantity AS raw_quantity, price AS raw_price,
        {_clip_sql("quantity")} AS quantity, {_clip_sql("price")} AS price
    FROM clean),
changes AS (
    SELECT customer_id, count(*) FILTER (quantity <> raw_quantity OR price <> raw_price) AS capped_lines
    FROM capped GROUP BY ALL)
SELECT customer_id, capped_lines, total_transaction, total_price, cltv, segment
FROM ({customer_cltv_sql("FROM capped")}) JOIN changes USING (customer_id)"""


def historical_cltv_capped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLTV and segments after capping quantity and price outliers."""
    return reports.cltv_of_capped_lines(inputs.lines(spark, data_dir))
