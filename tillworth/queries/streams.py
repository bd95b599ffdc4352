"""Queries that read a table as a stream and return the final state after all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.queries import inputs, sql_parts
from tillworth.queries.customers import scorable_customers_sql
from tillworth.queries.historical import HISTORICAL_CLTV_SQL
from tillworth.queries.incremental import LATEST_NON_DELETED_UPDATES_SQL
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS
from tillworth.queries.lines import (
    CANCELLED,
    CLEAN_INVOICE_LINES_SQL,
    COMPLETE,
    POSITIVE,
)
from tillworth.queries.predicted import (
    CLEAN_ORDERS_SQL,
    SCORED_CUSTOMERS_SQL,
    cltv_sql,
    purchases_sql,
)
from tillworth.runtime import new_scratch_path
from tillworth.streaming import customers, lines, orders

STREAM_CLEAN_INVOICE_LINES_SQL = f"""
SELECT loaded_at::DATE AS load_date, count(*) FILTER (test = 1) AS cancelled,
    count(*) FILTER (test = 2) AS bad_quantity, count(*) FILTER (test = 3) AS incomplete,
    count(*) FILTER (test = 0) AS kept, round(coalesce(sum(quantity * price) FILTER (test = 0), 0), 4) AS kept_value
FROM (SELECT *, CASE WHEN {CANCELLED} THEN 1 WHEN NOT {POSITIVE} THEN 2 WHEN NOT {COMPLETE} THEN 3 ELSE 0 END AS test
      FROM invoice_lines)
GROUP BY ALL"""


def stream_clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality metrics for the streamed invoice lines."""
    return lines.stream_line_cleaning(
        inputs.read_input_stream(spark, data_dir, "invoice_lines"),
        new_scratch_path(spark),
    )


STREAM_HISTORICAL_CLTV_SQL = f"""
WITH spans AS (
    SELECT customer_id, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
    FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY ALL)
SELECT customer_id, total_transaction, total_unit, total_price, first_invoice_date, last_invoice_date, cltv, segment
FROM ({HISTORICAL_CLTV_SQL}) JOIN spans USING (customer_id)"""


def stream_historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's totals, CLTV and segment from the streamed invoice lines."""
    return lines.stream_historical(
        inputs.read_input_stream(spark, data_dir, "invoice_lines"),
        new_scratch_path(spark),
    )


def stream_ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the streamed CSV exports and return the audit log of per-file results."""
    return customers.stream_export_load(
        inputs.read_input_stream(spark, data_dir, "customer_csv_files"),
        new_scratch_path(spark),
    )


STREAM_WEEKLY_CHANNEL_SALES_SQL = f"""
SELECT date_trunc('week', order_time)::DATE AS week_start,
    CASE WHEN channel = 'Offline' THEN 'offline' ELSE 'online' END AS side,
    count(*) AS order_count, count(DISTINCT master_id) AS buyers, round(sum(amount), 4) AS revenue,
    revenue / order_count AS average_order_value,
    count(*) FILTER (received_at > order_time + INTERVAL 48 HOUR) AS late_orders
FROM ({CLEAN_ORDERS_SQL}) GROUP BY week_start, side"""


def stream_weekly_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed orders into weekly online and offline sales."""
    return orders.stream_weekly_sales(
        inputs.read_input_stream(spark, data_dir, "channel_orders"),
        new_scratch_path(spark),
    )


STREAM_LIVE_CLTV_SQL = f"""
WITH added AS (
    SELECT customer_id, count(*) AS new_orders, sum(amount) AS spend, max(order_time) AS latest
    FROM ({CLEAN_ORDERS_SQL}) GROUP BY ALL),
live AS (
    SELECT customer_id, new_orders, known.frequency + new_orders AS frequency,
        round(customer_value_total + spend, 4) / (known.frequency + new_orders) AS monetary_cltv_avg,
        greatest(last_order_date, latest) AS scored_at, {sql_parts.weeks("first_order_date", "scored_at")} AS t_weekly
    FROM ({scorable_customers_sql()}) AS known JOIN added USING (customer_id))
SELECT * EXCLUDE (recency_cltv_week), CASE WHEN monetary_cltv_avg > 0 THEN {cltv_sql()} END AS cltv
FROM (SELECT *, t_weekly AS recency_cltv_week FROM live)"""


def stream_live_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each existing repeat customer with an order in the stream."""
    order_stream = inputs.read_input_stream(spark, data_dir, "channel_orders")
    customers_df = inputs.customers(spark, data_dir)
    return orders.stream_live_scoring(
        order_stream, customers_df, SAVED_MODELS, new_scratch_path(spark), ANALYSIS_DATE
    )


STREAM_FORECAST_TRACKING_SQL = f"""
WITH scored AS ({SCORED_CUSTOMERS_SQL}),
sales AS (
    SELECT (1 + date_diff('day', DATE '2021-06-01', order_time::DATE) // 7)::INT AS week_no,
        coalesce(cltv_segment, 'none') AS cltv_segment, count(*) AS order_count, round(sum(amount), 4) AS revenue
    FROM ({CLEAN_ORDERS_SQL}) LEFT JOIN scored USING (customer_id)
    WHERE order_time >= '2021-06-01' GROUP BY ALL)
SELECT week_no, cltv_segment, order_count, revenue,
    sum({purchases_sql("week_no")} - {purchases_sql("week_no - 1")}) AS expected_orders
FROM sales LEFT JOIN scored USING (cltv_segment) GROUP BY ALL"""


def stream_forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's streamed weekly orders with its forecast."""
    order_stream = inputs.read_input_stream(spark, data_dir, "channel_orders")
    customers_df = inputs.customers(spark, data_dir)
    return orders.stream_forecast_tracking(
        order_stream, customers_df, SAVED_MODELS, new_scratch_path(spark), ANALYSIS_DATE
    )


STREAM_SCORE_CUSTOMER_UPDATES_SQL = f"""
SELECT customer_id, update_id, frequency, monetary_cltv_avg, cltv,
    ['D', 'C', 'B', 'A'][1 + len(list_filter(cuts, lambda cut: cut < cltv))] AS cltv_segment
FROM (SELECT *, {cltv_sql()} AS cltv,
          (SELECT quantile_cont(cltv, [0.25, 0.5, 0.75]) FROM ({SCORED_CUSTOMERS_SQL})) AS cuts
      FROM ({scorable_customers_sql(LATEST_NON_DELETED_UPDATES_SQL)}))"""


def stream_score_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current score for each customer inserted or updated by the stream."""
    update_stream = inputs.read_input_stream(spark, data_dir, "customer_updates")
    customers_df = inputs.customers(spark, data_dir)
    return customers.stream_update_scoring(
        update_stream,
        customers_df,
        SAVED_MODELS,
        new_scratch_path(spark),
        ANALYSIS_DATE,
    )
