"""Queries on product returns and product-level value."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.plans.historical import run_cancellation_matching
from tillworth.queries import inputs
from tillworth.queries.lines import CLEAN_INVOICE_LINES_SQL
from tillworth.reports import products
from tillworth.runtime import new_scratch_path


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the purchases it reverses and return the published matches."""
    return run_cancellation_matching(
        inputs.lines(spark, data_dir), new_scratch_path(spark)
    )


def net_sales_by_month_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product, net of matched returns."""
    return products.net_sales(inputs.lines(spark, data_dir))


FIRST_BASKET_VALUE_SQL = f"""
WITH dated AS (
    SELECT *, invoice_date::DATE AS day, min(invoice_date::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM ({CLEAN_INVOICE_LINES_SQL})),
observed AS (
    SELECT customer_id, bool_or(day - first_day BETWEEN 1 AND 365) AS came_back,
        round(coalesce(sum(total_price) FILTER (day - first_day BETWEEN 1 AND 365), 0), 4) AS later_spend
    FROM dated WHERE first_day + 365 <= (SELECT max(day) FROM dated) GROUP BY ALL)
SELECT stock_code, count(*) AS customers, count(*) FILTER (came_back) AS returning_customers,
    avg(later_spend) AS mean_later_spend,
    avg(later_spend) / (SELECT avg(later_spend) FROM observed HAVING avg(later_spend) > 0) AS lift
FROM (SELECT DISTINCT customer_id, stock_code FROM dated WHERE day = first_day) JOIN observed USING (customer_id)
GROUP BY stock_code"""


def first_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the returning customer count and mean spend over the following year for each first-basket product."""
    return products.first_basket_value(inputs.lines(spark, data_dir))
