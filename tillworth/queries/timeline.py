"""Queries on how historical CLTV changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.plans.historical import run_snapshots
from tillworth.queries import inputs
from tillworth.queries.historical import customer_cltv_sql
from tillworth.queries.lines import CLEAN_INVOICE_LINES_SQL
from tillworth.reports import timeline
from tillworth.runtime import new_scratch_path

_MONTHLY_LINES_SQL = f"SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM ({CLEAN_INVOICE_LINES_SQL})"


def _yearly_cltv_sql(start: str, end: str) -> str:
    return customer_cltv_sql(
        f"FROM ({CLEAN_INVOICE_LINES_SQL}) WHERE invoice_date >= '{start}' AND invoice_date < '{end}'"
    )


YEARLY_SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(one.segment, 'none') AS from_segment, coalesce(two.segment, 'none') AS to_segment,
    count(*) AS customers, coalesce(sum(one.total_price), 0) AS first_year_price,
    coalesce(sum(two.total_price), 0) AS second_year_price
FROM ({_yearly_cltv_sql("2009-12-01", "2010-12-01")}) AS one
FULL JOIN ({_yearly_cltv_sql("2010-12-01", "2011-12-01")}) AS two USING (customer_id)
GROUP BY ALL"""


def yearly_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer segment transitions from the first trading year to the second."""
    return timeline.yearly_segment_migration(
        inputs.lines(spark, data_dir), inputs.FIRST_TRADING_YEAR_START
    )


COHORT_VALUE_CURVES_SQL = f"""
WITH lines AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM ({_MONTHLY_LINES_SQL})),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_index,
        count(DISTINCT customer_id) AS active_customers, round(sum(total_price), 4) AS revenue
    FROM lines GROUP BY ALL)
SELECT cohort_month, month_index, cohort_size, active_customers, active_customers / cohort_size AS retention,
    revenue, 0.10 * sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_index) / cohort_size
        AS cumulative_profit_per_customer
FROM cells JOIN sizes USING (cohort_month)"""


def cohort_value_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and realised profit for each first-purchase cohort."""
    return timeline.cohort_value_curves(inputs.lines(spark, data_dir))


_CUMULATIVE_MONTHLY_LINES_SQL = f"""
WITH lines AS ({_MONTHLY_LINES_SQL})
SELECT * FROM lines JOIN (SELECT DISTINCT month AS snapshot_month FROM lines) ON month <= snapshot_month"""

MONTHLY_CLTV_SNAPSHOTS_SQL = f"""
SELECT snapshot_month, customer_id, total_transaction, total_price, cltv, segment
FROM ({customer_cltv_sql(_CUMULATIVE_MONTHLY_LINES_SQL, "snapshot_month")})"""


def monthly_cltv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end snapshots of each customer's CLTV and segment."""
    return run_snapshots(inputs.lines(spark, data_dir), new_scratch_path(spark))


SEGMENT_HISTORY_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_month)
        - row_number() OVER (PARTITION BY customer_id, segment ORDER BY snapshot_month) AS stay
    FROM ({MONTHLY_CLTV_SNAPSHOTS_SQL})),
stays AS (
    SELECT customer_id, segment, stay, min(snapshot_month) AS valid_from, count(*)::INT AS snapshots
    FROM numbered GROUP BY ALL)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    segment, snapshots
FROM stays"""


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history as SCD Type 2 validity intervals."""
    return timeline.segment_history(
        timeline.monthly_snapshots(inputs.lines(spark, data_dir))
    )
