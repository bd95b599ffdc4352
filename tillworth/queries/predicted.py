"""Queries that compute forecasts using the saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworth.models import forecast
from tillworth.operators.features import FEATURES, validate_customers, rfm_features
from tillworth.operators.predictive import (
    METRICS,
    with_cltv,
    with_forecasts,
    with_segment,
)
from tillworth.operators.segments import with_approx_quartile_segment
from tillworth.plans.predictive import run_scoring
from tillworth.queries import inputs, sql_parts
from tillworth.queries.customers import (
    PREPARE_CUSTOMERS_SQL,
    RFM_FEATURES_SQL,
    scorable_customers_sql,
)
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS
from tillworth.reports import predicted as reports
from tillworth.runtime import materialize, new_scratch_path

CLEAN_ORDERS_SQL = """
SELECT DISTINCT *, master_id AS customer_id FROM channel_orders
WHERE master_id IS NOT NULL AND order_time IS NOT NULL AND isfinite(amount)"""

_PROBABILITY_ALIVE_EXPR = """(1 / (1 + 0.35 / (3.5 + frequency)
    * exp(least((6 + frequency) * ln((160 + t_weekly) / (160 + recency_cltv_week)), 700))))"""
_ORDER_VALUE_EXPR = (
    "(2.9 * (2.8 + frequency * monetary_cltv_avg) / (2.9 * frequency + 0.7))"
)


def purchases_sql(t: str, alive: str = _PROBABILITY_ALIVE_EXPR) -> str:
    """Build a SQL expression for expected purchases within `t` weeks, using the saved model's hypergeometric (2F1) form."""
    z = f"(({t})::DOUBLE / (160 + t_weekly + ({t})))"
    c = "(3.85e0 + frequency)"
    series = f"""list_reduce(range(50, -1, -1)::DOUBLE[],
        lambda rest, k: 1 + (k - 2.15) * (k - 0.65) / (({c} + k) * (k + 1)) * {z} * rest, 1e0)"""
    return f"({c} / -0.65 * (1 - (1 - {z}) ** -0.65 * {series}) * {alive})"


def cltv_sql(
    months: str = "6", discount_base: str = "1.01", alive: str = _PROBABILITY_ALIVE_EXPR
) -> str:
    """Build a SQL expression for discounted CLTV under the saved models."""
    monthly_orders = f"{purchases_sql('4.345 * i', alive)} - {purchases_sql('4.345 * (i - 1)', alive)}"
    return f"{_ORDER_VALUE_EXPR} * list_sum(list_transform(range(1, {months} + 1), lambda i: ({monthly_orders}) / {discount_base} ** i))"


def scored_sql(features_sql: str) -> str:
    """Build a query that adds all forecasts from the saved models and the CLTV segment to `features_sql`."""
    forecasts_sql = f"""
SELECT *, {purchases_sql("12")} AS exp_sales_3_month, {purchases_sql("24")} AS exp_sales_6_month,
    {_ORDER_VALUE_EXPR} AS exp_average_value, {cltv_sql()} AS cltv
FROM ({features_sql})"""
    return sql_parts.with_segment_sql(forecasts_sql, "cltv", "cltv_segment")


SCORED_CUSTOMERS_SQL = scored_sql(scorable_customers_sql())


def _features_with_forecasts_sql(*forecast_columns: str) -> str:
    return f"SELECT customer_id, {', '.join([*FEATURES, *forecast_columns])} FROM ({SCORED_CUSTOMERS_SQL})"


def _load_features(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return rfm_features(inputs.customers(spark, data_dir), ANALYSIS_DATE, extra_columns)


def segmented_customers(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each repeat customer's features, CLTV and segment under the saved models."""
    return with_segment(
        with_cltv(_load_features(spark, data_dir, extra_columns), SAVED_MODELS)
    )


PREDICTIVE_CLTV_SAVED_MODELS_SQL = f"SELECT customer_id, {', '.join(METRICS)}, cltv_segment FROM ({SCORED_CUSTOMERS_SQL})"


def predictive_cltv_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring and return the published forecasts and segment for each repeat customer."""
    return run_scoring(
        inputs.customers(spark, data_dir),
        SAVED_MODELS,
        new_scratch_path(spark),
        ANALYSIS_DATE,
    )


EXPECTED_PURCHASES_SQL = f"""
SELECT customer_id, weeks, {purchases_sql("weeks")} AS expected_purchases
FROM (SELECT *, unnest([1, 12, 24]) AS weeks FROM ({RFM_FEATURES_SQL}))"""


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's expected purchases over 1, 12 and 24 weeks."""
    return reports.purchases_by_horizon(
        _load_features(spark, data_dir), SAVED_MODELS.purchases
    )


EXPECTED_SALES_SQL = _features_with_forecasts_sql(
    "exp_sales_3_month", "exp_sales_6_month"
)


def expected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's features and expected sales over three and six months."""
    return forecast.expected_sales(
        _load_features(spark, data_dir), SAVED_MODELS.purchases
    )


EXPECTED_AVERAGE_VALUE_SQL = f"""
SELECT customer_id, frequency, monetary_cltv_avg, 2.9e0 * frequency / (2.9 * frequency + 0.7) AS own_weight,
    {_ORDER_VALUE_EXPR} AS exp_average_value
FROM ({RFM_FEATURES_SQL})"""


def expected_average_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's expected order value and the weight given to their observed average."""
    return reports.order_value_estimates(
        _load_features(spark, data_dir), SAVED_MODELS.spend
    )


DISCOUNTED_CLTV_SQL = _features_with_forecasts_sql("cltv")


def discounted_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's features and six-month CLTV, without segments."""
    return with_cltv(_load_features(spark, data_dir), SAVED_MODELS)


PROBABILITY_ALIVE_SQL = f"""
SELECT customer_id, {_PROBABILITY_ALIVE_EXPR} AS probability_alive, {cltv_sql(alive="1")} AS cltv_if_alive,
    cltv_if_alive * (1 - probability_alive) AS value_at_stake
FROM ({RFM_FEATURES_SQL})"""


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's probability of being active and their win-back value."""
    return reports.win_back_values(_load_features(spark, data_dir), SAVED_MODELS)


TOP_EXPECTED_PURCHASES_SQL = f"""
SELECT weeks, row_number() OVER (PARTITION BY weeks ORDER BY expected_purchases DESC, customer_id)::INT AS place,
    customer_id, expected_purchases
FROM ({EXPECTED_PURCHASES_SQL}) QUALIFY place <= 10"""


def top_expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by expected purchases over 1, 12 and 24 weeks."""
    return reports.top_expected_purchases(
        _load_features(spark, data_dir), SAVED_MODELS.purchases
    )


TOP_PREDICTED_CLTV_SQL = f"""
SELECT row_number() OVER (ORDER BY cltv DESC, customer_id)::INT AS place, * EXCLUDE (cltv_segment)
FROM ({PREDICTIVE_CLTV_SAVED_MODELS_SQL}) QUALIFY place <= 20"""


def top_predicted_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by six-month CLTV."""
    return reports.top_customers(
        with_forecasts(_load_features(spark, data_dir), SAVED_MODELS)
    )


PREDICTED_SEGMENT_SUMMARY_SQL = sql_parts.segment_statistics_sql(
    SCORED_CUSTOMERS_SQL, "cltv_segment", METRICS, ["frequency"]
)


def predicted_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and sum of every feature and forecast per segment."""
    return reports.summarise_segments(
        with_segment(with_forecasts(_load_features(spark, data_dir), SAVED_MODELS))
    )


PREDICTED_CLTV_BY_CHANNEL_SQL = f"""
SELECT order_channel, last_order_channel, count(*) AS customers, sum(cltv) AS total_cltv, avg(cltv) AS mean_cltv,
    sum(exp_sales_6_month) AS expected_orders, avg((cltv_segment = 'A')::INT) AS segment_a_share
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY ALL"""


def predicted_cltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted CLTV by primary and most recent order channel."""
    features = _load_features(spark, data_dir, ["order_channel", "last_order_channel"])
    return reports.cltv_by_channel(with_segment(with_forecasts(features, SAVED_MODELS)))


PREDICTED_CLTV_BY_CATEGORY_SQL = f"""
WITH interests AS (
    SELECT DISTINCT customer_id, cltv, cltv_segment,
        trim(unnest(string_split(interested_in_categories_12[2:-2], ',')), ' ') AS category
    FROM ({SCORED_CUSTOMERS_SQL}) WHERE interested_in_categories_12 LIKE '[%]')
SELECT category, cltv_segment, count(*) AS customers, sum(cltv) AS total_cltv, avg(cltv) AS mean_cltv
FROM interests WHERE category <> '' GROUP BY ALL"""


def predicted_cltv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and predicted CLTV by category of interest and segment."""
    return reports.cltv_by_category(
        segmented_customers(spark, data_dir, ["interested_in_categories_12"])
    )


ACQUISITION_COHORT_VALUE_SQL = f"""
SELECT year(first_order_date)::INT AS first_order_year, order_channel, count(*) AS customers, sum(cltv) AS total_cltv,
    avg(cltv) AS mean_cltv, sum({_PROBABILITY_ALIVE_EXPR}) AS expected_active, avg(customer_value_total) AS mean_past_spend
FROM ({SCORED_CUSTOMERS_SQL}) GROUP BY ALL"""


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeat customers' historical spend and predicted CLTV by acquisition year and channel."""
    return reports.acquisition_cohorts(
        _load_features(spark, data_dir, ["first_order_date", "order_channel"]),
        SAVED_MODELS,
    )


MONTHLY_REVENUE_FORECAST_SQL = f"""
WITH monthly AS (
    SELECT *, {purchases_sql("4.345 * month_no")} - {purchases_sql("4.345 * (month_no - 1)")} AS orders
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS month_no FROM ({SCORED_CUSTOMERS_SQL})))
SELECT cltv_segment, month_no, sum(orders) AS expected_orders, sum(orders * exp_average_value) AS expected_revenue,
    sum(orders * exp_average_value / 1.01 ** month_no) AS discounted_revenue
FROM monthly GROUP BY cltv_segment, month_no"""


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly orders and revenue per segment for the next six months."""
    return reports.monthly_revenue_forecast(
        segmented_customers(spark, data_dir), SAVED_MODELS
    )


_SCENARIO_VALUES_SQL = f"""
SELECT customer_id, months, discount_percent, {cltv_sql("months", "(1 + discount_percent / 100)")} AS cltv
FROM (SELECT *, unnest([0, 1, 2]) AS discount_percent
      FROM (SELECT *, unnest([3, 6, 12, 24]) AS months FROM ({RFM_FEATURES_SQL})))"""

CLTV_SCENARIOS_SQL = f"""
WITH scenarios AS ({sql_parts.with_segment_sql(_SCENARIO_VALUES_SQL, "cltv", within="months, discount_percent")}),
usual AS (SELECT customer_id, segment AS usual_segment FROM scenarios WHERE months = 6 AND discount_percent = 1)
SELECT months, discount_percent, sum(cltv) AS total_cltv, quantile_cont(cltv, 0.25) AS p25,
    quantile_cont(cltv, 0.5) AS p50, quantile_cont(cltv, 0.75) AS p75,
    count(*) FILTER (segment <> usual_segment) AS moved_customers
FROM scenarios JOIN usual USING (customer_id) GROUP BY ALL"""


def cltv_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total CLTV and segment changes for 12 combinations of horizon and discount rate."""
    return reports.cltv_scenarios(_load_features(spark, data_dir), SAVED_MODELS)


_PAYING_CUSTOMERS_SQL = f"""
SELECT master_id AS customer_id, round(customer_value_total, 4) AS spend
FROM ({PREPARE_CUSTOMERS_SQL}) WHERE order_num_total > 0 AND customer_value_total > 0"""

HISTORICAL_VS_PREDICTED_SEGMENTS_SQL = f"""
SELECT historical_segment, coalesce(cltv_segment, 'none') AS predicted_segment, count(*) AS customers,
    sum(spend) AS past_spend, sum(cltv) AS predicted_value
FROM ({sql_parts.with_segment_sql(_PAYING_CUSTOMERS_SQL, "spend", "historical_segment")})
LEFT JOIN ({SCORED_CUSTOMERS_SQL}) USING (customer_id) GROUP BY ALL"""


def historical_vs_predicted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate historical spend and predicted CLTV segments to find declining and high-potential customers."""
    validated_df = validate_customers(inputs.customers(spark, data_dir), ANALYSIS_DATE)
    return reports.past_against_predicted(validated_df, SAVED_MODELS)


SEGMENT_CATEGORY_DEMAND_SQL = f"""
WITH listed AS (
    SELECT *, list_filter(categories, lambda entry: entry IS NOT NULL) AS entries FROM ({CLEAN_ORDERS_SQL})),
shares AS (
    SELECT order_id, customer_id, amount / greatest(len(entries), 1) AS share,
        unnest(CASE WHEN len(entries) > 0 THEN entries ELSE [NULL] END) AS category
    FROM listed)
SELECT cltv_segment, category, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(share) AS revenue
FROM shares JOIN ({SCORED_CUSTOMERS_SQL}) USING (customer_id) GROUP BY ALL"""


def segment_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subsequent orders by predicted segment and product category."""
    return reports.category_demand(
        segmented_customers(spark, data_dir), inputs.orders(spark, data_dir)
    )


def approx_cltv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeat customer's CLTV, segmented by approximate quartiles."""
    cltv_df = materialize(
        discounted_cltv(spark, data_dir).select("customer_id", "cltv")
    )
    return with_approx_quartile_segment(cltv_df, "cltv", out="cltv_segment")
