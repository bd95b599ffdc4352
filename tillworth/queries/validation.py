"""Model validation queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworth.models.fitting import fit_bgnbd
from tillworth.operators import features
from tillworth.queries import inputs, sql_parts
from tillworth.queries.customers import (
    RFM_FEATURES_SQL,
    rfm_features,
    scorable_customers_sql,
)
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS
from tillworth.queries.lines import CLEAN_INVOICE_LINES_SQL
from tillworth.queries.predicted import (
    CLEAN_ORDERS_SQL,
    SCORED_CUSTOMERS_SQL,
    discounted_cltv,
    segmented_customers,
)
from tillworth.reports import validation
from tillworth.runtime import materialize


def _beta_ratio_sql(a: str, b: str) -> str:
    return f"exp(lgamma({a}) + lgamma({b}) - lgamma({a} + {b}) - lgamma(0.35) - lgamma(4.5) + lgamma(4.85))"


def _negative_binomial_sql(j: str) -> str:
    coefficient = f"gamma(6 + {j}) / gamma(6) / gamma({j} + 1)"
    return f"{coefficient} * (160 / (160 + t_weekly)) ** 6 * (t_weekly / (160 + t_weekly)) ** {j}"


FREQUENCY_CALIBRATION_SQL = f"""
SELECT k::INT AS frequency, count(*) FILTER (customers.frequency = k) AS actual,
    coalesce(sum({_beta_ratio_sql("0.35", "4.5 + k")} * {_negative_binomial_sql("k")}
        + CASE WHEN k = 0 THEN 0 ELSE {_beta_ratio_sql("1.35", "3.5 + k")}
            * (1 - list_sum(list_transform(range(k), lambda j: {_negative_binomial_sql("j")}))) END), 0) AS expected
FROM range(7) AS counts(k) LEFT JOIN ({RFM_FEATURES_SQL}) AS customers ON true GROUP BY k"""


def frequency_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected customer counts for order frequencies from zero to six."""
    return validation.frequency_calibration(
        rfm_features(spark, data_dir), SAVED_MODELS.purchases
    )


SPEND_FREQUENCY_CORRELATION_SQL = f"""
SELECT grouping(order_channel) = 1 AS is_total, order_channel, count(*) AS customers,
    nullif(corr(frequency, monetary_cltv_avg), 'NaN') AS correlation
FROM ({scorable_customers_sql()}) GROUP BY ROLLUP (order_channel)"""


def spend_frequency_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between order count and order value, overall and per channel."""
    features_df = features.rfm_features(
        inputs.customers(spark, data_dir), ANALYSIS_DATE, ["order_channel"]
    )
    return validation.spend_frequency_correlation(features_df, "order_channel")


def holdout_purchases_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model and evaluate it against orders in the 24-week holdout period."""
    customers = materialize(rfm_features(spark, data_dir))
    orders = inputs.orders(spark, data_dir)
    return validation.holdout_purchases_by_frequency(
        customers, fit_bgnbd(customers).model, orders, ANALYSIS_DATE
    )


_HOLDOUT_SPEND_SQL = f"""
SELECT customer_id, sum(amount / 1.01 ** month_no) AS actual
FROM (SELECT *, 1 + floor((epoch(order_time) - epoch(TIMESTAMP '2021-06-01')) / 2627856) AS month_no
      FROM ({CLEAN_ORDERS_SQL}))
WHERE month_no BETWEEN 1 AND 6 GROUP BY ALL"""

HOLDOUT_VALUE_BY_SEGMENT_SQL = f"""
SELECT cltv_segment, count(*) AS customers, count(actual) AS buyers, sum(cltv) AS predicted_value,
    coalesce(sum(actual), 0) AS actual_value, avg(abs(coalesce(actual, 0) - cltv)) AS mean_abs_error
FROM ({SCORED_CUSTOMERS_SQL}) LEFT JOIN ({_HOLDOUT_SPEND_SQL}) USING (customer_id) GROUP BY ALL"""


def holdout_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's predicted CLTV with its actual spend in the six-month holdout period."""
    scored_df = segmented_customers(spark, data_dir)
    return validation.holdout_value_by_segment(
        scored_df, inputs.orders(spark, data_dir), ANALYSIS_DATE
    )


HOLDOUT_GAINS_SQL = f"""
WITH outcomes AS (
    SELECT unnest(['predicted_value', 'past_spend']) AS ranking, coalesce(actual, 0) AS actual,
        unnest([cltv, round(customer_value_total, 4)]) AS score
    FROM ({SCORED_CUSTOMERS_SQL}) LEFT JOIN ({_HOLDOUT_SPEND_SQL}) USING (customer_id))
SELECT ranking, decile, count(*) AS customers, sum(actual) AS actual_value,
    sum(sum(actual)) OVER (PARTITION BY ranking ORDER BY decile DESC)
        / nullif(sum(sum(actual)) OVER (PARTITION BY ranking), 0) AS cumulative_share
FROM ({sql_parts.with_decile_sql("FROM outcomes", "score", "ranking")}) GROUP BY ranking, decile"""


def holdout_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative gains in six-month holdout spend when ranking by predicted CLTV versus historical spend."""
    return validation.compute_holdout_gains(
        discounted_cltv(spark, data_dir), inputs.orders(spark, data_dir), ANALYSIS_DATE
    )


PURCHASE_REGULARITY_SQL = f"""
WITH customers AS (
    SELECT list_sort(list(DISTINCT invoice_date::DATE)) AS days FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY customer_id),
spaced AS (SELECT list_transform(range(1, len(days)), lambda i: days[i + 1] - days[i]) AS gaps FROM customers)
SELECT len(gaps) + 1 AS purchase_days, count(*) AS customers, avg(list_avg(gaps)) AS mean_gap_days,
    avg(list_stddev_samp(gaps) / list_avg(gaps)) AS mean_variation
FROM spaced WHERE len(gaps) >= 2 GROUP BY ALL"""


def purchase_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the web shop's interpurchase times to check the purchase model's Poisson assumption."""
    return validation.compute_purchase_regularity(inputs.lines(spark, data_dir))


def penalizer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's holdout error for four penalizer values."""
    return validation.search_penalizers(
        rfm_features(spark, data_dir), inputs.orders(spark, data_dir), ANALYSIS_DATE
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the purchase model on web shop data at three cutoff dates and evaluate each fit on the next 12 weeks."""
    return validation.run_rolling_backtest(
        inputs.lines(spark, data_dir), inputs.BACKTEST_CUT_OFFS
    )
