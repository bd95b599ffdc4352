"""Queries that incrementally update stored tables and forecasts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworth.models.fitting import fit_models
from tillworth.models.parameters import ValueModels
from tillworth.operators.features import FEATURES, rfm_features
from tillworth.operators.orders import merge_orders
from tillworth.operators.predictive import with_cltv, with_segment
from tillworth.operators.versions import apply_updates
from tillworth.plans.erasure import run_purge
from tillworth.plans.incremental import (
    run_customer_upsert,
    run_incremental_historical,
    run_order_merge,
)
from tillworth.plans.predictive import run_refit
from tillworth.queries import inputs
from tillworth.queries.customers import PARSE_DATE_COLUMNS_SQL, scorable_customers_sql
from tillworth.queries.historical import customer_cltv_sql
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS
from tillworth.queries.lines import CLEAN_INVOICE_LINES_SQL
from tillworth.queries.predicted import (
    CLEAN_ORDERS_SQL,
    SCORED_CUSTOMERS_SQL,
    scored_sql,
)
from tillworth.reports.predicted import segment_changes, value_bridge
from tillworth.reports.validation import feature_drift
from tillworth.runtime import materialize, run_concurrently, new_scratch_path

LATEST_NON_DELETED_UPDATES_SQL = """
SELECT * EXCLUDE (changed_at, is_deleted)
FROM (SELECT * FROM customer_updates
      QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY changed_at DESC, update_id DESC) = 1)
WHERE NOT is_deleted"""

UPSERT_CUSTOMER_UPDATES_SQL = f"""
SELECT * FROM omnichannel_customers WHERE master_id NOT IN (SELECT master_id FROM customer_updates)
UNION ALL BY NAME {LATEST_NON_DELETED_UPDATES_SQL}"""


def upsert_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer updates into the stored customer table and return the result."""
    customers = inputs.customers(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    return run_customer_upsert(customers, updates, new_scratch_path(spark))


def purge_erased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge erased customers and count the rows and customers deleted from each table.

    Covers the stored customers, updates, scores and orders.
    """
    tables = (
        reader(spark, data_dir)
        for reader in (inputs.customers, inputs.updates, inputs.orders)
    )
    return run_purge(*tables, SAVED_MODELS, new_scratch_path(spark), ANALYSIS_DATE)


def _before_and_after_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    before = inputs.customers(spark, data_dir)
    return before, materialize(apply_updates(before, inputs.updates(spark, data_dir)))


def _score_and_segment(customers: DataFrame) -> DataFrame:
    return with_segment(
        with_cltv(rfm_features(customers, ANALYSIS_DATE), SAVED_MODELS).select(
            "customer_id", "cltv"
        )
    )


SEGMENT_CHANGES_AFTER_UPDATES_SQL = f"""
WITH updated AS ({UPSERT_CUSTOMER_UPDATES_SQL})
SELECT customer_id,
    CASE WHEN was.cltv IS NULL THEN 'added' WHEN now.cltv IS NULL THEN 'removed' ELSE 'moved' END AS change_type,
    was.cltv_segment AS old_segment, now.cltv_segment AS new_segment, was.cltv AS old_cltv, now.cltv AS new_cltv
FROM ({SCORED_CUSTOMERS_SQL}) AS was
FULL JOIN ({scored_sql(scorable_customers_sql("FROM updated", "FROM updated"))}) AS now USING (customer_id)
WHERE was.cltv_segment IS DISTINCT FROM now.cltv_segment"""


def segment_changes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose predicted segment changes after the updates are applied."""
    before, after = _before_and_after_updates(spark, data_dir)
    return segment_changes(
        *run_concurrently(
            spark,
            partial(_score_and_segment, before),
            partial(_score_and_segment, after),
        )
    )


def _feature_values_sql(customers: str) -> str:
    unpivoted_columns = (
        f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS x"
    )
    return f"SELECT {unpivoted_columns} FROM ({scorable_customers_sql(customers, customers)})"


FEATURE_DRIFT_AFTER_UPDATES_SQL = f"""
WITH updated AS ({UPSERT_CUSTOMER_UPDATES_SQL}),
earlier AS ({_feature_values_sql("FROM omnichannel_customers")}),
edges AS (SELECT feature, quantile_cont(x, {[k / 10 for k in range(1, 10)]}) AS cuts FROM earlier GROUP BY ALL),
counts AS (
    SELECT feature, len(list_filter(cuts, lambda cut: cut < x)) AS decile,
        count(*) FILTER (NOT is_new) + 0.5e0 AS was, count(*) FILTER (is_new) + 0.5e0 AS now
    FROM (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM ({_feature_values_sql("FROM updated")}))
    JOIN edges USING (feature) GROUP BY feature, decile),
shares AS (
    SELECT feature, was / sum(was) OVER each AS p, now / sum(now) OVER each AS q
    FROM counts WINDOW each AS (PARTITION BY feature))
SELECT feature, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY ALL"""


def feature_drift_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift (population stability index) from the updates, to show whether a refit is needed."""
    before, after = _before_and_after_updates(spark, data_dir)
    return feature_drift(
        rfm_features(before, ANALYSIS_DATE), rfm_features(after, ANALYSIS_DATE)
    )


def _increment_sql(column: str, increment: str) -> str:
    stored_value = f"CASE WHEN stored.master_id IS NULL THEN 0 WHEN isfinite({column}) THEN {column} END"
    return f"{stored_value} + coalesce({increment}, 0)"


MERGE_ORDERS_INTO_CUSTOMERS_SQL = f"""
WITH added AS (
    SELECT master_id, count(*) AS n, min(order_time) AS earliest, max(order_time) AS latest,
        max(order_time) FILTER (online) AS latest_on, max(order_time) FILTER (NOT online) AS latest_off,
        count(*) FILTER (online) AS n_on, count(*) FILTER (NOT online) AS n_off,
        sum(amount) FILTER (online) AS spend_on, sum(amount) FILTER (NOT online) AS spend_off
    FROM (SELECT *, channel IS DISTINCT FROM 'Offline' AS online FROM ({CLEAN_ORDERS_SQL})) GROUP BY ALL)
SELECT master_id, CASE WHEN stored.master_id IS NULL THEN earliest ELSE first_order_date END AS first_order_date,
    greatest(last_order_date, latest) AS last_order_date,
    greatest(last_order_date_online, latest_on) AS last_order_date_online,
    greatest(last_order_date_offline, latest_off) AS last_order_date_offline,
    {_increment_sql("order_num_total_ever_online", "n_on")} AS order_num_total_ever_online,
    {_increment_sql("order_num_total_ever_offline", "n_off")} AS order_num_total_ever_offline,
    round({_increment_sql("customer_value_total_ever_offline", "spend_off")}, 4) AS customer_value_total_ever_offline,
    round({_increment_sql("customer_value_total_ever_online", "spend_on")}, 4) AS customer_value_total_ever_online,
    coalesce(n, 0) AS new_orders
FROM ({PARSE_DATE_COLUMNS_SQL}) AS stored FULL JOIN added USING (master_id)"""


def merge_orders_into_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new orders into the stored customer summaries and return the result."""
    return run_order_merge(
        inputs.customers(spark, data_dir),
        inputs.orders(spark, data_dir),
        new_scratch_path(spark),
    )


def refit_after_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new orders, refit both models and return the new forecast version."""
    return run_refit(
        inputs.customers(spark, data_dir),
        inputs.orders(spark, data_dir),
        new_scratch_path(spark),
    )


def _build_features_and_fit(
    build: Callable[[], DataFrame],
) -> tuple[DataFrame, ValueModels]:
    features = materialize(build())
    return features, fit_models(features)


def cltv_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the change in customer CLTV at a refit to elapsed time, new orders and the refitted models."""
    customers = inputs.customers(spark, data_dir)
    orders = inputs.orders(spark, data_dir)
    old_fit, new_fit = run_concurrently(
        spark,
        partial(
            _build_features_and_fit, lambda: rfm_features(customers, ANALYSIS_DATE)
        ),
        partial(
            _build_features_and_fit,
            lambda: rfm_features(
                materialize(merge_orders(customers, orders)), keep=["new_orders"]
            ),
        ),
    )
    return value_bridge(*old_fit, *new_fit)


INCREMENTAL_HISTORICAL_CLTV_SQL = f"""
WITH loads AS (SELECT DISTINCT date_trunc('quarter', loaded_at)::DATE AS load_quarter FROM invoice_lines),
clean AS (SELECT *, date_trunc('quarter', loaded_at)::DATE AS own_load FROM ({CLEAN_INVOICE_LINES_SQL})),
arrivals AS (
    SELECT load_quarter, count(invoice) AS clean_lines, count(DISTINCT customer_id) AS touched_customers
    FROM loads LEFT JOIN clean ON own_load = load_quarter GROUP BY ALL),
states AS ({customer_cltv_sql("FROM loads JOIN clean ON own_load <= load_quarter", "load_quarter")})
SELECT load_quarter, clean_lines, touched_customers, count(customer_id) AS customers,
    coalesce(sum(total_transaction), 0)::BIGINT AS invoices, max(churn_rate) AS churn_rate, sum(cltv) AS total_cltv
FROM arrivals LEFT JOIN states USING (load_quarter) GROUP BY ALL"""


def incremental_historical_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a historical CLTV summary after each quarterly load of invoice lines."""
    return run_incremental_historical(
        inputs.lines(spark, data_dir), new_scratch_path(spark)
    )
