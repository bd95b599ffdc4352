"""Streaming jobs for orders. Each order is counted exactly once, even if it arrives late or is duplicated."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    sequence,
    unix_date,
)

from tillworth.functions.dates import (
    DAYS_PER_WEEK,
    period_number,
    period_start,
    weeks_between,
)
from tillworth.functions.numbers import round_money
from tillworth.models.forecast import aggregate_active_customers
from tillworth.models.parameters import ValueModels
from tillworth.operators.features import rfm_features
from tillworth.operators.joins import filter_new_rows
from tillworth.operators.orders import order_channel_type
from tillworth.operators.predictive import with_cltv, with_segment
from tillworth.operators.segments import NO_SEGMENT
from tillworth.plans.stores import OrderStore
from tillworth.reports.predicted import period_forecast_from_profiles
from tillworth.runtime import materialize
from tillworth.sources.batches import BatchLog, KeyedTable, among
from tillworth.sources.tables import register_job_settings
from tillworth.streaming.runner import run_stream, load_or_build_static_table

# An order is late if it is received more than this long after it was placed.
LATE_ARRIVAL_THRESHOLD = "INTERVAL 48 HOURS"

_WEEK_SIDE_KEYS = ["week_start", "side"]
_WEEK_SEGMENT_KEYS = ["week_no", "cltv_segment"]


def _with_week_and_side(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "week_start": period_start(col("order_time"), "week"),
            "side": order_channel_type(),
        }
    )


def _compute_weekly_deltas(order_log: BatchLog, batch_name: str) -> DataFrame:
    """Compute a logged batch's sales deltas per week and channel type, counting each buyer once per group across batches."""
    orders = _with_week_and_side(order_log.batch(batch_name))
    sales_df = orders.groupBy(_WEEK_SIDE_KEYS).agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("revenue"),
        expr(
            f"count_if(received_at - order_time > {LATE_ARRIVAL_THRESHOLD}) AS late_orders"
        ),
    )
    week_start_day = unix_date("week_start")
    days_df = (
        orders.select("week_start")
        .distinct()
        .select(explode(sequence(week_start_day, week_start_day + DAYS_PER_WEEK - 1)))
    )
    prior_orders_df = _with_week_and_side(
        order_log.before(batch_name).filter(among("order_day", days_df))
    )
    buyer_keys = [*_WEEK_SIDE_KEYS, "master_id"]
    new_buyers_df = filter_new_rows(
        orders.select(buyer_keys).distinct(),
        prior_orders_df.select(buyer_keys).distinct(),
        buyer_keys,
    )
    buyer_counts_df = new_buyers_df.groupBy(_WEEK_SIDE_KEYS).agg(
        count("*").alias("buyers")
    )
    return sales_df.unionByName(buyer_counts_df, allowMissingColumns=True)


def stream_weekly_sales(
    order_stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update `weekly_sales` with online and offline order counts, buyers and revenue.

    A late order updates the week in which it was placed.
    """
    spark = order_stream.sparkSession
    schema = "week_start date, side string, order_count long, buyers long, revenue double, late_orders long"
    order_store = OrderStore(spark, output)
    weekly_sales_table = KeyedTable(
        spark, f"{output}/weekly_sales", schema, _WEEK_SIDE_KEYS, tiny=True
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        order_store.admit(batch_name, batch_df)
        weekly_sales_table.add(
            batch_name, _compute_weekly_deltas(order_store.counted, batch_name)
        )

    run_stream(order_stream, output, process_batch, every)
    return (
        weekly_sales_table.read()
        .withColumn("revenue", round_money(col("revenue")))
        .selectExpr(
            "* EXCEPT (late_orders)",
            "revenue / order_count AS average_order_value",
            "late_orders",
        )
    )


def _load_or_build_baseline(
    spark: SparkSession,
    output: str,
    columns_ddl: str,
    build_fn: Callable[[], DataFrame],
) -> KeyedTable:
    """Return the customer snapshot from the stream's first run, keyed so each batch can look up its customers."""
    table = KeyedTable(
        spark,
        f"{output}/baseline",
        f"customer_id string, {columns_ddl}",
        ["customer_id"],
    )
    table.open_with(build_fn)
    return table


def _aggregate_customer_activity(activity_df: DataFrame) -> DataFrame:
    return activity_df.groupBy("customer_id").agg(
        F.sum("new_orders").alias("new_orders"),
        F.sum("new_spend").alias("new_spend"),
        F.max("scored_at").alias("scored_at"),
    )


def _rescore_customers(
    activity_df: DataFrame, baseline_df: DataFrame, models: ValueModels
) -> DataFrame:
    """Rescore baseline customers as of their latest order, using all their activity since the baseline."""
    updated_df = baseline_df.join(activity_df, "customer_id").withColumns(
        {
            "frequency": expr("frequency + new_orders"),
            "scored_at": greatest("last_order_date", "scored_at"),
        }
    )
    tenure_weeks = weeks_between(col("first_order_date"), col("scored_at"))
    avg_order_value = round_money(expr("customer_value_total + new_spend")) / col(
        "frequency"
    )
    features_df = updated_df.withColumns(
        {
            "recency_cltv_week": tenure_weeks,
            "t_weekly": tenure_weeks,
            "monetary_cltv_avg": avg_order_value,
        }
    )
    return with_cltv(features_df, models).withColumn(
        "cltv", expr("if(monetary_cltv_avg > 0, cltv, NULL)")
    )


def stream_live_scoring(
    order_stream: DataFrame,
    customers: DataFrame,
    models: ValueModels,
    output: str,
    analysis_date: date | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rescore existing repeat customers when they order, and upsert the latest scores into `live_scores`."""
    spark = order_stream.sparkSession
    register_job_settings(spark, output, models=models, analysis_date=analysis_date)
    history_columns = ["customer_value_total", "first_order_date", "last_order_date"]
    baseline_ddl = "frequency long, customer_value_total double, first_order_date timestamp_ntz, last_order_date timestamp_ntz"
    baseline_table = _load_or_build_baseline(
        spark,
        output,
        baseline_ddl,
        lambda: rfm_features(customers, analysis_date, history_columns),
    )
    schema = """customer_id string, new_orders long, frequency long, monetary_cltv_avg double,
        scored_at timestamp_ntz, t_weekly double, cltv double, new_spend double"""
    order_store = OrderStore(spark, output)
    scores_table = KeyedTable(spark, f"{output}/live_scores", schema, ["customer_id"])

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        orders = order_store.admit(batch_name, batch_df).selectExpr(
            "master_id AS customer_id",
            "1 AS new_orders",
            "amount AS new_spend",
            "order_time AS scored_at",
        )

        def update_scores(existing_df: DataFrame) -> DataFrame:
            activity_df = _aggregate_customer_activity(
                existing_df.select(orders.columns).unionByName(orders)
            )
            return _rescore_customers(
                activity_df, baseline_table.lookup(activity_df), models
            )

        scores_table.merge(batch_name, orders, update_scores)

    run_stream(order_stream, output, process_batch, every)
    return scores_table.read().drop("new_spend")


def _aggregate_sales_by_segment(
    orders: DataFrame, baseline_table: KeyedTable, start_date: date
) -> DataFrame:
    """Aggregate orders and revenue by segment and week since `start_date`, pre-aggregating per customer before the join."""
    week_no = period_number(start_date, col("order_time"), weeks=1)
    customer_orders_df = orders.select(
        col("master_id").alias("customer_id"), week_no.alias("week_no"), "amount"
    ).dropna()
    return (
        customer_orders_df.groupBy("customer_id", "week_no")
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
        .join(baseline_table.lookup(customer_orders_df), "customer_id", "left")
        .fillna({"cltv_segment": NO_SEGMENT})
        .groupBy(_WEEK_SEGMENT_KEYS)
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )


def _update_forecast_tracking(
    existing_df: DataFrame,
    sales_df: DataFrame,
    profiles_df: DataFrame,
    models: ValueModels,
) -> DataFrame:
    """Add a batch's sales to the existing totals, attaching a forecast when a week and segment gets its first order."""
    new_groups_df = sales_df.filter(col("cltv_segment") != NO_SEGMENT).join(
        existing_df, _WEEK_SEGMENT_KEYS, "left_anti"
    )
    # Safe to collect: there is at most one row per week.
    week_numbers = [
        row.week_no for row in new_groups_df.select("week_no").distinct().collect()
    ]
    forecast_df = period_forecast_from_profiles(
        profiles_df, models, week_numbers, weeks=1
    ).withColumnRenamed("period", "week_no")
    aggregations = {"order_count": F.sum, "revenue": F.sum, "expected_orders": F.max}
    return (
        existing_df.unionByName(sales_df, allowMissingColumns=True)
        .unionByName(forecast_df, allowMissingColumns=True)
        .groupBy(_WEEK_SEGMENT_KEYS)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .filter("order_count > 0")
    )


def stream_forecast_tracking(
    order_stream: DataFrame,
    customers: DataFrame,
    models: ValueModels,
    output: str,
    analysis_date: date,
    every: str | None = None,
) -> DataFrame:
    """Track actual versus forecast weekly orders for each predicted segment in `segment_sales`.

    Weeks are numbered from the analysis date. The comparison is persisted after every batch.
    """
    spark = order_stream.sparkSession
    register_job_settings(spark, output, models=models, analysis_date=analysis_date)
    baseline_ddl = "recency_cltv_week double, t_weekly double, frequency long, monetary_cltv_avg double, cltv_segment string"
    baseline_table = _load_or_build_baseline(
        spark,
        output,
        baseline_ddl,
        lambda: with_segment(with_cltv(rfm_features(customers, analysis_date), models)),
    )
    profiles_df = load_or_build_static_table(
        spark,
        f"{output}/profiles",
        lambda: aggregate_active_customers(
            baseline_table.read(), *models, "cltv_segment"
        ),
    )
    schema = "week_no int, cltv_segment string, order_count long, revenue double, expected_orders double"
    order_store = OrderStore(spark, output)
    segment_sales_table = KeyedTable(
        spark, f"{output}/segment_sales", schema, _WEEK_SEGMENT_KEYS, tiny=True
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        sales_df = materialize(
            _aggregate_sales_by_segment(
                order_store.admit(batch_name, batch_df), baseline_table, analysis_date
            )
        )
        segment_sales_table.merge(
            batch_name,
            sales_df,
            lambda existing_df: _update_forecast_tracking(
                existing_df, sales_df, profiles_df, models
            ),
        )

    run_stream(order_stream, output, process_batch, every)
    return segment_sales_table.read().withColumn("revenue", round_money(col("revenue")))
