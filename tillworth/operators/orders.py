"""Clean individual orders, which may be late or duplicated, and merge them into customer summaries."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, isnull, lit, when

from tillworth.functions.numbers import finite_or_null, is_finite, round_money
from tillworth.functions.text import first_matching_label
from tillworth.operators.customers import parse_date_columns
from tillworth.sources.schemas import CUSTOMER_MEASURE_COLUMNS

OFFLINE_CHANNEL = "Offline"
CHANNEL_TYPES = ("online", "offline")

_LAST_DATE_COLUMNS = (
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
)


def _rejection_conditions() -> dict[str, Column]:
    return {
        "no_customer": isnull("master_id"),
        "no_time": isnull("order_time"),
        "no_amount": isnull("amount") | ~is_finite(col("amount")),
    }


def order_rejection_reason() -> Column:
    """Return an order's rejection reason, or null if it is valid. Zero and negative amounts are valid."""
    return first_matching_label(_rejection_conditions())


def order_channel_type() -> Column:
    """Return `offline` for a store order and `online` for any other channel, including unknown ones."""
    return when(col("channel") == OFFLINE_CHANNEL, "offline").otherwise("online")


def clean_orders(orders: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated valid orders with their ID, customer, time, amount and any `extra_columns`.

    Redelivered orders are identical in every column, so partial aggregation drops duplicates before the shuffle.
    """
    valid_orders = orders.filter(
        ~reduce(operator.or_, _rejection_conditions().values())
    )
    return valid_orders.select(
        "order_id", "master_id", "order_time", "amount", *extra_columns
    ).distinct()


def init_summaries(customers: DataFrame) -> DataFrame:
    """Initialise running summaries from customer rows, with no new orders applied."""
    return parse_date_columns(customers).select(
        "master_id",
        "first_order_date",
        *_LAST_DATE_COLUMNS,
        *(finite_or_null(col(name)).alias(name) for name in CUSTOMER_MEASURE_COLUMNS),
        lit(0).cast("long").alias("new_orders"),
        lit(False).alias("is_new"),
    )


def _summarise_orders(orders: DataFrame) -> DataFrame:
    """Aggregate valid orders into running summaries, treating every customer as new."""
    aggs = {
        "first_order_date": F.min("order_time"),
        "last_order_date": F.max("order_time"),
        "new_orders": count("*"),
        "is_new": lit(True),
    }
    for channel in CHANNEL_TYPES:
        aggs |= {
            f"last_order_date_{channel}": expr(
                f"max(if(side = '{channel}', order_time, NULL))"
            ),
            f"order_num_total_ever_{channel}": expr(
                f"double(count_if(side = '{channel}'))"
            ),
            f"customer_value_total_ever_{channel}": expr(
                f"sum(if(side = '{channel}', amount, 0))"
            ),
        }
    labelled_orders = orders.withColumn("side", order_channel_type())
    return labelled_orders.groupBy("master_id").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def add_orders(summaries: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge valid orders into running summaries. The orders must not have been counted already.

    A null stored measure stays null, and only a new customer's first order date can change.
    """
    first_date_sql = "if(bool_and(is_new), min(first_order_date), min(if(is_new, NULL, first_order_date)))"
    return (
        summaries.unionByName(_summarise_orders(orders))
        .groupBy("master_id")
        .agg(
            expr(f"{first_date_sql} AS first_order_date"),
            *(F.max(name).alias(name) for name in _LAST_DATE_COLUMNS),
            *(
                expr(f"if(count({name}) = count(*), sum({name}), NULL) AS {name}")
                for name in CUSTOMER_MEASURE_COLUMNS
            ),
            F.sum("new_orders").alias("new_orders"),
            bool_and("is_new").alias("is_new"),
        )
    )


def finalise_summaries(summaries: DataFrame) -> DataFrame:
    """Prepare running summaries for output: drop `is_new` and round spend to four decimal places."""
    spend_columns = [
        f"customer_value_total_ever_{channel}" for channel in CHANNEL_TYPES
    ]
    return summaries.drop("is_new").withColumns(
        {name: round_money(col(name)) for name in spend_columns}
    )


def merge_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Upsert customer summaries from raw orders, updating existing customers and adding first-time buyers."""
    return finalise_summaries(
        add_orders(init_summaries(customers), clean_orders(orders, ["channel"]))
    )
