"""Historical customer lifetime value (CLTV), computed from each customer's past invoices.

    cltv = (average order value * purchase frequency / churn rate) * profit margin

The invoice count cancels out of the first product, so CLTV grows with the square of spend.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide

from tillworth.functions.numbers import round_money
from tillworth.operators.joins import attach_by_key, with_global_stats
from tillworth.operators.lines import clean_lines
from tillworth.operators.segments import (
    quantile_segment,
    with_quantile_segment_by_group,
)
from tillworth.runtime import materialize

# Default profit as a fraction of revenue.
PROFIT_RATE = 0.10

TOTAL_COLUMNS = ("total_transaction", "total_unit", "total_price")
METRICS = (
    *TOTAL_COLUMNS,
    "average_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
)


def customer_totals(
    lines: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cleaned lines into distinct invoices, units and spend per customer, plus any `extra_aggs`.

    Spark computes the distinct count by first grouping on customer and invoice, which spreads a skewed
    customer's lines across the cluster.
    """
    return (
        lines.filter("customer_id IS NOT NULL")
        .groupBy(*within, "customer_id")
        .agg(
            count_distinct("invoice").alias("total_transaction"),
            F.sum("quantity").alias("total_unit"),
            round_money(F.sum("total_price")).alias("total_price"),
            *extra_aggs,
        )
    )


def repeat_churn_rate(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the repeat rate (share of customers with multiple invoices) and its complement, the churn rate."""
    counts = totals.groupBy(*within).agg(
        count("*").alias("customers"),
        expr("count_if(total_transaction > 1) AS repeat_customers"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(repeat_customers, customers) AS repeat_rate",
        "try_divide(customers - repeat_customers, customers) AS churn_rate",
    )


def with_rates(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the `repeat_churn_rate` columns to every customer, computed globally or per `within` group."""
    rates = repeat_churn_rate(totals, within)
    return (
        attach_by_key(totals, rates, within)
        if within
        else with_global_stats(totals, rates)
    )


def average_order_value(df: DataFrame) -> DataFrame:
    """Add the average spend per invoice."""
    return df.withColumn(
        "average_order_value", try_divide("total_price", "total_transaction")
    )


def purchase_frequency(df: DataFrame) -> DataFrame:
    """Add the customer's invoice count divided by the number of customers. Requires `with_rates`."""
    return df.withColumn(
        "purchase_frequency", try_divide("total_transaction", "customers")
    )


def profit_margin(df: DataFrame, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Add the profit per customer, as an amount rather than a ratio."""
    return df.withColumn("profit_margin", col("total_price") * profit_rate)


def customer_value(df: DataFrame) -> DataFrame:
    """Add the average order value times the purchase frequency. Requires `with_rates`.

    The invoice count is cancelled out algebraically, so equal spend gives exactly equal value.
    """
    return df.withColumn("customer_value", try_divide("total_price", "customers"))


def churn_adjusted_cltv(df: DataFrame) -> DataFrame:
    """Add `cltv`, which is null if the churn rate is zero. Requires `customer_value` and `profit_margin`."""
    return df.withColumn(
        "cltv", expr("try_divide(customer_value, churn_rate) * profit_margin")
    )


def with_value_metrics(
    totals_with_rates: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Add all five metrics to the result of `with_rates`."""
    return (
        totals_with_rates.transform(average_order_value)
        .transform(purchase_frequency)
        .transform(profit_margin, profit_rate)
        .transform(customer_value)
        .transform(churn_adjusted_cltv)
    )


def compute_customer_cltv(
    totals: DataFrame, profit_rate: float = PROFIT_RATE, strict: bool = True
) -> DataFrame:
    """Add rates, metrics and the quartile segment. `totals` is materialized to avoid recomputation."""
    metrics = with_value_metrics(with_rates(materialize(totals)), profit_rate)
    return quantile_segment(metrics, "cltv", strict=strict)


def compute_customer_cltv_by_group(
    totals: DataFrame, within: Sequence[str], profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Like `compute_customer_cltv`, but with the customer count, churn rate and quartiles computed per group.

    `totals` is read three times, so it should come from a materialized table.
    """
    return with_quantile_segment_by_group(
        with_value_metrics(with_rates(totals, within), profit_rate), within, "cltv"
    )


def historical_cltv(lines: DataFrame, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Compute each customer's totals, metrics and segment from raw invoice lines in a single scan."""
    customer_cltv = compute_customer_cltv(
        customer_totals(clean_lines(lines)), profit_rate
    )
    return customer_cltv.select("customer_id", *METRICS, "segment")
