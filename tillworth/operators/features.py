"""Model input features: recency, age, order count and mean order value per customer.

* `recency_cltv_week`: weeks from the first to the last order.
* `t_weekly`: weeks from the first order to the analysis date.
* `frequency`: total orders, including the first. BG/NBD was derived for repeat orders only, so this
  biases the forecasts upward; `repeat_purchase_features` is the variant without that bias.
* `monetary_cltv_avg`: spend per order.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tillworth.functions.dates import timestamp_ntz_literal, weeks_between
from tillworth.operators.customers import derive_analysis_date, standardise_customers
from tillworth.operators.historical import customer_totals
from tillworth.operators.lines import clean_lines
from tillworth.operators.outliers import Limits, cap_outliers, compute_outlier_limits
from tillworth.runtime import materialize

FEATURES = ("recency_cltv_week", "t_weekly", "frequency", "monetary_cltv_avg")

_REJECTION_REASON_SQL = """CASE
    WHEN order_num_total IS NULL OR customer_value_total IS NULL THEN 'missing_number'
    WHEN recency_cltv_week IS NULL THEN 'bad_date'
    WHEN order_num_total % 1 <> 0 THEN 'fractional_orders'
    WHEN order_num_total <= 1 THEN 'not_repeat'
    WHEN monetary_cltv_avg <= 0 THEN 'no_spend'
    WHEN recency_cltv_week < 0 OR recency_cltv_week > t_weekly THEN 'dates_out_of_order'
    WHEN frequency IS NULL THEN 'missing_number'
END"""


def _analysis_timestamp(summaries: DataFrame, analysis_date: date | None) -> Column:
    if analysis_date:
        return timestamp_ntz_literal(analysis_date)
    # Collect as a string: a sentinel order date of 9999-12-31 plus the offset overflows Python's date range.
    (date_str,) = (
        derive_analysis_date(summaries).selectExpr("string(analysis_date)").first()
    )
    return lit(date_str).cast("timestamp_ntz")


def _with_features_and_reason(
    summaries: DataFrame, analysis_date: date | None
) -> DataFrame:
    """Add the features and rejection `reason`. Expects capped totals and parsed first and last order dates."""
    first_order_date = col("first_order_date")
    features = struct(
        weeks_between(first_order_date, col("last_order_date")).alias(
            "recency_cltv_week"
        ),
        weeks_between(
            first_order_date, _analysis_timestamp(summaries, analysis_date)
        ).alias("t_weekly"),
        expr("try_cast(order_num_total AS long) AS frequency"),
        expr("try_divide(customer_value_total, order_num_total) AS monetary_cltv_avg"),
    )
    # The generator blocks predicate pushdown, so each date is parsed once rather than once per condition.
    return summaries.select("*", inline(array(features))).withColumn(
        "reason", expr(_REJECTION_REASON_SQL)
    )


def validate_customers(
    customers: DataFrame,
    analysis_date: date | None = None,
    limits: Mapping[str, Limits] | None = None,
) -> DataFrame:
    """Standardise all customers and add their features and rejection `reason`, which is null if valid.

    By default the analysis date and the outlier limits are derived from `customers`.
    """
    standardised = standardise_customers(customers, limits).withColumnRenamed(
        "master_id", "customer_id"
    )
    return _with_features_and_reason(standardised, analysis_date)


def accepted(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the features of the customers that passed validation, plus the columns in `keep`."""
    return validated.filter("reason IS NULL").select("customer_id", *FEATURES, *keep)


def get_rejected_customers(validated: DataFrame) -> DataFrame:
    """Return the customers that failed validation and get no forecast, with the rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "customer_id AS master_id", "reason"
    )


def nullify_rejected_features(validated: DataFrame) -> DataFrame:
    """Set the features of rejected customers to null so that their forecasts are null. No rows are dropped."""
    return validated.withColumns(
        {name: expr(f"if(reason IS NULL, {name}, NULL)") for name in FEATURES}
    )


def rfm_features(
    customers: DataFrame, analysis_date: date | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute validated features per repeat customer. Columns in `keep` are passed through to avoid a join."""
    return accepted(validate_customers(customers, analysis_date), keep)


def repeat_purchase_features(
    customers: DataFrame, analysis_date: date | None = None
) -> DataFrame:
    """Compute purchase features with the first order excluded from `frequency`. Includes one-time buyers."""
    is_one_time_buyer = """reason = 'not_repeat' AND frequency = 1 AND monetary_cltv_avg > 0
        AND recency_cltv_week = 0 AND t_weekly >= 0"""
    return (
        validate_customers(customers, analysis_date)
        .filter(f"reason IS NULL OR ({is_one_time_buyer})")
        .selectExpr(
            "customer_id", "recency_cltv_week", "t_weekly", "frequency - 1 AS frequency"
        )
    )


def invoice_rfm_features(
    lines: DataFrame, analysis_date: date | None = None
) -> DataFrame:
    """Compute validated features directly from raw invoice lines in a single scan."""
    totals = customer_totals(
        clean_lines(lines),
        F.min("invoice_date").alias("first_order_date"),
        F.max("invoice_date").alias("last_order_date"),
    )
    column_mapping = {
        "total_transaction": "order_num_total",
        "total_price": "customer_value_total",
    }
    summaries = materialize(
        totals.drop("total_unit").withColumnsRenamed(column_mapping)
    )
    capped = cap_outliers(
        summaries, compute_outlier_limits(summaries, list(column_mapping.values()))
    )
    return accepted(_with_features_and_reason(capped, analysis_date))
