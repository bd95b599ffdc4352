"""Reports on how customers and their historical CLTV change over time. Each report scans the raw lines once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    months_between,
    row_number,
)

from tillworth.functions.dates import date_array, period_start
from tillworth.functions.numbers import round_money
from tillworth.operators.historical import (
    PROFIT_RATE,
    customer_totals,
    compute_customer_cltv_by_group,
    with_value_metrics,
    with_rates,
)
from tillworth.operators.lines import clean_lines
from tillworth.operators.segments import (
    NO_SEGMENT,
    segment_by_cuts,
    compute_segment_cuts,
)
from tillworth.runtime import materialize


def _invoice_month() -> Column:
    return period_start(col("invoice_date"), "month")


def yearly_segment_migration(lines: DataFrame, first_year_start: date) -> DataFrame:
    """Cross-tabulate customers by segment in two consecutive trading years, using `none` for a missing segment."""
    years = {"first": 0, "second": 1}
    start, midpoint, end = (
        add_months(lit(first_year_start), months) for months in (0, 12, 24)
    )
    day = col("invoice_date").cast("date")
    period_lines = (
        clean_lines(lines)
        .filter((day >= start) & (day < end))
        .withColumn("year", (day >= midpoint).cast("int"))
    )
    totals = materialize(
        customer_totals(period_lines, within=["year"]).drop("total_unit")
    )
    customer_cltv = with_value_metrics(with_rates(totals, ["year"]))
    by_year = customer_cltv.selectExpr(
        "customer_id",
        *(
            f"if(year = {year}, cltv, NULL) AS {name}_cltv"
            for name, year in years.items()
        ),
        *(
            f"if(year = {year}, total_price, 0) AS {name}_year_price"
            for name, year in years.items()
        ),
    )
    cuts = compute_segment_cuts(by_year, ["first_cltv", "second_cltv"])

    def aggregate_segment(column: str) -> Column:
        return coalesce(F.max(segment_by_cuts(column, cuts[column])), lit(NO_SEGMENT))

    price_cols = [f"{name}_year_price" for name in years]
    customers = by_year.groupBy("customer_id").agg(
        aggregate_segment("first_cltv").alias("from_segment"),
        aggregate_segment("second_cltv").alias("to_segment"),
        *(F.sum(name).alias(name) for name in price_cols),
    )
    return customers.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers"),
        *(round_money(F.sum(name)).alias(name) for name in price_cols),
    )


def cohort_value_curves(
    lines: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute monthly retention, revenue and cumulative profit per customer for each first-purchase-month cohort."""
    activity = (
        clean_lines(lines)
        .groupBy("customer_id", _invoice_month().alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_index = (
        months_between("month", "cohort_month").cast("int").alias("month_index")
    )
    cohort_metrics = activity.groupBy("cohort_month", month_index).agg(
        count("*").alias("active_customers"),
        round_money(F.sum("revenue")).alias("revenue"),
    )
    running_window = Window.partitionBy("cohort_month").orderBy("month_index")
    cohort_size = first("active_customers").over(running_window)
    return cohort_metrics.select(
        "cohort_month",
        "month_index",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        (profit_rate * F.sum("revenue").over(running_window) / cohort_size).alias(
            "cumulative_profit_per_customer"
        ),
    )


def _running_totals(cleaned: DataFrame) -> DataFrame:
    """Compute each customer's running totals per purchase `month`, with the next purchase month as `next_month`."""
    # Grouping sets compute both each invoice's first month and the monthly spend in a single shuffle.
    grouping_sets = [("customer_id", "invoice"), ("customer_id", "spend_month")]
    aggregated = (
        cleaned.withColumn("spend_month", _invoice_month())
        .groupingSets(grouping_sets, "customer_id", "invoice", "spend_month")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.sum("total_price").alias("spend"),
        )
    )
    monthly = aggregated.groupBy("customer_id", _invoice_month().alias("month")).agg(
        count("invoice").alias("invoices"),
        expr("sum(if(invoice IS NULL, spend, 0)) AS spend"),
    )
    running_window = Window.partitionBy("customer_id").orderBy("month")
    return monthly.select(
        "customer_id",
        "month",
        lead("month").over(running_window).alias("next_month"),
        F.sum("invoices").over(running_window).alias("total_transaction"),
        round_money(F.sum("spend").over(running_window)).alias("total_price"),
    )


def monthly_snapshots(
    lines: DataFrame, profit_rate: float = PROFIT_RATE, month: date | None = None
) -> DataFrame:
    """Compute each customer's month-end CLTV and segment for every month with a sale, or only for `month` if given.

    Running totals are forward-filled through a customer's inactive months, so the lines are never duplicated.
    """
    cleaned = clean_lines(lines)
    if month:
        cleaned = cleaned.filter(_invoice_month() <= month)
    running_totals = materialize(_running_totals(cleaned))

    # Safe to collect to the driver: there are fewer than 120,000 possible months.
    months = sorted(
        row.month for row in running_totals.select("month").distinct().collect()
    )
    month_array = date_array(months)
    start_pos = array_position(month_array, col("month"))
    end_pos = coalesce(
        array_position(month_array, col("next_month")), lit(len(months) + 1)
    )
    totals = running_totals.withColumn(
        "snapshot_month", explode(F.slice(month_array, start_pos, end_pos - start_pos))
    )
    if month:
        totals = totals.filter(col("snapshot_month") == month.replace(day=1))
    return compute_customer_cltv_by_group(
        totals, ["snapshot_month"], profit_rate
    ).select(
        "snapshot_month",
        "customer_id",
        "total_transaction",
        "total_price",
        "cltv",
        "segment",
    )


def segment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and segment run. The current row has a null `valid_to`."""
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("snapshot_month")
    run_starts = snapshots.withColumns(
        {
            "number": row_number().over(ordered_window),
            "previous": lag("segment").over(ordered_window),
            "beyond": count("*").over(customer_window) + 1,
        }
    ).filter("number = 1 OR segment IS DISTINCT FROM previous")
    run_length = coalesce(lead("number").over(ordered_window), "beyond") - col("number")
    return run_starts.select(
        "customer_id",
        col("snapshot_month").alias("valid_from"),
        lead("snapshot_month").over(ordered_window).alias("valid_to"),
        "segment",
        run_length.cast("int").alias("snapshots"),
    )
