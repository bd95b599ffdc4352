"""Product reports on net sales and customer acquisition. Each report scans the raw lines once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    expr,
    try_divide,
    when,
    zeroifnull,
)

from tillworth.functions.dates import period_start
from tillworth.functions.numbers import round_money
from tillworth.operators.cancellations import match_cancellations, aggregate_line_units
from tillworth.operators.joins import with_global_stats
from tillworth.operators.lines import clean_lines
from tillworth.runtime import materialize

FOLLOW_UP_DAYS = 365


def net_sales(lines: DataFrame) -> DataFrame:
    """Compute monthly net sales per product, attributing each return to the month of the original purchase.

    A return with no matching purchase is reported in its own month as `unmatched_price` and is not deducted.
    """
    line_units = materialize(aggregate_line_units(lines))
    sales = line_units.filter("NOT cancels").selectExpr(
        "stock_code",
        "invoice_date AS booked_at",
        "units AS sold_units",
        "units * price AS gross_price",
    )
    returns = match_cancellations(line_units).selectExpr(
        "stock_code",
        "nvl(purchase_date, cancel_date) AS booked_at",
        "nvl2(purchase_date, units, 0) AS returned_units",
        "nvl2(purchase_date, returned_price, 0) AS returned_price",
        "nvl2(purchase_date, 0, returned_price) AS unmatched_price",
    )
    metric_cols = (
        "sold_units",
        "gross_price",
        "returned_units",
        "returned_price",
        "unmatched_price",
    )
    sums = {name: zeroifnull(F.sum(name)) for name in metric_cols}
    return (
        sales.unionByName(returns, allowMissingColumns=True)
        .groupBy(
            period_start(col("booked_at"), "month").alias("month_start"), "stock_code"
        )
        .agg(
            *(
                (round_money(total) if name.endswith("price") else total).alias(name)
                for name, total in sums.items()
            )
        )
        .withColumn("net_price", round_money(expr("gross_price - returned_price")))
        .withColumn("return_rate", try_divide("returned_units", "sold_units"))
    )


def first_basket_value(
    lines: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute repeat customers and mean follow-up spend for each product bought on a customer's first purchase day.

    Only customers with a complete follow-up window are included, and `lift` is relative to their overall mean.
    Lines are pre-aggregated per customer and day, and per customer and product. This limits skew, since each
    customer's row count is bounded by the number of days and products.
    """
    grouping_sets = [("customer_id", "day"), ("customer_id", "stock_code")]
    aggregated = materialize(
        clean_lines(lines)
        .withColumn("day", expr("date(invoice_date)"))
        .groupingSets(grouping_sets, "customer_id", "day", "stock_code")
        .agg(
            expr("date(min(invoice_date)) AS first_day"),
            F.sum("total_price").alias("spend"),
        )
    )
    daily_spend = aggregated.filter("stock_code IS NULL")
    in_follow_up = date_diff("day", "first_day").between(1, follow_up_days)
    customers = materialize(
        with_global_stats(daily_spend, daily_spend.selectExpr("max(day) AS last_day"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("customer_id")))
        .filter(date_diff("last_day", "first_day") >= follow_up_days)
        .groupBy("customer_id", "first_day")
        .agg(
            bool_or(in_follow_up).alias("came_back"),
            round_money(F.sum(when(in_follow_up, col("spend")))).alias("later_spend"),
        )
        .fillna({"later_spend": 0})
    )
    products = (
        aggregated.filter("stock_code IS NOT NULL")
        .join(customers, ["customer_id", "first_day"])
        .groupBy("stock_code")
        .agg(
            count("*").alias("customers"),
            count_if("came_back").alias("returning_customers"),
            avg("later_spend").alias("mean_later_spend"),
        )
    )
    with_baseline = with_global_stats(
        products, customers.selectExpr("avg(later_spend) AS overall")
    )
    return with_baseline.selectExpr(
        "* EXCEPT (overall)",
        "try_divide(mean_later_spend, greatest(overall, 0)) AS lift",
    )
