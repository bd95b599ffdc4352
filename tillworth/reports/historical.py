"""Reports on historical customer lifetime value (CLTV) and its variants.

`lines` holds raw invoice lines; `customer_cltv` is the output of `historical_cltv`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    when,
)

from tillworth.functions.numbers import round_money
from tillworth.operators.historical import (
    METRICS,
    PROFIT_RATE,
    customer_totals,
    compute_customer_cltv,
    compute_customer_cltv_by_group,
)
from tillworth.operators.joins import with_global_stats
from tillworth.operators.lines import (
    clean_lines,
    drop_incomplete,
    has_positive_quantity,
    is_cancelled,
    with_line_total,
)
from tillworth.operators.outliers import (
    OUTER_PERCENTILES,
    Limits,
    cap_outliers,
    cap_value,
)
from tillworth.operators.profiling import unpivot_numeric
from tillworth.operators.quantiles import grouped_quantiles
from tillworth.operators.ranking import top_k
from tillworth.operators.segments import segment_summary, with_deciles
from tillworth.runtime import materialize


def top_customers(customer_cltv: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` customers by CLTV."""
    return top_k(
        customer_cltv.select(
            "customer_id", "total_transaction", "total_price", "cltv", "segment"
        ),
        "cltv",
        k,
    )


def summarise_segments(customer_cltv: DataFrame) -> DataFrame:
    """Return the count, mean and sum of each customer metric per segment."""
    return segment_summary(customer_cltv, METRICS)


def decile_concentration(customer_cltv: DataFrame) -> DataFrame:
    """Compute each CLTV decile's share of total revenue and total CLTV."""
    ranked = with_deciles(customer_cltv.filter("cltv IS NOT NULL"), {"decile": "cltv"})
    totals = ranked.selectExpr(
        "sum(total_price) AS all_revenue", "sum(cltv) AS all_cltv"
    )
    return (
        with_global_stats(ranked, totals)
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            F.min("cltv").alias("min_cltv"),
            F.max("cltv").alias("max_cltv"),
            expr("try_divide(sum(total_price), first(all_revenue)) AS revenue_share"),
            expr("try_divide(sum(cltv), first(all_cltv)) AS cltv_share"),
        )
    )


def segment_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue in each historical segment.

    A single scan aggregates the lines both per invoice (for segmentation) and per customer and product.
    This limits join skew: even the largest customer contributes only one row per product.
    """
    grouping_sets = [("customer_id", "invoice"), ("customer_id", "stock_code")]
    aggregated = materialize(
        clean_lines(lines)
        .groupingSets(grouping_sets, "customer_id", "invoice", "stock_code")
        .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("units"))
    )
    customer_products = aggregated.filter("invoice IS NULL")
    invoices = aggregated.filter("invoice IS NOT NULL")
    agg_exprs = [
        count("*").alias("total_transaction"),
        round_money(F.sum("revenue")).alias("total_price"),
    ]
    customer_cltv = compute_customer_cltv(
        invoices.groupBy("customer_id").agg(*agg_exprs)
    )
    products = (
        customer_products.join(
            customer_cltv.select("customer_id", "segment").dropna(), "customer_id"
        )
        .groupBy("segment", "stock_code")
        .agg(
            round_money(F.sum("revenue")).alias("revenue"),
            F.sum("units").alias("units"),
            count("*").alias("buyers"),
        )
    )
    return top_k(products, "revenue", k, tie_break="stock_code", within=["segment"])


def cltv_by_country(lines: DataFrame, profit_rate: float = PROFIT_RATE) -> DataFrame:
    """Compute customer CLTV and segments using each country's own customer count, churn rate and quartiles."""
    totals = materialize(
        customer_totals(clean_lines(lines), within=["country"]).drop("total_unit")
    )
    return compute_customer_cltv_by_group(totals, ["country"], profit_rate).select(
        "country",
        "customer_id",
        "total_transaction",
        "total_price",
        "churn_rate",
        "cltv",
        "segment",
    )


def cltv_net_of_returns(
    lines: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute customer CLTV from net spend: purchases minus cancellations, floored at zero."""
    is_sale = ~is_cancelled() & has_positive_quantity()
    returned_amount = F.sum(
        when(is_cancelled(), expr("abs(double(quantity)) * price")).otherwise(0)
    )
    totals = (
        with_line_total(drop_incomplete(lines))
        .groupBy("customer_id")
        .agg(
            count_distinct(when(is_sale, col("invoice"))).alias("total_transaction"),
            round_money(F.sum(when(is_sale, col("total_price")))).alias("gross_price"),
            round_money(returned_amount).alias("returned_price"),
        )
        .filter("total_transaction > 0")
        .withColumn(
            "total_price",
            round_money(expr("greatest(gross_price - returned_price, 0)")),
        )
    )
    return compute_customer_cltv(totals, profit_rate, strict=False).selectExpr(
        "customer_id",
        "gross_price",
        "returned_price",
        "total_price AS net_price",
        "cltv",
        "segment",
    )


def cltv_of_capped_lines(
    lines: DataFrame, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute customer CLTV after capping quantity and price outliers at their lower and upper limits.

    The lines are scanned twice: once to build value counts for the exact limits, and once for the totals.
    """
    cleaned = clean_lines(lines)
    columns = ["quantity", "price"]
    unpivoted = unpivot_numeric(cleaned, columns)
    percentiles = dict(
        grouped_quantiles(
            unpivoted, ["column_name"], "value", OUTER_PERCENTILES
        ).collect()
    )
    limits = {name: Limits.around(percentiles.get(name)) for name in columns}
    is_capped = greatest(
        *(
            cap_value(col(name), limits[name], lower=True) != col(name)
            for name in columns
        )
    )
    capped = with_line_total(
        cap_outliers(cleaned.withColumn("changed", is_capped), limits, lower=True)
    )
    totals = customer_totals(capped, count_if("changed").alias("capped_lines")).drop(
        "total_unit"
    )
    return compute_customer_cltv(totals, profit_rate).select(
        "customer_id",
        "capped_lines",
        "total_transaction",
        "total_price",
        "cltv",
        "segment",
    )
