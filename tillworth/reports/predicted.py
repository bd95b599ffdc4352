"""Planning and marketing reports on predicted customer lifetime value (CLTV).

`features` holds the model inputs; `scored` also includes the forecasts and `cltv_segment`.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
)

from tillworth.functions.numbers import round_money, sql_double
from tillworth.functions.text import parse_category_list
from tillworth.models import forecast
from tillworth.models.forecast import DISCOUNT_RATE, MONTHS
from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.operators.features import FEATURES, nullify_rejected_features
from tillworth.operators.orders import clean_orders
from tillworth.operators.predictive import METRICS, with_cltv
from tillworth.operators.ranking import top_k
from tillworth.operators.segments import (
    NO_SEGMENT,
    quantile_segment,
    segment_by_cuts,
    compute_segment_cuts,
    segment_summary,
)
from tillworth.runtime import materialize

HORIZON_WEEKS = (1, 12, 24)


def purchases_by_horizon(
    features: DataFrame, model: BetaGeo, weeks: Sequence[int] = HORIZON_WEEKS
) -> DataFrame:
    """Return expected purchases, with one row per customer and forecast horizon."""
    exploded = features.withColumn("weeks", explode(lit(list(weeks))))
    predictions = forecast.expected_purchases(
        exploded, model, {"expected_purchases": "weeks"}
    )
    return predictions.select("customer_id", "weeks", "expected_purchases")


def top_expected_purchases(
    features: DataFrame,
    model: BetaGeo,
    weeks: Sequence[int] = HORIZON_WEEKS,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` customers by expected purchases for each horizon."""
    return top_k(
        purchases_by_horizon(features, model, weeks),
        "expected_purchases",
        k,
        within=["weeks"],
    )


def top_customers(forecasts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` customers by predicted CLTV."""
    return top_k(forecasts.select("customer_id", *METRICS), "cltv", k)


def order_value_estimates(features: DataFrame, model: GammaGamma) -> DataFrame:
    """Estimate each customer's expected order value and the weight the estimate gives to their own history."""
    weighted = features.select(
        "customer_id",
        *GammaGamma.inputs,
        forecast.own_weight(model).alias("own_weight"),
    )
    return forecast.expected_average_value(weighted, model)


def win_back_values(features: DataFrame, models: ValueModels) -> DataFrame:
    """Estimate each customer's probability of being active and the CLTV lost if they have churned."""
    probability_alive = forecast.probability_alive(models.purchases)
    cltv_if_alive = forecast.expected_order_value(
        models.spend
    ) * forecast.discounted_purchases(MONTHS, DISCOUNT_RATE)
    return (
        forecast.purchases_if_alive(
            features, models.purchases, forecast.month_end_horizons(MONTHS)
        )
        .select(
            "customer_id",
            probability_alive.alias("probability_alive"),
            cltv_if_alive.alias("cltv_if_alive"),
        )
        .withColumn("value_at_stake", expr("cltv_if_alive * (1 - probability_alive)"))
    )


def summarise_segments(scored: DataFrame) -> DataFrame:
    """Return the count, mean and sum of each feature and forecast per segment."""
    return segment_summary(scored, METRICS, by="cltv_segment")


def _audience_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        F.sum("cltv").alias("total_cltv"),
        avg("cltv").alias("mean_cltv"),
    ]


def cltv_by_channel(scored: DataFrame) -> DataFrame:
    """Aggregate predicted CLTV by usual and latest order channel. `scored` must include both columns."""
    return scored.groupBy("order_channel", "last_order_channel").agg(
        *_audience_aggregates(),
        F.sum("exp_sales_6_month").alias("expected_orders"),
        expr("count_if(cltv_segment = 'A') / count(*) AS segment_a_share"),
    )


def cltv_by_category(
    scored: DataFrame, categories_col: str = "interested_in_categories_12"
) -> DataFrame:
    """Aggregate predicted CLTV by interest category and segment. Customers count fully in each of their categories."""
    interests = scored.withColumn(
        "category", explode(parse_category_list(col(categories_col)))
    )
    return interests.groupBy("category", "cltv_segment").agg(*_audience_aggregates())


def acquisition_cohorts(features: DataFrame, models: ValueModels) -> DataFrame:
    """Aggregate expected active customers, past spend and predicted CLTV by first-order year and channel.

    `features` must include `first_order_date` and `order_channel`.
    """
    first_order_year = year(col("first_order_date").cast("date")).alias(
        "first_order_year"
    )
    return (
        with_cltv(features, models)
        .groupBy(first_order_year, "order_channel")
        .agg(
            *_audience_aggregates(),
            F.sum(forecast.probability_alive(models.purchases)).alias(
                "expected_active"
            ),
            expr("avg(frequency * monetary_cltv_avg) AS mean_past_spend"),
        )
    )


def period_forecast(
    scored: DataFrame, models: ValueModels, periods: Sequence[int], weeks: float
) -> DataFrame:
    """Forecast orders and revenue per segment and period. Periods are `weeks` weeks long and numbered from 1."""
    return period_forecast_from_profiles(
        forecast.aggregate_active_customers(scored, *models, by="cltv_segment"),
        models,
        periods,
        weeks,
    )


def period_forecast_from_profiles(
    profiles: DataFrame, models: ValueModels, periods: Sequence[int], weeks: float
) -> DataFrame:
    """Compute `period_forecast` from per-segment `aggregate_active_customers` output, which can be stored and reused."""
    period_array = expr(f"cast(array({', '.join(map(str, periods))}) AS array<int>)")
    horizons = {
        "by_start": f"(period - 1) * {sql_double(weeks)}",
        "by_end": f"period * {sql_double(weeks)}",
    }
    return (
        forecast.purchases_if_alive(
            profiles.withColumn("period", explode(period_array)),
            models.purchases,
            horizons,
        )
        .groupBy("cltv_segment", "period")
        .agg(
            expr("sum(active * (by_end - by_start)) AS expected_orders"),
            expr("sum(order_value * (by_end - by_start)) AS expected_revenue"),
        )
    )


def monthly_revenue_forecast(
    scored: DataFrame,
    models: ValueModels,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Forecast orders, revenue and discounted revenue per segment for each upcoming month."""
    monthly = period_forecast(
        scored, models, range(1, months + 1), forecast.PERIODS_PER_MONTH["W"]
    )
    discounted_revenue = col("expected_revenue") / F.pow(1 + discount_rate, "period")
    return monthly.withColumn(
        "discounted_revenue", discounted_revenue
    ).withColumnRenamed("period", "month_no")


def cltv_scenarios(
    features: DataFrame,
    models: ValueModels,
    horizons: Sequence[int] = (3, 6, 12, 24),
    discount_percents: Sequence[int] = (0, 1, 2),
    baseline: tuple[int, int] = (6, 1),
) -> DataFrame:
    """Compute total CLTV, quartiles and segment changes from `baseline` per horizon and monthly discount rate.

    Each month is forecast only once, and the quartiles of all scenarios are computed in shared passes over the data.
    """
    scenarios = list(itertools.product(horizons, discount_percents))
    scenario_cols = {
        scenario: f"value{index}"
        for index, scenario in enumerate(dict.fromkeys([baseline, *scenarios]))
    }
    weighted_order_value = forecast.expected_order_value(
        models.spend
    ) * forecast.probability_alive(models.purchases)
    monthly = forecast.purchases_if_alive(
        features, models.purchases, forecast.month_end_horizons(max(scenario_cols)[0])
    )
    present_values = [
        (col("worth") * forecast.discounted_purchases(months, percent / 100)).alias(
            name
        )
        for (months, percent), name in scenario_cols.items()
    ]
    scenario_cltv = materialize(
        monthly.withColumn("worth", weighted_order_value).select(present_values)
    )
    cuts = compute_segment_cuts(scenario_cltv, scenario_cltv.columns, strict=False)
    segments = {
        name: segment_by_cuts(name, cuts[name]) for name in scenario_cltv.columns
    }

    def build_scenario_metrics(months: int, percent: int) -> Column:
        name = scenario_cols[months, percent]
        quartiles = zip(("p25", "p50", "p75"), cuts[name] or [None] * 3, strict=True)
        return struct(
            lit(months).alias("months"),
            lit(percent).alias("discount_percent"),
            F.sum(name).alias("total_cltv"),
            *(lit(cut).cast("double").alias(label) for label, cut in quartiles),
            count_if(segments[name] != segments[scenario_cols[baseline]]).alias(
                "moved_customers"
            ),
        )

    return scenario_cltv.select(
        inline(array(*itertools.starmap(build_scenario_metrics, scenarios)))
    )


def past_against_predicted(customers: DataFrame, models: ValueModels) -> DataFrame:
    """Cross-tabulate paying customers by past-spend quartile and predicted segment (`NO_SEGMENT` if unscored)."""
    paying_customers = nullify_rejected_features(
        customers.filter("order_num_total > 0 AND customer_value_total > 0")
    )
    spend = round_money(col("customer_value_total")).alias("spend")
    return (
        materialize(with_cltv(paying_customers, models).select(spend, "cltv"))
        .transform(quantile_segment, "spend", out="historical_segment", strict=False)
        .transform(quantile_segment, "cltv", out="predicted_segment")
        .fillna({"predicted_segment": NO_SEGMENT})
        .groupBy("historical_segment", "predicted_segment")
        .agg(
            count("*").alias("customers"),
            F.sum("spend").alias("past_spend"),
            F.sum("cltv").alias("predicted_value"),
        )
    )


def category_demand(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate subsequent orders by segment and category, splitting each order's amount evenly across its items.

    Orders are pre-aggregated per customer and category so that high-volume customers do not skew the join.
    """
    order_items = (
        clean_orders(orders, ["categories"])
        .withColumn("entries", array_compact("categories"))
        .withColumn("share", expr("amount / greatest(array_size(entries), 1)"))
        .selectExpr(
            "order_id",
            "master_id AS customer_id",
            "share",
            "explode_outer(entries) AS category",
        )
    )
    customer_categories = order_items.groupBy("customer_id", "category").agg(
        count_distinct("order_id").alias("order_count"), F.sum("share").alias("revenue")
    )
    return (
        customer_categories.join(
            scored.select("customer_id", "cltv_segment"), "customer_id"
        )
        .groupBy("cltv_segment", "category")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def segment_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the customers who were added, removed or moved to another segment between two scoring runs."""
    before = old_scores.selectExpr(
        "customer_id",
        "cltv_segment AS old_segment",
        "cltv AS old_cltv",
        "true AS in_old",
    )
    after = new_scores.selectExpr(
        "customer_id",
        "cltv_segment AS new_segment",
        "cltv AS new_cltv",
        "true AS in_new",
    )
    change_sql = "CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'moved' END"
    return (
        before.join(after, "customer_id", "full")
        .selectExpr(
            "customer_id",
            f"{change_sql} AS change_type",
            "old_segment",
            "new_segment",
            "old_cltv",
            "new_cltv",
        )
        .filter("change_type <> 'moved' OR old_segment IS DISTINCT FROM new_segment")
    )


def value_bridge(
    old_features: DataFrame,
    old_models: ValueModels,
    new_features: DataFrame,
    new_models: ValueModels,
) -> DataFrame:
    """Compute each customer's CLTV before and after a refit, with two intermediate steps to attribute the change.

    Both steps use the old models: `aged_cltv` updates only customer tenure, and `updated_cltv` uses all the new
    features. The remaining change is due to the new models. `new_features` must include `new_orders`.
    """
    before = old_features.select("customer_id", struct(*FEATURES).alias("old"))
    after = new_features.select(
        "customer_id", struct(*FEATURES).alias("new"), "new_orders"
    )
    old, new = col("old"), col("new")
    steps = {
        "old_cltv": (old, 0),
        "aged_cltv": (old.withField("t_weekly", new["t_weekly"]), 0),
        "updated_cltv": (when(old.isNotNull(), new), 0),
        "new_cltv": (new, 1),
    }
    status_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN new_orders > 0 THEN 'ordered'"
    step_structs = [
        struct(
            lit(name).alias("step"),
            features.alias("features"),
            lit(candidate).alias("candidate"),
        )
        for name, (features, candidate) in steps.items()
    ]
    step_rows = before.join(after, "customer_id", "full").select(
        "customer_id",
        expr(f"{status_sql} ELSE 'quiet' END AS status"),
        inline(array(*step_structs)),
    )
    with_models = forecast.with_selected_candidate(
        step_rows.select("*", "features.*"), [old_models, new_models]
    )
    return (
        forecast.discounted_cltv(with_models, "purchases", "spend")
        .groupBy("customer_id", "status")
        .agg(
            *(
                expr(f"max(cltv) FILTER (WHERE step = '{name}') AS {name}")
                for name in steps
            )
        )
    )
