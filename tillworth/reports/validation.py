"""Model validation reports: in-sample diagnostics, holdout evaluation and backtesting."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    expr,
    get,
    grouping,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    row_number,
    stddev,
    struct,
    try_divide,
    zeroifnull,
)

from tillworth.functions.dates import DAYS_PER_WEEK, is_within_weeks, period_number
from tillworth.functions.numbers import round_money
from tillworth.models import forecast
from tillworth.models.fitting import FitRequest, fit_all, fit_groups, require_fit
from tillworth.models.forecast import DISCOUNT_RATE, MONTHS
from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.operators.features import FEATURES
from tillworth.operators.lines import clean_lines
from tillworth.operators.orders import clean_orders
from tillworth.operators.segments import (
    DECILES,
    segment_by_cuts,
    compute_segment_cuts,
    with_deciles,
)
from tillworth.runtime import materialize
from tillworth.sources.tables import create_local_df

HOLDOUT_WEEKS = 24


def frequency_calibration(
    features: DataFrame, model: BetaGeo, max_frequency: int = 7
) -> DataFrame:
    """Compare actual and expected customer counts for each order count below `max_frequency`.

    The expected count is a sum of exact probabilities, so it is deterministic.
    """
    frequency_structs = [
        struct(
            lit(k).alias("frequency"),
            count_if(col("frequency") == k).alias("actual"),
            zeroifnull(F.sum(probability)).alias("expected"),
        )
        for k, probability in enumerate(
            forecast.purchase_count_probabilities(model, max_frequency)
        )
    ]
    return features.select(inline(array(*frequency_structs)))


def spend_frequency_correlation(features: DataFrame, group_col: str) -> DataFrame:
    """Correlate order count with order value, per group and overall. The spend model assumes no correlation."""
    pearson = """try_divide(
        covar_pop(frequency, monetary_cltv_avg), stddev_pop(frequency) * stddev_pop(monetary_cltv_avg))"""
    has_variance = "min(frequency) < max(frequency) AND min(monetary_cltv_avg) < max(monetary_cltv_avg)"
    agg_exprs = [
        count("frequency").alias("customers"),
        expr(
            f"if({has_variance}, sign({pearson}) * least(abs({pearson}), 1), NULL) AS correlation"
        ),
    ]
    # A rollup of empty input has no grand total row, so add an all-null row that is not counted as a customer.
    placeholder_row = features.sparkSession.range(1).select()
    return (
        features.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(group_col)
        .agg((grouping(group_col) == 1).alias("is_total"), *agg_exprs)
        .filter("is_total OR customers > 0")
        .select("is_total", group_col, "customers", "correlation")
    )


def feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two datasets, binned by `reference` deciles.

    As a rule of thumb, the models can be kept below 0.1 and should be refitted above 0.25. Counts are
    smoothed by adding 0.5, so the index stays finite when a decile is empty.
    """
    reference = materialize(reference.select(*FEATURES))
    cuts = compute_segment_cuts(reference, FEATURES, DECILES, strict=False)
    combined = reference.withColumn("is_new", lit(False)).unionByName(
        current.select(*FEATURES, lit(True).alias("is_new"))
    )
    shares = {
        name: col(name) / F.sum(name).over(Window.partitionBy("feature"))
        for name in ("old", "new")
    }
    return (
        combined.select(
            "is_new",
            *(
                segment_by_cuts(name, cuts[name], DECILES).alias(name)
                for name in FEATURES
            ),
        )
        .unpivot("is_new", None, "feature", "decile")
        .groupBy("feature", "decile")
        .agg(
            expr("count_if(NOT is_new) + 0.5D AS old"),
            expr("count_if(is_new) + 0.5D AS new"),
        )
        .withColumns(shares)
        .groupBy("feature")
        .agg(expr("sum((new - old) * ln(new / old)) AS stability_index"))
    )


def _with_holdout_actuals(
    customers: DataFrame, orders: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add each customer's order count as `actual`, plus any `extra_aggs`. Orders are aggregated before the join."""
    actuals = orders.groupBy(col("master_id").alias("customer_id")).agg(
        count("*").alias("actual"), *extra_aggs
    )
    return customers.join(actuals, "customer_id", "left").fillna({"actual": 0})


def _get_holdout_orders(orders: DataFrame, start: date, weeks: float) -> DataFrame:
    return clean_orders(orders.filter(is_within_weeks(start, col("order_time"), weeks)))


def holdout_purchases_by_frequency(
    features: DataFrame,
    model: BetaGeo,
    orders: DataFrame,
    start: date,
    weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Compare predicted and actual orders in the holdout period from `start`, grouped by past order count."""
    predictions = forecast.expected_purchases(features, model, {"predicted": weeks})
    return (
        _with_holdout_actuals(predictions, _get_holdout_orders(orders, start, weeks))
        .groupBy("frequency")
        .agg(
            count("*").alias("customers"),
            avg("actual").alias("mean_actual"),
            avg("predicted").alias("mean_predicted"),
            expr("avg(abs(actual - predicted)) AS mean_abs_error"),
        )
    )


def _with_holdout_spend(
    scored: DataFrame, orders: DataFrame, start: date, months: int, discount_rate: float
) -> DataFrame:
    """Add each customer's order count (`actual`) and discounted spend (`spent`) in the holdout period from `start`."""
    weeks_per_month = forecast.PERIODS_PER_MONTH["W"]
    holdout_orders = _get_holdout_orders(orders, start, months * weeks_per_month)
    month = period_number(start, col("order_time"), weeks_per_month)
    discounted_spend = F.sum(col("amount") / F.pow(1 + discount_rate, month)).alias(
        "spent"
    )
    return _with_holdout_actuals(scored, holdout_orders, discounted_spend).fillna(
        {"spent": 0}
    )


def holdout_value_by_segment(
    scored: DataFrame,
    orders: DataFrame,
    start: date,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Compare predicted and actual discounted spend in the holdout period from `start`, by predicted segment."""
    return (
        _with_holdout_spend(scored, orders, start, months, discount_rate)
        .groupBy("cltv_segment")
        .agg(
            count("*").alias("customers"),
            expr("count_if(actual > 0) AS buyers"),
            F.sum("cltv").alias("predicted_value"),
            F.sum("spent").alias("actual_value"),
            expr("avg(abs(spent - cltv)) AS mean_abs_error"),
        )
    )


def compute_holdout_gains(
    customer_cltv: DataFrame,
    orders: DataFrame,
    start: date,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Compute cumulative gains: the share of holdout spend captured by targeting customers from the top decile down.

    Customers are ranked both by predicted CLTV and by past spend, the baseline that the models must outperform.
    """
    outcomes = materialize(
        _with_holdout_spend(customer_cltv, orders, start, months, discount_rate).select(
            "cltv",
            round_money(expr("frequency * monetary_cltv_avg")).alias("earlier"),
            "spent",
        )
    )
    rankings = {"predicted_value": "cltv", "past_spend": "earlier"}
    ranking_window = Window.partitionBy("ranking")
    cumulative_spend = F.sum("actual_value").over(
        ranking_window.orderBy(desc("decile"))
    )
    return (
        with_deciles(outcomes, rankings)
        .unpivot("spent", list(rankings), "ranking", "decile")
        .groupBy("ranking", "decile")
        .agg(count("*").alias("customers"), F.sum("spent").alias("actual_value"))
        .withColumn(
            "cumulative_share",
            try_divide(cumulative_spend, F.sum("actual_value").over(ranking_window)),
        )
    )


def search_penalizers(
    features: DataFrame,
    orders: DataFrame,
    start: date,
    exponents: Sequence[int] = (-4, -3, -2, -1),
    weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Grid-search penalizers of `10 ** exponent`, returning each model's holdout RMSE and flagging the best.

    All candidates are fitted in shared passes over the data, then scored in one additional pass.
    """
    features = materialize(features)
    fits = fit_all(
        features,
        [
            FitRequest(model_cls, 10.0**exponent)
            for exponent in exponents
            for model_cls in (BetaGeo, GammaGamma)
        ],
    )
    candidates = [
        ValueModels(purchase_fit.model, spend_fit.model)
        for purchase_fit, spend_fit in itertools.batched(fits, 2)
    ]

    observed = _with_holdout_actuals(
        features,
        _get_holdout_orders(orders, start, weeks),
        avg("amount").alias("mean_amount"),
    )
    exploded = forecast.explode_candidates(observed, candidates)
    scored = forecast.expected_purchases(exploded, "purchases", {"predicted": weeks})
    errors = scored.select(
        get(lit(list(exponents)), "candidate").alias("penalty_exponent"),
        expr("predicted - actual").alias(BetaGeo.name),
        (forecast.expected_order_value("spend") - col("mean_amount")).alias(
            GammaGamma.name
        ),
    )
    rmse_window = Window.partitionBy("model").orderBy(
        asc_nulls_last("rmse"), desc("penalty_exponent")
    )
    return (
        errors.unpivot("penalty_exponent", None, "model", "error")
        .groupBy("model", "penalty_exponent")
        .agg(
            count("error").alias("customers"), expr("sqrt(avg(error * error)) AS rmse")
        )
        .withColumn(
            "is_best", (row_number().over(rmse_window) == 1) & isnotnull("rmse")
        )
    )


def _get_purchase_days(lines: DataFrame) -> DataFrame:
    """Deduplicate cleaned lines to one row per customer and day, which bounds each customer's row count."""
    return (
        clean_lines(lines)
        .selectExpr("customer_id", "date(invoice_date) AS day")
        .distinct()
    )


def compute_purchase_regularity(lines: DataFrame) -> DataFrame:
    """Measure the regularity of inter-purchase times, grouped by number of purchase days (three or more).

    `mean_variation` is the mean of each customer's coefficient of variation of the gaps between purchases. It
    approaches 1 under the random timing that the purchase model assumes; much lower values indicate regular buying.
    """
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    customers = (
        _get_purchase_days(lines)
        .withColumn("gap", date_diff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("gap"),
            stddev("gap").alias("deviation"),
        )
    )
    return (
        customers.filter("purchase_days >= 3")
        .groupBy("purchase_days")
        .agg(
            count("*").alias("customers"),
            avg("gap").alias("mean_gap_days"),
            expr("avg(deviation / gap) AS mean_variation"),
        )
    )


def _build_backtest_features(
    lines: DataFrame, cut_offs: Sequence[date], weeks: int
) -> DataFrame:
    """Build features per cut-off and customer from prior purchase days, counting holdout purchase days as `actual`."""
    training_offset = "if(offset < 0, offset, NULL)"
    return (
        _get_purchase_days(lines)
        .withColumn("cut_off", explode(lit(sorted(set(cut_offs)))))
        .withColumn("offset", date_diff("day", "cut_off"))
        .filter(col("offset") < weeks * DAYS_PER_WEEK)
        .groupBy("cut_off", "customer_id")
        .agg(
            expr(f"count({training_offset}) - 1 AS frequency"),
            expr(
                f"(max({training_offset}) - min(offset)) / {DAYS_PER_WEEK} AS recency_cltv_week"
            ),
            expr(f"-min(offset) / {DAYS_PER_WEEK} AS t_weekly"),
            expr("count_if(offset >= 0) AS actual"),
        )
        .filter("frequency >= 0")
    )


def run_rolling_backtest(
    lines: DataFrame, cut_offs: Sequence[date], weeks: int = 12
) -> DataFrame:
    """Refit the purchase model at each cut-off and evaluate it on the following `weeks` weeks.

    The lines are scanned once, and the models for all cut-offs are fitted in shared passes over the data.
    """
    features = materialize(_build_backtest_features(lines, cut_offs, weeks))
    results = {cut_off: (cut_off, 0, 0.0, 0, None) for cut_off in cut_offs}
    if valid_cut_offs := [
        row.cut_off for row in features.select("cut_off").distinct().collect()
    ]:
        request = FitRequest(BetaGeo, BetaGeo.default_penalizer)
        fits = fit_groups(
            features,
            array_position(lit(valid_cut_offs), col("cut_off")) - 1,
            len(valid_cut_offs),
            [request],
        )
        models = forecast.model_array(
            [require_fit(fit_result).model for (fit_result,) in fits]
        )
        with_models = features.withColumn(
            "model", map_from_arrays(lit(valid_cut_offs), models)[col("cut_off")]
        )
        scored = forecast.expected_purchases(with_models, "model", {"predicted": weeks})
        agg_exprs = (
            "count(*)",
            "sum(predicted)",
            "sum(actual)",
            "avg(abs(actual - predicted))",
        )
        results |= {
            row.cut_off: row
            for row in scored.groupBy("cut_off").agg(*map(expr, agg_exprs)).collect()
        }
    schema = "cut_off date, customers long, predicted double, actual long, mean_abs_error double"
    return create_local_df(lines.sparkSession, list(results.values()), schema)
