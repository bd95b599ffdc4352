"""Queries that fit the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworth.models.parameters import BetaGeo, GammaGamma
from tillworth.models.time_units import TimeUnit
from tillworth.operators import features
from tillworth.plans.predictive import (
    run_predictive,
    run_predictive_from_lines,
    run_purchase_fit,
    run_spend_fit,
)
from tillworth.queries import inputs
from tillworth.queries.customers import rfm_features
from tillworth.queries.inputs import ANALYSIS_DATE
from tillworth.reports import fits
from tillworth.runtime import materialize, new_scratch_path


def predictive_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models, then publish and return each repeat customer's six-month CLTV and segment."""
    return run_predictive(
        inputs.customers(spark, data_dir), new_scratch_path(spark), ANALYSIS_DATE
    )


def predictive_cltv_from_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models to the web shop's invoices, then publish and return its customers' forecasts."""
    return run_predictive_from_lines(
        inputs.lines(spark, data_dir), new_scratch_path(spark)
    )


def _with_fitted_parameter(
    scores: DataFrame, column_name: str, value: float | None
) -> DataFrame:
    """Insert a fitted parameter as a constant column between the feature and forecast columns."""
    insert_index = scores.columns.index("exp_sales_3_month")
    return scores.select(
        *scores.columns[:insert_index],
        lit(value).cast("double").alias(column_name),
        *scores.columns[insert_index:],
    )


def predictive_cltv_chosen_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web shop forecasts and the population mean, with regularization weak enough for its order values."""
    lines = inputs.lines(spark, data_dir)
    output_dir = new_scratch_path(spark)
    scores = run_predictive_from_lines(
        lines, output_dir, purchase_penalizer=0.0001, spend_penalizer=0.00001
    )
    return _with_fitted_parameter(
        scores,
        "population_mean",
        GammaGamma.load(spark, f"{output_dir}/models").population_mean,
    )


def predictive_cltv_time_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail chain's forecasts with all durations and the BG/NBD `alpha` expressed in days."""
    day_unit = TimeUnit.named("days")
    output_dir = new_scratch_path(spark)
    scores = run_predictive(
        inputs.customers(spark, data_dir),
        output_dir,
        ANALYSIS_DATE,
        time_unit=day_unit.name,
    )
    return _with_fitted_parameter(
        scores,
        "alpha",
        BetaGeo.load(spark, f"{output_dir}/models").alpha * day_unit.per_week,
    )


def fit_bgnbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD purchase model to all repeat customers."""
    return run_purchase_fit(
        inputs.customers(spark, data_dir), new_scratch_path(spark), ANALYSIS_DATE
    )


def fit_gamma_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gamma-Gamma spend model to all repeat customers."""
    return run_spend_fit(
        inputs.customers(spark, data_dir), new_scratch_path(spark), ANALYSIS_DATE
    )


def fit_bgnbd_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the BG/NBD purchase model to repeat order counts, including one-time buyers."""
    return fits.fit_repeat_purchase_model(
        features.repeat_purchase_features(
            inputs.customers(spark, data_dir), ANALYSIS_DATE
        )
    )


def _features_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_features(
        inputs.customers(spark, data_dir), ANALYSIS_DATE, ["order_channel"]
    )


def fit_models_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models for each order channel that has enough customers."""
    return fits.fit_by_group(
        materialize(_features_with_channel(spark, data_dir).drop("customer_id")),
        "order_channel",
    )


def predictive_cltv_channel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat customer's six-month CLTV and segment using the models for their order channel."""
    return fits.score_with_group_models(
        _features_with_channel(spark, data_dir), "order_channel"
    )


def fit_models_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models to a 10% random sample of repeat customers."""
    return fits.fit_on_sample(rfm_features(spark, data_dir))


def parameter_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven fitted parameters with their standard errors."""
    return fits.standard_errors(rfm_features(spark, data_dir))


def bootstrap_total_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total six-month CLTV and its standard error over 100 bootstrap resamples."""
    return fits.bootstrap_total_cltv(rfm_features(spark, data_dir))
