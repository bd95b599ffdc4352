"""Predicted lifetime value: expected purchases times expected order value, discounted and segmented."""

from datetime import date

from pyspark.sql import DataFrame

from tillworth.models.fitting import fit_models
from tillworth.models.forecast import (
    DISCOUNT_RATE,
    MONTHS,
    discounted_cltv,
    expected_average_value,
    expected_sales,
)
from tillworth.models.parameters import ValueModels
from tillworth.models.time_units import WEEKS, TimeUnit
from tillworth.operators.features import FEATURES, rfm_features
from tillworth.operators.segments import quantile_segment
from tillworth.runtime import materialize

METRICS = (
    *FEATURES,
    "exp_sales_3_month",
    "exp_sales_6_month",
    "exp_average_value",
    "cltv",
)


def with_cltv(
    features: DataFrame,
    models: ValueModels,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Add only the `cltv` column, without a shuffle."""
    return discounted_cltv(features, *models, months, discount_rate)


def with_forecasts(
    features: DataFrame,
    models: ValueModels,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    unit: TimeUnit = WEEKS,
) -> DataFrame:
    """Add expected sales, expected order value and `cltv` without a shuffle. Features and models must use `unit`."""
    return (
        features.transform(expected_sales, models.purchases, unit=unit)
        .transform(expected_average_value, models.spend)
        .transform(discounted_cltv, *models, months, discount_rate, unit.letter)
    )


def with_segment(scored: DataFrame) -> DataFrame:
    """Add the quartile segment of `cltv`. The scores are materialized to avoid recomputation."""
    return quantile_segment(materialize(scored), "cltv", out="cltv_segment")


def predictive_cltv(
    customers: DataFrame,
    analysis_date: date | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    models: ValueModels | None = None,
) -> DataFrame:
    """Compute each repeat customer's forecasts and segment from raw customer summaries.

    Both models are fitted to these customers unless `models` is given.
    """
    features = rfm_features(customers, analysis_date)
    if models is None:
        features = materialize(features)
        models = fit_models(features)
    return with_segment(with_forecasts(features, models, months, discount_rate))
