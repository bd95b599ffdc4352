"""Jobs that fit the models and publish predicted customer lifetime value (CLTV).

Scores and models are published together atomically, so readers always see outputs from the same run.
"""

from dataclasses import replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworth.models.fitting import FitRequest, fit_all, fit_models
from tillworth.models.forecast import DISCOUNT_RATE, MONTHS
from tillworth.models.parameters import (
    BetaGeo,
    GammaGamma,
    InvalidModelError,
    ValueModels,
)
from tillworth.models.time_units import WEEKS, TimeUnit
from tillworth.operators.customers import compute_customer_limits, default_analysis_date
from tillworth.operators.features import (
    FEATURES,
    accepted,
    validate_customers,
    invoice_rfm_features,
    get_rejected_customers,
    rfm_features,
)
from tillworth.operators.orders import merge_orders
from tillworth.operators.outliers import Limits
from tillworth.operators.predictive import with_forecasts, with_segment
from tillworth.operators.versions import deduplicate_customers
from tillworth.reports.fits import fit_table
from tillworth.runtime import materialize, staging_scope
from tillworth.sources import files
from tillworth.sources.customer_csv import parse_exports
from tillworth.sources.tables import (
    COMPLETE_MARKER,
    read_with_schema_of,
    publish_tables,
    replacing,
    write_tables,
)

_PREPARATION_FILE = "preparation.json"


class _JobConfig(NamedTuple):
    """User-configurable settings for an end-to-end predictive job."""

    months: int
    discount_rate: float
    purchase_penalizer: float
    spend_penalizer: float
    time_unit: str


class _ForecastResult(NamedTuple):
    """Scores with their fitted models, job config, extra tables and preprocessing metadata."""

    scores: DataFrame
    models: ValueModels
    choices: _JobConfig
    more_tables: dict[str, DataFrame]
    preparation: dict[str, Any] | None = None


def _fit_and_score(weekly_features: DataFrame, config: _JobConfig) -> _ForecastResult:
    unit = TimeUnit.named(config.time_unit)
    features = unit.convert(weekly_features)
    models = fit_models(features, config.purchase_penalizer, config.spend_penalizer)
    scores = with_segment(
        with_forecasts(features, models, config.months, config.discount_rate, unit)
    )
    return _ForecastResult(unit.label(scores), models, config, {})


def _run_forecast(
    customers: DataFrame,
    analysis_date: date | None,
    config: _JobConfig,
    **extra_tables: DataFrame,
) -> _ForecastResult:
    analysis_date = analysis_date or default_analysis_date(customers)
    limits = compute_customer_limits(customers)
    validated_df = validate_customers(customers, analysis_date, limits)
    validated_df = materialize(validated_df.select("customer_id", *FEATURES, "reason"))
    return _fit_and_score(accepted(validated_df), config)._replace(
        more_tables={
            "rejected_customers": get_rejected_customers(validated_df),
            **extra_tables,
        },
        preparation={
            "analysis_date": analysis_date,
            "caps": {name: limit.up_limit for name, limit in limits.items()},
        },
    )


def _publish_forecast(forecast: _ForecastResult, output: str) -> DataFrame:
    scores, (purchase_model, spend_model), config, extra_tables, preparation = forecast
    spark = scores.sparkSession
    with replacing(
        spark, output, ["predictive_cltv", "models", *extra_tables]
    ) as staging_dir:
        write_tables(staging_dir, predictive_cltv=scores, **extra_tables)
        purchase_model.save(
            spark,
            f"{staging_dir}/models",
            penalizer=config.purchase_penalizer,
            time_unit=config.time_unit,
        )
        spend_model.save(
            spark,
            f"{staging_dir}/models",
            penalizer=config.spend_penalizer,
            time_unit=config.time_unit,
        )
        if preparation:
            files.write_json(
                spark, f"{staging_dir}/models/{_PREPARATION_FILE}", preparation
            )
    return read_with_schema_of(scores, f"{output}/predictive_cltv")


@staging_scope()
def run_predictive(
    customers: DataFrame,
    output: str,
    analysis_date: date | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
    time_unit: str = WEEKS.name,
) -> DataFrame:
    """Fit both models and publish each repeat customer's predicted CLTV and segment.

    Overwrites `predictive_cltv`, `rejected_customers` and `models`, which holds both models with their
    penalizers and time unit, the outlier caps and the analysis date.
    """
    config = _JobConfig(
        months, discount_rate, purchase_penalizer, spend_penalizer, time_unit
    )
    return _publish_forecast(_run_forecast(customers, analysis_date, config), output)


@staging_scope()
def run_predictive_from_exports(
    exports: DataFrame,
    output: str,
    analysis_date: date | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
    time_unit: str = WEEKS.name,
) -> DataFrame:
    """Fit both models and publish predicted CLTV from the combined records of multiple CSV exports.

    Writes the same outputs as `run_predictive`, plus `quarantine` for invalid files and records and
    `unresolved_ids` for records whose id is missing or is shared by conflicting records.
    """
    config = _JobConfig(
        months, discount_rate, purchase_penalizer, spend_penalizer, time_unit
    )
    parsed = parse_exports(exports).parsed_once()
    customers, unresolved_df = deduplicate_customers(parsed.accepted())
    forecast = _run_forecast(
        customers,
        analysis_date,
        config,
        quarantine=parsed.quarantine(),
        unresolved_ids=unresolved_df,
    )
    return _publish_forecast(forecast, output)


@staging_scope()
def run_predictive_from_lines(
    lines: DataFrame,
    output: str,
    analysis_date: date | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
    time_unit: str = WEEKS.name,
) -> DataFrame:
    """Fit both models and publish predicted CLTV directly from raw invoice lines.

    Overwrites `predictive_cltv` and `models`.
    """
    config = _JobConfig(
        months, discount_rate, purchase_penalizer, spend_penalizer, time_unit
    )
    return _publish_forecast(
        _fit_and_score(invoice_rfm_features(lines, analysis_date), config), output
    )


def load_caps(spark: SparkSession, folder: str) -> dict[str, Limits]:
    """Load the outlier caps that a predictive job saved in its `models` directory."""
    preparation = files.read_json(spark, f"{folder}/{_PREPARATION_FILE}")
    if preparation is None:
        raise InvalidModelError(f"{folder} holds no caps")
    return {name: Limits(up_limit=cap) for name, cap in preparation["caps"].items()}


@staging_scope()
def run_scoring(
    customers: DataFrame,
    models: ValueModels,
    output: str,
    analysis_date: date | None = None,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    caps: dict[str, Limits] | None = None,
    time_unit: str = WEEKS.name,
) -> DataFrame:
    """Score and segment every repeat customer with saved models, without fitting.

    Overwrites `predictive_cltv`. If `caps` is omitted, outlier caps are computed from `customers`.
    """
    unit = TimeUnit.named(time_unit)
    features = unit.convert(
        accepted(validate_customers(customers, analysis_date, caps))
    )
    rescaled_models = models._replace(
        purchases=replace(
            models.purchases, alpha=models.purchases.alpha * unit.per_week
        )
    )
    scores = with_segment(
        with_forecasts(features, rescaled_models, months, discount_rate, unit)
    )
    return publish_tables(output, predictive_cltv=unit.label(scores))


@staging_scope()
def _fit_and_save(
    customers: DataFrame, output: str, analysis_date: date | None, request: FitRequest
) -> DataFrame:
    features = materialize(
        rfm_features(customers, analysis_date).select(*request.kind.inputs)
    )
    (fit,) = fit_all(features, [request])
    fit.model.save(
        customers.sparkSession, f"{output}/models", penalizer=request.penalizer
    )
    return fit_table(customers.sparkSession, fit)


def run_purchase_fit(
    customers: DataFrame,
    output: str,
    analysis_date: date | None = None,
    penalizer: float = BetaGeo.default_penalizer,
) -> DataFrame:
    """Fit the BG/NBD purchase model and save it in `models`."""
    return _fit_and_save(
        customers, output, analysis_date, FitRequest(BetaGeo, penalizer)
    )


def run_spend_fit(
    customers: DataFrame,
    output: str,
    analysis_date: date | None = None,
    penalizer: float = GammaGamma.default_penalizer,
) -> DataFrame:
    """Fit the Gamma-Gamma spend model and save it in `models`."""
    return _fit_and_save(
        customers, output, analysis_date, FitRequest(GammaGamma, penalizer)
    )


def list_published_versions(spark: SparkSession, output: str) -> list[str]:
    """Return the paths of completed refits, oldest first. The last is the current version."""
    versions_dir = f"{output}/versions"
    return [
        f"{versions_dir}/{name}"
        for name in files.list_dirs_with_marker(spark, versions_dir, COMPLETE_MARKER)
    ]


@staging_scope()
def run_refit(
    customers: DataFrame,
    orders: DataFrame,
    output: str,
    months: int = MONTHS,
    discount_rate: float = DISCOUNT_RATE,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
    time_unit: str = WEEKS.name,
) -> DataFrame:
    """Merge new orders, advance the analysis date, refit and publish the result as a new version.

    A version is written to `versions/DATE` and is published only once it is marked complete. A second refit
    for the same date goes to `versions/DATE.0001`, so completed versions are immutable.
    """
    spark = customers.sparkSession
    config = _JobConfig(
        months, discount_rate, purchase_penalizer, spend_penalizer, time_unit
    )
    forecast = _run_forecast(materialize(merge_orders(customers, orders)), None, config)
    analysis_date, (key_column, *other_columns) = (
        forecast.preparation["analysis_date"],
        forecast.scores.columns,
    )
    dated_scores = forecast.scores.select(
        key_column, lit(analysis_date).alias("analysis_date"), *other_columns
    )

    version_dir = f"{output}/versions/{analysis_date}"
    if same_date_count := sum(
        version.startswith(version_dir)
        for version in list_published_versions(spark, output)
    ):
        version_dir += f".{same_date_count:04d}"
    scores = _publish_forecast(forecast._replace(scores=dated_scores), version_dir)
    files.write_json(
        spark, f"{version_dir}/{COMPLETE_MARKER}", {"analysis_date": analysis_date}
    )
    return scores
