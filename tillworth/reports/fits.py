"""Model fit reports: overall, per-group and sample-based parameter estimates, and their uncertainty."""

import math
import statistics
import warnings
from dataclasses import asdict, astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillworth.functions.sampling import bootstrap_weights, hash_to_uniform
from tillworth.models import forecast
from tillworth.models.fitting import (
    FitResult,
    FitError,
    ModelWarning,
    fit_all,
    fit_bgnbd,
    fit_groups,
    fit_models,
    refit_resamples,
)
from tillworth.models.forecast import DISCOUNT_RATE, MONTHS
from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.operators.features import FEATURES
from tillworth.operators.joins import attach_by_key, join_null_safe
from tillworth.operators.predictive import with_segment
from tillworth.runtime import (
    materialize,
    run_concurrently,
    ensure_min_partitions,
    new_staging_path,
)
from tillworth.sources.tables import read_with_schema_of, create_local_df

MIN_GROUP_CUSTOMERS = 100
# Approximate number of groups per batch, fitted in shared passes. Bounds task memory, not the total number of groups.
GROUPS_PER_WAVE = 64

_PARAMETERS = (*BetaGeo.parameter_names(), *GammaGamma.parameter_names())
_PARAMETER_FIELDS = ", ".join(f"{name} double" for name in _PARAMETERS)


def fit_table(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Return a single row with a fit's customer count, parameters and unpenalised mean log-likelihood."""
    summary = asdict(fit.model) | {"mean_log_likelihood": fit.mean_log_likelihood}
    if isinstance(fit.model, GammaGamma):
        summary["population_mean"] = fit.model.population_mean
    fields = ", ".join(f"{name} double" for name in summary)
    return create_local_df(
        spark, [(fit.customers, *summary.values())], f"customers long, {fields}"
    )


def fit_repeat_purchase_model(features: DataFrame) -> DataFrame:
    """Fit the purchase model to `repeat_purchase_features` and return its summary with the one-time buyer count."""
    features = materialize(features.select(*BetaGeo.inputs))
    one_time_count = features.filter("frequency = 0").count()
    summary_df = fit_table(features.sparkSession, fit_bgnbd(features))
    return summary_df.selectExpr(
        "customers",
        f"bigint({one_time_count}) AS one_time_customers",
        "* EXCEPT (customers)",
    )


def standard_errors(features: DataFrame) -> DataFrame:
    """Fit both models and return each parameter estimate with its standard error."""
    rows = [
        (fit.model.name, name, estimate, std_error)
        for fit in fit_all(materialize(features.select(*FEATURES)))
        for (name, estimate), std_error in zip(
            asdict(fit.model).items(), fit.standard_errors(), strict=True
        )
    ]
    schema = "model string, parameter_name string, estimate double, std_error double"
    return create_local_df(features.sparkSession, rows, schema)


def _fit_group_batch(
    features: DataFrame, groups_df: DataFrame, by: str, path: str
) -> None:
    """Fit one batch of groups and write their parameters to `path`."""
    group_keys = [
        row[by] for row in sorted(groups_df.select("member_of", by).collect())
    ]
    rows = []
    for key, results in zip(
        group_keys, fit_groups(features, col("member_of"), len(group_keys)), strict=True
    ):
        parameters = dict.fromkeys(_PARAMETERS)
        for result in results:
            if isinstance(result, FitError):
                warnings.warn(f"{by} {key!r}: {result}", ModelWarning, stacklevel=2)
            else:
                parameters |= asdict(result.model)
        rows.append((key, *parameters.values()))
    schema = f"{by} {dict(groups_df.dtypes)[by]}, {_PARAMETER_FIELDS}"
    create_local_df(features.sparkSession, rows, schema).coalesce(1).write.parquet(path)


def _stage_by_batch(df: DataFrame) -> DataFrame:
    staging_path = new_staging_path(df.sparkSession)
    df.write.parquet(staging_path, partitionBy="wave")
    return read_with_schema_of(df, staging_path)


def fit_by_group(
    features: DataFrame, by: str, min_customers: int = MIN_GROUP_CUSTOMERS
) -> DataFrame:
    """Fit both models for each value of `by`, including null, and return the parameters and customer count.

    Groups smaller than `min_customers` get null parameters. A failed fit gives null parameters for that model
    and a warning. Groups are hashed into concurrent batches (the `wave` column), each of which reads only its
    own partition and writes its own results. `features` is read twice, so materialize it first.
    """
    spark = features.sparkSession
    group_sizes = materialize(features.groupBy(by).agg(count("*").alias("customers")))
    eligible_groups = group_sizes.filter(col("customers") >= min_customers)
    num_batches = math.ceil(eligible_groups.count() / GROUPS_PER_WAVE)
    if not num_batches:
        return group_sizes.withColumns(
            dict.fromkeys(_PARAMETERS, lit(None).cast("double"))
        )
    batch_assignments = eligible_groups.select(
        by, pmod(xxhash64(by), num_batches).alias("wave")
    )
    group_index = row_number().over(Window.partitionBy("wave").orderBy(by)) - 1
    staged_groups = _stage_by_batch(
        batch_assignments.withColumn("member_of", group_index)
    )
    staged_features = _stage_by_batch(
        attach_by_key(features.select(by, *FEATURES), staged_groups, [by]).hint(
            "rebalance", "wave"
        )
    )
    results_path = new_staging_path(spark)

    def fit_batch(batch_id: int) -> None:
        in_batch = col("wave") == batch_id
        _fit_group_batch(
            staged_features.filter(in_batch),
            staged_groups.filter(in_batch),
            by,
            f"{results_path}/wave={batch_id}",
        )

    run_concurrently(
        spark, *(partial(fit_batch, batch_id) for batch_id in range(num_batches))
    )
    return join_null_safe(
        group_sizes, spark.read.parquet(results_path).drop("wave"), [by], "left"
    )


def score_with_group_models(
    features: DataFrame, by: str, min_customers: int = MIN_GROUP_CUSTOMERS
) -> DataFrame:
    """Compute each customer's CLTV with their group's models, then assign segments across all customers.

    Groups missing either fitted model fall back to the global models and have `own_models` set to false.
    """
    features = materialize(features)
    group_parameters = fit_by_group(features, by, min_customers).dropna(
        subset=_PARAMETERS
    )
    group_models = group_parameters.select(
        by,
        struct(*BetaGeo.parameter_names()).alias("purchases"),
        struct(*GammaGamma.parameter_names()).alias("spend"),
    )
    global_models = fit_models(features)._asdict()
    model_columns = {
        name: coalesce(name, forecast.model_array([model])[0])
        for name, model in global_models.items()
    }
    joined_df = attach_by_key(features, group_models, [by], "left").withColumns(
        {"own_models": isnotnull("spend"), **model_columns}
    )
    scored_df = forecast.discounted_cltv(joined_df, "purchases", "spend")
    return with_segment(scored_df.select("customer_id", by, "own_models", "cltv"))


def fit_on_sample(
    features: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Fit both models on a deterministic sample of customers, selected by hashing the seed and customer ID."""
    in_sample = hash_to_uniform(lit(seed), col("customer_id")) < fraction
    fits = fit_all(materialize(features.filter(in_sample).select(*FEATURES)))
    row = (
        features.count(),
        fits[0].customers,
        *(value for fit in fits for value in astuple(fit.model)),
    )
    return create_local_df(
        features.sparkSession,
        [row],
        f"customers long, sample_rows long, {_PARAMETER_FIELDS}",
    )


def total_cltv_per_candidate(
    features: DataFrame, candidates: list[ValueModels]
) -> list[float]:
    """Compute total predicted CLTV for each candidate model pair in a single pass."""
    # CLTV is linear in order value, so pre-aggregate customers with identical purchase histories. Repartition by
    # profile (frequency, t_weekly), which has at most one row per day of recency, before exploding by candidate.
    aggregated_df = features.groupBy(*BetaGeo.inputs).agg(
        count("*").alias("customers"),
        avg("monetary_cltv_avg").alias("monetary_cltv_avg"),
    )
    partitioned_df = aggregated_df.repartition(
        features.sparkSession.sparkContext.defaultParallelism, "frequency", "t_weekly"
    )
    exploded_df = forecast.explode_candidates(partitioned_df, candidates)
    profiles_df = forecast.aggregate_active_customers(
        exploded_df, "purchases", "spend", by="candidate", weight="customers"
    )
    monthly_df = forecast.purchases_if_alive(
        forecast.with_selected_candidate(profiles_df, candidates),
        "purchases",
        forecast.month_end_horizons(MONTHS),
    )
    total_cltv = F.sum(
        col("order_value") * forecast.discounted_purchases(MONTHS, DISCOUNT_RATE)
    )
    return [
        value
        for _, value in sorted(
            monthly_df.groupBy("candidate").agg(total_cltv).collect()
        )
    ]


def bootstrap_total_cltv(
    features: DataFrame, resamples: int = 100, seed: int = 0
) -> DataFrame:
    """Return total predicted CLTV and its bootstrap standard error, refitting both models on each resample.

    Resamples are stored as per-customer weights rather than table copies, and all refits share passes over the data.
    """
    features = materialize(
        features.select(xxhash64("customer_id").alias("key"), *FEATURES)
    )
    fits = fit_all(features)
    weights = bootstrap_weights(col("key"), resamples, seed).alias("draws")
    refits = refit_resamples(
        materialize(ensure_min_partitions(features).select(*FEATURES, weights)),
        "draws",
        resamples,
        fits,
    )
    candidates = [
        ValueModels(*(fit.model for fit in fit_pair)) for fit_pair in [fits, *refits]
    ]
    total_cltv, *bootstrap_totals = total_cltv_per_candidate(features, candidates)
    row = (fits[0].customers, resamples, total_cltv, statistics.stdev(bootstrap_totals))
    schema = "customers long, resamples int, total_cltv double, std_error double"
    return create_local_df(features.sparkSession, [row], schema)
