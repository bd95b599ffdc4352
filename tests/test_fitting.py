import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    input_file_name,
    lit,
    regexp_extract,
    sequence,
)

from tests import brute_force
from tests.building import FEATURE_SCHEMA
from tillworth.functions.sampling import bootstrap_weights
from tillworth.models import fitting, likelihood, newton
from tillworth.models.fitting import (
    FitError,
    ModelWarning,
    fit_all,
    fit_bgnbd,
    fit_gamma_gamma,
    refit_resamples,
)
from tillworth.models.parameters import BetaGeo, GammaGamma
from tillworth.operators.features import repeat_purchase_features, rfm_features
from tillworth.queries import fits as queries
from tillworth.queries import inputs
from tillworth.queries.inputs import ANALYSIS_DATE
from tillworth.reports import fits
from tillworth.runtime import materialize
from tillworth.sources.tables import create_local_df


@pytest.fixture(scope="module")
def features(spark, small_tables):
    return materialize(
        rfm_features(
            inputs.customers(spark, small_tables), ANALYSIS_DATE, ["order_channel"]
        )
    )


@pytest.fixture(scope="module")
def customers(features):
    return features.toPandas()


@pytest.fixture(scope="module")
def optimum(customers):
    return brute_force.fit_reference_purchase_model(
        customers
    ), brute_force.fit_reference_spend_model(customers)


def test_log_gamma_and_its_derivatives():
    points = np.array([1e-6, 0.5, 1, 7.3, 1e7])
    assert likelihood.log_gamma_with_derivatives(points)[0] == pytest.approx(
        brute_force.lgamma(points), rel=1e-13, abs=1e-13
    )
    assert likelihood.log_gamma_with_derivatives(1.0)[1:, 0] == pytest.approx(
        [-np.euler_gamma, math.pi**2 / 6], rel=1e-13
    )


@pytest.mark.parametrize(
    ("kind", "direct", "point"),
    [
        (BetaGeo, brute_force.beta_geo_log_likelihood, [0.8, 12.0, 0.6, 2.5]),
        (GammaGamma, brute_force.gamma_gamma_log_likelihood, [2.0, 0.7, 5.0]),
    ],
)
def test_derivatives_match_finite_differences(customers, kind, direct, point):
    columns = [customers[name].to_numpy(float) for name in kind.inputs]
    weights = 1.0 + np.arange(len(customers)) % 3

    def mean_log_likelihood(parameters):
        return np.average(direct(parameters, *columns), weights=weights)

    value, gradient, hessian = likelihood.unpack_means(
        kind.sums(np.array(point), weights, *columns), len(point)
    )
    assert value == pytest.approx(mean_log_likelihood(point), rel=1e-12)
    assert gradient == pytest.approx(
        brute_force.numerical_gradient(mean_log_likelihood, point), rel=1e-5
    )
    assert hessian == pytest.approx(
        brute_force.hessian(mean_log_likelihood, point), rel=1e-4, abs=1e-6
    )


def test_fit_all_converges_to_optimum_in_few_shared_passes(
    features, customers, optimum, monkeypatch
):
    passes = []
    original_map_in_arrow = type(features).mapInArrow
    monkeypatch.setattr(
        type(features),
        "mapInArrow",
        lambda *args: passes.append(1) or original_map_in_arrow(*args),
    )
    purchase_fit, spend_fit = fit_all(features.repartition(5))

    assert len(passes) <= 4
    assert astuple(purchase_fit.model) == pytest.approx(optimum[0], rel=1e-5)
    assert astuple(spend_fit.model) == pytest.approx(optimum[1], rel=1e-5)
    assert purchase_fit.customers == spend_fit.customers == len(customers)
    unpenalized_loss = brute_force.purchase_objective(customers, 0)(
        np.array(astuple(purchase_fit.model))
    )
    assert purchase_fit.mean_log_likelihood == pytest.approx(
        -unpenalized_loss, rel=1e-11
    )


def test_fit_queries_return_optimal_parameters(spark, small_tables, optimum):
    assert queries.fit_bgnbd(spark, small_tables).first()[1:5] == pytest.approx(
        optimum[0], rel=1e-5
    )
    spend_row = queries.fit_gamma_gamma(spark, small_tables).first()
    assert spend_row[1:4] == pytest.approx(optimum[1], rel=1e-5)
    assert spend_row.population_mean == pytest.approx(
        spend_row.p * spend_row.v / (spend_row.q - 1)
    )


def test_repeat_purchase_fit_includes_one_time_buyers(spark, small_tables):
    buyers = repeat_purchase_features(
        inputs.customers(spark, small_tables), ANALYSIS_DATE
    ).toPandas()
    row = queries.fit_bgnbd_repeat_purchases(spark, small_tables).first()
    assert (row.customers, row.one_time_customers) == (
        len(buyers),
        (buyers.frequency == 0).sum(),
    )
    assert row[2:6] == pytest.approx(
        brute_force.fit_reference_purchase_model(buyers), rel=1e-5
    )


def test_standard_errors_match_inverse_hessian(spark, small_tables, customers, optimum):
    objectives = brute_force.purchase_objective(customers), brute_force.spend_objective(
        customers
    )
    hessians = map(brute_force.hessian, objectives, optimum)
    expected = np.concatenate(
        [
            np.diag(np.linalg.inv(len(customers) * hessian)) ** 0.5
            for hessian in hessians
        ]
    )
    actual = queries.parameter_standard_errors(spark, small_tables).toPandas()
    assert actual.parameter_name.tolist() == ["r", "alpha", "a", "b", "p", "q", "v"]
    assert actual.std_error.to_numpy() == pytest.approx(expected, rel=1e-3)


def test_standard_errors_are_none_at_saddle_point():
    saddle_fit = fitting.FitResult(
        GammaGamma(1, 1, 1), 10, 0.0, np.zeros(3), np.diag([1.0, -1.0, 1.0])
    )
    assert saddle_fit.standard_errors() == [None] * 3


@pytest.mark.parametrize(
    ("fit", "rows", "complaint"),
    [
        (fit_bgnbd, [], "no customers"),
        (fit_bgnbd, [(2.5, 1.0, 2.0, 5.0)], "cannot take 1"),
        (
            fit_bgnbd,
            [(2.0, 3.0, 2.0, 5.0), (2.0, -1.0, 2.0, 5.0), (2.0, 1.0, 2.0, 5.0)],
            "cannot take 2",
        ),
        (
            fit_bgnbd,
            [(0.0, 1.0, 2.0, 5.0), (None, 1.0, 2.0, 5.0), (2.0, 1.0, math.nan, 5.0)],
            "cannot take 3",
        ),
        (fit_bgnbd, [(2.0, 0.0, 0.0, 5.0)], "before the analysis date"),
        (
            fit_gamma_gamma,
            [(2.0, 1.0, 2.0, 0.0), (0.0, 0.0, 2.0, 5.0)],
            "cannot take 2",
        ),
    ],
)
def test_invalid_input_raises_fit_error(spark, fit, rows, complaint):
    with pytest.raises(FitError, match=complaint):
        fit(create_local_df(spark, rows, FEATURE_SCHEMA))


def test_non_convergence_raises_fit_error(features, monkeypatch):
    monkeypatch.setattr(newton, "MAX_EVALUATIONS", 2)
    with pytest.raises(FitError, match="did not converge"):
        fit_bgnbd(features)


def test_large_order_values_warn_of_undefined_population_mean(features):
    with pytest.warns(ModelWarning, match="q is at most 1"):
        fit = fit_gamma_gamma(
            features.withColumn("monetary_cltv_avg", expr("50 * monetary_cltv_avg"))
        )
    assert fit.model.population_mean is None


def test_zero_churn_warns_of_near_zero_parameter(features):
    with pytest.warns(ModelWarning, match="ran to zero"):
        fit = fit_bgnbd(
            features.withColumn("recency_cltv_week", col("t_weekly")).where(
                "t_weekly > 0"
            )
        )
    assert 0 < fit.model.a < 1e-6


def test_large_channels_are_fitted_independently(
    spark, small_tables, customers, monkeypatch
):
    monkeypatch.setattr(fits, "GROUPS_PER_WAVE", 1)
    channel_fits = queries.fit_models_by_channel(spark, small_tables).collect()
    assert sum(row.customers for row in channel_fits) == len(customers)
    assert any(row.customers >= 100 for row in channel_fits)
    for row in channel_fits:
        if row.customers < 100:
            assert row[2:] == (None,) * 7
        else:
            channel_pdf = customers[customers.order_channel == row.order_channel]
            expected = [
                *brute_force.fit_reference_purchase_model(channel_pdf),
                *brute_force.fit_reference_spend_model(channel_pdf),
            ]
            assert row[2:] == pytest.approx(expected, rel=1e-5)


def test_scoring_uses_channel_models_with_global_fallback(
    spark, small_tables, customers, optimum
):
    actual = (
        queries.predictive_cltv_channel_models(spark, small_tables)
        .toPandas()
        .merge(customers)
    )
    assert len(actual) == len(customers)
    for _, channel_pdf in actual.groupby("order_channel", dropna=False):
        is_large = len(channel_pdf) >= 100
        models = (
            (
                brute_force.fit_reference_purchase_model(channel_pdf),
                brute_force.fit_reference_spend_model(channel_pdf),
            )
            if is_large
            else optimum
        )
        assert set(channel_pdf.own_models) == {is_large}
        assert channel_pdf.cltv.to_numpy() == pytest.approx(
            brute_force.reference_cltv(channel_pdf, *models), rel=1e-4
        )


def test_many_groups_are_fitted_in_batches_that_each_read_one_partition(
    features, monkeypatch
):
    replicated_df = features.withColumn("shop", explode(sequence(lit(1), lit(500))))
    shops_df = materialize(
        replicated_df.where("pmod(xxhash64(customer_id, shop), 2) = 0")
    )
    partitions_read = []

    def spy_fit_groups(batch_df, *args):
        partitions = (
            batch_df.select(regexp_extract(input_file_name(), r"wave=\d+", 0))
            .distinct()
            .collect()
        )
        partitions_read.extend(partitions)
        return fitting.fit_groups(batch_df, *args)

    monkeypatch.setattr(fits, "fit_groups", spy_fit_groups)
    fits_by_shop = {
        row.shop: row for row in fits.fit_by_group(shops_df, "shop").collect()
    }
    assert len(fits_by_shop) == 500
    assert len(partitions_read) == len(set(partitions_read)) == 8
    for shop in (1, 500):
        shop_pdf = shops_df.where(col("shop") == shop).toPandas()
        expected = [
            *brute_force.fit_reference_purchase_model(shop_pdf),
            *brute_force.fit_reference_spend_model(shop_pdf),
        ]
        assert fits_by_shop[shop][2:] == pytest.approx(expected, rel=1e-4)


def test_failed_group_warns_and_null_group_is_still_fitted(features, optimum):
    valid_df = features.withColumn("order_channel", lit(None).cast("string"))
    invalid_df = features.withColumns(
        {"order_channel": lit("broken"), "recency_cltv_week": lit(-1.0)}
    )
    with pytest.warns(ModelWarning, match="'broken': bgnbd"):
        fits_by_channel = {
            row[0]: row
            for row in fits.fit_by_group(
                valid_df.union(invalid_df), "order_channel"
            ).collect()
        }
    assert fits_by_channel[None][2:] == pytest.approx(np.concatenate(optimum), rel=1e-5)
    assert fits_by_channel["broken"][2:6] == (None,) * 4
    assert fits_by_channel["broken"][6:] == pytest.approx(optimum[1], rel=1e-5)


def test_sample_fit_is_near_optimal_and_independent_of_row_order(spark, medium_tables):
    features = materialize(
        rfm_features(inputs.customers(spark, medium_tables), ANALYSIS_DATE)
    )
    all_customers = features.toPandas()
    row = queries.fit_models_on_sample(spark, medium_tables).first()
    assert row.customers == len(all_customers)
    assert abs(row.sample_rows - row.customers / 10) <= 2 * math.sqrt(row.customers)
    objectives = brute_force.purchase_objective(
        all_customers
    ), brute_force.spend_objective(all_customers)
    for objective, sample_params, full_fit in zip(
        objectives, (row[2:6], row[6:]), fit_all(features), strict=True
    ):
        assert (
            0
            <= objective(np.array(sample_params))
            - objective(np.array(astuple(full_fit.model)))
            <= 50 / row.sample_rows
        )
    assert tuple(fits.fit_on_sample(features.repartition(7)).first()) == pytest.approx(
        tuple(row)
    )


def test_weighted_resample_fit_matches_fit_on_repeated_rows(features):
    weighted_df = materialize(
        features.withColumn("draws", bootstrap_weights(col("customer_id"), 2, seed=5))
    )
    _, (refit,) = refit_resamples(weighted_df, "draws", 2, [fit_gamma_gamma(features)])
    rows = weighted_df.toPandas()
    repeated_rows = rows.loc[rows.index.repeat([draws[1] for draws in rows.draws])]
    assert refit.customers == len(repeated_rows) == pytest.approx(len(rows), rel=0.2)
    assert astuple(refit.model) == pytest.approx(
        brute_force.fit_reference_spend_model(repeated_rows), rel=1e-5
    )


def test_bootstrap_standard_error_matches_influence_function_estimate(
    spark, small_tables, customers, optimum
):
    def compute_total_cltv(parameters):
        return brute_force.reference_cltv(
            customers, parameters[:4], parameters[4:]
        ).sum()

    def compute_influence(model_cls, log_likelihood, make_objective, fitted_params):
        columns = [customers[name].to_numpy(float) for name in model_cls.inputs]
        scores = brute_force.numerical_gradient(
            lambda params: log_likelihood(params, *columns), fitted_params
        )
        return np.linalg.solve(
            brute_force.hessian(make_objective(customers), fitted_params), scores
        )

    optimal_params = np.concatenate(optimum)
    influences = [
        *compute_influence(
            BetaGeo,
            brute_force.beta_geo_log_likelihood,
            brute_force.purchase_objective,
            optimum[0],
        ),
        *compute_influence(
            GammaGamma,
            brute_force.gamma_gamma_log_likelihood,
            brute_force.spend_objective,
            optimum[1],
        ),
    ]
    expected = np.std(
        brute_force.numerical_gradient(compute_total_cltv, optimal_params) @ influences
    ) / math.sqrt(len(customers))

    row = queries.bootstrap_total_cltv(spark, small_tables).first()
    assert row[:3] == pytest.approx(
        (len(customers), 100, compute_total_cltv(optimal_params)), rel=1e-5
    )
    assert row.std_error == pytest.approx(expected, rel=0.25)
