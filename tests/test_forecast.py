from dataclasses import astuple, replace
from math import nan

import numpy as np
import pytest

from tests import brute_force
from tests.building import FEATURE_SCHEMA
from tillworth.models import forecast
from tillworth.models.parameters import (
    BetaGeo,
    GammaGamma,
    InvalidModelError,
    ValueModels,
)
from tillworth.operators.predictive import with_forecasts
from tillworth.queries.inputs import SAVED_MODELS
from tillworth.sources.tables import create_local_df

PURCHASE_HISTORIES = [
    (0, 0, 0),
    (0, 0, 38.86),
    (1, 3, 9),
    (2, 0, 0.3),
    (10, 280, 320),
    (200, 50, 50.5),
    (10**6, 300, 300),
]


def create_features_df(spark, histories):
    return create_local_df(
        spark, [(*map(float, history), 8.0) for history in histories], FEATURE_SCHEMA
    )


def test_forecasts_match_worked_example(spark):
    row = with_forecasts(
        create_features_df(spark, [(10, 280, 320)]), SAVED_MODELS
    ).first()
    assert row[-4:] == pytest.approx(
        [0.360423813, 0.717353275, 8.084848485, 6.080750121], abs=1e-9
    )


def test_expected_purchases_match_integral_for_edge_case_parameters(spark):
    models = [
        SAVED_MODELS.purchases,
        BetaGeo(0.243, 4.414, 0.793, 2.426),
        BetaGeo(2, 20, 1, 3),
        BetaGeo(2, 20, 1 + 1e-12, 3),
        BetaGeo(1, 5, 0.4, 0.6),
        BetaGeo(3, 9, 1.5, 1.5),
        BetaGeo(0.1, 0.5, 12, 30),
        BetaGeo(60, 300, 0.5, 2),
    ]
    horizons = {
        "now": 0,
        "soon": 1,
        "half_year": 26,
        "two_years": 104,
        "from_data": "500",
        "far": "400000",
    }
    candidates = [ValueModels(model, SAVED_MODELS.spend) for model in models]
    exploded_df = forecast.explode_candidates(
        create_features_df(spark, PURCHASE_HISTORIES), candidates
    )
    actual = forecast.expected_purchases(exploded_df, "purchases", horizons).toPandas()
    for index, model in enumerate(models):
        rows = actual[actual.candidate == index]
        for name, weeks in horizons.items():
            expected = brute_force.reference_expected_purchases(
                rows, astuple(model), float(weeks)
            )
            assert rows[name].to_numpy() == pytest.approx(expected, rel=1e-9), (
                model,
                name,
            )


def test_probability_alive_is_zero_when_dropout_odds_overflow(spark):
    inactive_df = create_features_df(spark, [(10**6, 1, 300)])
    assert (
        inactive_df.select(forecast.probability_alive(SAVED_MODELS.purchases)).first()[
            0
        ]
        == 0
    )
    assert with_forecasts(inactive_df, SAVED_MODELS).first().cltv == 0


@pytest.mark.parametrize(
    ("freq", "periods"), [("W", 4.345), ("D", 30), ("M", 1), ("H", 720)]
)
def test_undiscounted_cltv_equals_order_value_times_purchases(spark, freq, periods):
    actual = forecast.discounted_cltv(
        create_features_df(spark, PURCHASE_HISTORIES), *SAVED_MODELS, 3, 0, freq
    ).toPandas()
    purchases = brute_force.reference_expected_purchases(
        actual, astuple(SAVED_MODELS.purchases), 3 * periods
    )
    assert actual.cltv.to_numpy() == pytest.approx(
        purchases * brute_force.reference_order_value(actual, (2.9, 1.7, 2.8))
    )


def test_cltv_is_zero_for_zero_month_horizon(spark):
    assert (
        forecast.discounted_cltv(
            create_features_df(spark, [(2, 1, 3)]), *SAVED_MODELS, months=0
        )
        .first()
        .cltv
        == 0
    )


def test_infinite_expected_order_value_is_null(spark):
    features = create_features_df(spark, [(1, 1, 1), (2, 1, 1), (4, 1, 1)])
    actual = forecast.expected_average_value(features, GammaGamma(0.25, 0.5, 2))
    assert [row.exp_average_value for row in actual.collect()] == [None, None, 17]


def test_purchase_count_probabilities_sum_to_one_and_match_expected_purchases(spark):
    model = SAVED_MODELS.purchases
    probabilities = (
        create_features_df(spark, [(0, 0, 20)])
        .select(forecast.purchase_count_probabilities(model, 20))
        .first()
    )
    assert sum(probabilities) == pytest.approx(1)
    assert np.dot(probabilities, range(20)) == pytest.approx(
        brute_force.expected_purchases(astuple(model), 20, 0, 0, 0)[0]
    )


@pytest.mark.parametrize("value", [0, -1, None, nan, float("inf"), "2"])
def test_parameters_must_be_positive_numbers(value):
    with pytest.raises(InvalidModelError):
        replace(SAVED_MODELS.spend, q=value)


def test_save_and_load_round_trip_and_incomplete_models_are_rejected(spark, tmp_path):
    with pytest.raises(InvalidModelError, match="no bgnbd"):
        ValueModels.load(spark, str(tmp_path))
    models = SAVED_MODELS._replace(spend=GammaGamma(1 / 3, 2, 1e-7))
    models.save(spark, str(tmp_path))
    assert ValueModels.load(spark, str(tmp_path)) == models
    with pytest.raises(InvalidModelError, match="finite v"):
        GammaGamma.from_mapping({"p": 1, "q": 2})
