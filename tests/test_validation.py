"""Test holdout validation and approximate queries against pandas reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.comparing import assert_rows_equal, connect_duckdb
from tillworth.queries import customers, inputs, predicted, validation
from tillworth.reports.validation import (
    run_rolling_backtest,
    spend_frequency_correlation,
)
from tillworth.sources.tables import create_local_df


def query_duckdb(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


@pytest.fixture(scope="module")
def holdout(small_tables):
    orders_pdf = query_duckdb(small_tables, predicted.CLEAN_ORDERS_SQL).query(
        "'2021-06-01' <= order_time < '2021-11-16'"
    )
    actuals_pdf = orders_pdf.groupby("master_id").amount.agg(
        actual="size", mean_amount="mean"
    )
    return (
        query_duckdb(small_tables, customers.RFM_FEATURES_SQL)
        .join(actuals_pdf, on="customer_id")
        .fillna({"actual": 0})
    )


def test_holdout_purchases_by_frequency(spark, small_tables, holdout):
    scored_pdf = holdout.assign(
        guess=brute_force.reference_expected_purchases(
            holdout, brute_force.fit_reference_purchase_model(holdout), 24
        )
    )
    expected = [
        (
            int(frequency),
            len(group),
            group.actual.mean(),
            group.guess.mean(),
            (group.actual - group.guess).abs().mean(),
        )
        for frequency, group in scored_pdf.groupby("frequency")
    ]
    assert_rows_equal(
        validation.holdout_purchases_by_frequency(spark, small_tables),
        expected,
        tolerance=1e-4,
    )


@pytest.mark.filterwarnings("ignore:q is at most 1")
def test_penalizer_search(spark, small_tables, holdout):
    def compute_purchase_errors(penalizer):
        return (
            brute_force.reference_expected_purchases(
                holdout,
                brute_force.fit_reference_purchase_model(holdout, penalizer),
                24,
            )
            - holdout.actual
        )

    def compute_spend_errors(penalizer):
        predictions = brute_force.reference_order_value(
            holdout, brute_force.fit_reference_spend_model(holdout, penalizer)
        )
        return (predictions - holdout.mean_amount).dropna()

    expected = []
    for model, compute_errors in (
        ("bgnbd", compute_purchase_errors),
        ("gamma_gamma", compute_spend_errors),
    ):
        errors = {exponent: compute_errors(10.0**exponent) for exponent in range(-4, 0)}
        rmse = {
            exponent: float(np.sqrt(np.mean(residuals**2)))
            for exponent, residuals in errors.items()
        }
        best_exponent = min(rmse, key=rmse.get)
        expected += [
            (
                model,
                exponent,
                len(errors[exponent]),
                rmse[exponent],
                exponent == best_exponent,
            )
            for exponent in rmse
        ]
    assert_rows_equal(
        validation.penalizer_search(spark, small_tables), expected, tolerance=1e-5
    )


def test_backtest_includes_cutoff_without_customers(spark, small_tables):
    early_cutoff = date(2000, 1, 1)
    assert_rows_equal(
        run_rolling_backtest(inputs.lines(spark, small_tables), [early_cutoff]),
        [(early_cutoff, 0, 0.0, 0, None)],
    )


def test_correlation_is_null_for_constant_features_and_empty_input(spark):
    rows = [
        ("flat", 2, 0.1),
        ("flat", 3, 0.1),
        ("flat", 4, 0.1),
        ("falling", 2, 9.0),
        ("falling", 3, 1.0),
    ]
    features_df = create_local_df(
        spark, rows, "channel string, frequency long, monetary_cltv_avg double"
    )
    by_channel_df = spend_frequency_correlation(features_df, "channel").where(
        "NOT is_total"
    )
    assert_rows_equal(
        by_channel_df, [(False, "flat", 3, None), (False, "falling", 2, -1.0)]
    )
    assert_rows_equal(
        spend_frequency_correlation(features_df.limit(0), "channel"),
        [(True, None, 0, None)],
    )


def assert_within_rank_error(estimate, values, quantile, relative_error):
    tolerance = relative_error + 2 / len(values)
    low, high = np.quantile(
        values, np.clip([quantile - tolerance, quantile + tolerance], 0, 1)
    )
    assert low <= estimate <= high


def test_approx_outlier_thresholds(spark, medium_tables):
    customers_pdf = query_duckdb(medium_tables, customers.RAW_CUSTOMERS)
    thresholds = customers.approx_outlier_thresholds(spark, medium_tables).collect()
    assert len(thresholds) == 4
    for row in thresholds:
        values = customers_pdf[row.column_name].dropna()
        assert row.value_count == len(values)
        assert_within_rank_error(row.p01, values, 0.01, 0.0005)
        assert_within_rank_error(row.p99, values, 0.99, 0.0005)
        assert row.up_limit == round(row.p99 + 1.5 * (row.p99 - row.p01))


def test_approx_cltv_segments(spark, medium_tables):
    segments_pdf = predicted.approx_cltv_segments(spark, medium_tables).toPandas()
    (bin_edges,) = (
        segments_pdf[["cut_25", "cut_50", "cut_75"]].drop_duplicates().to_numpy()
    )
    for edge, quantile in zip(bin_edges, (0.25, 0.5, 0.75), strict=True):
        assert_within_rank_error(edge, segments_pdf.cltv, quantile, 0.001)
    assert segments_pdf.cltv_segment.tolist() == [
        "DCBA"[index] for index in np.searchsorted(bin_edges, segments_pdf.cltv)
    ]
