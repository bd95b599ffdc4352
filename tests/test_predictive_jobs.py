"""Test fit-and-publish jobs against SQL-derived features and brute-force reference models."""

import json
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.building import line, write_parquet
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.stopping import list_data_files, stopped_while_writing
from tillworth.models.fitting import FitError, ModelWarning
from tillworth.models.parameters import ValueModels
from tillworth.operators.features import FEATURES
from tillworth.plans import report_runs
from tillworth.plans.predictive import (
    load_caps,
    list_published_versions,
    run_predictive,
    run_refit,
    run_scoring,
)
from tillworth.queries import customers, files, fits, incremental, inputs
from tillworth.queries.inputs import ANALYSIS_DATE
from tillworth.sources.schemas import CUSTOMER_MEASURE_COLUMNS, INVOICE_LINES_SCHEMA


def assert_fitted_and_scored(result, purchase_penalizer=0.001, spend_penalizer=0.01):
    scores = result.toPandas()
    purchase_params = brute_force.fit_reference_purchase_model(
        scores, purchase_penalizer
    )
    spend_params = brute_force.fit_reference_spend_model(scores, spend_penalizer)
    expected = {
        "exp_sales_3_month": brute_force.reference_expected_purchases(
            scores, purchase_params, 12
        ),
        "exp_sales_6_month": brute_force.reference_expected_purchases(
            scores, purchase_params, 24
        ),
        "exp_average_value": brute_force.reference_order_value(scores, spend_params),
        "cltv": brute_force.reference_cltv(scores, purchase_params, spend_params),
    }
    for name, values in expected.items():
        assert scores[name].to_numpy() == pytest.approx(values, rel=1e-4), name
    assert (
        scores.cltv_segment.tolist()
        == pd.qcut(scores.cltv, 4, labels=list("DCBA")).tolist()
    )


def test_forecast_from_customer_summaries(spark, small_tables):
    result = fits.predictive_cltv(spark, small_tables)
    assert_matches_sql(
        result.select("customer_id", *FEATURES),
        customers.RFM_FEATURES_SQL,
        small_tables,
    )
    assert_fitted_and_scored(result)


def test_forecast_from_invoice_lines(spark, small_tables):
    with pytest.warns(ModelWarning, match="q is at most 1"):
        result = fits.predictive_cltv_from_invoice_lines(spark, small_tables)
    assert_matches_sql(
        result.select("customer_id", *FEATURES),
        customers.INVOICE_RFM_FEATURES_SQL,
        small_tables,
    )
    assert_fitted_and_scored(result)


def test_custom_penalizers_are_applied_to_their_respective_models(spark, small_tables):
    result = fits.predictive_cltv_chosen_penalties(spark, small_tables)
    assert_fitted_and_scored(result, purchase_penalizer=1e-4, spend_penalizer=1e-5)
    p, q, v = brute_force.fit_reference_spend_model(result.toPandas(), 1e-5)
    assert result.first().population_mean == pytest.approx(p * v / (q - 1), rel=1e-4)


def test_daily_and_weekly_forecasts_differ_only_by_month_length(
    spark, small_tables, output
):
    customers_df = inputs.customers(spark, small_tables)
    weekly = (
        fits.predictive_cltv(spark, small_tables).toPandas().sort_values("customer_id")
    )
    published_df = run_predictive(customers_df, output, ANALYSIS_DATE, time_unit="days")
    daily = published_df.toPandas().sort_values("customer_id")
    purchase_params = brute_force.fit_reference_purchase_model(weekly)
    assert daily.customer_age.tolist() == (7 * weekly.t_weekly).round().tolist()
    for name in ("exp_sales_3_month", "exp_sales_6_month", "exp_average_value"):
        assert daily[name].to_numpy() == pytest.approx(
            weekly[name].to_numpy(), rel=1e-6
        )
    monthly_purchases = np.diff(
        [
            brute_force.reference_expected_purchases(
                weekly, purchase_params, 30 / 7 * month
            )
            for month in range(7)
        ],
        axis=0,
    )
    expected = weekly.exp_average_value.to_numpy() * (
        1.01 ** -np.arange(1.0, 7) @ monthly_purchases
    )
    assert daily.cltv.to_numpy() == pytest.approx(expected, rel=1e-4)

    saved_model = json.loads(Path(output, "models/bgnbd.json").read_text())
    assert (saved_model["time_unit"], saved_model["penalizer"]) == ("days", 0.001)
    assert saved_model["alpha"] == pytest.approx(7 * purchase_params[1], rel=1e-4)
    models = ValueModels.load(spark, f"{output}/models")
    assert_rows_equal(
        run_scoring(
            customers_df, models, f"{output}/again", ANALYSIS_DATE, time_unit="days"
        ),
        published_df,
    )


def test_cltv_bridge_reconciles_old_forecast_with_refit(spark, small_tables):
    old_scores, new_scores, bridge = (
        query(spark, small_tables).toPandas().set_index("customer_id")
        for query in (
            fits.predictive_cltv,
            incremental.refit_after_orders,
            incremental.cltv_change_bridge,
        )
    )
    common_ids = old_scores.index.intersection(new_scores.index)
    models = brute_force.fit_reference_purchase_model(
        old_scores
    ), brute_force.fit_reference_spend_model(old_scores)
    expected = {
        "old_cltv": old_scores.cltv,
        "aged_cltv": pd.Series(
            brute_force.reference_cltv(
                old_scores.loc[common_ids].assign(t_weekly=new_scores.t_weekly), *models
            ),
            common_ids,
        ),
        "updated_cltv": pd.Series(
            brute_force.reference_cltv(new_scores.loc[common_ids], *models), common_ids
        ),
        "new_cltv": new_scores.cltv,
    }
    for name, values in expected.items():
        assert bridge[name].dropna().to_dict() == pytest.approx(
            values.to_dict(), rel=1e-4
        ), name
    with connect_duckdb(small_tables) as connection:
        buyer_ids = (
            connection.sql(incremental.MERGE_ORDERS_INTO_CUSTOMERS_SQL)
            .df()
            .query("new_orders > 0")
            .master_id
        )
    assert set(bridge.query("status == 'added'").index) == set(new_scores.index) - set(
        common_ids
    )
    assert set(bridge.query("status == 'quiet'").index) == set(common_ids) - set(
        buyer_ids
    )


def test_forecast_from_csv_exports(spark, small_tables, output):
    files.ingest_customer_csv(spark, small_tables).write.parquet(output)
    deduplicated_sql = f"""FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM '{output}/*.parquet' WHERE master_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY master_id) = 1"""
    result = files.predictive_cltv_from_csv(spark, small_tables)
    features_sql = f"SELECT customer_id, {', '.join(FEATURES)} FROM ({customers.scorable_customers_sql(deduplicated_sql, deduplicated_sql)})"
    assert_matches_sql(
        result.select("customer_id", *FEATURES), features_sql, small_tables
    )
    assert_fitted_and_scored(result)


def test_refit_advances_analysis_date(spark, small_tables):
    result = incremental.refit_after_orders(spark, small_tables)
    with connect_duckdb(small_tables) as connection:
        merged = (
            connection.sql(incremental.MERGE_ORDERS_INTO_CUSTOMERS_SQL)
            .df()
            .set_index("master_id")
        )
    analysis_date = merged.last_order_date.max().normalize() + timedelta(days=2)
    scores = result.toPandas().join(merged, on="customer_id")
    assert set(scores.analysis_date) == {analysis_date.date()}
    assert (
        scores.t_weekly.tolist()
        == ((analysis_date - scores.first_order_date).dt.days / 7).tolist()
    )
    assert_fitted_and_scored(result)


def test_saved_models_reproduce_scores_and_failed_fit_preserves_output(
    spark, small_tables, tmp_path, output
):
    customers_df = inputs.customers(spark, small_tables)
    scores = run_predictive(
        customers_df, output, ANALYSIS_DATE, months=3, discount_rate=0.02
    )
    files_before = list_data_files(output)
    with pytest.raises(FitError, match="no customers"):
        run_predictive(customers_df.limit(0), output, ANALYSIS_DATE)
    assert list_data_files(output) == files_before

    models = ValueModels.load(spark, f"{output}/models")
    assert_rows_equal(
        run_scoring(
            customers_df, models, str(tmp_path / "again"), ANALYSIS_DATE, 3, 0.02
        ),
        scores,
    )
    assert (
        scores.count() + spark.read.parquet(f"{output}/rejected_customers").count()
        == customers_df.count()
    )
    preparation = json.loads(Path(output, "models/preparation.json").read_text())
    assert (preparation["analysis_date"], tuple(preparation["caps"])) == (
        "2021-06-01",
        CUSTOMER_MEASURE_COLUMNS,
    )


def test_interrupted_run_keeps_scores_and_models_consistent_and_saved_caps_are_reusable(
    spark, small_tables, output
):
    customers_df = inputs.customers(spark, small_tables)
    scores = run_predictive(customers_df, output, ANALYSIS_DATE)
    models = ValueModels.load(spark, f"{output}/models")
    files_before = list_data_files(output)
    with stopped_while_writing("rejected_customers"):
        run_predictive(customers_df, output, ANALYSIS_DATE, purchase_penalizer=0.01)
    assert (list_data_files(output), ValueModels.load(spark, f"{output}/models")) == (
        files_before,
        models,
    )

    frequent_buyers_df = customers_df.where("order_num_total_ever_online > 8")
    caps = load_caps(spark, f"{output}/models")
    rescored_df = run_scoring(
        frequent_buyers_df, models, f"{output}/busiest", ANALYSIS_DATE, caps=caps
    )
    assert_rows_equal(
        rescored_df.drop("cltv_segment"),
        scores.join(rescored_df, "customer_id", "left_semi").drop("cltv_segment"),
    )


def test_report_run_rejects_modified_input_file_at_same_path(spark, tmp_path, output):
    path = tmp_path / "lines.parquet"
    write_parquet(path, [line(price=5.0)], INVOICE_LINES_SCHEMA)
    for _ in range(2):
        report_runs.ReportRun(spark.read.parquet(str(path)), output)
    write_parquet(path, [line(price=6.0)], INVOICE_LINES_SCHEMA)
    with pytest.raises(ValueError, match="other inputs or settings"):
        report_runs.ReportRun(spark.read.parquet(str(path)), output)


def test_refit_publishes_only_on_success_and_retains_previous_version(
    spark, small_tables, output
):
    customers_df = inputs.customers(spark, small_tables)
    orders_df = inputs.orders(spark, small_tables)
    run_refit(customers_df, orders_df, output)
    (first_version,) = list_published_versions(spark, output)
    files_before = list_data_files(first_version)
    with stopped_while_writing("predictive_cltv"):
        run_refit(customers_df, orders_df, output)
    assert list_published_versions(spark, output) == [first_version]
    run_refit(customers_df, orders_df, output)
    assert list_published_versions(spark, output) == [
        first_version,
        f"{first_version}.0001",
    ]
    assert list_data_files(first_version) == files_before


def test_predictive_report_resumes_without_refitting(
    spark, small_tables, output, monkeypatch
):
    customers_df = inputs.customers(spark, small_tables)
    with stopped_while_writing("/predictive_cltv"):
        report_runs.run_predictive_report(customers_df, output, ANALYSIS_DATE)
    assert not Path(output, "_COMPLETE").exists()

    monkeypatch.delattr(report_runs, "fit_all")
    manifest = dict(
        report_runs.run_predictive_report(customers_df, output, ANALYSIS_DATE).collect()
    )
    report_tables = {name: spark.read.parquet(f"{output}/{name}") for name in manifest}
    assert len(manifest) == 10
    for name in (
        "describe_customers",
        "outlier_thresholds",
        "schema_info",
        "analysis_date",
    ):
        assert_matches_sql(
            report_tables[name], getattr(customers, f"{name.upper()}_SQL"), small_tables
        )

    scores = report_tables["predictive_cltv"]
    assert_fitted_and_scored(scores)
    assert_rows_equal(
        report_tables["top_predicted_cltv"].drop("place"),
        scores.sort(-scores.cltv).limit(20).drop("cltv_segment"),
    )
    top_buyers_df = (
        scores.sort(-scores.exp_sales_6_month)
        .limit(10)
        .select("customer_id", "exp_sales_6_month")
    )
    assert_rows_equal(
        report_tables["top_expected_purchases"]
        .where("weeks = 24")
        .drop("weeks", "place"),
        top_buyers_df,
    )
