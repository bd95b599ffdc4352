"""Check that streaming jobs match batch results despite out-of-order input and a mid-stream restart."""

import random
from dataclasses import astuple
from datetime import date
from functools import partial

import pytest

from tests import brute_force
from tests.building import order, read_table_rows, write_parquet
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.stopping import stopped_while_writing
from tillworth.models.parameters import GammaGamma
from tillworth.queries import inputs, predicted, streams
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS, TABLE_SCHEMAS
from tillworth.sources.customer_csv import parse_exports, stream_export_folder
from tillworth.sources.schemas import ORDERS_SCHEMA
from tillworth.sources.tables import stream_table
from tillworth.streaming import customers, lines, orders


@pytest.fixture
def run_with_a_stop(spark, small_tables, tmp_path, output):
    """Return a runner that interrupts a job in its second micro-batch and restarts it after a third arrives."""

    def run(job, table, fail_at, redeliver=False):
        rows = read_table_rows(small_tables, table)
        input_dir = tmp_path / "inbox"
        random.Random(7).shuffle(rows)
        for batch_id in range(2):
            write_parquet(
                input_dir / f"{batch_id}.parquet",
                rows[batch_id::3],
                TABLE_SCHEMAS[table],
            )
        stream_df = stream_table(
            spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
        )
        with stopped_while_writing(f"/{fail_at}/.*batch1"):
            job(stream_df, output=output)
        write_parquet(
            input_dir / "2.parquet",
            rows[2::3] + (rows[::2] if redeliver else []),
            TABLE_SCHEMAS[table],
        )
        return job(stream_df, output=output)

    return run


@pytest.fixture
def known(spark, small_tables):
    return {
        "customers": inputs.customers(spark, small_tables),
        "models": SAVED_MODELS,
        "analysis_date": ANALYSIS_DATE,
    }


def test_historical_cltv(run_with_a_stop, small_tables):
    cltv_df = run_with_a_stop(
        lines.stream_historical, "invoice_lines", "customer_totals"
    )
    assert_matches_sql(cltv_df, streams.STREAM_HISTORICAL_CLTV_SQL, small_tables)


def test_weekly_sales(run_with_a_stop, small_tables):
    weekly_sales_df = run_with_a_stop(
        orders.stream_weekly_sales, "channel_orders", "weekly_sales", redeliver=True
    )
    assert_matches_sql(
        weekly_sales_df, streams.STREAM_WEEKLY_CHANNEL_SALES_SQL, small_tables
    )


def test_weekly_sales_deduplicates_buyers_and_redelivered_orders_across_ordered_batches(
    spark, tmp_path, output
):
    monday_order = order(1, placed="2021-06-07")
    input_dir = tmp_path / "inbox"
    batches = [
        [monday_order],
        [order(2, None)],
        [order(3, placed="2021-06-13 23:59")],
        [monday_order],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(input_dir / f"{batch_id}.parquet", rows, ORDERS_SCHEMA)
        weekly_sales_df = orders.stream_weekly_sales(
            stream_table(spark, str(input_dir), ORDERS_SCHEMA), output
        )
    assert_rows_equal(
        weekly_sales_df, [(date(2021, 6, 7), "online", 2, 1, 20.0, 10.0, 0)]
    )


def test_live_scoring(run_with_a_stop, small_tables, known):
    job = partial(orders.stream_live_scoring, **known)
    scores_df = run_with_a_stop(job, "channel_orders", "live_scores", redeliver=True)
    assert_matches_sql(scores_df, streams.STREAM_LIVE_CLTV_SQL, small_tables)


def test_forecast_tracking(run_with_a_stop, small_tables, known):
    job = partial(orders.stream_forecast_tracking, **known)
    tracking_df = run_with_a_stop(job, "channel_orders", "orders", redeliver=True)
    assert_matches_sql(tracking_df, streams.STREAM_FORECAST_TRACKING_SQL, small_tables)


def test_forecast_is_stored_after_each_batch_including_far_future_weeks(
    spark, small_tables, tmp_path, output, known
):
    segment_a_pdf = (
        predicted.segmented_customers(spark, small_tables)
        .toPandas()
        .query("cltv_segment == 'A'")
    )
    for batch_id, order_date in enumerate(["2021-06-16", "9999-12-31"]):
        rows = [order(batch_id, segment_a_pdf.customer_id.iloc[0], order_date)]
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", rows, ORDERS_SCHEMA)
    stream_df = stream_table(
        spark, str(tmp_path / "inbox"), ORDERS_SCHEMA, files_per_batch=1
    )
    orders.stream_forecast_tracking(stream_df, output=output, **known)

    def build_expected_row(week):
        before, after = (
            brute_force.reference_expected_purchases(
                segment_a_pdf, astuple(SAVED_MODELS.purchases), t
            )
            for t in (week - 1, week)
        )
        return week, "A", 1, 10.0, float((after - before).sum())

    batch0_df, batch1_df = (
        spark.read.parquet(f"{output}/segment_sales/*batch{n}").drop(
            "_version", "bucket"
        )
        for n in (0, 1)
    )
    assert batch0_df.where("expected_orders > 0").count() == 1
    assert_rows_equal(
        batch1_df,
        [
            build_expected_row(3),
            build_expected_row((date.max - ANALYSIS_DATE).days // 7 + 1),
        ],
        tolerance=1e-7,
    )


def test_update_scoring(spark, run_with_a_stop, small_tables, known, output):
    job = partial(customers.stream_update_scoring, **known)
    scores_df = run_with_a_stop(job, "customer_updates", "scores", redeliver=True)
    assert_matches_sql(
        scores_df, streams.STREAM_SCORE_CUSTOMER_UPDATES_SQL, small_tables
    )
    other_models = SAVED_MODELS._replace(spend=GammaGamma(1, 2, 3))
    with pytest.raises(ValueError, match="other inputs or settings"):
        job(
            inputs.read_input_stream(spark, small_tables, "customer_updates"),
            output=output,
            models=other_models,
        )


def test_export_load(spark, run_with_a_stop, small_tables, output):
    ledger_df = run_with_a_stop(
        customers.stream_export_load, "customer_csv_files", "file_ledger"
    )
    batch_result = parse_exports(inputs.exports(spark, small_tables))
    assert_rows_equal(ledger_df, batch_result.ledger("records"))
    assert_rows_equal(
        streams.stream_ingest_customer_csv(spark, small_tables), ledger_df
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/customers/*"), batch_result.accepted()
    )


def test_export_files_are_ingested_exactly_once(spark, small_tables, tmp_path, output):
    input_dir = tmp_path / "inbox"
    csv_text = read_table_rows(small_tables, "customer_csv_files")[0]["file_text"]
    input_dir.mkdir()
    for count in (1, 2):
        (input_dir / f"{count}.csv").write_text(csv_text, newline="")
        ledger_df = customers.stream_export_load(
            stream_export_folder(spark, str(input_dir)), output
        )
        assert (
            ledger_df.count() == ledger_df.select("file_id").distinct().count() == count
        )


def test_empty_and_oversized_files_each_get_one_ledger_row(
    spark, tmp_path, output, set_conf, monkeypatch
):
    monkeypatch.setattr("tillworth.sources.customer_csv.WHOLE_FILE_BYTES", 5)
    set_conf("spark.sql.streaming.fileSource.log.compactInterval", "2")
    (input_dir := tmp_path / "in box").mkdir()
    (input_dir / "header é.csv").write_text("master_id")
    for count in (1, 2):
        (input_dir / f"nothing [{count}].csv").touch()
        ledger_df = customers.stream_export_load(
            stream_export_folder(spark, str(input_dir)), output
        )
        assert_rows_equal(
            ledger_df.drop("file_id"),
            [("bad_header", 0, 0), *[("empty", 0, 0)] * count],
        )
