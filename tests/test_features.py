from datetime import date
from math import nan

import pytest
from pyspark.sql.functions import col

from tests.building import at, customer, create_df
from tests.comparing import assert_rows_equal
from tillworth.functions.dates import weeks_between
from tillworth.operators.customers import parse_date_columns
from tillworth.operators.features import (
    validate_customers,
    get_rejected_customers,
    repeat_purchase_features,
    rfm_features,
)
from tillworth.plans.intake import run_customer_preparation
from tillworth.sources.schemas import CUSTOMERS_SCHEMA
from tillworth.sources.tables import create_local_df


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2021-01-01 23:00", "2021-01-02 01:00", 0),
        ("2021-01-02 01:00", "2021-01-01 23:00", -1),
        ("2021-01-02 00:00:00.000001", "2021-01-02", -1),
        ("2021-01-08", "2021-01-01", -7),
        ("2018-11-04 00:30", "2018-11-05 00:30", 1),
    ],
)
def test_weeks_between_counts_whole_elapsed_days(spark, start, end, days):
    interval_df = create_local_df(
        spark, [(at(start), at(end))], "start timestamp_ntz, end timestamp_ntz"
    )
    assert (
        interval_df.select(weeks_between(col("start"), col("end"))).first()[0]
        == days / 7
    )


def test_strict_date_parsing_raises_on_invalid_dates_but_allows_nulls(spark):
    assert parse_date_columns(
        create_df(spark, [customer(first=None)], CUSTOMERS_SCHEMA), strict=True
    ).collect()
    with pytest.raises(Exception, match="unreadable date: soon"):
        parse_date_columns(
            create_df(spark, [customer(first="soon")], CUSTOMERS_SCHEMA), strict=True
        ).collect()


def test_analysis_date_defaults_to_two_days_after_latest_order(spark):
    customers_df = create_df(
        spark,
        [customer(first="2021-05-04", last="2021-05-30 18:00:00")],
        CUSTOMERS_SCHEMA,
    )
    assert_rows_equal(rfm_features(customers_df), [("c1", 26 / 7, 4.0, 3, 10.0)])


def test_rfm_features_handle_max_date_sentinel(spark):
    customers_df = create_df(
        spark, [customer(first="9999-12-26", last="9999-12-31")], CUSTOMERS_SCHEMA
    )
    assert_rows_equal(rfm_features(customers_df), [("c1", 5 / 7, 1.0, 3, 10.0)])


def test_rejected_customer_gets_first_matching_reason(spark):
    rows = [
        customer("missing_number", spend=nan, first="unknown"),
        customer("bad_date", orders=1.5, last="2021-02-30"),
        customer("fractional_orders", orders=0.5),
        customer("not_repeat", orders=1.0, spend=0.0),
        customer("no_spend", spend=-1.0, first="2021-02-01"),
        customer("dates_out_of_order", first="2021-02-01"),
    ]
    validated_df = validate_customers(
        create_df(spark, [*rows, customer("fine")], CUSTOMERS_SCHEMA), date(2021, 6, 1)
    )
    assert_rows_equal(
        get_rejected_customers(validated_df), [(row["master_id"],) * 2 for row in rows]
    )


def test_repeat_purchase_features_include_one_time_buyers_only_if_valid(spark):
    rows = [
        customer("repeat", first="2021-05-04", last="2021-05-11"),
        customer("once", orders=1.0, first="2021-05-25", last="2021-05-25"),
        customer("once on two days", orders=1.0),
        customer("once for nothing", orders=1.0, spend=0.0, first="2021-01-01"),
        customer(
            "once in the future", orders=1.0, first="2021-07-01", last="2021-07-01"
        ),
    ]
    features_df = repeat_purchase_features(
        create_df(spark, rows, CUSTOMERS_SCHEMA), date(2021, 6, 1)
    )
    assert_rows_equal(features_df, [("repeat", 1.0, 4.0, 2), ("once", 0.0, 1.0, 0)])


def test_preparation_drops_zero_value_customers_and_reports_unparseable_dates(
    spark, output
):
    rows = [
        customer("ordered for nothing", spend=0.0),
        customer("idle", orders=0.0, spend=0.0),
        customer("unknown spend", spend=None, first="17.03.2020"),
    ]
    prepared_df = run_customer_preparation(
        create_df(spark, rows, CUSTOMERS_SCHEMA), output
    )
    assert_rows_equal(
        prepared_df.select("master_id", "first_order_date"),
        [("idle", at("2020-01-01")), ("unknown spend", None)],
    )
    report_df = spark.read.parquet(f"{output}/unreadable_dates")
    assert_rows_equal(report_df, [("unknown spend", "first_order_date", "17.03.2020")])
