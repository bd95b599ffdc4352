"""Test reports on small inputs against expected results calculated by hand from each report's definition."""

from datetime import date
from math import log, sqrt

import pytest

from tests.building import FEATURE_SCHEMA, at, create_df, line, order
from tests.comparing import assert_rows_equal
from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.reports import historical, predicted, timeline, validation
from tillworth.sources.schemas import INVOICE_LINES_SCHEMA, ORDERS_SCHEMA
from tillworth.sources.tables import create_local_df

START = date(2021, 6, 1)
# Churn is effectively zero and alpha + age = 10 months, so a customer with x orders makes (1 + x) / 10 more per month.
# The expected order value is (10 + x * mean) / (x + 1).
MODELS = ValueModels(
    BetaGeo(r=1, alpha=23.45, a=1e-13, b=1), GammaGamma(p=1, q=2, v=10)
)


@pytest.fixture
def sold(spark):
    """Return a factory that builds an invoice lines DataFrame from (invoice, customer_id, price, day) tuples."""

    def create_lines_df(*rows):
        records = [
            line(invoice, customer_id, price=float(price), invoice_date=at(day))
            for invoice, customer_id, price, day in rows
        ]
        return create_df(spark, records, INVOICE_LINES_SCHEMA)

    return create_lines_df


@pytest.fixture
def buyers(spark):
    """Return four customers with an expected order value of 10 and monthly order rates of 0.2, 0.3, 0.4 and 1."""
    first_order_dates = ["2019-05-01", "2019-12-31", "2020-01-01", "2020-06-01"]
    rows = list(zip("abcd", (1, 2, 3, 9), "DDAA", first_order_dates, strict=True))
    customers_df = create_local_df(
        spark,
        rows,
        "customer_id string, frequency long, cltv_segment string, first_order_date string",
    )
    constant_exprs = [
        "20D AS recency_cltv_week",
        "20D AS t_weekly",
        "10D AS monetary_cltv_avg",
        "'ios' AS order_channel",
    ]
    return customers_df.selectExpr(
        "*", *constant_exprs, "double(10 - frequency) AS cltv"
    )


def test_yearly_segment_migration(sold):
    first_year = [
        (str(customer_id), customer_id, customer_id, "2010-11-30")
        for customer_id in (1, 2, 3, 4)
    ]
    second_year = [("5", 1, 40, "2010-12-01"), ("6", 2, 20, "2011-01-01")]
    second_year += [("7", 4, 10, "2011-01-01"), ("8", 5, 30, "2011-11-30")]
    assert_rows_equal(
        timeline.yearly_segment_migration(
            sold(*first_year, *second_year, ("9", 3, 99, "2011-12-01")),
            date(2009, 12, 1),
        ),
        [
            ("D", "A", 1, 1.0, 40.0),
            ("C", "C", 1, 2.0, 20.0),
            ("B", "none", 1, 3.0, 0.0),
            ("A", "D", 1, 4.0, 10.0),
            ("none", "B", 1, 0.0, 30.0),
        ],
    )


def test_cohort_value_curves(sold):
    january_rows = [("1", 1, 10, "2010-01-31"), ("2", 2, 30, "2010-01-01")]
    lines_df = sold(
        *january_rows, ("3", 1, 20, "2010-03-01"), ("4", 3, 5, "2010-03-09")
    )
    assert_rows_equal(
        timeline.cohort_value_curves(lines_df),
        [
            (date(2010, 1, 1), 0, 2, 2, 1.0, 40.0, 2.0),
            (date(2010, 1, 1), 2, 2, 1, 0.5, 20.0, 3.0),
            (date(2010, 3, 1), 0, 1, 1, 1.0, 5.0, 0.5),
        ],
    )


def test_segment_history(spark):
    rows = [
        (date(2010, month, 1), 1, segment)
        for month, segment in enumerate([None, "A", "A", "B", "A"], start=1)
    ]
    assert_rows_equal(
        timeline.segment_history(
            create_local_df(
                spark, rows, "snapshot_month date, customer_id long, segment string"
            )
        ),
        [
            (1, date(2010, 1, 1), date(2010, 2, 1), None, 1),
            (1, date(2010, 2, 1), date(2010, 4, 1), "A", 2),
            (1, date(2010, 4, 1), date(2010, 5, 1), "B", 1),
            (1, date(2010, 5, 1), None, "A", 1),
        ],
    )


def test_segment_top_products(spark):
    purchases = [(1, "tea", 1), (2, "tea", 1), (2, "mug", 1), (3, "tea", 3)]
    purchases += [(4, "tea", 2), (4, "mug", 2), (5, "pot", 9)]
    lines_df = create_df(
        spark,
        [
            line("1", customer_id, units, stock_code=code)
            for customer_id, code, units in purchases
        ],
        INVOICE_LINES_SCHEMA,
    )
    assert_rows_equal(
        historical.segment_top_products(lines_df, k=1),
        [
            ("D", 1, "tea", 10.0, 2, 2),
            ("C", 1, "tea", 15.0, 3, 1),
            ("B", 1, "mug", 10.0, 2, 1),
            ("A", 1, "pot", 45.0, 9, 1),
        ],
    )


def test_decile_concentration(spark):
    cltv_df = spark.range(1, 12).selectExpr(
        "double(id) AS total_price", "double(id * id) AS cltv"
    )
    upper_deciles = [
        (n - 1, 1, float(n * n), float(n * n), n / 66, n * n / 506)
        for n in range(3, 12)
    ]
    assert_rows_equal(
        historical.decile_concentration(cltv_df),
        [(1, 2, 1.0, 4.0, 3 / 66, 5 / 506), *upper_deciles],
    )


def test_cltv_net_of_returns(spark):
    rows = [
        line("1", 1, 6),
        line("2", 1, 2),
        line("C3", 1, -4),
        line("4", 2, 1),
        line("C5", 2, 3),
        line("C6", 3, -1),
    ]
    assert_rows_equal(
        historical.cltv_net_of_returns(create_df(spark, rows, INVOICE_LINES_SCHEMA)),
        [(1, 40.0, 20.0, 20.0, 40.0, "A"), (2, 5.0, 15.0, 0.0, 0.0, "D")],
    )


def test_cltv_of_capped_lines(spark):
    # The 1st and 99th percentiles of quantity are 1 and 3, so the upper limit is 6; for price, both are 5.
    rows = [
        *[line("1", 1, 1)] * 150,
        *[line("2", 1, 3)] * 150,
        line("3", 2, 1000),
        line("3", 2, 1, price=-80.0),
    ]
    assert_rows_equal(
        historical.cltv_of_capped_lines(create_df(spark, rows, INVOICE_LINES_SCHEMA)),
        [(1, 0, 2, 3000.0, 900_000.0, "A"), (2, 2, 1, 35.0, 122.5, "D")],
    )


def test_cltv_scenarios(buyers):
    scenarios_df = predicted.cltv_scenarios(
        buyers, MODELS, horizons=(1, 2), discount_percents=(0, 100), baseline=(1, 0)
    )
    assert_rows_equal(
        scenarios_df,
        [
            (1, 0, 19.0, 2.75, 3.5, 5.5, 0),
            (2, 0, 38.0, 5.5, 7.0, 11.0, 0),
            (1, 100, 9.5, 1.375, 1.75, 2.75, 0),
            (2, 100, 14.25, 2.0625, 2.625, 4.125, 0),
        ],
    )


def test_monthly_revenue_forecast(buyers):
    assert_rows_equal(
        predicted.monthly_revenue_forecast(buyers, MODELS, months=2, discount_rate=1.0),
        [
            ("D", 1, 0.5, 5.0, 2.5),
            ("D", 2, 0.5, 5.0, 1.25),
            ("A", 1, 1.4, 14.0, 7.0),
            ("A", 2, 1.4, 14.0, 3.5),
        ],
    )


def test_acquisition_cohorts(buyers):
    annuity_factor = (1 - 1.01**-6) / 0.01
    assert_rows_equal(
        predicted.acquisition_cohorts(buyers, MODELS),
        [
            (2019, "ios", 2, 5 * annuity_factor, 2.5 * annuity_factor, 2.0, 15.0),
            (2020, "ios", 2, 14 * annuity_factor, 7 * annuity_factor, 2.0, 60.0),
        ],
    )


def test_category_demand(spark, buyers):
    multi_category_order = order(
        1, "a", amount=30.0, categories=["TOYS", "TOYS", "HOME"]
    )
    rows = [
        multi_category_order,
        multi_category_order,
        order(2, "b", categories=["TOYS"]),
        order(3, "d", categories=[]),
        order(4, "unscored"),
    ]
    assert_rows_equal(
        predicted.category_demand(buyers, create_df(spark, rows, ORDERS_SCHEMA)),
        [("D", "TOYS", 2, 2, 30.0), ("D", "HOME", 1, 1, 10.0), ("A", None, 1, 1, 10.0)],
    )


@pytest.fixture
def later_orders(spark):
    """Return orders whose holdout value, discounted by half each month, is 6 for customer a and 2 for customer d."""
    rows = [("a", "2021-06-01", 8), ("a", "2021-07-02", 8), ("d", "2021-06-30", 4)]
    rows += [("b", "2021-05-31", 9), ("c", "2022-01-01", 9)]
    return create_df(
        spark,
        [
            order(i, customer_id, day, float(amount))
            for i, (customer_id, day, amount) in enumerate(rows)
        ],
        ORDERS_SCHEMA,
    )


def test_holdout_value_by_segment(buyers, later_orders):
    assert_rows_equal(
        validation.holdout_value_by_segment(
            buyers, later_orders, START, discount_rate=1.0
        ),
        [("D", 2, 1, 17.0, 6.0, 5.5), ("A", 2, 1, 8.0, 2.0, 4.0)],
    )


def test_holdout_gains(buyers, later_orders):
    by_predicted_value = [
        (10, 1, 6.0, 0.75),
        (7, 1, 0.0, 0.75),
        (4, 1, 0.0, 0.75),
        (1, 1, 2.0, 1.0),
    ]
    by_past_spend = [
        (10, 1, 2.0, 0.25),
        (7, 1, 0.0, 0.25),
        (4, 1, 0.0, 0.25),
        (1, 1, 6.0, 1.0),
    ]
    assert_rows_equal(
        validation.compute_holdout_gains(
            buyers, later_orders, START, discount_rate=1.0
        ),
        [
            *(("predicted_value", *row) for row in by_predicted_value),
            *(("past_spend", *row) for row in by_past_spend),
        ],
    )


def test_purchase_regularity(sold):
    purchase_days = {1: (1, 1, 8, 15), 2: (1, 2, 5), 3: (1, 9), 4: (1, 3, 5, 7)}
    lines_df = sold(
        *(
            ("1", customer_id, 5, f"2010-01-{day:02d}")
            for customer_id, days in purchase_days.items()
            for day in days
        )
    )
    assert_rows_equal(
        validation.compute_purchase_regularity(lines_df),
        [(3, 2, 4.5, sqrt(2) / 4), (4, 1, 2.0, 0.0)],
    )


def test_feature_drift(spark):
    def create_features_df(low_count, high_count):
        return create_local_df(
            spark,
            [(2.0, 1.0, 9.0, 5.0)] * low_count + [(7.0, 1.0, 9.0, 5.0)] * high_count,
            FEATURE_SCHEMA,
        )

    stable_features = [
        (name, 0.0) for name in ("recency_cltv_week", "t_weekly", "monetary_cltv_avg")
    ]
    # With additive smoothing of 0.5 per bin, the proportions shift from 0.5 each to 0.3 and 0.7.
    assert_rows_equal(
        validation.feature_drift(create_features_df(2, 2), create_features_df(1, 3)),
        [("frequency", 0.2 * log(7 / 3)), *stable_features],
    )
