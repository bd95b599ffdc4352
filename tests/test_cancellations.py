"""Tests for cancellation matching against a unit-by-unit LIFO reference, and for the product reports built on it."""

import random
from collections import Counter, defaultdict
from datetime import date

from tests.building import at, create_df, line
from tests.comparing import assert_rows_equal
from tillworth.plans.historical import run_cancellation_matching
from tillworth.reports.products import first_basket_value, net_sales
from tillworth.sources.schemas import INVOICE_LINES_SCHEMA


def brute_force_cancellation_matches(rows):
    purchase_stacks = defaultdict(list)
    cancelled_units = Counter()
    for row in sorted(
        rows,
        key=lambda row: (row["invoice_date"], "C" in row["invoice"], row["invoice"]),
    ):
        match_key = (row["customer_id"], row["stock_code"], row["price"])
        invoice_key = (row["invoice"], row["invoice_date"])
        if "C" not in row["invoice"]:
            purchase_stacks[match_key] += [invoice_key] * row["quantity"]
            continue
        for _ in range(abs(row["quantity"])):
            cancelled_units[
                *match_key,
                *invoice_key,
                *(
                    purchase_stacks[match_key].pop()
                    if purchase_stacks[match_key]
                    else (None, None)
                ),
            ] += 1
    return [
        (*match, units, round(units * match[2], 4))
        for match, units in cancelled_units.items()
    ]


def test_matching_equals_lifo_reference_within_and_across_days(spark, output):
    rng = random.Random(9)
    rows = [
        line(
            rng.choice(["", "", "c", "C"]) + str(rng.randrange(12)),
            rng.choice([1, 1, rng.randrange(40)]),
            rng.randint(-3, 6),
            rng.choice([2.5, 2.5, -0.1]),
            invoice_date=at(
                f"2010-10-{rng.randint(10, 25)} {rng.choice(['00:00', '00:00:01', '23:59'])}"
            ),
        )
        for _ in range(1500)
    ]
    incomplete_rows = [line("C1", description=None), line("1", price=float("nan"))]
    assert_rows_equal(
        run_cancellation_matching(
            create_df(spark, rows + incomplete_rows, INVOICE_LINES_SCHEMA), output
        ),
        brute_force_cancellation_matches(rows),
    )
    assert run_cancellation_matching(
        create_df(spark, incomplete_rows, INVOICE_LINES_SCHEMA), output
    ).isEmpty()


def test_return_reduces_net_sales_in_purchase_month(spark):
    rows = [
        line("1", quantity=4, invoice_date=at("2010-01-05")),
        line("2", quantity=1, invoice_date=at("2010-02-05")),
        line("C3", quantity=-2, invoice_date=at("2010-03-05")),
        line("C4", customer_id=2, quantity=-3, invoice_date=at("2010-03-06")),
    ]
    assert_rows_equal(
        net_sales(create_df(spark, rows, INVOICE_LINES_SCHEMA)),
        [
            (date(2010, 1, 1), "S1", 4, 20.0, 1, 5.0, 0.0, 15.0, 0.25),
            (date(2010, 2, 1), "S1", 1, 5.0, 1, 5.0, 0.0, 0.0, 1.0),
            (date(2010, 3, 1), "S1", 0, 0.0, 0, 0.0, 15.0, 0.0, None),
        ],
    )


def test_first_basket_value_counts_only_following_year_for_fully_observed_customers(
    spark,
):
    purchases = [
        (1, "tea", "2010-01-01 09:00", 5.0),
        (1, "mug", "2010-01-01 18:00", 5.0),
        (1, "pot", "2011-01-01", 30.0),
        (2, "tea", "2010-01-01", 5.0),
        (2, "pot", "2011-01-02", 99.0),
        (3, "tea", "2010-01-03", 5.0),
    ]
    rows = [
        line("1", customer_id, price=price, stock_code=code, invoice_date=at(day))
        for customer_id, code, day, price in purchases
    ]
    result_df = first_basket_value(create_df(spark, rows, INVOICE_LINES_SCHEMA))
    assert_rows_equal(result_df, [("mug", 1, 1, 30.0, 2.0), ("tea", 2, 1, 15.0, 1.0)])
