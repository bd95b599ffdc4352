"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from tillworth.operators.orders import clean_orders
from tillworth.queries import historical, inputs, predicted


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_customer_totals_pushes_down_filter_and_shuffles_by_invoice_then_customer(
    spark, small_tables, plan_of
):
    plan = plan_of(historical.customer_totals(spark, small_tables))
    assert "GreaterThan(quantity,0)" in plan
    assert re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    ) == [
        "customer_id, invoice",
        "customer_id",
    ]


def test_clean_orders_pushes_down_null_filters(spark, small_tables, plan_of):
    plan = plan_of(clean_orders(inputs.orders(spark, small_tables)))
    assert all(
        f"IsNotNull({name})" in plan for name in ("master_id", "order_time", "amount")
    )
    assert "categories" not in plan


def test_scoring_is_single_stage_without_udfs_and_prunes_columns(
    spark, small_tables, plan_of
):
    plan = plan_of(predicted.discounted_cltv(spark, small_tables))
    assert set(extract_plan_operators(plan)) == {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }
    assert not re.search("order_channel|categories|last_order_date_o", plan)


def test_scoring_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, plan_of
):
    code = plan_of(predicted.discounted_cltv(spark, small_tables), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    ("query", "cut"),
    [
        (predicted.top_expected_purchases, "WindowGroupLimit"),
        (predicted.top_predicted_cltv, "TakeOrderedAndProject"),
    ],
)
def test_top_k_limit_is_applied_before_any_shuffle_or_window(
    spark, small_tables, plan_of, query, cut
):
    operators = extract_plan_operators(plan_of(query(spark, small_tables)))
    assert not {"Exchange", "Window"} & set(operators[: operators.index(cut)])
