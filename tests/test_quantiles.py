from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import values
from tests.comparing import assert_rows_equal
from tillworth.operators import joins, quantiles
from tillworth.operators.joins import attach_by_key
from tillworth.operators.quantiles import (
    exact_quantiles,
    grouped_quantiles,
    sliced_value_counts,
)
from tillworth.sources.tables import create_local_df

FRACTIONS = [0, 0.01, 0.25, 0.5, 0.7, 0.99, 1]


@pytest.fixture(scope="module")
def skewed_numbers():
    """Return a sample where a third of the values are identical and the rest are log-normally distributed."""
    return [*np.random.default_rng(1).lognormal(0, 3, 20_000).tolist(), *[1.0] * 10_000]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 2.5]),
        min_size=1,
        max_size=40,
    )
)
def test_exact_quantiles_match_numpy(spark, numbers):
    actual = exact_quantiles(values(spark, [*numbers, None, nan]), ["x"], FRACTIONS)[
        "x"
    ]
    assert actual == pytest.approx(np.quantile(numbers, FRACTIONS), abs=1e-5)


@pytest.mark.parametrize("max_bracket_size", [1, 50_000])
def test_bracket_narrowing_is_exact_with_many_ties(
    spark, skewed_numbers, max_bracket_size
):
    actual = exact_quantiles(
        values(spark, skewed_numbers), ["x"], FRACTIONS, max_bracket_size
    )["x"]
    assert actual == pytest.approx(np.quantile(skewed_numbers, FRACTIONS), rel=1e-12)


def test_inaccurate_sketch_does_not_affect_exact_quantiles(spark, monkeypatch):
    original_grid = quantiles._grid
    monkeypatch.setattr(
        quantiles,
        "_grid",
        lambda value: original_grid("50D" if value == "`x`" else value),
    )
    assert exact_quantiles(values(spark, range(101)), ["x"], [0.1, 0.5, 0.9])["x"] == [
        10,
        50,
        90,
    ]


def test_quantile_at_data_point_has_no_interpolation_error(spark):
    numbers = [0.1 * 3**power for power in range(11)]
    assert (
        exact_quantiles(values(spark, numbers), ["x"], [k / 10 for k in range(11)])["x"]
        == numbers
    )


def test_infinities_are_included_and_all_missing_column_returns_none(spark):
    df = create_local_df(
        spark, [(-inf, None), (1.0, nan), (inf, None)], "`a b` double, blank double"
    )
    assert exact_quantiles(df, df.columns, [0, 0.5, 1]) == {
        "a b": [-inf, 1, inf],
        "blank": None,
    }


def test_skewed_group_is_split_across_partitions_and_quantiles_stay_exact(
    spark, set_conf, skewed_numbers
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        "hot": skewed_numbers,
        "one": [7.0],
        None: [1.0, 2.0, 4.0],
        "tied": [3.0] * 5,
    }
    rows = [
        (group, number) for group, numbers in groups.items() for number in numbers
    ] + [("blank", None)]
    df = create_local_df(spark, rows, "group string, x double")

    assert (
        sliced_value_counts(df, ["group"], "x")
        .filter("group = 'hot'")
        .select("slice")
        .distinct()
        .count()
        > 4
    )
    actual = dict(grouped_quantiles(df, ["group"], "x", FRACTIONS).collect())
    assert actual == {
        group: pytest.approx(list(np.quantile(numbers, FRACTIONS)))
        for group, numbers in groups.items()
    }


def test_quantile_interpolates_across_partition_boundary(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = [float(2**power) for power in range(8)]
    df = values(spark, numbers).selectExpr("1 AS group", "x")
    actual = grouped_quantiles(df, ["group"], "x", FRACTIONS).first().quantiles
    assert actual == pytest.approx(np.quantile(numbers, FRACTIONS))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_group_stats_are_attached_with_broadcast_or_salted_join(
    spark, max_broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    rows = [*(("hot", number) for number in range(300)), (None, 0), ("unknown", 0)]
    stats_df = create_local_df(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, figure int"
    )
    joined_df = attach_by_key(
        create_local_df(spark, rows, "key string, n int"),
        stats_df,
        ["key"],
        "left",
        max_broadcast_bytes,
    )
    assert_rows_equal(
        joined_df, [(key, n, {"hot": 1, None: 2}.get(key)) for key, n in rows]
    )
