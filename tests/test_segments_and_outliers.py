from math import inf, nan

import pytest

from tests.building import values
from tests.comparing import assert_rows_equal
from tillworth.operators import profiling
from tillworth.operators.outliers import (
    Limits,
    approx_outlier_thresholds,
    cap_outliers,
    compute_outlier_limits,
    outlier_thresholds,
)
from tillworth.operators.ranking import top_k
from tillworth.operators.segments import (
    DuplicateBinEdgesError,
    quantile_segment,
    with_quantile_segment_by_group,
    segment_summary,
)
from tillworth.sources.tables import create_local_df


@pytest.mark.parametrize(
    ("count", "expected"), [(6, "DDCBAA"), (5, "DDCBA"), (2, "DA")]
)
def test_segments_use_interpolated_right_inclusive_bin_edges(spark, count, expected):
    numbers = [float(number) for number in range(1, count + 1)]
    assert_rows_equal(
        quantile_segment(values(spark, numbers), "x"),
        zip(numbers, expected, strict=True),
    )


def test_missing_values_have_no_segment(spark):
    segmented_df = quantile_segment(
        values(spark, [1.0, 2.0, None, nan]), "x", labels=["low", "high"]
    )
    assert_rows_equal(
        segmented_df, [(1.0, "low"), (2.0, "high"), (None, None), (nan, None)]
    )


def test_duplicate_bin_edges_raise_only_in_strict_mode(spark):
    tied_df = values(spark, [1.0, 1.0, 1.0, 1.0, 2.0])
    with pytest.raises(DuplicateBinEdgesError):
        quantile_segment(tied_df, "x")
    assert_rows_equal(
        quantile_segment(tied_df, "x", strict=False), [*[(1.0, "D")] * 4, (2.0, "A")]
    )


def test_duplicate_bin_edges_give_null_segments_only_in_affected_group(spark):
    df = create_local_df(
        spark,
        [("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", None)],
        "group string, x double",
    )
    expected = [("a", 1.0, "D"), ("a", 2.0, "A"), ("b", 5.0, None), ("c", None, None)]
    assert_rows_equal(with_quantile_segment_by_group(df, ["group"], "x"), expected)


def test_summary_includes_empty_segments(spark):
    summary_df = segment_summary(
        quantile_segment(values(spark, [1.0, 2.0, None]), "x"), ["x"]
    )
    assert_rows_equal(
        summary_df,
        [
            ("A", 1, 2.0, 2.0),
            ("B", 0, None, 0.0),
            ("C", 0, None, 0.0),
            ("D", 1, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([*range(1, 101), 1000], Limits(2, 100, -145, 247)),
        ([1, 1, *[4] * 98, 50], Limits(1, 4, -3.5, 8)),
    ],
)
def test_outlier_limits_use_p01_and_p99_with_half_even_rounding(
    spark, numbers, expected
):
    assert compute_outlier_limits(values(spark, numbers), ["x"]) == {"x": expected}


def test_cap_outliers_applies_only_upper_limit_by_default(spark):
    df = values(spark, [-9.0, 3.0, 50.0, None, nan, inf])
    limits = {"x": Limits(1, 4, -3.5, 8.0)}
    assert_rows_equal(
        cap_outliers(df, limits), [(-9.0,), (3.0,), (8.0,), *[(None,)] * 3]
    )
    assert_rows_equal(
        cap_outliers(df, limits, lower=True), [(-3.5,), (3.0,), (8.0,), *[(None,)] * 3]
    )


@pytest.mark.parametrize("numbers", [[], [None, nan, inf]])
def test_profiles_include_columns_without_finite_values(spark, numbers):
    df = values(spark, numbers)
    assert_rows_equal(profiling.describe_numeric(df), [("x", 0, *[None] * 7)])
    assert_rows_equal(
        outlier_thresholds(df, compute_outlier_limits(df, ["x"])),
        [("x", *[None] * 4, 0, 0)],
    )
    assert_rows_equal(approx_outlier_thresholds(df, ["x"]), [("x", 0, *[None] * 4)])
    assert_rows_equal(profiling.table_shape(df), [(len(numbers), 1)])


def test_stddev_is_numerically_stable_and_null_for_single_value(spark):
    assert profiling.describe_numeric(
        values(spark, [1e12, 1e12 + 1, 1e12 + 2])
    ).first().std == pytest.approx(1)
    assert profiling.describe_numeric(values(spark, [5.0])).first().std is None


def test_top_k_puts_nulls_last_and_breaks_ties_by_id(spark):
    df = create_local_df(
        spark, [(1, None), (3, 5.0), (2, 5.0), (4, 1.0)], "customer_id int, x double"
    )
    assert_rows_equal(
        top_k(df, "x", 9), [(1, 2, 5.0), (2, 3, 5.0), (3, 4, 1.0), (4, 1, None)]
    )
    assert_rows_equal(top_k(df, "x", 1), [(1, 2, 5.0)])


def test_grouped_top_k_with_large_k_is_correct_after_partial_ranking(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 AS side", "id AS customer_id", "id DIV 10 AS score"
    )
    top_ids = [
        sorted(range(side, 5000, 2), key=lambda key: (-(key // 10), key))[:1200]
        for side in (0, 1)
    ]
    expected = [
        (side, rank, key, key // 10)
        for side in (0, 1)
        for rank, key in enumerate(top_ids[side], start=1)
    ]
    assert_rows_equal(top_k(df, "score", 1200, within=["side"]), expected)
