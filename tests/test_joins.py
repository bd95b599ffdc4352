"""Compare salted joins with unsalted joins on skewed join keys."""

import pytest

from tests.comparing import assert_rows_equal
from tillworth.operators.joins import (
    ROWS_PER_SALT,
    join_null_safe,
    salted_join,
    salt_hot_keys,
)
from tillworth.sources.tables import create_local_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 7 has half of the rows, null has a quarter, and all other keys are unique."""
    df = spark.range(100, 100 + 12 * ROWS_PER_SALT)
    return df.selectExpr(
        "id", "int(CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END) AS key"
    )


@pytest.fixture
def labels(spark):
    return create_local_df(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (101, "d"), (2**40, "e")],
        "key long, label string",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_different_key_types(
    skewed, labels, how
):
    assert_rows_equal(
        salted_join(skewed, labels, ["key"], how),
        join_null_safe(skewed, labels, ["key"], how),
    )


def test_keys_are_salted_and_replicated_in_proportion_to_row_count(skewed, labels):
    salted_df, replicated_df = salt_hot_keys(skewed, labels, ["key"])
    assert (
        salted_df.groupBy("key", "_salt")
        .count()
        .filter(f"count > {1.2 * ROWS_PER_SALT}")
        .isEmpty()
    )
    assert_rows_equal(
        replicated_df.groupBy("label").count(),
        [("a", 6), ("b", 6), ("c", 3), ("d", 1), ("e", 1)],
    )
