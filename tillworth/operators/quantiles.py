"""Exact, linearly interpolated quantiles in bounded memory.

Spark's `percentile` collects every distinct value of a group in one task, and `percentile_approx`
does not interpolate. This module provides two exact alternatives:

* `exact_quantiles`, for a few columns, brackets each target rank with quantile sketches and then counts
  only the values inside the bracket.
* `grouped_quantiles`, for any number of groups of any size, ranks range-partitioned value counts and
  reads its input only once.
"""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tillworth.functions.numbers import sql_double
from tillworth.functions.text import sql_name
from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
MAX_BRACKET_SIZE = 50_000
SLICE_SIZE = 4_096

_GRID_STEPS = 1_000
_GRID_TEXT = " ".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))


class _Bracket(NamedTuple):
    """Lower and upper bounds on a column's value at a target rank, with the estimated count between them."""

    column: str
    low: float
    high: float
    size: float


# A zero-based rank and the bracket expected to contain it.
_Target = tuple[int, _Bracket]


def _ratio(fraction: float) -> Fraction:
    """Convert a float to a rational (0.7 to 7/10), so floating-point error cannot shift a quantile off a value."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**6)


def _as_double_sql(column: str) -> str:
    return f"nanvl(double({sql_name(column)}), NULL)"


def _grid(value: str) -> str:
    return f"percentile_approx({value}, cast(split('{_GRID_TEXT}', ' ') AS array<double>), {SKETCH_ACCURACY})"


def _find_bracket(
    column: str, grid: Sequence[float], count: int, rank: int
) -> _Bracket:
    """Find the grid points that bracket `rank` in a sketch of `count` values."""
    rank_error = 2 / SKETCH_ACCURACY
    low_idx = max(0, math.floor((rank / count - rank_error) * _GRID_STEPS))
    high_idx = min(
        _GRID_STEPS, math.ceil(((rank + 1) / count + rank_error) * _GRID_STEPS)
    )
    return _Bracket(
        column,
        grid[low_idx],
        grid[high_idx],
        count * ((high_idx - low_idx) / _GRID_STEPS + rank_error),
    )


def _distinct_brackets(targets: Iterable[_Target]) -> list[_Bracket]:
    return sorted({bracket for _, bracket in targets})


def _narrow_brackets(values: DataFrame, targets: Sequence[_Target]) -> list[_Target]:
    """Narrow each bracket by sketching only the values strictly inside it."""

    def build_sketch_sql(bracket: _Bracket) -> str:
        value = sql_name(bracket.column)
        low = sql_double(bracket.low)
        high = sql_double(bracket.high)
        inner_value = f"if({value} > {low} AND {value} < {high}, {value}, NULL)"
        return f"struct(count_if({value} <= {low}), count({inner_value}), {_grid(inner_value)})"

    def narrow_bracket(rank: int, bracket: _Bracket) -> _Bracket:
        count_le_low, count, grid = sketches[bracket]
        if rank < count_le_low:
            return bracket._replace(high=bracket.low, size=0)
        if rank >= count_le_low + count:
            return bracket._replace(low=bracket.high, size=0)
        return _find_bracket(bracket.column, grid, count, rank - count_le_low)

    brackets = _distinct_brackets(targets)
    sketches = dict(
        zip(
            brackets,
            values.selectExpr(*map(build_sketch_sql, brackets)).first(),
            strict=True,
        )
    )
    return [(rank, narrow_bracket(rank, bracket)) for rank, bracket in targets]


def _value_counts(
    values: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, tuple[np.ndarray, np.ndarray]]:
    """Return each bracket's sorted distinct values and their counts. A leading NaN represents all lower values."""
    columns = ", ".join(sql_name(bracket.column) for bracket in brackets)
    lower_bounds = ", ".join(sql_double(bracket.low) for bracket in brackets)
    upper_bounds = ", ".join(sql_double(bracket.high) for bracket in brackets)
    table = (
        values.selectExpr(f"posexplode(array({columns})) AS (bracket, value)")
        .filter(f"value <= array({upper_bounds})[bracket]")
        .groupBy(
            "bracket",
            expr(f"if(value < array({lower_bounds})[bracket], NULL, value) AS value"),
        )
        .count()
        .toArrow()
        .sort_by("value", null_placement="at_start")
    )
    bracket_ids, distinct, counts = (column.to_numpy() for column in table.columns)
    return {
        bracket: (distinct[bracket_ids == i], counts[bracket_ids == i])
        for i, bracket in enumerate(brackets)
    }


def _values_at_ranks(
    values: DataFrame, targets: Sequence[_Target], max_size: int
) -> dict[tuple[str, int], float]:
    """Find the value at each rank. Exact counts verify every result, so sketch error only costs extra passes."""
    rank_values = {}
    while targets:
        while any(
            bracket.size > max_size and bracket.low < bracket.high
            for _, bracket in targets
        ):
            targets = _narrow_brackets(values, targets)
        bracket_counts = _value_counts(values, _distinct_brackets(targets))
        unresolved = []
        for rank, bracket in targets:
            distinct, counts = bracket_counts[bracket]
            index = np.searchsorted(counts.cumsum(), rank, side="right")
            if index == len(distinct):
                unresolved.append(
                    (rank, _Bracket(bracket.column, bracket.high, math.inf, math.inf))
                )
            elif math.isnan(distinct[index]):
                unresolved.append(
                    (rank, _Bracket(bracket.column, -math.inf, bracket.low, math.inf))
                )
            else:
                rank_values[bracket.column, rank] = float(distinct[index])
        targets = unresolved
    return rank_values


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_bracket_size: int = MAX_BRACKET_SIZE,
) -> dict[str, list[float] | None]:
    """Compute the quantiles of each column, ignoring null and NaN. A column with no values maps to None.

    Each sketch narrows the bracket around a target rank about 450-fold, until it holds at most
    `max_bracket_size` distinct values; a final pass counts those. This takes two passes for up to 20
    million rows and three for 10 billion. `df` must return the same rows on every pass, so materialize it
    unless it is a plain scan.
    """
    ratios = [_ratio(probability) for probability in probabilities]
    values = df.selectExpr(
        *(f"{_as_double_sql(column)} AS {sql_name(column)}" for column in columns)
    )
    names = map(sql_name, columns)
    sketches = values.selectExpr(
        *(f"struct(count({name}), {_grid(name)}) AS {name}" for name in names)
    ).first()

    positions, targets = {}, []
    for column, (count, grid) in zip(columns, sketches, strict=True):
        positions[column] = [(count - 1) * ratio for ratio in ratios] if count else []
        ranks = {
            round_fn(position)
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        }
        targets += [(rank, _find_bracket(column, grid, count, rank)) for rank in ranks]
    rank_values = _values_at_ranks(values, targets, max_bracket_size)

    def interpolate(column: str, position: Fraction) -> float:
        low = rank_values[column, math.floor(position)]
        high = rank_values[column, math.ceil(position)]
        return low if low == high else low + (high - low) * float(position % 1)

    return {
        column: [interpolate(column, position) for position in positions[column]]
        or None
        for column in columns
    }


def sliced_value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each group's distinct `value`s as `weight`, in ordered `slice`s of at most `SLICE_SIZE` rows.

    Aggregating first collapses a hot value to one row, and range partitioning then splits a skewed group.
    Materializing pins the slice IDs, which a recomputation could assign differently.
    """
    values = df.select(*keys, expr(_as_double_sql(column)).alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    sorted_counts = counts.repartitionByRange(*keys, "value").sortWithinPartitions(
        *keys, "value"
    )
    return materialize(
        sorted_counts.withColumn(
            "slice", expr(f"monotonically_increasing_id() DIV {SLICE_SIZE}")
        )
    )


def _lower_rank_sql(ratio: Fraction) -> str:
    return f"((total - 1) * {ratio.numerator} DIV {ratio.denominator})"


def _interpolate_quantile(ratio: Fraction) -> Column:
    """Interpolate one quantile of a group from the cumulative count (`through`) of the values near it."""
    low = f"min(if(through > {_lower_rank_sql(ratio)}, value, NULL))"
    high = f"min(if(through > {_lower_rank_sql(ratio)} + 1, value, NULL))"
    fraction = f"((max(total) - 1) * {ratio.numerator} % {ratio.denominator} / {ratio.denominator})"
    return expr(
        f"if({fraction} = 0 OR {low} = {high}, {low}, {low} + ({high} - {low}) * {fraction})"
    )


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute a `quantiles` array for each group in the output of `sliced_value_counts`.

    Cumulative counts are computed across slices first, then only within the slices that contain a target rank.
    """
    ratios = [_ratio(probability) for probability in probabilities]
    group_window = Window.partitionBy(*keys)
    has_target_rank = " OR ".join(
        f"{_lower_rank_sql(ratio)} + 1 - before BETWEEN 0 AND size" for ratio in ratios
    )
    target_slices = (
        counts.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("slice")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .filter(has_target_rank)
    )
    running_count = F.sum("weight").over(
        Window.partitionBy(*keys, "slice").orderBy("value")
    )
    return (
        attach_by_key(counts, target_slices, [*keys, "slice"])
        .withColumn("through", col("before") + running_count)
        .groupBy(*keys)
        .agg(array(*map(_interpolate_quantile, ratios)).alias("quantiles"))
    )


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute a `quantiles` array for each group, ignoring null and NaN. Groups with no values are omitted."""
    return quantiles_from_counts(
        sliced_value_counts(df, keys, column), keys, probabilities
    )
