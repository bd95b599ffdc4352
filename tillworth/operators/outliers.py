"""Compute percentile-based outlier limits and cap values at those limits."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from tillworth.functions.numbers import finite_or_null, is_finite
from tillworth.operators.profiling import approx_profile, explode_column_stats
from tillworth.operators.quantiles import exact_quantiles
from tillworth.sources.tables import create_local_df

# The outlier limits lie beyond these percentiles by RANGE_MULTIPLIER times the range between them.
OUTER_PERCENTILES = (0.01, 0.99)
RANGE_MULTIPLIER = 1.5


class Limits(NamedTuple):
    """A column's outer percentiles and outlier limits; all None if it has no values."""

    p01: float | None = None
    p99: float | None = None
    low_limit: float | None = None
    up_limit: float | None = None

    @classmethod
    def around(
        cls, percentiles: Sequence[float] | None, multiplier: float = RANGE_MULTIPLIER
    ) -> "Limits":
        """Build limits from percentiles. The upper limit is rounded half to even to keep capped counts integral."""
        if percentiles is None:
            return cls()
        low, high = percentiles
        return cls(
            low,
            high,
            low - multiplier * round(high - low, 0),
            round(high + multiplier * (high - low), 0),
        )


def compute_outlier_limits(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float] = OUTER_PERCENTILES,
    multiplier: float = RANGE_MULTIPLIER,
) -> dict[str, Limits]:
    """Compute the exact outlier limits of each column from its finite values."""
    finite_values = df.select(
        *(finite_or_null(col(name)).alias(name) for name in columns)
    )
    quantiles = exact_quantiles(finite_values, columns, percentiles)
    return {name: Limits.around(quantiles[name], multiplier) for name in columns}


def cap_value(value: Column, limits: Limits, lower: bool = False) -> Column:
    """Clip a value to the upper limit, applying the lower limit first if `lower`. Non-finite values become null."""
    lower_bounded = greatest(value, lit(limits.low_limit)) if lower else value
    return when(is_finite(value), least(lower_bounded, lit(limits.up_limit)))


def cap_outliers(
    df: DataFrame, limits: Mapping[str, Limits], lower: bool = False
) -> DataFrame:
    """Cap each column listed in `limits`. No rows are dropped."""
    return df.withColumns(
        {name: cap_value(col(name), limit, lower) for name, limit in limits.items()}
    )


def outlier_thresholds(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Return one row per column, with its limits and the number of values beyond each."""

    def build_stats(value: Column, limit: Limits) -> list[Column]:
        return [
            *(
                lit(threshold).cast("double").alias(name)
                for name, threshold in limit._asdict().items()
            ),
            count_if(value < lit(limit.low_limit)).alias("rows_below"),
            count_if(value > lit(limit.up_limit)).alias("rows_above"),
        ]

    column_stats = {
        name: build_stats(finite_or_null(col(name)), limit)
        for name, limit in limits.items()
    }
    return df.select(explode_column_stats(column_stats))


def approx_outlier_thresholds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with limits from approximate percentiles computed in a single pass."""
    rows = [
        (
            row.column_name,
            row.value_count,
            *Limits.around((row.p01, row.p99) if row.value_count else None),
        )
        for row in approx_profile(df, columns, OUTER_PERCENTILES).collect()
    ]
    limit_fields = ", ".join(f"{name} double" for name in Limits._fields)
    return create_local_df(
        df.sparkSession, rows, f"column_name string, value_count long, {limit_fields}"
    )
