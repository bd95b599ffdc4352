"""Profile the shape, missing values and distributions of any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from tillworth.functions.numbers import finite_or_null, is_floating
from tillworth.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    quantiles_from_counts,
    sliced_value_counts,
)
from tillworth.sources.tables import create_local_df


def explode_column_stats(column_stats: Mapping[str, Sequence[Column]]) -> Column:
    """Build a generator expression that emits one row per entry: `column_name`, then its aliased statistics."""
    structs = (
        struct(lit(name).alias("column_name"), *stats)
        for name, stats in column_stats.items()
    )
    return inline(array(*structs))


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into (`column_name`, `value`) rows. Non-finite values become null."""
    values = {
        name: [finite_or_null(col(name).cast("double")).alias("value")]
        for name in columns
    }
    return df.select(explode_column_stats(values))


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    return value.isNull() | value.isNaN() if is_floating(field) else value.isNull()


def _percentile_columns(probabilities: Sequence[float]) -> list[Column]:
    """Expand the `quantiles` array into columns named p01, p25 and so on."""
    return [
        col("quantiles")[index].alias(f"p{100 * p:02.0f}")
        for index, p in enumerate(probabilities)
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts = {
        field.name: [count_if(_is_missing(field)).alias("null_count")]
        for field in df.schema
    }
    return df.select(explode_column_stats(counts))


def schema_info(df: DataFrame) -> DataFrame:
    """Return each column's data type and count of non-missing values."""
    column_stats = {
        field.name: [
            lit(field.dataType.simpleString()).alias("data_type"),
            count_if(~_is_missing(field)).alias("non_null_count"),
        ]
        for field in df.schema
    }
    return df.select(explode_column_stats(column_stats))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    The table is scanned once to build value counts, from which every statistic is derived. By default all
    numeric columns are described.
    """
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    keys = ["column_name"]
    counts = sliced_value_counts(unpivot_numeric(df, columns), keys, "value")
    means = counts.groupBy(keys).agg(expr("sum(weight * value) / sum(weight) AS mean"))
    # These broadcasts are small: each has one row per described column.
    moments = (
        counts.join(broadcast(means), keys)
        .groupBy(*keys, "mean")
        .agg(
            F.sum("weight").alias("value_count"),
            expr(
                "sqrt(try_divide(sum(weight * pow(value - mean, 2)), sum(weight) - 1)) AS std"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        create_local_df(
            df.sparkSession, [(name,) for name in columns], "column_name string"
        )
        .join(broadcast(moments), keys, "left")
        .join(broadcast(quantiles_from_counts(counts, keys, QUARTILES)), keys, "left")
        .fillna({"value_count": 0})
        .select(
            *keys,
            "value_count",
            "mean",
            "std",
            "min_value",
            *_percentile_columns(QUARTILES),
            "max_value",
        )
    )


def approx_profile(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles (0.01% rank error), in a single pass."""

    def build_stats(value: Column) -> list[Column]:
        return [
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            percentile_approx(value, probabilities, SKETCH_ACCURACY).alias("quantiles"),
            F.max(value).alias("max_value"),
        ]

    column_stats = {
        name: build_stats(finite_or_null(col(name).cast("double"))) for name in columns
    }
    return (
        df.groupBy(*group_by)
        .agg(explode_column_stats(column_stats))
        .select(
            *group_by,
            "column_name",
            "value_count",
            "min_value",
            *_percentile_columns(probabilities),
            "max_value",
        )
    )
