"""Quantile-based segmentation.

Cut points are values, not ranks: ties share a segment, and a value equal to a cut point falls in the lower one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    percentile_approx,
    size,
    when,
)

from tillworth.functions.text import first_matching_label, sql_name
from tillworth.operators.joins import attach_by_key
from tillworth.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    exact_quantiles,
    grouped_quantiles,
)
from tillworth.sources.tables import create_local_df

# Segment labels, ordered from lowest to highest value.
SEGMENT_LABELS = ("D", "C", "B", "A")
NO_SEGMENT = "none"
DECILES = range(1, 11)

Labels = Sequence[str] | Sequence[int]


class DuplicateBinEdgesError(ValueError):
    """Raised when tied values produce duplicate bin edges."""


def _edge_fractions(labels: Labels) -> list[float]:
    return [index / len(labels) for index in range(len(labels) + 1)]


def segment_by_cuts(
    column: str,
    cut_points: Sequence[float | Column] | None,
    labels: Labels = SEGMENT_LABELS,
) -> Column:
    """Map a value to its label using ascending cut points; null if the value or the cut points are missing."""
    if cut_points is None:
        return lit(None).cast("string")
    value = col(column)
    upper_bounds = zip(labels, [*cut_points, float("inf")], strict=True)
    return first_matching_label(
        {label: value <= bound for label, bound in upper_bounds}
    )


def compute_segment_cuts(
    df: DataFrame,
    columns: Sequence[str],
    labels: Labels = SEGMENT_LABELS,
    strict: bool = True,
) -> Mapping[str, list[float] | None]:
    """Compute exact cut points that split each column into equal-frequency bins, one per label.

    If `strict`, raise `DuplicateBinEdgesError` when any two edges (minimum, cut points, maximum) are equal.
    """
    edges_by_column = exact_quantiles(df, columns, _edge_fractions(labels))
    for column, values in edges_by_column.items():
        if strict and values and len(set(values)) < len(values):
            raise DuplicateBinEdgesError(
                f"the segment edges of {column} coincide: {values}"
            )
    return {
        column: values and values[1:-1] for column, values in edges_by_column.items()
    }


def quantile_segment(
    df: DataFrame,
    column: str,
    labels: Labels = SEGMENT_LABELS,
    out: str = "segment",
    strict: bool = True,
) -> DataFrame:
    """Add a quantile segment column. `df` is read several times, so materialize it unless it is a plain scan."""
    cut_points = compute_segment_cuts(df, [column], labels, strict)[column]
    return df.withColumn(out, segment_by_cuts(column, cut_points, labels))


def with_deciles(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add deciles from 1 (lowest) to 10, given a mapping of output to input column. Ties share a decile."""
    cut_points = compute_segment_cuts(df, list(columns.values()), DECILES, strict=False)
    return df.withColumns(
        {
            out: segment_by_cuts(column, cut_points[column], DECILES)
            for out, column in columns.items()
        }
    )


def with_quantile_segment_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    labels: Labels = SEGMENT_LABELS,
    out: str = "segment",
) -> DataFrame:
    """Segment each group by its own quantiles. Groups with duplicate bin edges get null segments."""
    edges_df = grouped_quantiles(df, keys, column, _edge_fractions(labels))
    valid_edges_df = edges_df.filter(
        size(array_distinct("quantiles")) == len(labels) + 1
    )
    cut_points = [col("quantiles")[index] for index in range(1, len(labels))]
    segment = when(
        col("quantiles").isNotNull(), segment_by_cuts(column, cut_points, labels)
    )
    return (
        attach_by_key(df, valid_edges_df, keys, "left")
        .withColumn(out, segment)
        .drop("quantiles")
    )


def with_approx_quartile_segment(
    df: DataFrame, column: str, out: str = "segment"
) -> DataFrame:
    """Segment by approximate quartiles computed in a single pass, and add the cut points as columns."""
    cut_points = df.agg(percentile_approx(column, QUARTILES, SKETCH_ACCURACY)).first()[
        0
    ]
    cut_names = [f"cut_{100 * fraction:.0f}" for fraction in QUARTILES]
    cut_columns = {
        name: lit(cut_points and cut_points[index]).cast("double")
        for index, name in enumerate(cut_names)
    }
    return df.withColumns({**cut_columns, out: segment_by_cuts(column, cut_points)})


def segment_summary(
    df: DataFrame,
    metrics: Sequence[str],
    by: str = "segment",
    labels: Sequence[str] = SEGMENT_LABELS,
) -> DataFrame:
    """Return the count, mean and sum of each metric per segment, including empty segments."""
    labels_df = create_local_df(
        df.sparkSession, [(label,) for label in labels], f"{sql_name(by)} string"
    )
    padded_df = (
        df.select(by, *metrics)
        .dropna(subset=by)
        .unionByName(labels_df, allowMissingColumns=True)
    )
    agg_templates = {
        "count": "count({})",
        "mean": "avg({})",
        "sum": "coalesce(sum({}), 0)",
    }
    return padded_df.groupBy(by).agg(
        *(
            expr(template.format(sql_name(metric))).alias(f"{metric}_{name}")
            for metric in metrics
            for name, template in agg_templates.items()
        )
    )
