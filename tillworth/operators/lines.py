"""Clean invoice lines.

A line counts toward customer value if its invoice is not cancelled, its quantity is positive and it has
no missing values. Duplicate lines, blank strings and zero or negative prices are all kept.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from tillworth.functions.numbers import is_finite, is_floating
from tillworth.functions.text import first_matching_label

# An invoice number containing this letter at any position marks a cancellation.
CANCELLATION_MARKER = "C"
DROP_REASONS = ("cancelled", "bad_quantity", "incomplete")


def is_cancelled(column: str = "invoice", marker: str = CANCELLATION_MARKER) -> Column:
    """Return whether the invoice number contains the marker; false if it is null."""
    return coalesce(col(column).cast("string").contains(marker), lit(False))


def has_positive_quantity() -> Column:
    """Return whether the quantity is positive; false if it is null or NaN."""
    return expr("quantity IS NOT NULL AND quantity > 0 AND NOT isnan(quantity)")


def is_complete(df: DataFrame) -> Column:
    """Return whether a row of `df` has no null, NaN or infinite values. The result is never null."""
    not_null_checks = [isnotnull(name) for name in df.columns]
    finite_checks = [
        is_finite(col(field.name)) for field in df.schema if is_floating(field)
    ]
    return reduce(operator.and_, not_null_checks + finite_checks)


def drop_conditions(lines: DataFrame) -> dict[str, Column]:
    """Map each drop reason to its condition, in priority order."""
    conditions = (is_cancelled(), ~has_positive_quantity(), ~is_complete(lines))
    return dict(zip(DROP_REASONS, conditions, strict=True))


def drop_cancelled(
    lines: DataFrame, column: str = "invoice", marker: str = CANCELLATION_MARKER
) -> DataFrame:
    """Drop the lines of cancelled invoices."""
    return lines.filter(~is_cancelled(column, marker))


def keep_positive_quantity(lines: DataFrame) -> DataFrame:
    """Keep the lines with a positive quantity."""
    return lines.filter(has_positive_quantity())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop the rows with a missing value in any column, including columns not used downstream."""
    return df.filter(is_complete(df))


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add `total_price`, the quantity times the unit price."""
    return lines.withColumn("total_price", expr("quantity * price"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Filter to the lines that count toward customer value and add their line totals."""
    return with_line_total(
        drop_incomplete(keep_positive_quantity(drop_cancelled(lines)))
    )


def with_drop_reason(lines: DataFrame) -> DataFrame:
    """Add `reason`: the first check that the line fails, or null for a valid line."""
    return lines.withColumn("reason", first_matching_label(drop_conditions(lines)))


def get_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `clean_lines` drops, each with its drop reason."""
    return with_drop_reason(lines).filter("reason IS NOT NULL")
