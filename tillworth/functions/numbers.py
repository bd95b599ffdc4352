"""Helpers for non-finite values, monetary rounding and numeric literals."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DoubleType, FloatType, StructField

MONEY_DECIMALS = 4


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN or infinity."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_money(amount: Column) -> Column:
    """Round an amount to four decimals to remove floating-point error that depends on summation order."""
    return F.round(amount, MONEY_DECIMALS)


def sql_double(value: float) -> str:
    """Format a value as an exact SQL double literal. A bare `0.1` would be parsed as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
