"""String helpers for labels, SQL identifiers and delimited lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_extract,
    split,
    transform,
    trim,
    when,
)


def first_matching_label(conditions: Mapping[str | int, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    case_expr = None
    for label, condition in conditions.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return case_expr


def parse_category_list(text: Column) -> Column:
    """Parse a string such as `[SHOES, HOME WEAR]` into an array of distinct, trimmed entries.

    Returns an empty array if either bracket is missing.
    """
    contents = regexp_extract(text, r"(?s)\A\[(.*)\]\z", 1)
    entries = transform(split(contents, ","), lambda entry: trim(entry))
    return array_distinct(array_remove(entries, ""))


def sql_name(column: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"
