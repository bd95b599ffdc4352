"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Sequence


def with_segment_sql(
    source_sql: str, column: str, out: str = "segment", within: str = ""
) -> str:
    """Add the quartile segment of `column` to `source_sql`. With `within`, groups with duplicate bin edges get nulls."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    has_duplicate_edges = "len(list_distinct(edges)) < 5" if within else "false"
    return f"""
SELECT * EXCLUDE (edges),
    CASE WHEN {column} IS NULL OR {has_duplicate_edges} THEN NULL
        WHEN {column} <= edges[2] THEN 'D' WHEN {column} <= edges[3] THEN 'C'
        WHEN {column} <= edges[4] THEN 'B' ELSE 'A' END AS {out}
FROM (SELECT *, quantile_cont({column}, [0, 0.25, 0.5, 0.75, 1]) OVER ({partition_clause}) AS edges FROM ({source_sql}))"""


def with_decile_sql(source_sql: str, column: str, within: str = "") -> str:
    """Add the `decile` of `column` to `source_sql`, defined as one plus the number of cut points below the value."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"""
SELECT *, 1 + len(list_filter(range(1, 10), lambda k: (n - 1) * k < 10 * lower_values))::INT AS decile
FROM (SELECT *, rank() OVER ({partition_clause} ORDER BY {column}) - 1 AS lower_values, count(*) OVER ({partition_clause}) AS n
      FROM ({source_sql}))"""


def segment_statistics_sql(
    source_sql: str,
    segment_column: str,
    metrics: Sequence[str],
    integer_metrics: Sequence[str],
) -> str:
    """Build a query for each metric's count, mean and sum in all four segments; `integer_metrics` have BIGINT sums."""
    aggregations = ", ".join(
        f"count({name}) AS {name}_count, avg({name}) AS {name}_mean, "
        f"coalesce(sum({name}), 0)::{'BIGINT' if name in integer_metrics else 'DOUBLE'} AS {name}_sum"
        for name in metrics
    )
    return f"""
SELECT {segment_column}, {aggregations}
FROM (VALUES ('A'), ('B'), ('C'), ('D')) AS labels({segment_column}) LEFT JOIN ({source_sql}) USING ({segment_column})
GROUP BY {segment_column}"""


def describe_sql(source_sql: str, columns: Sequence[str]) -> str:
    """Build a query with one row of summary statistics per column, using finite values only."""
    return " UNION ALL ".join(
        f"""
SELECT '{name}' AS column_name, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM ({source_sql})) WHERE isfinite(x)"""
        for name in columns
    )


def outlier_limits_sql(source_sql: str, column: str) -> str:
    """Build a single-row query for the 1st and 99th percentiles and outlier limits of `column`."""
    return f"""
SELECT p01, p99, p01 - 1.5 * round_even(p99 - p01, 0) AS low_limit,
    round_even(p99 + 1.5 * (p99 - p01), 0) AS up_limit
FROM (SELECT quantile_cont({column}::DOUBLE, 0.01) AS p01, quantile_cont({column}::DOUBLE, 0.99) AS p99
      FROM ({source_sql}) WHERE isfinite({column}))"""


def cap_upper_sql(source_sql: str, column: str) -> str:
    """Build an expression that caps `column` at its upper outlier limit in `source_sql`; non-finite values become null."""
    upper_limit = f"(SELECT up_limit FROM ({outlier_limits_sql(source_sql, column)}))"
    return f"CASE WHEN isfinite({column}) THEN least({column}, {upper_limit}) END"


def weeks(start: str, end: str) -> str:
    """Build an expression for the weeks between two timestamps, counting only whole days."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6) / 7"


def parse_timestamp_sql(column: str) -> str:
    """Build an expression that parses a date string with an optional time component."""
    pattern = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    has_valid_format = (
        f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({column} AS TIMESTAMP) END"
