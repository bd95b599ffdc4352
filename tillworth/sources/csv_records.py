"""Split large CSV files into records in parallel, with support for line breaks in quoted fields.

Spark splits a text file at line boundaries, but a task cannot know whether its first line starts inside a
quoted field. Each line, and then each split, is therefore evaluated for both possible start states.
Propagating the state across the file's few splits then resolves the actual start state of each.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    input_file_name,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
)
from pyspark.sql.window import WindowSpec

from tillworth.operators.joins import attach_by_key
from tillworth.runtime import materialize

BYTE_ORDER_MARK = r"\x{FEFF}"
# A quote is special only at the start of a field; an unclosed quoted field extends to the end of the
# file. All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'

# Column suffixes for the assumed start state: 0 is outside quotes and 1 is inside quotes.
_QUOTE_STATES = (0, 1)


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state `before` and `after` each row from its own `ends` states.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state is therefore
    the value of the last reset, inverted once for each toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flips_df = transitions_df.withColumn(
        "flips", count_if(expr("ends0 > ends1")).over(running_window)
    )
    anchor_df = flips_df.withColumn(
        "anchor",
        last(expr("if(ends0 = ends1, ends0 + flips, NULL)"), True).over(running_window),
    )
    after_df = anchor_df.withColumns(
        {
            f"after{state}": expr(f"(nvl(anchor, {state}) + flips) % 2")
            for state in _QUOTE_STATES
        }
    )
    states_df = after_df.withColumns(
        {
            f"before{state}": lag(f"after{state}", 1, state).over(window)
            for state in _QUOTE_STATES
        }
    )
    return states_df.drop("ends0", "ends1", "flips", "anchor")


def _compute_line_quote_states(text_df: DataFrame) -> DataFrame:
    """Return each line with its `before` and `after` quote states and its split's running record count, `begun`."""
    split_window = Window.partitionBy("address", "split").orderBy("order")
    lines_df = text_df.select(
        input_file_name().alias("address"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        col("value").alias("line"),
    )
    end_states = {
        f"ends{state}": concat(lit('"' * state), "line")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .cast("int")
        for state in _QUOTE_STATES
    }
    is_non_blank = ~col("line").isin("", "\r")
    record_counts = {
        f"begun{state}": count_if(is_non_blank & (col(f"before{state}") == 0)).over(
            split_window
        )
        for state in _QUOTE_STATES
    }
    return _propagate_quote_state(
        lines_df.withColumns(end_states), split_window
    ).withColumns(record_counts)


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return whether each split starts `inside` quotes and how many records start `earlier` in its file."""
    file_window = Window.partitionBy("address").orderBy("split")
    splits_df = lines_df.groupBy("address", "split").agg(
        *(
            max_by(f"after{state}", "order").alias(f"ends{state}")
            for state in _QUOTE_STATES
        ),
        *(F.max(f"begun{state}").alias(f"begun{state}") for state in _QUOTE_STATES),
    )
    record_count = expr("if(before0 = 1, begun1, begun0)")
    record_offset = F.sum(record_count).over(file_window) - record_count
    return _propagate_quote_state(splits_df, file_window).select(
        "address",
        "split",
        expr("before0 = 1 AS inside"),
        record_offset.alias("earlier"),
    )


def read_large_file_records(
    spark: SparkSession,
    path: str | list[str],
    threshold_bytes: int,
    glob_pattern: str = "*",
) -> DataFrame | None:
    """Read the records of the files larger than `threshold_bytes`, or return None if there are no such files.

    Each row has the file `address`, the 1-based record `number` and the `record` text. Blank lines between
    records, byte-order marks and record terminators are dropped.
    """
    text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=glob_pattern).filter(
        col("_metadata.file_size") > threshold_bytes
    )
    if text_df.isEmpty():
        return None
    line_states_df = materialize(_compute_line_quote_states(text_df))
    lines_df = attach_by_key(
        line_states_df,
        _resolve_split_start_states(line_states_df),
        ["address", "split"],
    ).selectExpr(
        "*",
        "earlier + if(inside, begun1, begun0) AS number",
        "if(inside, before1 + after1, before0 + after0) = 0 AS is_whole",
    )
    single_line_df = lines_df.filter(
        col("is_whole") & ~col("line").isin("", "\r")
    ).select("address", "number", "line")
    sorted_lines = sort_array(collect_list(struct("split", "order", "line")))["line"]
    multi_line_df = (
        lines_df.filter("NOT is_whole")
        .groupBy("address", "number")
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    return single_line_df.unionByName(multi_line_df).select(
        "address", "number", regexp_replace("line", r"\r\z", "").alias("record")
    )
