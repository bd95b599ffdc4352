"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    xxhash64,
)


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def row_key(*extra_columns: Column) -> Column:
    """Build a null-safe key for joining results back to their rows. A content hash disambiguates duplicate ids."""
    return struct(doc_id(), xxhash64("text", *extra_columns).alias("content"))


def join_rows(rows: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join narrow results, at most one per `row` key, to the rows containing the text.

    Uses a shuffle hash join with `results` as the build side, so the text is never sorted or spilled and the
    plan does not depend on the data size.
    """
    return rows.join(results.hint("shuffle_hash"), "row", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into later filters or lambdas."""
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def indices(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.slice(
        sequence(lit(0), greatest(count, lit(0))), 1, greatest(count, lit(0))
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def stash_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Select the working columns, followed by the columns of `docs` renamed by position to avoid name collisions."""
    stashed_names = [f"_{index}" for index in range(len(docs.columns))]
    return docs.select(*working_columns.values(), "*").toDF(
        *working_columns, *stashed_names
    )


def stashed_column_name(docs: DataFrame, name: str) -> str:
    """Return the positional name that `stash_columns` assigns to a column of `docs`."""
    return f"_{[column_name.lower() for column_name in docs.columns].index(name)}"


def restore_columns(df: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Undo `stash_columns` and add the result columns, replacing any input column with the same name."""
    columns = [
        results.pop(name.lower(), col(f"_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]
    return df.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def restore_columns_with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore exactly the columns of `docs`, using the working `text` and recomputing `n_chars` if present."""
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(df, docs, text=col("text"), **length_columns)
