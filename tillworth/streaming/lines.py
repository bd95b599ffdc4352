"""Streaming jobs for invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillworth.functions.numbers import round_money
from tillworth.operators.historical import PROFIT_RATE, compute_customer_cltv
from tillworth.operators.lines import (
    DROP_REASONS,
    clean_lines,
    get_dropped_lines,
    with_drop_reason,
)
from tillworth.plans.stores import InvoiceTotalsStore, prepare_lines_for_totals
from tillworth.runtime import run_concurrently
from tillworth.sources.batches import BatchLog, KeyedTable
from tillworth.streaming.runner import run_stream


def _aggregate_daily_quality(lines_df: DataFrame) -> DataFrame:
    return (
        with_drop_reason(lines_df)
        .groupBy(expr("date(loaded_at) AS load_date"))
        .agg(
            *(
                expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in DROP_REASONS
            ),
            expr("count_if(reason IS NULL) AS kept"),
            expr("sum(if(reason IS NULL, quantity * price, 0)) AS kept_value"),
        )
    )


def stream_line_cleaning(
    line_stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Clean invoice lines as they arrive.

    Appends to `clean_lines` and `quarantine`, and returns the daily data quality metrics in `quality_ledger`.
    """
    spark = line_stream.sparkSession
    clean_log = BatchLog(
        spark, f"{output}/clean_lines", clean_lines(line_stream).schema
    )
    quarantine_log = BatchLog(
        spark, f"{output}/quarantine", get_dropped_lines(line_stream).schema
    )
    quality_table = KeyedTable(
        spark,
        f"{output}/quality_ledger",
        _aggregate_daily_quality(line_stream).schema,
        ["load_date"],
        tiny=True,
    )

    def process_batch(batch_name: str, lines_df: DataFrame) -> None:
        # The batch is a plain Parquet scan with no computation to reuse, so re-read it instead of caching.
        run_concurrently(
            spark,
            lambda: clean_log.append(batch_name, clean_lines(lines_df)),
            lambda: quarantine_log.append(batch_name, get_dropped_lines(lines_df)),
            lambda: quality_table.add(batch_name, _aggregate_daily_quality(lines_df)),
        )

    run_stream(line_stream, output, process_batch, every)
    return quality_table.read().withColumn("kept_value", round_money(col("kept_value")))


def stream_historical(
    line_stream: DataFrame,
    output: str,
    profit_rate: float = PROFIT_RATE,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update `customer_totals` as invoice lines arrive.

    Returns the totals with CLTV and segment. Both depend on all customers, so they are computed
    at read time to avoid rewriting every customer in each batch.
    """
    store = InvoiceTotalsStore(line_stream.sparkSession, output)

    def process_batch(batch_name: str, lines_df: DataFrame) -> None:
        store.admit(batch_name, prepare_lines_for_totals(lines_df, load=lit(None)))
        store.catch_up()

    run_stream(line_stream, output, process_batch, every)
    totals_df = (
        store.read()
        .drop("load", "clean_lines")
        .withColumn("total_price", round_money(col("total_price")))
    )
    return compute_customer_cltv(totals_df, profit_rate).select(
        *totals_df.columns, "cltv", "segment"
    )
