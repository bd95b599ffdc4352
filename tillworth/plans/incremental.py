"""Incremental jobs that update stored tables in batches and are safe to interrupt and rerun at any point.

Each job accepts either the full input or only the new data, and skips files it has already consumed.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    pmod,
    raise_error,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillworth.functions.dates import date_array, period_start
from tillworth.functions.numbers import round_money
from tillworth.operators.historical import METRICS, PROFIT_RATE, compute_customer_cltv
from tillworth.operators.joins import filter_by_batch_keys
from tillworth.operators.orders import add_orders, finalise_summaries, init_summaries
from tillworth.operators.versions import (
    to_baseline_updates,
    get_latest_updates,
    drop_deleted_customers,
)
from tillworth.plans.stores import (
    InvoiceTotalsStore,
    OrderStore,
    prepare_lines_for_totals,
    customer_table,
)
from tillworth.runtime import materialize, run_concurrently, staging_scope
from tillworth.sources import files
from tillworth.sources.batches import BatchLog, KeyedTable
from tillworth.sources.feeds import IncrementalSource, digest
from tillworth.sources.tables import (
    register_job_settings,
    publish_tables,
    require_columns,
)

# Consecutive loads are batched until they reach this size on disk, so small loads share the cost of a merge.
BYTES_PER_BATCH = 2**30
# Spark cannot split one map task's shuffle output for a single key, so each load is salted across this many keys.
SLICES_PER_LOAD = 32


@staging_scope()
def run_customer_upsert(
    customers: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored `customers` table.

    `customers` initializes the table on the first run. All pending updates form one batch, since their
    order does not matter. Deletes are kept as tombstones, so a late-arriving older update cannot restore
    a customer. Returns the non-deleted customers.
    """
    table = customer_table(customers.sparkSession, output)
    table.open_with(lambda: to_baseline_updates(customers))
    source = IncrementalSource(updates, f"{output}/consumed_files")
    if not source.fresh.isEmpty():
        batch_name = digest(source.fresh.select("update_id"))
        table.merge(
            batch_name,
            source.fresh,
            lambda existing_df: get_latest_updates(
                existing_df.unionByName(source.fresh)
            ),
        )
    source.mark_consumed()
    return drop_deleted_customers(table.read())


@staging_scope()
def run_order_merge(customers: DataFrame, orders: DataFrame, output: str) -> DataFrame:
    """Merge orders into the stored `customer_summaries` table, counting each order exactly once.

    `customers` initializes the table on the first run, and all pending orders form one batch. Rejected
    orders are written to `quarantine`. Returns the current summaries.
    """
    spark = customers.sparkSession
    initial_df = init_summaries(customers)
    table = KeyedTable(
        spark, f"{output}/customer_summaries", initial_df.schema, ["master_id"]
    )
    order_store = OrderStore(spark, output)
    source = IncrementalSource(orders, f"{output}/consumed_files")

    def ingest_new_orders() -> None:
        if not source.fresh.isEmpty():
            order_store.admit(digest(source.fresh.select("order_id")), source.fresh)
        source.mark_consumed()

    run_concurrently(
        spark, partial(table.open_with, lambda: initial_df), ingest_new_orders
    )
    merged_batches = set(table.names)
    for batch_name in order_store.counted.names:
        if batch_name not in merged_batches:
            batch_df = order_store.counted.batch(batch_name)
            table.merge(batch_name, batch_df, partial(add_orders, orders=batch_df))
    return finalise_summaries(table.read())


def _to_log_records(lines: DataFrame, period: str) -> DataFrame:
    """Project lines to log records: the columns needed for totals, the load time and a full-row hash."""
    load_date = coalesce(
        period_start(col("loaded_at"), period), raise_error("a line has no loaded_at")
    )
    return prepare_lines_for_totals(
        lines, load_date, col("loaded_at"), xxhash64(*lines.columns).alias("line")
    )


def _filter_unlogged_lines(
    source: IncrementalSource, log: BatchLog, period: str
) -> DataFrame:
    """Return new lines missing from the log. Occurrences beyond the logged count are kept as genuine repeats.

    Consumed files are reread only if new lines have exactly the same `loaded_at` as lines in those files.
    """
    new_df = _to_log_records(source.fresh, period)
    load_times_df = materialize(new_df.select("load", "loaded_at").distinct())
    # Safe to collect: there is at most one load per calendar period.
    load_dates = date_array(
        row.load for row in load_times_df.select("load").distinct().collect()
    )
    logged_df = filter_by_batch_keys(
        log.read().filter(array_contains(load_dates, col("load"))),
        load_times_df,
        ["loaded_at"],
    )
    (min_files_since,) = logged_df.agg(F.min("files_since")).first()
    if min_files_since is None:
        return new_df
    input_df = filter_by_batch_keys(
        _to_log_records(
            source.modified_since(min(min_files_since, source.fresh_since)), period
        ),
        load_times_df,
        ["loaded_at"],
    )
    return input_df.exceptAll(logged_df.select(input_df.columns))


def _rebalance_by_invoice(log_records: DataFrame) -> DataFrame:
    """Rebalance log records to Spark's advisory partition size, colocating each invoice's lines.

    A write partitioned by load sorts all rows in each task, and one compressed input split can hold many millions.
    """
    salted_df = log_records.withColumn(
        "slice", pmod(expr("nvl2(invoice, xxhash64(invoice), line)"), SLICES_PER_LOAD)
    )
    return salted_df.hint("rebalance", "load", "slice").drop("slice")


def _log_new_lines(lines: DataFrame, output: str, period: str) -> BatchLog:
    """Append lines not logged by an earlier run, partitioned by load, and return the log."""
    source = IncrementalSource(lines, f"{output}/consumed_files")
    metadata_columns = {"files_since": lit(source.fresh_since).cast("long")}
    schema = _to_log_records(lines, period).withColumns(metadata_columns).schema
    log = BatchLog(
        lines.sparkSession, f"{output}/received_lines", schema, bundle_by="load"
    )
    if not source.fresh.isEmpty():
        new_df = (
            _filter_unlogged_lines(source, log, period)
            if log.names
            else _to_log_records(lines, period)
        )
        log.append(
            f"run{len(log.names)}",
            _rebalance_by_invoice(new_df).withColumns(metadata_columns),
            partition_by="load",
        )
    source.mark_consumed()
    return log


def _list_loads(spark: SparkSession, path: str) -> list[str]:
    return [
        partition_dir.removeprefix("load=")
        for partition_dir in files.list_dirs(spark, path)
    ]


def _pending_batches(
    spark: SparkSession, log: BatchLog, ingested_batches: list[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield logged lines that are not yet ingested, oldest load first, in batches named `RUN_LASTLOAD`."""
    last_load_by_run = dict(name.split("_") for name in ingested_batches)
    for run, path in log.paths.items():
        pending_loads = [
            load
            for load in _list_loads(spark, path)
            if load > last_load_by_run.get(run, "")
        ]
        batch_loads = []
        batch_bytes = 0
        for load in pending_loads:
            batch_loads = [*batch_loads, load]
            batch_bytes = batch_bytes + files.size(spark, f"{path}/load={load}")
            if batch_bytes >= BYTES_PER_BATCH or load == pending_loads[-1]:
                yield f"{run}_{load}", log.batch(run).filter(
                    f"load BETWEEN DATE '{batch_loads[0]}' AND DATE '{load}'"
                )
                batch_loads, batch_bytes = [], 0


def _build_load_log(
    totals_df: DataFrame, loads_df: DataFrame, profit_rate: float
) -> DataFrame:
    """Compute the metrics as of each load. Total CLTV is profit rate * sum of squared spend / churned customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("load")
    cumulative_df = totals_df.withColumns(
        {
            "customers": lit(1),
            "lost": (F.sum("total_transaction").over(customer_window) == 1).cast("int"),
            "squares": round_money(F.sum("total_price").over(customer_window)) ** 2,
        }
    )
    state_columns = ("customers", "lost", "squares")
    deltas_df = cumulative_df.withColumns(
        {
            name: col(name) - lag(name, 1, 0).over(customer_window)
            for name in state_columns
        }
    )
    per_load_df = (
        deltas_df.unionByName(loads_df, allowMissingColumns=True)
        .groupBy("load")
        .agg(
            count("customer_id").alias("touched_customers"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("clean_lines", "total_transaction", *state_columns)
            ),
        )
    )
    customer_count, churned_count, squared_spend, invoice_count = (
        F.sum(name).over(Window.orderBy("load"))
        for name in (*state_columns, "total_transaction")
    )
    return per_load_df.select(
        "load",
        "clean_lines",
        "touched_customers",
        customer_count.alias("customers"),
        invoice_count.alias("invoices"),
        try_divide(churned_count, customer_count).alias("churn_rate"),
        try_divide(profit_rate * squared_spend, churned_count).alias("total_cltv"),
    )


@staging_scope()
def run_incremental_historical(
    lines: DataFrame,
    output: str,
    profit_rate: float = PROFIT_RATE,
    period: str = "quarter",
) -> DataFrame:
    """Merge new loads of invoice lines into stored totals, oldest first, and publish `historical_cltv`.

    A load is the set of lines whose `loaded_at` falls in one period. Previously applied lines are skipped;
    all others are counted, including late arrivals for old loads. Also publishes and returns `load_log`,
    which holds the metrics as of each load.
    """
    spark = lines.sparkSession
    require_columns(lines, ["loaded_at"], "the table of invoice lines")
    register_job_settings(spark, output, profit_rate=profit_rate, period=period)
    log = _log_new_lines(lines, output, period)
    store = InvoiceTotalsStore(spark, output)
    for batch_name, batch_df in _pending_batches(spark, log, store.admitted):
        # Aggregate this batch while the previous one is being merged.
        run_concurrently(
            spark, store.catch_up, partial(store.admit, batch_name, batch_df)
        )
    store.catch_up()

    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_transaction", "total_unit")
    ]
    totals_df = (
        store.read()
        .groupBy("customer_id")
        .agg(*sum_exprs, round_money(F.sum("total_price")).alias("total_price"))
    )
    load_dates = {
        date.fromisoformat(load)
        for path in log.paths.values()
        for load in _list_loads(spark, path)
    }
    loads_df = spark.range(1).select(explode(date_array(load_dates)).alias("load"))
    return publish_tables(
        output,
        load_log=_build_load_log(store.read(), loads_df, profit_rate).withColumnRenamed(
            "load", f"load_{period}"
        ),
        historical_cltv=compute_customer_cltv(totals_df, profit_rate).select(
            "customer_id", *METRICS, "segment"
        ),
    )
