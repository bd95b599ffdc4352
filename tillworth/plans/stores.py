"""State stores shared by the incremental and streaming jobs.

Each store first appends a batch to a log, which is the source of truth for that batch's contents. Derived
tables are then updated from the log, so the next run recovers from a failure between the two steps.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, row_number
from pyspark.sql.types import StructType

from tillworth.operators.joins import (
    filter_by_batch_keys,
    filter_new_rows,
    filter_to_batch_range,
)
from tillworth.operators.lines import with_drop_reason
from tillworth.operators.orders import order_rejection_reason
from tillworth.runtime import run_concurrently
from tillworth.sources.batches import BatchLog, KeyedTable, among
from tillworth.sources.schemas import CUSTOMER_UPDATES_SCHEMA, ORDERS_SCHEMA

_TOTALS_SCHEMA = """total_transaction long, total_unit long, total_price double, first_invoice_date timestamp_ntz,
    last_invoice_date timestamp_ntz, clean_lines long, load date"""


def customer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each customer's latest record, or a tombstone if the customer was erased."""
    return KeyedTable(
        spark, f"{folder}/customers", CUSTOMER_UPDATES_SCHEMA, ["master_id"]
    )


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of scores for each updated customer's latest record, or a tombstone if it has no score."""
    schema = """customer_id string, update_id long, frequency long, monetary_cltv_avg double, cltv double,
        cltv_segment string, changed_at timestamp_ntz"""
    return KeyedTable(spark, f"{folder}/scores", schema, ["customer_id"])


def prepare_lines_for_totals(
    lines: DataFrame, load: Column, *extra_columns: Column
) -> DataFrame:
    """Select the columns needed to aggregate raw invoice lines, plus `extra_columns` and the `load` date.

    For lines that fail cleaning, every column except `load` and `extra_columns` is set to null.
    """
    required_columns = ("customer_id", "invoice", "quantity", "price", "invoice_date")
    masked_columns = [
        expr(f"if(reason IS NULL, {name}, NULL) AS {name}") for name in required_columns
    ]
    return with_drop_reason(lines).select(
        *masked_columns, *extra_columns, load.cast("date").alias("load")
    )


class InvoiceTotalsStore:
    """Incrementally maintained invoice totals per customer and load. Each invoice is counted in its earliest load.

    Only invoice numbers are re-read from earlier batches, to deduplicate invoices whose lines span several
    batches. The log is sorted by invoice number so that this read can skip older invoices.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def sort_by_invoice(invoices: DataFrame) -> DataFrame:
            return invoices.sort("invoice", "customer_id")

        invoice_schema = f"customer_id long, invoice string, {_TOTALS_SCHEMA}"
        self._invoices = BatchLog(
            spark, f"{folder}/invoices", invoice_schema, sort_by_invoice
        )
        self._totals = KeyedTable(
            spark,
            f"{folder}/customer_totals",
            f"customer_id long, {_TOTALS_SCHEMA}",
            ["customer_id"],
        )

    @property
    def admitted(self) -> list[str]:
        """The names of the logged batches."""
        return self._invoices.names

    def admit(self, batch_name: str, lines: DataFrame) -> None:
        """Aggregate the output of `prepare_lines_for_totals` by invoice and load, and append it to the log.

        Does nothing if a batch with this name is already logged.
        """
        invoices = (
            lines.filter("customer_id IS NOT NULL")
            .groupBy("invoice", "customer_id", "load")
            .agg(
                F.sum("quantity").alias("total_unit"),
                expr("sum(quantity * price) AS total_price"),
                F.min("invoice_date").alias("first_invoice_date"),
                F.max("invoice_date").alias("last_invoice_date"),
                count("*").alias("clean_lines"),
            )
        )
        is_first_load = (
            row_number().over(
                Window.partitionBy("invoice", "customer_id").orderBy("load")
            )
            == 1
        )
        invoice_totals = invoices.withColumn(
            "total_transaction", is_first_load.cast("long")
        )
        self._invoices.append(
            batch_name, invoice_totals.sortWithinPartitions("invoice")
        )

    def catch_up(self) -> None:
        """Merge any pending logged batches into the totals table."""
        merged_batches = set(self._totals.names)
        for batch_name in self._invoices.names:
            if batch_name not in merged_batches:
                self._merge(batch_name)

    def _counted_twice(self, batch_name: str, batch: DataFrame) -> DataFrame:
        """Return the customer and load of each invoice in the batch that an earlier batch already counted.

        The load is the later of the two, which is the one the duplicate count must be subtracted from.
        """
        join_keys = ["customer_id", "invoice"]
        prior_invoices = filter_by_batch_keys(
            filter_to_batch_range(self._invoices.before(batch_name), batch, "invoice"),
            batch,
            join_keys,
        )
        first_loads = prior_invoices.groupBy(join_keys).agg(
            F.min("load").alias("first_load")
        )
        duplicates = first_loads.join(batch.filter("total_transaction = 1"), join_keys)
        return duplicates.select(
            "customer_id", greatest("first_load", "load").alias("load")
        )

    def _merge(self, batch_name: str) -> None:
        batch = changes = self._invoices.batch(batch_name)
        if self._totals.names:
            corrections = self._counted_twice(batch_name, batch).withColumn(
                "total_transaction", lit(-1)
            )
            changes = changes.unionByName(corrections, allowMissingColumns=True)
        aggregations = [
            *(
                F.sum(name).alias(name)
                for name in (
                    "total_transaction",
                    "total_unit",
                    "total_price",
                    "clean_lines",
                )
            ),
            F.min("first_invoice_date").alias("first_invoice_date"),
            F.max("last_invoice_date").alias("last_invoice_date"),
        ]

        def apply_changes(existing_totals: DataFrame) -> DataFrame:
            return (
                existing_totals.unionByName(changes, allowMissingColumns=True)
                .groupBy("customer_id", "load")
                .agg(*aggregations)
            )

        self._totals.merge(batch_name, batch, apply_changes)

    def read(self) -> DataFrame:
        """Return one row per customer and load, with unrounded spend."""
        return self._totals.read()


class OrderStore:
    """Deduplicated orders, each stored under `orders` or `quarantine` in the batch where it first arrived.

    A redelivered order has the same order time, so older batches are compacted by order day and a new
    batch is deduplicated only against the days it contains. Unlike a watermark, this never drops
    late-arriving orders.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def rebalance_by_day(orders: DataFrame) -> DataFrame:
            return orders.hint("rebalance", "order_day")

        schema = (
            StructType([*ORDERS_SCHEMA])
            .add("reason", "string")
            .add("order_day", "integer")
        )
        self.counted = BatchLog(
            spark, f"{folder}/orders", schema, rebalance_by_day, "order_day"
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", schema, rebalance_by_day, "order_day"
        )

    def admit(self, batch_name: str, raw_orders: DataFrame) -> DataFrame:
        """Deduplicate and log a batch of orders, quarantining invalid ones, and return the new valid orders."""
        order_day = expr("unix_date(date(coalesce(order_time, received_at)))")
        orders = raw_orders.withColumns(
            {"reason": order_rejection_reason(), "order_day": order_day}
        )
        has_history = self.counted.names or self.quarantine.names
        day_filter = (
            among("order_day", orders.select("order_day"))
            if has_history
            else lit(False)
        )
        run_concurrently(
            raw_orders.sparkSession,
            partial(
                self._append_new,
                self.counted,
                batch_name,
                orders.filter("reason IS NULL"),
                day_filter,
            ),
            partial(
                self._append_new,
                self.quarantine,
                batch_name,
                orders.filter("reason IS NOT NULL"),
                day_filter,
            ),
        )
        return self.counted.batch(batch_name)

    @staticmethod
    def _append_new(
        log: BatchLog, batch_name: str, orders: DataFrame, day_filter: Column
    ) -> None:
        distinct_orders = orders.distinct()
        log.append(
            batch_name,
            (
                filter_new_rows(
                    distinct_orders,
                    log.before(batch_name).filter(day_filter),
                    ["order_id"],
                )
                if log.names
                else distinct_orders
            ),
        )
