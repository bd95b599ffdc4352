"""Match each cancellation to the purchases that it reverses.

Within one customer, product and price, a cancellation consumes units from the latest purchases that still
have any (LIFO), which is inherently sequential. To avoid skew from a reseller's entire history landing in
one task, matching first runs on daily aggregates to determine how many units each day consumes from each
earlier day. Each day can then be matched independently.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.pandas.types import to_arrow_schema

from tillworth.functions.numbers import round_money
from tillworth.operators.joins import attach_by_key
from tillworth.operators.lines import drop_incomplete, is_cancelled
from tillworth.runtime import materialize

MATCH_KEYS = ["customer_id", "stock_code", "price"]
# Purchases sort before cancellations with the same timestamp.
_EVENT_ORDER_COLUMNS = ["invoice_date", "cancels", "invoice"]
_EVENT_COLUMNS = [*_EVENT_ORDER_COLUMNS, "units"]


def aggregate_line_units(lines: DataFrame) -> DataFrame:
    """Sum the `units` of complete lines by match key, invoice and timestamp, and add a `cancels` flag."""
    units = when(is_cancelled(), F.abs("quantity")).otherwise(F.col("quantity"))
    valid_lines = drop_incomplete(lines).withColumn("units", units).where("units > 0")
    line_units = valid_lines.groupBy(*MATCH_KEYS, "invoice", "invoice_date").agg(
        F.sum("units").alias("units")
    )
    return line_units.withColumn("cancels", is_cancelled())


def _match_lifo(events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Match events LIFO within each group, returning a row per cancellation-purchase pair or unmatched remainder."""
    match_columns = ["invoice AS cancel_invoice", "invoice_date AS cancel_date"]
    match_columns += ["invoice AS purchase_invoice", "invoice_date AS purchase_date"]
    schema = events.selectExpr(*group_keys, *match_columns, "units").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, stack = None, []
        for batch in batches:
            # Keep temporal values as integers, which is faster and supports years outside Python's datetime range.
            columns = [
                (
                    col.cast(f"int{col.type.bit_width}")
                    if pa.types.is_temporal(col.type)
                    else col
                )
                for col in batch.columns
            ]
            matches = []
            for *key, timestamp, is_cancellation, invoice, units in zip(
                *(col.to_pylist() for col in columns), strict=True
            ):
                if key != current_key:
                    current_key, stack = key, []
                if not is_cancellation:
                    stack.append((invoice, timestamp, units))
                while is_cancellation and units:
                    *purchase, available = stack.pop() if stack else (None, None, units)
                    matches.append(
                        (*key, invoice, timestamp, *purchase, min(units, available))
                    )
                    if available > units:
                        stack.append((*purchase, available - units))
                    units = max(units - available, 0)
            if matches:
                yield pa.record_batch(
                    list(map(list, zip(*matches, strict=True))), schema=arrow_schema
                )

    sorted_events = (
        events.select(*group_keys, *_EVENT_COLUMNS)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *_EVENT_ORDER_COLUMNS)
    )
    return sorted_events.mapInArrow(match_partition, schema)


def _to_daily_events(line_units: DataFrame) -> DataFrame:
    """Collapse each day into up to two events: a cancellation of its shortfall, then a purchase of its remaining units."""
    signed_units = expr("if(cancels, -units, units)")
    running_balance = F.sum(signed_units).over(
        Window.partitionBy(*MATCH_KEYS, "day").orderBy(*_EVENT_ORDER_COLUMNS)
    )
    grouped_by_day = line_units.withColumn("balance", running_balance).groupBy(
        *MATCH_KEYS, "day"
    )
    events_sql = """stack(2, midnight, true, owed, midnight + INTERVAL 1 SECOND, false, owed + net)
        AS (invoice_date, cancels, units)"""
    return (
        grouped_by_day.agg(
            expr("greatest(-min(balance), 0) AS owed"), F.sum(signed_units).alias("net")
        )
        .withColumn("midnight", F.col("day").cast("timestamp_ntz"))
        .selectExpr(*MATCH_KEYS, "string(NULL) AS invoice", events_sql)
        .where("units > 0")
    )


def _matches_to_events(matches: DataFrame, side: str, date_col: str) -> DataFrame:
    """Convert one side of `matches` back into events, to be rematched on the day given by `date_col`."""
    event_columns = [
        f"{side}_invoice AS invoice",
        f"{side}_date AS invoice_date",
        f"{side == 'cancel'} AS cancels",
    ]
    return matches.selectExpr(
        *MATCH_KEYS, f"date({date_col}) AS day", *event_columns, "units"
    )


def match_cancellations(line_units: DataFrame) -> DataFrame:
    """Return one row per matched cancellation and purchase, with the `units` and their `returned_price`.

    Units that match no earlier purchase get a row with null purchase columns. `line_units` is the result
    of `aggregate_line_units`; it is read twice, so materialize it first.
    """
    daily_keys = [*MATCH_KEYS, "day"]
    cancelled_keys = line_units.where("cancels").select(MATCH_KEYS).distinct()
    affected_lines = materialize(
        attach_by_key(line_units, cancelled_keys, MATCH_KEYS).withColumn(
            "day", expr("date(invoice_date)")
        )
    )
    cross_day_matches = _match_lifo(_to_daily_events(affected_lines), MATCH_KEYS).where(
        "purchase_date IS NOT NULL"
    )
    # Each day matches its own cancellations first, then null-invoice placeholders for later days that consume its units.
    placeholder_cancellations = _matches_to_events(
        cross_day_matches, "cancel", "purchase_date"
    )
    daily_matches = materialize(
        _match_lifo(affected_lines.unionByName(placeholder_cancellations), daily_keys)
    )
    allocated_purchases = _matches_to_events(
        daily_matches.where("cancel_invoice IS NULL"), "purchase", "cancel_date"
    )
    unmatched_cancellations = _matches_to_events(
        daily_matches.where("purchase_invoice IS NULL"), "cancel", "cancel_date"
    )
    matches = daily_matches.dropna().unionByName(
        _match_lifo(
            allocated_purchases.unionByName(unmatched_cancellations), daily_keys
        )
    )
    return matches.drop("day").withColumn(
        "returned_price", round_money(expr("units * price"))
    )
