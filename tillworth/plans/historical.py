"""Jobs that publish historical customer lifetime value (CLTV)."""

from datetime import date

from pyspark.sql import DataFrame

from tillworth.operators.cancellations import match_cancellations, aggregate_line_units
from tillworth.operators.historical import PROFIT_RATE, historical_cltv
from tillworth.reports.timeline import monthly_snapshots
from tillworth.runtime import materialize, staging_scope
from tillworth.sources.tables import publish_tables, publish_partitions
from tillworth.sources.workbooks import parse_workbooks


@staging_scope()
def run_historical(
    lines: DataFrame, output: str, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute each customer's historical CLTV and segment from raw invoice lines.

    Overwrites `historical_cltv`. If segmentation fails, the existing table is left unchanged.
    """
    return publish_tables(output, historical_cltv=historical_cltv(lines, profit_rate))


@staging_scope()
def run_historical_from_workbooks(
    workbooks: DataFrame, output: str, sheet_name: str, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Compute each customer's historical CLTV and segment from the combined lines of multiple workbooks.

    Overwrites `historical_cltv` and `quarantine`, which lists invalid workbooks and rejected rows.
    """
    parsed = parse_workbooks(workbooks, sheet_name).parsed_once()
    cltv_df = historical_cltv(parsed.accepted(), profit_rate)
    return publish_tables(
        output, historical_cltv=cltv_df, quarantine=parsed.quarantine()
    )


@staging_scope()
def run_snapshots(
    lines: DataFrame,
    output: str,
    profit_rate: float = PROFIT_RATE,
    month: date | None = None,
) -> DataFrame:
    """Write month-end snapshots of each customer's CLTV and segment.

    Writes `cltv_snapshots`, partitioned by month. If `month` is given, only that partition is overwritten.
    """
    snapshots = monthly_snapshots(lines, profit_rate, month)
    return publish_partitions(
        snapshots,
        output,
        "cltv_snapshots",
        "snapshot_month",
        month and month.replace(day=1),
    )


@staging_scope()
def run_cancellation_matching(lines: DataFrame, output: str) -> DataFrame:
    """Match each cancellation to the purchases it reverses, most recent first (LIFO).

    Overwrites `cancellation_matches`, which also includes unmatched units.
    """
    return publish_tables(
        output,
        cancellation_matches=match_cancellations(
            materialize(aggregate_line_units(lines))
        ),
    )
