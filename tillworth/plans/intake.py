"""Jobs that ingest and clean raw inputs, keeping rejected data for review."""

from pyspark.sql import DataFrame

from tillworth.operators.customers import prepare_customers, unreadable_dates
from tillworth.operators.lines import (
    clean_lines,
    get_dropped_lines,
    with_line_total,
    with_drop_reason,
)
from tillworth.runtime import fills_all_cores, staging_scope
from tillworth.sources.customer_csv import parse_exports
from tillworth.sources.tables import (
    read_with_schema_of,
    publish_tables,
    replacing,
    write_split_by_null,
    write_table,
)
from tillworth.sources.workbooks import parse_workbooks


@staging_scope()
def run_workbook_load(workbooks: DataFrame, output: str, sheet_name: str) -> DataFrame:
    """Load one sheet of every workbook into a typed table of invoice lines.

    Overwrites `invoice_lines` and `quarantine`, which lists invalid workbooks and rejected rows.
    """
    parsed = parse_workbooks(workbooks, sheet_name).parsed_once()
    return publish_tables(
        output, invoice_lines=parsed.accepted(), quarantine=parsed.quarantine()
    )


@staging_scope()
def run_export_load(exports: DataFrame, output: str) -> DataFrame:
    """Load CSV exports into a typed customer table.

    Overwrites `customers` and `quarantine`, which lists invalid files and rejected records.
    """
    parsed = parse_exports(exports).parsed_once()
    return publish_tables(
        output, customers=parsed.accepted(), quarantine=parsed.quarantine()
    )


def run_line_cleaning(lines: DataFrame, output: str) -> DataFrame:
    """Split invoice lines into those that count toward CLTV and those that are dropped.

    Overwrites `clean_lines` and `quarantine`, which lists each dropped line with the first check it failed.
    The input is scanned once, unless it is small enough for idle cores to run a second scan in parallel.
    """
    if not fills_all_cores(lines):
        return publish_tables(
            output, clean_lines=clean_lines(lines), quarantine=get_dropped_lines(lines)
        )
    with replacing(
        lines.sparkSession, output, ["clean_lines", "quarantine"]
    ) as staging_dir:
        dropped_df = write_split_by_null(
            with_line_total(with_drop_reason(lines)),
            f"{staging_dir}/clean_lines",
            "reason",
            f"{staging_dir}/rest",
        )
        write_table(
            dropped_df.select(*lines.columns, "reason"), f"{staging_dir}/quarantine"
        )
    return read_with_schema_of(clean_lines(lines), f"{output}/clean_lines")


@staging_scope()
def run_customer_preparation(customers: DataFrame, output: str) -> DataFrame:
    """Cap outliers, add totals, parse dates and drop zero-value customers.

    Overwrites `prepared_customers` and `unreadable_dates`.
    """
    prepared_df = prepare_customers(customers)
    return publish_tables(
        output,
        prepared_customers=prepared_df,
        unreadable_dates=unreadable_dates(customers),
    )
