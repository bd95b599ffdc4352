"""Command-line interface with one subcommand per job, plus `query` for the predefined queries.

Each subcommand's options are generated from its job's signature, which keeps the two in sync.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworth import queries
from tillworth.models.parameters import ValueModels
from tillworth.plans import (
    erasure,
    historical,
    incremental,
    intake,
    predictive,
    report_runs,
)
from tillworth.sources.customer_csv import read_export_folder, stream_export_folder
from tillworth.sources.schemas import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    ORDERS_SCHEMA,
)
from tillworth.sources.tables import (
    publish_tables,
    read_lines,
    read_table,
    stream_table,
)
from tillworth.sources.workbooks import read_workbook_folder
from tillworth.streaming import customers, lines, orders

JOBS = {
    "load-workbooks": intake.run_workbook_load,
    "load-exports": intake.run_export_load,
    "clean-lines": intake.run_line_cleaning,
    "prepare-customers": intake.run_customer_preparation,
    "historical": historical.run_historical,
    "historical-from-workbooks": historical.run_historical_from_workbooks,
    "historical-report": report_runs.run_historical_report,
    "historical-report-from-workbooks": report_runs.run_historical_report_from_workbooks,
    "historical-incremental": incremental.run_incremental_historical,
    "snapshots": historical.run_snapshots,
    "match-cancellations": historical.run_cancellation_matching,
    "fit-purchases": predictive.run_purchase_fit,
    "fit-spend": predictive.run_spend_fit,
    "score": predictive.run_scoring,
    "predictive": predictive.run_predictive,
    "predictive-from-exports": predictive.run_predictive_from_exports,
    "predictive-from-lines": predictive.run_predictive_from_lines,
    "predictive-report": report_runs.run_predictive_report,
    "upsert-customers": incremental.run_customer_upsert,
    "merge-orders": incremental.run_order_merge,
    "purge-erased": erasure.run_purge,
    "compact": erasure.run_compaction,
    "refit": predictive.run_refit,
    "stream-clean-lines": lines.stream_line_cleaning,
    "stream-historical": lines.stream_historical,
    "stream-exports": customers.stream_export_load,
    "stream-update-scores": customers.stream_update_scoring,
    "stream-weekly-sales": orders.stream_weekly_sales,
    "stream-live-scores": orders.stream_live_scoring,
    "stream-forecast-tracking": orders.stream_forecast_tracking,
}

# Job parameters passed as paths, mapped to (reader, help text).
_INPUTS = {
    "lines": (read_lines, "Parquet table of invoice lines"),
    "customers": (
        partial(read_table, schema=CUSTOMERS_SCHEMA),
        "Parquet table of customer summaries",
    ),
    "updates": (
        partial(read_table, schema=CUSTOMER_UPDATES_SCHEMA),
        "Parquet table of customer corrections",
    ),
    "orders": (partial(read_table, schema=ORDERS_SCHEMA), "Parquet table of orders"),
    "workbooks": (read_workbook_folder, "folder of .xlsx files"),
    "exports": (read_export_folder, "folder of .csv files"),
    "models": (ValueModels.load, "the models folder of a fit"),
    "caps": (
        predictive.load_caps,
        "the models folder of a predictive job, to cap outliers as that job did",
    ),
    "line_stream": (
        partial(stream_table, schema=INVOICE_LINES_SCHEMA),
        "folder that receives Parquet invoice lines",
    ),
    "update_stream": (
        partial(stream_table, schema=CUSTOMER_UPDATES_SCHEMA),
        "folder that receives Parquet corrections",
    ),
    "order_stream": (
        partial(stream_table, schema=ORDERS_SCHEMA),
        "folder that receives Parquet orders",
    ),
    "export_stream": (stream_export_folder, "folder that receives .csv files"),
}

# All other job parameters, mapped to (type converter, help text).
_SETTINGS = {
    "output": (str, "folder under which the job keeps its tables"),
    "sheet_name": (str, "exact name of the worksheet"),
    "profit_rate": (float, "share of revenue that is profit"),
    "analysis_date": (
        date.fromisoformat,
        "day on which the forecast starts; if optional, derived from the data",
    ),
    "months": (int, "months that the predicted value covers"),
    "discount_rate": (float, "discount per month"),
    "penalizer": (float, "weight of the penalty on the squared parameters"),
    "purchase_penalizer": (
        float,
        "weight of the penalty on the purchase model's squared parameters",
    ),
    "spend_penalizer": (
        float,
        "the same for the spend model; lower it if order values are large",
    ),
    "time_unit": (
        str,
        "unit of recency, age and alpha: hours, days, weeks or months of 30 days",
    ),
    "month": (date.fromisoformat, "any day of the one month to rebuild"),
    "period": (str, "length of a load: day, week, month, quarter or year"),
    "every": (str, "keep running with a batch at this interval, such as '5 minutes'"),
}

_SESSION_DEFAULTS = {"spark.ui.enabled": "false"}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `tillworth.queries` with the signature `(spark, data_dir)`, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [
        importlib.import_module(module.name)
        for module in module_infos
        if not module.name.endswith(".inputs")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name in _INPUTS:
            parser.add_argument(
                flag,
                required=parameter.default is not None,
                metavar="PATH",
                help=_INPUTS[name][1],
            )
            continue
        converter, help_text = _SETTINGS[name]
        if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, type=converter, help=help_text)
        else:
            default_hint = (
                "" if parameter.default is None else f" (default: {parameter.default})"
            )
            parser.add_argument(
                flag,
                default=parameter.default,
                type=converter,
                help=help_text + default_hint,
            )
    parser.add_argument(
        "--store-result",
        action="store_true",
        help="also store what the job returns as OUTPUT/result",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillworth", description="Customer lifetime value on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder that holds the tables as NAME.parquet",
    )
    query_parser.add_argument(
        "--output",
        help="store the result as OUTPUT/NAME instead of showing its first rows",
    )
    return parser


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    result = discover_queries()[name](spark, data)
    if output:
        publish_tables(output, **{name: result})
    else:
        result.show()


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    store_result: bool,
    **options: Any,
) -> None:
    inputs = {
        name: _INPUTS[name][0](spark, path)
        for name, path in options.items()
        if name in _INPUTS and path
    }
    result = job(**options | inputs)
    if store_result:
        publish_tables(options["output"], result=result)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(pair.split("=", 1) for pair in options.pop("conf"))
    spark = (
        SparkSession.builder.appName(f"tillworth {command}")
        .config(map=_SESSION_DEFAULTS | spark_conf)
        .getOrCreate()
    )
    if command == "query":
        _run_query(spark, **options)
    else:
        _run_job(spark, JOBS[command], **options)
