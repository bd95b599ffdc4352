"""Resumable jobs that run the step-by-step analyses and write every intermediate report."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillworth.models.fitting import FitRequest, fit_all
from tillworth.models.parameters import BetaGeo, GammaGamma, ValueModels
from tillworth.operators import profiling
from tillworth.operators.customers import (
    compute_customer_limits,
    derive_analysis_date,
    prepare_customers,
)
from tillworth.operators.features import accepted, validate_customers
from tillworth.operators.historical import (
    PROFIT_RATE,
    historical_cltv,
    repeat_churn_rate,
)
from tillworth.operators.outliers import Limits, outlier_thresholds
from tillworth.operators.predictive import with_forecasts, with_segment
from tillworth.operators.ranking import preview
from tillworth.reports import historical, predicted
from tillworth.reports.fits import fit_table
from tillworth.reports.lines import describe_lines, preview_lines
from tillworth.reports.validation import frequency_calibration
from tillworth.runtime import materialize, run_concurrently, staging_scope
from tillworth.sources import files
from tillworth.sources.feeds import compute_input_fingerprint
from tillworth.sources.schemas import CUSTOMER_MEASURE_COLUMNS, SHEET_LINES_SCHEMA
from tillworth.sources.tables import (
    COMPLETE_MARKER,
    register_job_settings,
    is_write_complete,
    create_local_df,
    write_table,
)
from tillworth.sources.workbooks import parse_workbooks

# The column summed as each historical report's control total, used to reconcile it against a copy.
CONTROL_COLUMNS = {
    "preview_invoice_lines": "quantity",
    "table_shape": "row_count",
    "null_counts": "null_count",
    "describe_invoice_lines": "value_count",
    "repeat_churn_rate": "churn_rate",
    "historical_cltv": "cltv",
    "top_historical_cltv": "cltv",
    "historical_segment_summary": "cltv_mean",
}


class ReportRun:
    """A directory of report tables built from the same input and settings.

    Completed tables are reused on a rerun. To keep the tables consistent, an existing directory is rejected
    if the settings have changed or the input files differ in name, size or modification time.
    """

    def __init__(self, input_df: DataFrame, output: str, **settings: object) -> None:
        self.spark = input_df.sparkSession
        self._output = output
        self.tables = {}
        register_job_settings(
            self.spark, output, input=compute_input_fingerprint(input_df), **settings
        )

    def is_finished(self, table: str) -> bool:
        """Return whether the table was fully written by this or an earlier attempt."""
        return is_write_complete(self.spark, f"{self._output}/{table}")

    def write(self, **builders: Callable[[], DataFrame]) -> None:
        """Concurrently build and write the named tables, skipping completed ones, and add all to `tables`."""
        run_concurrently(
            self.spark, *(partial(self._write_one, *item) for item in builders.items())
        )

    def _write_one(self, table: str, builder: Callable[[], DataFrame]) -> None:
        if not self.is_finished(table):
            write_table(builder(), f"{self._output}/{table}")
        self.tables[table] = self.spark.read.parquet(f"{self._output}/{table}")

    def complete(self, *tasks: Callable[[], None]) -> DataFrame:
        """Run independent write tasks concurrently, mark the run complete and return each table's row count."""
        run_concurrently(self.spark, *tasks)
        table_names = sorted(self.tables)
        row_counts = list(
            zip(
                table_names,
                run_concurrently(
                    self.spark, *(self.tables[name].count for name in table_names)
                ),
                strict=True,
            )
        )
        files.write_json(
            self.spark, f"{self._output}/{COMPLETE_MARKER}", dict(row_counts)
        )
        return create_local_df(self.spark, row_counts, "report string, row_count long")


def _complete_historical_run(
    run: ReportRun, lines: DataFrame, preview_df: DataFrame, profit_rate: float
) -> DataFrame:
    def write_profiles() -> None:
        run.write(
            preview_invoice_lines=lambda: preview_df,
            table_shape=lambda: profiling.table_shape(lines),
            null_counts=lambda: profiling.null_counts(lines),
            describe_invoice_lines=lambda: describe_lines(lines),
        )

    def write_cltv_reports() -> None:
        run.write(historical_cltv=lambda: historical_cltv(lines, profit_rate))
        cltv_df = run.tables["historical_cltv"]
        run.write(
            repeat_churn_rate=lambda: repeat_churn_rate(cltv_df),
            top_historical_cltv=lambda: historical.top_customers(cltv_df),
            historical_segment_summary=lambda: historical.summarise_segments(cltv_df),
        )

    return run.complete(write_profiles, write_cltv_reports)


@staging_scope()
def run_historical_report(
    lines: DataFrame, output: str, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Write the data profiles, customer table and reports of the historical analysis; resumable."""
    run = ReportRun(lines, output, profit_rate=profit_rate)
    return _complete_historical_run(run, lines, preview_lines(lines), profit_rate)


@staging_scope()
def run_historical_report_from_workbooks(
    workbooks: DataFrame, output: str, sheet_name: str, profit_rate: float = PROFIT_RATE
) -> DataFrame:
    """Load one sheet of every workbook and write the historical analysis of the combined lines; resumable.

    Also writes `invoice_lines` and `quarantine`. Returns each report's row count and control total.
    """
    run = ReportRun(workbooks, output, sheet_name=sheet_name, profit_rate=profit_rate)
    parsed = parse_workbooks(workbooks, sheet_name)
    if not (run.is_finished("invoice_lines") or run.is_finished("quarantine")):
        parsed = parsed.parsed_once()
    run.write(invoice_lines=parsed.accepted, quarantine=parsed.quarantine)
    lines = run.tables["invoice_lines"]
    preview_df = preview(lines, order_by=["workbook_id", "row_no"]).select(
        SHEET_LINES_SCHEMA.names
    )
    _complete_historical_run(
        run, lines.select(SHEET_LINES_SCHEMA.names), preview_df, profit_rate
    )

    def compute_control_total(report: str, column: str) -> DataFrame:
        total = zeroifnull(F.sum(col(column).cast("double"))).alias("control_total")
        return run.tables[report].select(
            lit(report).alias("report"), count("*").alias("row_count"), total
        )

    return reduce(
        DataFrame.union,
        (compute_control_total(*entry) for entry in CONTROL_COLUMNS.items()),
    )


def _get_or_compute_limits(run: ReportRun, customers: DataFrame) -> dict[str, Limits]:
    run.write(
        outlier_thresholds=lambda: outlier_thresholds(
            customers, compute_customer_limits(customers)
        )
    )
    rows = (
        run.tables["outlier_thresholds"]
        .select("column_name", *Limits._fields)
        .collect()
    )
    return {name: Limits(*limits) for name, *limits in rows}


def _fit_and_score(
    run: ReportRun, features: DataFrame, *requests: FitRequest
) -> ValueModels:
    """Write both model fits and the scores, skipping completed tables, and return the stored models."""
    requests_by_table = {f"fit_{request.kind.name}": request for request in requests}
    pending = {
        table: request
        for table, request in requests_by_table.items()
        if not run.is_finished(table)
    }
    fits = {}
    if pending:
        features = materialize(features)
        fits = dict(
            zip(pending, fit_all(features, list(pending.values())), strict=True)
        )
    run.write(
        **{
            table: partial(fit_table, run.spark, fits.get(table))
            for table in requests_by_table
        }
    )

    stored_models = (
        request.kind.from_mapping(run.tables[table].first().asDict())
        for table, request in requests_by_table.items()
    )
    models = ValueModels(*stored_models)
    run.write(predictive_cltv=lambda: with_segment(with_forecasts(features, models)))
    return models


@staging_scope()
def run_predictive_report(
    customers: DataFrame,
    output: str,
    analysis_date: date | None = None,
    purchase_penalizer: float = BetaGeo.default_penalizer,
    spend_penalizer: float = GammaGamma.default_penalizer,
) -> DataFrame:
    """Write the data profiles, model fits, scores and reports of the predictive analysis; resumable."""
    run = ReportRun(
        customers,
        output,
        analysis_date=analysis_date,
        penalizers=(purchase_penalizer, spend_penalizer),
    )
    requests = FitRequest(BetaGeo, purchase_penalizer), FitRequest(
        GammaGamma, spend_penalizer
    )
    limits = _get_or_compute_limits(run, customers)

    def write_profiles() -> None:
        run.write(
            describe_customers=lambda: profiling.describe_numeric(
                customers, CUSTOMER_MEASURE_COLUMNS
            ),
            schema_info=lambda: profiling.schema_info(
                prepare_customers(customers, limits)
            ),
            analysis_date=lambda: derive_analysis_date(customers),
        )

    def write_forecast_reports() -> None:
        models = _fit_and_score(
            run,
            accepted(validate_customers(customers, analysis_date, limits)),
            *requests,
        )
        scores = run.tables["predictive_cltv"]
        run.write(
            top_expected_purchases=lambda: predicted.top_expected_purchases(
                scores, models.purchases
            ),
            top_predicted_cltv=lambda: predicted.top_customers(scores),
            frequency_calibration=lambda: frequency_calibration(
                scores, models.purchases
            ),
        )

    return run.complete(write_profiles, write_forecast_reports)
