"""Read invoice lines from a named sheet of `.xlsx` workbooks, parsing the workbooks in parallel."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillworth.functions.dates import SECONDS_PER_DAY
from tillworth.functions.text import first_matching_label
from tillworth.sources.intake import ParsedFiles, read_files
from tillworth.sources.schemas import (
    SHEET_HEADERS,
    SHEET_LINES_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
)
from tillworth.sources.sheet_cells import CELLS_SCHEMA, unpack_sheets

# Excel serial dates count days from `_EPOCH`, or from `_EPOCH_1904` if the workbook uses the 1904 date system.
_EPOCH = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)


def _numeric_cell_sql(index: int) -> str:
    return f"try_cast(numbers[{index}] AS double)"


def _cast_cell_sql(index: int, data_type: DataType) -> str:
    """Return SQL that casts the cell at `index` to `data_type`, or to null if it cannot be represented."""
    double_sql = _numeric_cell_sql(index)
    decimal_sql = f"try_cast(numbers[{index}] AS decimal(38, 0))"
    days_sql = f"({double_sql} + if(date1904, {(_EPOCH_1904 - _EPOCH).days}, 0))"
    in_date_range_sql = (
        f"{days_sql} BETWEEN {(date.min - _EPOCH).days} AND {(date.max - _EPOCH).days}"
    )
    timestamp_sql = f"TIMESTAMP_NTZ '{_EPOCH}' + INTERVAL 1 SECOND * floor({days_sql} * {SECONDS_PER_DAY} + 0.5)"
    return {
        StringType(): f"coalesce(texts[{index}], if({double_sql} % 1 = 0, string({decimal_sql}), NULL), numbers[{index}])",
        LongType(): f"try_cast({decimal_sql} AS long)",
        DoubleType(): double_sql,
        TimestampNTZType(): f"if({in_date_range_sql}, {timestamp_sql}, NULL)",
    }[data_type]


def _any_of(conditions: Iterable[str]) -> Column:
    return reduce(operator.or_, map(expr, conditions))


def parse_workbooks(workbooks_df: DataFrame, sheet_name: str) -> ParsedFiles:
    """Parse the named sheet of each workbook, using its header row to identify columns.

    A workbook's status is `unreadable`, `no_sheet`, `bad_header` or `ok`. Empty and error cells become
    null, and an integer in a string column is formatted as plain digits. A row is rejected if it has text
    in a numeric column, a fraction in an integer column, or a number out of range for the column's type.
    """
    unpack_fn = partial(unpack_sheets, sheet_name, SHEET_HEADERS)
    cells_df = workbooks_df.select(WORKBOOK_FILES_SCHEMA.names).mapInArrow(
        unpack_fn, CELLS_SCHEMA
    )

    fields = dict(enumerate(SHEET_LINES_SCHEMA))
    numeric_fields = {
        index: field
        for index, field in fields.items()
        if field.dataType != StringType()
    }
    integer_indices = [
        index for index, field in fields.items() if field.dataType == LongType()
    ]
    reject_reason = first_matching_label(
        {
            "text_in_number": _any_of(
                f"texts[{index}] IS NOT NULL" for index in numeric_fields
            ),
            "fraction": _any_of(
                f"{_numeric_cell_sql(index)} % 1 <> 0" for index in integer_indices
            ),
            "out_of_range": _any_of(
                f"numbers[{index}] IS NOT NULL AND {field.name} IS NULL"
                for index, field in numeric_fields.items()
            ),
        }
    )
    raw_row_sql = "if(reason IS NULL, NULL, to_json(zip_with(texts, numbers, (text, number) -> coalesce(text, number))))"
    parsed_df = (
        cells_df.withColumns(
            {
                field.name: expr(_cast_cell_sql(index, field.dataType))
                for index, field in fields.items()
            }
        )
        .withColumn("reason", reject_reason)
        .withColumn("raw", expr(raw_row_sql))
        .drop("date1904", "texts", "numbers")
    )
    return ParsedFiles(parsed_df, "workbook_id", ["row_no", *SHEET_LINES_SCHEMA.names])


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.xlsx` files in `folder` as input for `parse_workbooks`."""
    return read_files(spark, folder, "*.{xlsx,XLSX}", WORKBOOK_FILES_SCHEMA)


def read_excel_sheet(spark: SparkSession, path: str, sheet_name: str) -> DataFrame:
    """Read the valid invoice lines from a workbook or a directory of workbooks."""
    return (
        parse_workbooks(read_workbook_folder(spark, path), sheet_name)
        .accepted()
        .select(SHEET_LINES_SCHEMA.names)
    )
