"""Read customer summaries from CSV files.

`read_customers_csv` handles files of any size that share one schema. Store exports each have their own
column order and data errors, while Spark's reader maps columns by position across all files. `parse_exports`
therefore parses each file by its own header, using built-in string functions. In both cases, files larger
than `WHOLE_FILE_BYTES` are split into records in parallel.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    from_csv,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillworth.functions.numbers import finite_or_null
from tillworth.functions.text import first_matching_label
from tillworth.operators.joins import attach_by_key
from tillworth.sources import files
from tillworth.sources.csv_records import (
    BYTE_ORDER_MARK,
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    read_large_file_records,
)
from tillworth.sources.intake import (
    ParsedFiles,
    to_file_table,
    read_files,
    stream_files,
)
from tillworth.sources.schemas import (
    CSV_FILES_SCHEMA,
    CUSTOMER_MEASURE_COLUMNS,
    CUSTOMERS_SCHEMA,
)
from tillworth.sources.tables import FILES_PER_BATCH

WHOLE_FILE_BYTES = 128 * 2**20
RECORDS_PER_CHUNK = 10_000

_FILE_GLOB = "*.{csv,CSV}"
_RECORD_PATTERN = rf"\G(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
_UNCLOSED_FIELD_PATTERN = rf'\A"{QUOTED_TEXT_PATTERN}\z'
_DECIMAL_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def _fields(record: str | Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({FIELD_PATTERN})"))


def _unquote_field(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    unquoted = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _split_records(exports_df: DataFrame) -> DataFrame:
    """Explode files into one row per data record plus one status row per file, each with the header metadata."""
    header = transform(_fields(get("records", 0)), _unquote_field)
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in CUSTOMERS_SCHEMA.names
    )
    record_offset = (
        zeroifnull("skipped") if "skipped" in exports_df.columns else lit(0)
    ).alias("skipped")
    records = regexp_extract_all("file_text", lit(_RECORD_PATTERN)).alias("records")
    return (
        exports_df.select("file_id", "file_name", record_offset, records)
        .withColumn("header", header)
        .selectExpr(
            "*", "array_size(header) AS width", f"array({positions_sql}) AS positions"
        )
        .selectExpr(
            "*",
            "if(header IS NULL, 'empty', if(array_min(positions) < 0, 'bad_header', 'ok')) AS status",
        )
        .selectExpr(
            "* EXCEPT (records, header)",
            "posexplode_outer(if(status = 'ok', records, NULL)) AS (position, line)",
        )
        .filter("position > 0 OR skipped = 0")
        .selectExpr(
            "* EXCEPT (position, line, skipped)",
            "if(position > 0, skipped + position + 1, NULL) AS row_no",
            "if(position > 0, line, NULL) AS record",
        )
    )


def parse_exports(exports_df: DataFrame) -> ParsedFiles:
    """Parse each export into the twelve customer columns, using its own header.

    A file's status is `empty`, `bad_header` or `ok`. Empty fields become null, dates remain strings and
    duplicates are kept. A record is rejected if it has an unclosed quote, its field count differs from the
    header's, or an order count or spend is not a finite number with `.` as the decimal separator. Records
    are rebalanced before their fields are parsed, to avoid skew from a single large file.
    """
    # The explode stops Spark from re-evaluating the field split in every filter and column that uses it.
    records_df = (
        _split_records(exports_df)
        .hint("rebalance")
        .withColumn("fields", explode(array(_fields("record"))))
    )
    selected_fields = transform(
        transform("positions", lambda position: get("fields", position)), _unquote_field
    )
    untyped_df = records_df.withColumn("picked", selected_fields).selectExpr(
        "* EXCEPT (picked)",
        *(
            f"picked[{index}] AS {name}"
            for index, name in enumerate(CUSTOMERS_SCHEMA.names)
        ),
    )

    numeric_columns = {
        name: when(
            col(name).rlike(_DECIMAL_NUMBER_PATTERN),
            finite_or_null(col(name).try_cast("double")),
        )
        for name in CUSTOMER_MEASURE_COLUMNS
    }
    rejection_reason = first_matching_label(
        {
            "unclosed_quote": element_at("fields", -1).rlike(_UNCLOSED_FIELD_PATTERN),
            "field_count": expr("array_size(fields) <> width"),
            "bad_number": greatest(
                *(
                    isnotnull(name) & number.isNull()
                    for name, number in numeric_columns.items()
                )
            ),
        }
    )
    parsed_df = untyped_df.withColumns(
        {**numeric_columns, "reason": rejection_reason}
    ).selectExpr(
        "* EXCEPT (width, positions, record, fields)",
        "if(reason IS NULL, NULL, record) AS raw",
    )
    return ParsedFiles(parsed_df, "file_id", CUSTOMERS_SCHEMA.names)


def _chunk_records(records_df: DataFrame, records_per_part: int) -> DataFrame:
    """Group the records of large files into chunks that each repeat the header, with the record offset in `skipped`."""
    record_offset = expr(
        f"greatest(number - 2, 0) DIV {records_per_part} * {records_per_part} AS skipped"
    )
    chunks_df = records_df.groupBy("address", record_offset).agg(
        expr(
            "sort_array(collect_list((number, record)) FILTER (WHERE number > 1)).record AS body"
        )
    )
    with_header_df = attach_by_key(
        chunks_df,
        records_df.filter("number = 1").select("address", "record"),
        ["address"],
    )
    return to_file_table(
        with_header_df.withColumn("content", concat_ws("\r\n", "record", "body")),
        CSV_FILES_SCHEMA,
        "skipped",
    )


def read_export_folder(
    spark: SparkSession,
    folder: str | list[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    records_per_part: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Read a directory's `.csv` files as input for `parse_exports`. Large files are chunked into multiple rows."""
    small_files_df = read_files(
        spark, folder, _FILE_GLOB, CSV_FILES_SCHEMA, whole_file_bytes
    )
    records_df = read_large_file_records(spark, folder, whole_file_bytes, _FILE_GLOB)
    return (
        small_files_df
        if records_df is None
        else small_files_df.unionByName(
            _chunk_records(records_df, records_per_part), allowMissingColumns=True
        )
    )


def stream_export_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a directory's existing and new `.csv` files. Complete each micro-batch with `add_skipped_files`."""
    return stream_files(
        spark, folder, _FILE_GLOB, CSV_FILES_SCHEMA, files_per_batch, WHOLE_FILE_BYTES
    )


def add_skipped_files(exports_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add the empty and oversized `.csv` files in `listing_df`, which the stream skips, to a micro-batch of exports."""
    listing_df = listing_df.filter(lower("address").endswith(".csv"))
    # Safe to collect: the result is bounded by the stream's limit on files per batch.
    skipped_files = (
        []
        if listing_df.isEmpty()
        else listing_df.join(
            exports_df, expr("address = file_name"), "left_anti"
        ).collect()
    )
    if not skipped_files:
        return exports_df
    paths = [files.escape_glob(unquote(row.address)) for row in skipped_files]
    skipped_df = read_export_folder(exports_df.sparkSession, paths, WHOLE_FILE_BYTES)
    return exports_df.unionByName(skipped_df, allowMissingColumns=True)


def read_customers_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = CUSTOMERS_SCHEMA,
    multi_line: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files that share one schema, failing on a mismatched header or a malformed record.

    If `schema` is None, types are inferred in an extra pass. Disable `multi_line` if no field contains a
    line break; large files are then split without a shuffle.
    """
    options = {"escape": '"', "mode": "FAILFAST"}
    df = spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=multi_line,
        **options,
    )
    records_df = (
        read_large_file_records(spark, path, whole_file_bytes) if multi_line else None
    )
    if records_df is None:
        return df
    header = transform(_fields(lower("record")), _unquote_field)
    if (
        invalid_header := records_df.filter("number = 1")
        .filter(header != lit([name.lower() for name in df.columns]))
        .first()
    ):
        raise ValueError(
            f"the header does not conform to the schema in {invalid_header.address}"
        )
    parsed_record = from_csv("record", df.schema.toDDL(), options)
    large_files_df = records_df.filter("number > 1").select(
        inline(array(parsed_record))
    )
    return df.filter(col("_metadata.file_size") <= whole_file_bytes).unionByName(
        large_files_df
    )
