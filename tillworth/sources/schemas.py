"""Schema definitions for the input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHEET_LINES_SCHEMA = _schema(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=LongType(),
    invoice_date=TimestampNTZType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

# Worksheet headers for the columns in SHEET_LINES_SCHEMA, in the same order.
SHEET_HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

INVOICE_LINES_SCHEMA = StructType(
    [*SHEET_LINES_SCHEMA, *_schema(loaded_at=TimestampNTZType())]
)

CUSTOMERS_SCHEMA = _schema(
    master_id=StringType(),
    order_channel=StringType(),
    last_order_channel=StringType(),
    first_order_date=StringType(),
    last_order_date=StringType(),
    last_order_date_online=StringType(),
    last_order_date_offline=StringType(),
    order_num_total_ever_online=DoubleType(),
    order_num_total_ever_offline=DoubleType(),
    customer_value_total_ever_offline=DoubleType(),
    customer_value_total_ever_online=DoubleType(),
    interested_in_categories_12=StringType(),
)

# The online and offline order count and spend columns.
CUSTOMER_MEASURE_COLUMNS = tuple(
    field.name for field in CUSTOMERS_SCHEMA if field.dataType == DoubleType()
)

CUSTOMER_UPDATES_SCHEMA = StructType(
    [
        *_schema(
            update_id=LongType(),
            changed_at=TimestampNTZType(),
            is_deleted=BooleanType(),
        ),
        *CUSTOMERS_SCHEMA,
    ]
)

ORDERS_SCHEMA = _schema(
    order_id=LongType(),
    master_id=StringType(),
    channel=StringType(),
    order_time=TimestampNTZType(),
    amount=DoubleType(),
    categories=ArrayType(StringType()),
    received_at=TimestampNTZType(),
)

WORKBOOK_FILES_SCHEMA = _schema(
    workbook_id=LongType(), file_name=StringType(), file_bytes=BinaryType()
)

CSV_FILES_SCHEMA = _schema(
    file_id=LongType(), file_name=StringType(), file_text=StringType()
)
