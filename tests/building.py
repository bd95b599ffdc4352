"""Builders for small test inputs. All customers, orders and files created here are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworth.sources.tables import create_local_df

at = datetime.fromisoformat

FEATURE_SCHEMA = "frequency double, recency_cltv_week double, t_weekly double, monetary_cltv_avg double"


def line(invoice="1001", customer_id=1, quantity=1, price=5.0, **changes) -> dict:
    return {
        "invoice": invoice,
        "stock_code": "S1",
        "description": "mug",
        "quantity": quantity,
        "invoice_date": at("2010-01-15 10:00"),
        "price": price,
        "customer_id": customer_id,
        "country": "Homeland",
        "loaded_at": at("2010-01-16 02:00"),
    } | changes


def customer(
    master_id="c1",
    orders=3.0,
    spend=30.0,
    first="2020-01-01",
    last="2021-01-01",
    **changes,
) -> dict:
    return {
        "master_id": master_id,
        "order_channel": "Mobile",
        "last_order_channel": "Mobile",
        "first_order_date": first,
        "last_order_date": last,
        "last_order_date_online": last,
        "last_order_date_offline": None,
        "order_num_total_ever_online": orders,
        "order_num_total_ever_offline": 0.0,
        "customer_value_total_ever_offline": 0.0,
        "customer_value_total_ever_online": spend,
        "interested_in_categories_12": "[SHOES]",
    } | changes


def make_customer_update(
    update_id: int, changed_at: str, master_id: str, is_deleted=False, **changes
) -> dict:
    row = {"master_id": master_id} if is_deleted else customer(master_id, **changes)
    return row | {
        "update_id": update_id,
        "changed_at": at(changed_at),
        "is_deleted": is_deleted,
    }


def order(
    order_id: int, master_id="c1", placed="2021-06-10 12:00", amount=10.0, **changes
) -> dict:
    return {
        "order_id": order_id,
        "master_id": master_id,
        "channel": "Mobile",
        "order_time": at(placed),
        "amount": amount,
        "categories": ["SHOES"],
        "received_at": at(placed),
    } | changes


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def values(spark: SparkSession, numbers: Iterable[float | None]) -> DataFrame:
    return create_local_df(spark, [(number,) for number in numbers], "x double")


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _cell_xml(address: str, value: object) -> str:
    """Serialize a string as an inline string cell, a number as a numeric cell, or a (type, raw value) tuple as is."""
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    cell_type, raw_value = value if isinstance(value, tuple) else ("n", value)
    return f'<c r="{address}" t="{cell_type}"><v>{raw_value}</v></c>'


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    cells = (
        "".join(
            _cell_xml(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(row)
        )
        for row_number, row in enumerate(rows, start=1)
    )
    return "".join(
        f'<row r="{row_number}">{row}</row>'
        for row_number, row in enumerate(cells, start=1)
    )


def workbook(
    sheets: Mapping[str, str], shared_strings: str = "", properties: str = ""
) -> bytes:
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="link{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels_xml = (
        f'<Relationship Id="strings" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
        + "".join(
            f'<Relationship Id="link{index}" Type="{rels_ns}/worksheet" Target="sheets/{index}.xml"/>'
            for index in range(len(sheets))
        )
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook {main_ns} xmlns:r="{rels_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/strings.xml", f"<sst {main_ns}>{shared_strings}</sst>")
        for index, rows in enumerate(sheets.values()):
            archive.writestr(
                f"xl/sheets/{index}.xml",
                f"<worksheet {main_ns}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()
