"""Test Excel workbook ingestion. The corrupt files used here are synthetic."""

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.building import at, create_df, read_table_rows, build_sheet_xml, workbook
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillworth.plans.historical import run_historical_from_workbooks
from tillworth.plans.intake import run_workbook_load
from tillworth.queries import files
from tillworth.queries.historical import HISTORICAL_CLTV_SQL
from tillworth.queries.inputs import SHEET_NAME
from tillworth.sources.schemas import SHEET_HEADERS, WORKBOOK_FILES_SCHEMA
from tillworth.sources.workbooks import (
    parse_workbooks,
    read_excel_sheet,
    read_workbook_folder,
)

RAW_CELLS = ["1001", "S1", "mug", 2, 40148.5, 2.5, 7, "Homeland"]
PARSED_ROW = ("1001", "S1", "mug", 2, at("2009-12-01 12:00"), 2.5, 7, "Homeland")
CELL_PATTERN = r'(?s)<c r="([A-Z]+)(\d+)"(?: s="\d+")?(?: t="(\w+)")?>(.*?)</c>'


def cells(**overrides):
    return [
        overrides.get(header.replace(" ", ""), cell)
        for header, cell in zip(SHEET_HEADERS, RAW_CELLS, strict=True)
    ]


def sales(*rows, **workbook_kwargs):
    return workbook(
        {"Sales": build_sheet_xml([SHEET_HEADERS, *rows])}, **workbook_kwargs
    )


def parse_workbook_contents(spark, *contents):
    rows = [
        {"workbook_id": n, "file_name": f"{n}.xlsx", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return parse_workbooks(
        create_df(spark, rows, WORKBOOK_FILES_SCHEMA), "Sales"
    ).parsed_once()


def test_reads_named_sheet_and_maps_columns_by_header(spark):
    reordered_sheet = build_sheet_xml(
        [
            ["Note", *reversed(SHEET_HEADERS)],
            ["only a note"],
            ["x", *reversed(RAW_CELLS)],
        ]
    )
    content = workbook(
        {
            "sales": build_sheet_xml([SHEET_HEADERS, cells(Invoice="other sheet")]),
            "Sales": reordered_sheet,
        }
    )
    assert_rows_equal(
        parse_workbook_contents(spark, content).accepted(), [(0, 3, *PARSED_ROW)]
    )


def test_parses_all_cell_types(spark):
    shared_strings = '<si><r><t xml:space="preserve"> bold </t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si><si><t/></si>'
    content = sales(
        [
            1001.0,
            ("n", "1.2E+10"),
            ("s", 0),
            3.0,
            40148.999999,
            ("e", "#N/A"),
            ("n", 2**53 + 1),
            ("s", 1),
        ],
        [10.5, ("b", 1), ("str", "formula"), "", 40468.02083333, -1, None, None],
        [("e", "#REF!"), "", ("s", 1)],
        shared_strings=shared_strings,
    )
    assert_rows_equal(
        parse_workbook_contents(spark, content).accepted(),
        [
            (
                0,
                2,
                "1001",
                "12000000000",
                " bold plain",
                3,
                at("2009-12-02"),
                None,
                2**53 + 1,
                None,
            ),
            (
                0,
                3,
                "10.5",
                "TRUE",
                "formula",
                None,
                at("2010-10-17 00:30"),
                -1.0,
                None,
                None,
            ),
        ],
    )


def test_supports_missing_cell_references_and_1904_date_system(spark):
    row_without_refs = (
        "<row>" + "".join(f"<c><v>{value}</v></c>" for value in range(8)) + "</row>"
    )
    content = workbook(
        {"Sales": build_sheet_xml([SHEET_HEADERS]) + row_without_refs},
        properties='<workbookPr date1904="1"/>',
    )
    assert_rows_equal(
        parse_workbook_contents(spark, content).accepted(),
        [(0, 2, "0", "1", "2", 3, at("1904-01-05"), 5.0, 6, "7")],
    )


def test_quarantines_rows_with_type_errors(spark):
    invalid_cases = [
        ("text_in_number", cells(Quantity="2")),
        ("text_in_number", cells(InvoiceDate="soon")),
        ("fraction", cells(Quantity=1.5)),
        ("fraction", cells(CustomerID=7.25)),
        ("out_of_range", cells(Quantity=1e30)),
        ("out_of_range", cells(InvoiceDate=1e18)),
    ]
    result = parse_workbook_contents(
        spark, sales(*(row for _, row in invalid_cases), RAW_CELLS)
    )
    assert_rows_equal(
        result.quarantine().select("row_no", "reason"),
        [(n, reason) for n, (reason, _) in enumerate(invalid_cases, 2)],
    )
    assert '"soon"' in result.quarantine().filter("row_no = 3").first().raw
    assert_rows_equal(result.ledger("rows"), [(0, "ok", 1, 6)])


def test_invalid_workbook_reports_status_and_yields_no_rows(spark):
    cases = [
        ("unreadable", b""),
        ("unreadable", sales(RAW_CELLS)[:300]),
        (
            "unreadable",
            workbook(
                {
                    "Sales": build_sheet_xml([SHEET_HEADERS, *[RAW_CELLS] * 11_000])
                    + "<row><c>"
                }
            ),
        ),
        ("unreadable", sales(cells(Invoice=("s", 99)))),
        ("no_sheet", workbook({"Sales ": build_sheet_xml([SHEET_HEADERS, RAW_CELLS])})),
        (
            "bad_header",
            workbook({"Sales": build_sheet_xml([SHEET_HEADERS[1:], RAW_CELLS])}),
        ),
        (
            "bad_header",
            workbook({"Sales": build_sheet_xml([[], SHEET_HEADERS, RAW_CELLS])}),
        ),
        ("bad_header", workbook({"Sales": ""})),
        ("ok", sales()),
    ]
    result = parse_workbook_contents(spark, *(content for _, content in cases))
    assert_rows_equal(
        result.ledger("rows"),
        [(n, status, 0, 0) for n, (status, _) in enumerate(cases)],
    )
    assert result.quarantine().count() == 8


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "north.xlsx").write_bytes(
        sales(cells(Invoice=1001), cells(CustomerID=8), cells(Price="free"))
    )
    (input_dir / "south branch.xlsx").write_bytes(sales(cells(Invoice="1001")))
    (input_dir / "cut.xlsx").write_bytes(b"PK")
    (input_dir / "notes.txt").write_text("not a workbook")
    return str(input_dir)


def test_folder_load_is_idempotent(spark, folder, output):
    for _ in range(2):
        loaded_df = run_workbook_load(
            read_workbook_folder(spark, folder), output, "Sales"
        )
    assert loaded_df.count() == 3
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("reason"),
        [("unreadable",), ("text_in_number",)],
    )
    assert_rows_equal(
        read_excel_sheet(spark, f"{folder}/south branch.xlsx", "Sales"), [PARSED_ROW]
    )


def test_invoice_in_two_workbooks_counts_as_one_transaction(spark, folder, output):
    cltv_df = run_historical_from_workbooks(
        read_workbook_folder(spark, folder), output, "Sales"
    )
    assert_rows_equal(
        cltv_df.select("customer_id", "total_transaction", "total_price"),
        [(7, 1, 10.0), (8, 1, 5.0)],
    )


def read_sheet_with_regex(content, sheet_name):
    """Return (row number, cells in header order) pairs. Only supports the simple XML of the stored workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id_match = re.search(
        f'name="{sheet_name}"[^>]*r:id="(.*?)"', parts["workbook.xml"]
    )
    if not rel_id_match:
        return []
    sheet_path = re.search(
        f'Id="{rel_id_match[1]}"[^>]*Target="(.*?)"', parts["_rels/workbook.xml.rels"]
    )[1]

    def extract_text(xml):
        return html.unescape(re.sub("<.*?>", "", xml))

    shared_strings = [
        extract_text(entry)
        for entry in re.findall("(?s)<si>.*?</si>", parts.get("sharedStrings.xml", ""))
    ]
    parsers = {
        "s": lambda index: shared_strings[int(index)],
        "inlineStr": str,
        "e": lambda _: "",
        "": float,
    }
    rows = defaultdict(dict)
    for column, row_no, cell_type, cell_xml in re.findall(
        CELL_PATTERN, parts[sheet_path]
    ):
        if (value := parsers[cell_type](extract_text(cell_xml))) != "":
            rows[int(row_no)][column] = value
    column_by_header = {header: column for column, header in rows.pop(1).items()}
    if not set(column_by_header) >= set(SHEET_HEADERS):
        return []
    return [
        (row_no, [row.get(column_by_header[header]) for header in SHEET_HEADERS])
        for row_no, row in rows.items()
    ]


def reference_accepted_rows(workbook_id, content):
    def to_text(cell):
        return f"{cell:.0f}" if isinstance(cell, float) else cell

    for row_no, row in read_sheet_with_regex(content, SHEET_NAME):
        (
            invoice,
            stock_code,
            description,
            quantity,
            serial_date,
            price,
            customer_id,
            country,
        ) = row
        if (
            row == [None] * 8
            or str in map(type, row[3:7])
            or (quantity or 0) % 1
            or (customer_id or 0) % 1
        ):
            continue
        invoice_date = serial_date and at("1899-12-30") + timedelta(
            seconds=round(serial_date * 86_400)
        )
        quantity, customer_id = (
            None if cell is None else int(cell) for cell in (quantity, customer_id)
        )
        yield workbook_id, row_no, to_text(invoice), to_text(stock_code), to_text(
            description
        ), quantity, invoice_date, price, customer_id, to_text(country)


def test_stored_workbook_ingestion_audit_and_cltv_match_reference(
    spark, medium_tables, tmp_path
):
    workbook_files = read_table_rows(medium_tables, "invoice_workbooks")
    loaded_df = files.ingest_invoice_workbooks(spark, medium_tables)
    assert_rows_equal(
        loaded_df,
        [
            row
            for file in workbook_files
            for row in reference_accepted_rows(file["workbook_id"], file["file_bytes"])
        ],
    )

    audit_df = files.workbook_audit(spark, medium_tables).select(
        "workbook_id", "accepted_rows"
    )
    assert audit_df.count() == len(workbook_files)
    assert_rows_equal(
        audit_df.filter("accepted_rows > 0"), loaded_df.groupBy("workbook_id").count()
    )

    lines_df = loaded_df.selectExpr(
        "* EXCEPT (workbook_id, row_no)", "localtimestamp() AS loaded_at"
    )
    lines_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert_matches_sql(
        files.historical_cltv_from_workbooks(spark, medium_tables),
        HISTORICAL_CLTV_SQL,
        str(tmp_path),
    )
