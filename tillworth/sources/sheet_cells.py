"""Executor-side workbook parsing that extracts the raw cells of one worksheet.

An `.xlsx` file is a ZIP archive of XML parts, which Spark cannot read natively. All later steps, such as
type casting and row validation, use Spark expressions.
"""

import io
import itertools
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = """workbook_id long, file_name string, status string, date1904 boolean, row_no int,
    texts array<string>, numbers array<string>"""
_ARROW_TYPES = {
    "workbook_id": pa.int64(),
    "file_name": pa.string(),
    "status": pa.string(),
    "date1904": pa.bool_(),
    "row_no": pa.int32(),
    "texts": pa.list_(pa.string()),
    "numbers": pa.list_(pa.string()),
}
_ROWS_PER_BATCH = 10_000
_EMPTY_CELL = (None, None)

# Exceptions that parsing a corrupt, encrypted or non-XLSX file can raise.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Cell = tuple[str | None, str | None]


class _InvalidSheetError(Exception):
    """Raised when a readable workbook's requested sheet is missing or invalid. The message is the file status."""


def _get_namespace(element: ElementTree.Element) -> str:
    """Return the tag's `{...}` namespace, which differs between Transitional and Strict OOXML."""
    return element.tag[: element.tag.rfind("}") + 1]


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(holder: ElementTree.Element) -> str:
    """Return the text of a string element, concatenating any rich text runs."""
    ns = _get_namespace(holder)
    return "".join(
        element.findtext(f"{ns}t", "")
        for element in (holder, *holder.findall(f"{ns}r"))
    )


def _parse_cell(
    cell: ElementTree.Element, ns: str, shared_strings: Sequence[str]
) -> _Cell:
    """Parse a cell into (text, raw numeric string), of which at most one is set."""
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{ns}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{ns}is"))) or None, None
    if not raw_value or cell_type == "e":
        return _EMPTY_CELL
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None, None
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE", None
    return (None, raw_value) if cell_type == "n" else (raw_value, None)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _rows(
    archive: zipfile.ZipFile, part_path: str, ns: str, shared_strings: Sequence[str]
) -> Iterator[tuple[int, dict[int, _Cell]]]:
    """Yield each row's number and its cells by column. A row or cell without a reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(archive, part_path, f"{ns}row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row.findall(f"{ns}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cells[column] = _parse_cell(cell, ns, shared_strings)
        yield row_no, cells


def _iter_sheet_rows(
    content: bytes, sheet_name: str, headers: Sequence[str]
) -> Iterator[tuple]:
    """Yield (date1904, row_no, texts, numbers) for each row with a value in at least one requested column."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    part_paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part_path = posixpath.normpath(
            posixpath.join("xl", rel.attrib["Target"])
        ).lstrip("/")
        part_paths[rel.attrib["Id"]] = part_paths[
            posixpath.basename(rel.attrib["Type"])
        ] = part_path

    sheets = {
        sheet.get("name"): sheet.attrib
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
    }
    if sheet_name not in sheets:
        raise _InvalidSheetError("no_sheet")
    rel_id = {
        name.rpartition("}")[2]: value for name, value in sheets[sheet_name].items()
    }["id"]
    date1904 = any(
        node.get("date1904") in ("1", "true")
        for node in workbook.iterfind("{*}workbookPr")
    )
    ns = _get_namespace(workbook)
    shared_strings_path = part_paths.get("sharedStrings")
    shared_strings = (
        list(
            map(_extract_text, _iter_elements(archive, shared_strings_path, f"{ns}si"))
        )
        if shared_strings_path
        else []
    )

    columns = None
    for row_no, cells in _rows(archive, part_paths[rel_id], ns, shared_strings):
        if row_no == 1:
            column_by_header = {
                text: column
                for column, (text, _) in sorted(cells.items(), reverse=True)
            }
            columns = (
                [column_by_header[header] for header in headers]
                if column_by_header.keys() >= set(headers)
                else None
            )
        elif columns:
            selected_cells = [cells.get(column, _EMPTY_CELL) for column in columns]
            if any(cell != _EMPTY_CELL for cell in selected_cells):
                yield date1904, row_no, *zip(*selected_cells, strict=True)
    if not columns:
        raise _InvalidSheetError("bad_header")


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), schema=pa.schema(_ARROW_TYPES)
    )


def unpack_sheets(
    sheet_name: str, headers: Sequence[str], workbooks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert (id, name, bytes) rows into worksheet rows, plus one status row per workbook.

    A workbook's rows are buffered until its sheet is fully parsed, so a corrupt workbook yields no partial
    data. The file format limits a sheet to about a million rows, which bounds the buffer.
    """
    for batch in workbooks:
        for file_row in zip(*batch.columns, strict=True):
            workbook_id, file_name, content = (value.as_py() for value in file_row)
            rows = (
                (workbook_id, file_name, "ok", *record)
                for record in _iter_sheet_rows(content, sheet_name, headers)
            )
            try:
                status, output_batches = "ok", list(
                    map(_to_record_batch, itertools.batched(rows, _ROWS_PER_BATCH))
                )
            except _InvalidSheetError as error:
                status, output_batches = str(error), []
            except _CORRUPT_WORKBOOK_ERRORS:
                status, output_batches = "unreadable", []
            yield _to_record_batch(
                [(workbook_id, file_name, status, None, None, None, None)]
            )
            yield from output_batches
