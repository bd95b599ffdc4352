"""Tests for loading customer CSV exports. All malformed inputs here are synthetic."""

import csv
import io
import random
import re

import pytest

from tests.building import customer, create_df, read_table_rows
from tests.comparing import assert_rows_equal
from tillworth.operators.versions import deduplicate_customers
from tillworth.plans.intake import run_export_load
from tillworth.queries import files
from tillworth.sources.customer_csv import (
    parse_exports,
    read_customers_csv,
    read_export_folder,
)
from tillworth.sources.schemas import (
    CSV_FILES_SCHEMA,
    CUSTOMER_MEASURE_COLUMNS,
    CUSTOMERS_SCHEMA,
)

HEADER = ",".join(CUSTOMERS_SCHEMA.names)
SPECIAL_CHARACTERS = 'a ,"\n\r\\$é\N{WRAPPED PRESENT}\N{LINE SEPARATOR}'


def record(master_id="c1", orders="3", categories="[]"):
    return f"{master_id},Mobile,Mobile,2020-01-01,2021-01-01,2021-01-01,,{orders},0,0,30,{categories}"


def parse_csv_texts(spark, *texts):
    rows = [
        {"file_id": n, "file_name": "same.csv", "file_text": text}
        for n, text in enumerate(texts)
    ]
    return parse_exports(create_df(spark, rows, CSV_FILES_SCHEMA)).parsed_once()


def read_with_csv_module(file_id, text):
    """Yield the records that should be accepted, assuming the text has no unclosed quotes."""
    rows = csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
    header, *records = [row for row in rows if row] or [[]]
    for fields in records:
        if len(fields) == len(header) and set(header) >= set(CUSTOMERS_SCHEMA.names):
            row = {
                name: fields[header.index(name)] or None
                for name in CUSTOMERS_SCHEMA.names
            }
            numbers = {
                name: row[name] for name in CUSTOMER_MEASURE_COLUMNS if row[name]
            }
            if all(
                re.fullmatch(r"-?\d+(\.\d+)?", number) for number in numbers.values()
            ):
                yield file_id, *(
                    row | {name: float(number) for name, number in numbers.items()}
                ).values()


def test_ingested_exports_match_csv_module(spark, medium_tables):
    exports = read_table_rows(medium_tables, "customer_csv_files")
    expected = [
        row
        for export in exports
        for row in read_with_csv_module(export["file_id"], export["file_text"])
    ]
    assert_rows_equal(files.ingest_customer_csv(spark, medium_tables), expected)


def test_arbitrary_text_round_trips(spark):
    rng, texts, expected = random.Random(3), [], []
    for file_id in range(40):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*CUSTOMERS_SCHEMA.names, "extra"], 13),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\r\n", "\r\n\n"]),
        )
        writer.writeheader()
        for _ in range(10):
            row = {
                name: "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(6)))
                for name in CUSTOMERS_SCHEMA.names
            }
            row |= {name: rng.uniform(-9, 9) for name in CUSTOMER_MEASURE_COLUMNS}
            writer.writerow(row)
            expected.append((file_id, *(value or None for value in row.values())))
        texts.append(rng.choice(["", "\N{BOM}", "\N{BOM}\r\n"]) + buffer.getvalue())
    assert_rows_equal(parse_csv_texts(spark, *texts).accepted(), expected)


def test_long_fields_and_files_are_not_truncated(spark):
    long_field = 'a""\n' * 200_000
    text = "\n".join(
        [HEADER, record(categories=f'"{long_field}"'), *[record()] * 20_000]
    )
    stats_df = (
        parse_csv_texts(spark, text)
        .accepted()
        .selectExpr("count(*)", "max(length(interested_in_categories_12))")
    )
    assert_rows_equal(stats_df, [(20_001, 600_000)])


def test_malformed_records_are_quarantined_with_raw_text(spark):
    malformed_records = [
        ("field_count", record() + ",extra"),
        ("field_count", " "),
        *(
            ("bad_number", record(orders=text))
            for text in ['"3,0"', "several", "NaN", "Infinity", "1e999", "3d", "."]
        ),
        ("unclosed_quote", record(categories='"[SHOES') + "\n" + record("swallowed")),
    ]
    valid_records = [record('5" nail', "+.5e1"), record("blank", '""')]
    parsed = parse_csv_texts(
        spark,
        "\n".join([HEADER, *valid_records, *(text for _, text in malformed_records)]),
    )
    assert_rows_equal(parsed.quarantine().select("reason", "raw"), malformed_records)
    assert_rows_equal(
        parsed.accepted().select("master_id", CUSTOMER_MEASURE_COLUMNS[0]),
        [('5" nail', 5.0), ("blank", None)],
    )


def test_every_file_gets_a_status(spark):
    cases = [
        ("", "empty", 0),
        ("\N{BOM}\r\n\n", "empty", 0),
        (f"{HEADER.upper()}\n{record()}", "bad_header", 0),
        (f" {HEADER}\n{record()}", "bad_header", 0),
        (HEADER, "ok", 0),
        (f"{HEADER}\n{record()}\n{record()}\n", "ok", 2),
    ]
    file_status_df = parse_csv_texts(spark, *(text for text, _, _ in cases)).ledger(
        "records"
    )
    assert_rows_equal(
        file_status_df,
        [(n, status, count, 0) for n, (_, status, count) in enumerate(cases)],
    )


def test_folder_load_is_idempotent(spark, tmp_path, output):
    (tmp_path / "one.csv").write_text(f"\N{BOM}{HEADER}\r\n{record('é')}", newline="")
    (tmp_path / "two.csv").write_text("master_id\nc2")
    (tmp_path / "zero bytes.csv").touch()
    for _ in range(2):
        loaded_df = run_export_load(read_export_folder(spark, str(tmp_path)), output)
    assert_rows_equal(loaded_df.select("master_id"), [("é",)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("reason"),
        [("bad_header",), ("empty",)],
    )


def test_read_customers_csv_preserves_quoted_lists_and_rejects_mismatched_header(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text(
        HEADER + "\n" + record(categories='"[SPORT, ""SHOES""]"')
    )
    expected = customer(interested_in_categories_12='[SPORT, "SHOES"]').values()
    assert_rows_equal(read_customers_csv(spark, str(tmp_path / "good.csv")), [expected])
    (tmp_path / "other.csv").write_text(
        ",".join(reversed(CUSTOMERS_SCHEMA.names)) + "\n" + record()
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_customers_csv(spark, str(tmp_path / "other.csv")).collect()


def test_large_file_split_across_tasks_preserves_quoted_newlines(
    spark, tmp_path, set_conf
):
    rng, buffer = random.Random(11), io.StringIO()
    category_lists = [
        "".join(rng.choices(["a,", '"', "\n", "\n\n", "é"], k=rng.choice([1, 5, 900])))
        for _ in range(120)
    ]
    rows = [
        customer(f"c{i}", interested_in_categories_12=categories)
        for i, categories in enumerate(category_lists)
    ]
    csv.writer(buffer).writerows(
        [CUSTOMERS_SCHEMA.names, *(row.values() for row in rows)]
    )
    (tmp_path / "large.csv").write_text(
        f'\N{BOM}{buffer.getvalue()}\r\n{record("5" + chr(34))}', newline=""
    )
    (tmp_path / "small.csv").write_text(f"{HEADER}\n{record('small')}")
    rows += [
        customer(name, interested_in_categories_12="[]") for name in ('5"', "small")
    ]

    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    assert_rows_equal(
        read_customers_csv(spark, str(tmp_path), whole_file_bytes=1000),
        [row.values() for row in rows],
    )
    parsed_splits = parse_exports(
        read_export_folder(
            spark, str(tmp_path), whole_file_bytes=1000, records_per_part=50
        )
    )
    assert_rows_equal(
        parsed_splits.rows, parse_exports(read_export_folder(spark, str(tmp_path))).rows
    )


def test_removes_duplicates_and_rejects_conflicting_or_missing_ids(spark):
    rows = [
        *[customer("copied")] * 3,
        customer("torn"),
        customer("torn"),
        customer("torn", spend=None),
        customer(None),
    ]
    customers_df, rejected_df = deduplicate_customers(
        create_df(spark, [*rows, customer("Copied")], CUSTOMERS_SCHEMA)
    )
    assert_rows_equal(
        customers_df, [customer("copied").values(), customer("Copied").values()]
    )
    assert_rows_equal(
        rejected_df.select("master_id", "reason"),
        [*[("torn", "conflicting_id")] * 3, (None, "missing_id")],
    )
