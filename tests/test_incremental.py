"""Test that incremental jobs produce the same tables regardless of batching, replays or interruptions."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    customer,
    create_df,
    line,
    order,
    make_customer_update,
    write_parquet,
)
from tests.comparing import assert_rows_equal
from tests.stopping import (
    list_data_files,
    count_spark_jobs,
    corrupt_parquet_files,
    stopped_while_writing,
)
from tillworth.operators.historical import historical_cltv
from tillworth.operators.orders import merge_orders
from tillworth.plans.incremental import (
    run_customer_upsert,
    run_incremental_historical,
    run_order_merge,
)
from tillworth.sources.schemas import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    ORDERS_SCHEMA,
)


@pytest.fixture
def customers(spark):
    return create_df(
        spark, [customer("c1"), customer("c2"), customer("c3")], CUSTOMERS_SCHEMA
    )


def test_delete_takes_precedence_over_late_arriving_older_update(
    spark, customers, output
):
    deletes_df = create_df(
        spark,
        [
            make_customer_update(1, "2021-06-10", "c1", True),
            make_customer_update(2, "2021-06-10", "c2", True),
        ],
        CUSTOMER_UPDATES_SCHEMA,
    )
    late_updates_df = create_df(
        spark,
        [
            make_customer_update(3, "2021-06-09", "c1"),
            make_customer_update(4, "2021-06-11", "c2"),
        ],
        CUSTOMER_UPDATES_SCHEMA,
    )
    run_customer_upsert(customers, deletes_df, output)
    with stopped_while_writing("customers/0+2_"):
        run_customer_upsert(customers, late_updates_df, output)
    assert_rows_equal(
        run_customer_upsert(customers, deletes_df, output).select("master_id"),
        [("c3",)],
    )

    current_df = run_customer_upsert(customers, late_updates_df, output)
    assert_rows_equal(
        current_df.select("master_id", "update_id"), [("c2", 4), ("c3", None)]
    )
    files_before = list_data_files(output)
    assert_rows_equal(
        run_customer_upsert(customers, late_updates_df, output), current_df
    )
    assert list_data_files(output) == files_before


@pytest.mark.parametrize("stop_at", ["/quarantine/", "customer_summaries/0+1_"])
def test_orders_are_merged_exactly_once_when_input_grows_after_interruption(
    spark, customers, output, stop_at
):
    initial_orders = [
        order(1),
        order(1),
        order(2, "new", channel="Offline"),
        order(3, None),
    ]
    all_orders_df = create_df(
        spark,
        [*initial_orders, order(4, "new", "2021-06-01"), order(5, placed="2021-07-01")],
        ORDERS_SCHEMA,
    )
    with stopped_while_writing(stop_at):
        run_order_merge(
            customers, create_df(spark, initial_orders, ORDERS_SCHEMA), output
        )

    merged_df = run_order_merge(customers, all_orders_df, output)
    assert_rows_equal(merged_df, merge_orders(customers, all_orders_df))
    assert_rows_equal(
        merged_df.filter("new_orders > 0").select(
            "master_id", "first_order_date", "new_orders"
        ),
        [("c1", at("2020-01-01"), 2), ("new", at("2021-06-01"), 2)],
    )
    quarantine_paths = [
        str(marker.parent) for marker in Path(output, "quarantine").glob("*/_SUCCESS")
    ]
    assert_rows_equal(
        spark.read.parquet(*quarantine_paths).select("order_id", "reason"),
        [(3, "no_customer")],
    )


LOADED_LINES = [
    line("C1", 1, loaded_at=at("2009-12-31")),
    line("1", 1, price=10.0),
    line("2", 2, price=20.0),
    line("1", 1, price=5.0, loaded_at=at("2010-04-01")),
    line("3", 2, price=10.0, loaded_at=at("2010-05-01")),
    line("1", 1, price=5.0, loaded_at=at("2010-05-01")),
]
EXPECTED_LOAD_LOG = [
    (date(2009, 10, 1), 0, 0, 0, 0, None, None),
    (date(2010, 1, 1), 2, 2, 2, 2, 1.0, 25.0),
    (date(2010, 4, 1), 3, 2, 2, 3, 0.5, 130.0),
]


@pytest.mark.parametrize(
    "stop_at", ["received_lines", "customer_totals/0+1_", "load_log"]
)
def test_loads_resume_after_interruption_and_are_idempotent(
    spark, output, stop_at, monkeypatch
):
    monkeypatch.setattr("tillworth.plans.incremental.BYTES_PER_BATCH", 1)
    lines = create_df(spark, LOADED_LINES, INVOICE_LINES_SCHEMA)
    with stopped_while_writing(stop_at):
        run_incremental_historical(lines, output)
    monkeypatch.undo()
    for _ in range(2):
        assert_rows_equal(run_incremental_historical(lines, output), EXPECTED_LOAD_LOG)
    assert_rows_equal(
        spark.read.parquet(f"{output}/historical_cltv"), historical_cltv(lines)
    )


def test_load_log_handles_partial_and_out_of_order_loads(spark, output):
    for batch in (LOADED_LINES[2:5], LOADED_LINES[5:], LOADED_LINES[:2]):
        load_log = run_incremental_historical(
            create_df(spark, batch, INVOICE_LINES_SCHEMA), output
        )
    assert_rows_equal(load_log, EXPECTED_LOAD_LOG)


def test_new_lines_are_processed_regardless_of_load_timestamp(spark, tmp_path, output):
    def ingest_and_verify():
        lines = spark.read.parquet(str(tmp_path / "inbox"))
        run_incremental_historical(lines, output)
        assert_rows_equal(
            spark.read.parquet(f"{output}/historical_cltv"), historical_cltv(lines)
        )
        return list_data_files(f"{output}/customer_totals")

    write_parquet(
        tmp_path / "inbox" / "first.parquet", LOADED_LINES[2:], INVOICE_LINES_SCHEMA
    )
    ingest_and_verify()
    same_time_line = line("4", 3, loaded_at=at("2010-05-01"))
    earlier_line = line("5", 4, price=7.0, loaded_at=at("2010-04-02"))
    write_parquet(
        tmp_path / "inbox" / "second.parquet",
        [same_time_line, earlier_line, LOADED_LINES[-1]],
        INVOICE_LINES_SCHEMA,
    )
    files_before = ingest_and_verify()
    write_parquet(
        tmp_path / "inbox" / "first.parquet", LOADED_LINES[:1:-1], INVOICE_LINES_SCHEMA
    )
    assert ingest_and_verify() == files_before


def test_new_load_skips_already_processed_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    write_parquet(input_dir / "first.parquet", LOADED_LINES[:3], INVOICE_LINES_SCHEMA)
    run_incremental_historical(spark.read.parquet(str(input_dir)), output)
    corrupt_parquet_files([input_dir / "first.parquet"])
    write_parquet(input_dir / "second.parquet", LOADED_LINES[3:], INVOICE_LINES_SCHEMA)
    assert_rows_equal(
        run_incremental_historical(spark.read.parquet(str(input_dir)), output),
        EXPECTED_LOAD_LOG,
    )


def test_large_single_file_load_is_written_by_multiple_tasks(
    spark, tmp_path, output, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [
        line(f"{prefix}{number // 2}", number // 4)
        for number in range(1000)
        for prefix in ("", "C")
    ]
    write_parquet(tmp_path / "inbox" / "lines.parquet", rows, INVOICE_LINES_SCHEMA)
    load_log = run_incremental_historical(
        spark.read.parquet(str(tmp_path / "inbox")), output
    )
    assert_rows_equal(
        load_log.select("clean_lines", "customers", "invoices"), [(1000, 250, 500)]
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(f"{output}/received_lines")
    ]
    assert sum(rows_per_file) == len(rows)
    assert max(rows_per_file) < len(rows) / 3


def test_upsert_job_count_does_not_scale_with_update_date_range(
    spark, customers, tmp_path
):
    def count_upsert_jobs(days_apart):
        rows = [
            make_customer_update(
                n, f"{date(2021, 6, 1) + timedelta(n * days_apart)}", f"c{n}"
            )
            for n in range(26)
        ]
        updates_df = create_df(spark, rows, CUSTOMER_UPDATES_SCHEMA)
        return count_spark_jobs(
            spark,
            partial(
                run_customer_upsert,
                customers,
                updates_df,
                str(tmp_path / str(days_apart)),
            ),
        )

    assert count_upsert_jobs(days_apart=7) <= count_upsert_jobs(days_apart=0) + 1
