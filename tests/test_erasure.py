"""Tests that a purge removes erased customers from every file it wrote and leaves other customers intact."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import customer, create_df, order, make_customer_update
from tests.comparing import assert_rows_equal
from tests.stopping import list_data_files, stopped_while_writing
from tillworth.plans.erasure import (
    StaleVersionWarning,
    get_current_version,
    run_compaction,
    run_purge,
)
from tillworth.plans.incremental import run_customer_upsert
from tillworth.queries.inputs import ANALYSIS_DATE, SAVED_MODELS
from tillworth.sources.schemas import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    ORDERS_SCHEMA,
)

UPDATES = [
    make_customer_update(1, "2021-06-02", "gone"),
    *[make_customer_update(2, "2021-06-05", "gone", is_deleted=True)] * 2,
    make_customer_update(3, "2021-06-05", "revived", is_deleted=True),
    make_customer_update(4, "2021-06-05", "revived"),
    make_customer_update(5, "2021-06-05", "stranger", is_deleted=True),
]


@pytest.fixture
def purge(spark, output):
    master_ids = ["gone", "revived", "later", "loyal"]
    customers_df = create_df(
        spark,
        [customer(master_id, spend=20.0 + n) for n, master_id in enumerate(master_ids)],
        CUSTOMERS_SCHEMA,
    )
    orders_df = create_df(
        spark,
        [order(1, "gone"), order(1, "gone"), order(2, "revived"), order(3, None)],
        ORDERS_SCHEMA,
    )
    job = partial(
        run_purge,
        customers_df,
        orders=orders_df,
        models=SAVED_MODELS,
        output=output,
        analysis_date=ANALYSIS_DATE,
    )
    return lambda updates: job(create_df(spark, updates, CUSTOMER_UPDATES_SCHEMA))


def list_table_files(output):
    return list_data_files(output) - list_data_files(f"{output}/erasures")


def find_folders_with_customer(output, master_id):
    return {
        str(path.parent)
        for path in list_table_files(output)
        if repr(master_id) in str(pq.read_table(path).to_pylist())
    }


def test_purge_is_audited_and_ignores_late_arriving_older_update(spark, purge, output):
    expected_audit = [
        ("customers", 4, 1, 3, 1, 3),
        ("updates", 6, 4, 2, 2, 1),
        ("scores", 4, 1, 3, 1, 3),
    ]
    assert_rows_equal(purge(UPDATES), [*expected_audit, ("orders", 4, 2, 4, 1, 1)])
    assert not find_folders_with_customer(output, "gone")
    orders_df = spark.read.parquet(get_current_version(spark, f"{output}/orders"))
    assert_rows_equal(
        orders_df,
        [
            row.values()
            for row in (
                order(1, None),
                order(1, None),
                order(2, "revived"),
                order(3, None),
            )
        ],
    )

    files_before = list_table_files(output)
    assert (
        purge([make_customer_update(6, "2021-06-03", "gone")])
        .filter("rows_purged > 0")
        .isEmpty()
    )
    assert list_table_files(output) == files_before
    erasures_df = spark.read.parquet(get_current_version(spark, f"{output}/erasures"))
    assert_rows_equal(erasures_df.select("master_id"), [("gone",), ("stranger",)])


def test_interrupted_purge_resumes_and_next_purge_lists_stale_versions(purge, output):
    with stopped_while_writing("orders/000001"):
        purge(UPDATES)
    assert_rows_equal(purge(UPDATES).select("rows_after"), [(3,), (2,), (3,), (4,)])
    assert not find_folders_with_customer(output, "gone")

    with pytest.warns(StaleVersionWarning):
        purge([make_customer_update(7, "2021-07-01", "later", is_deleted=True)])
    assert set(
        json.loads(Path(output, "_TO_REMOVE").read_text())
    ) == find_folders_with_customer(output, "later")


def test_compaction_after_upsert_keeps_only_tombstone_for_erased_customer(
    spark, output
):
    customers_df = create_df(
        spark,
        [customer("gone", order_channel="telltale"), *map(customer, "abc")],
        CUSTOMERS_SCHEMA,
    )
    erasure_df = create_df(spark, UPDATES[1:2], CUSTOMER_UPDATES_SCHEMA)
    remaining_df = run_customer_upsert(customers_df, erasure_df, output)
    with pytest.warns(StaleVersionWarning):
        stale_folders = {row.folder for row in run_compaction(output).collect()}
    assert find_folders_with_customer(output, "telltale") < stale_folders
    assert len(find_folders_with_customer(output, "gone") - stale_folders) == 1
    assert_rows_equal(
        run_customer_upsert(customers_df, erasure_df, output), remaining_df
    )
