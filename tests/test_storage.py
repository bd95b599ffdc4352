from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.building import create_df, line, order
from tests.comparing import assert_rows_equal
from tests.stopping import list_data_files, corrupt_parquet_files, stopped_while_writing
from tillworth.plans.stores import OrderStore
from tillworth.runtime import (
    materialize,
    run_concurrently,
    get_shared_dir,
    staging_scope,
)
from tillworth.sources import files
from tillworth.sources.batches import BatchLog, KeyedTable
from tillworth.sources.schemas import INVOICE_LINES_SCHEMA, ORDERS_SCHEMA
from tillworth.sources.tables import (
    MissingColumnsError,
    publish_tables,
    read_table,
    create_local_df,
    stream_table,
)

SCHEMA = "key string, amount long"


def open_table(spark, path):
    return KeyedTable(spark, path, SCHEMA, ["key"], rows_per_bucket=3)


def test_keyed_table_is_consistent_across_snapshots_and_writes_incrementally(
    spark, output
):
    assert open_table(spark, output).read().count() == 0
    written_counts = []
    for batch_id, keys in enumerate(["abcefghi", "a", "ad", "b", "aa"]):
        files_before = list_data_files(output)
        open_table(spark, output).add(
            f"batch_{batch_id}",
            create_local_df(spark, [(key, 1) for key in keys], SCHEMA),
        )
        written_counts.append(
            spark.read.parquet(
                *map(str, list_data_files(output) - files_before)
            ).count()
        )
        if batch_id == 2:
            earlier_version_df = open_table(spark, output).read()

    unchanged_rows = [(key, 1) for key in "cefghi"]
    assert_rows_equal(
        open_table(spark, output).read(),
        [("a", 5), ("b", 2), ("d", 1), *unchanged_rows],
    )
    assert_rows_equal(
        earlier_version_df, [("a", 3), ("b", 1), ("d", 1), *unchanged_rows]
    )
    assert written_counts == [8, 1, 2, 9, 1]


def test_single_key_batch_reads_only_one_bucket(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], rows_per_bucket=100)
    table.open_with(
        lambda: spark.range(2000).selectExpr("string(id) AS key", "id AS amount")
    )
    (snapshot_dir,) = Path(output).iterdir()
    key_bucket = (
        spark.read.parquet(str(snapshot_dir)).filter("key = '7'").first().bucket
    )
    assert (
        corrupt_parquet_files(
            path
            for path in list_data_files(output)
            if path.parent.name != f"bucket={key_bucket}"
        )
        == 19
    )

    batch_df = create_local_df(spark, [("7", 1)], SCHEMA)
    for batch_id in range(10):
        table.add(f"batch{batch_id}", batch_df)
    assert_rows_equal(table.lookup(batch_df), [("7", 17)])


def test_compaction_leaves_superseded_rows_only_in_returned_directories(spark, output):
    table = open_table(spark, output)
    erased_df = create_local_df(spark, [("a", None)], SCHEMA)
    table.open_with(
        lambda: create_local_df(spark, [("a", 99), ("b", 1), ("c", 1)], SCHEMA)
    )
    table.merge("erasure", erased_df, lambda _: erased_df)
    corrupt_parquet_files(
        path for stale_dir in table.compact() for path in list_data_files(stale_dir)
    )
    assert_rows_equal(
        open_table(spark, output).read(), [("a", None), ("b", 1), ("c", 1)]
    )
    assert (
        spark.read.parquet(*table.read().inputFiles()).filter("amount = 99").isEmpty()
    )


def test_batch_writes_are_atomic_and_idempotent(spark, output):
    batch_df = create_local_df(spark, [("a", 1)], SCHEMA)
    open_table(spark, output).add("first", batch_df)
    with stopped_while_writing("second"):
        open_table(spark, output).add("second", batch_df)
    assert_rows_equal(open_table(spark, output).read(), [("a", 1)])
    for batch_name in ("first", "second", "second"):
        open_table(spark, output).add(batch_name, batch_df)
    assert_rows_equal(open_table(spark, output).read(), [("a", 2)])


def test_batch_log_reads_few_files_after_many_batches(spark, output):
    log = BatchLog(spark, output, "id long")
    file_counts = []
    for batch_id in range(66):
        log.append(
            f"batch{batch_id}", spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
        if batch_id % 8 in (1, 6):
            file_counts.append(len(log.before("next").inputFiles()))
    assert (max(file_counts), file_counts[-1]) == (14, 3)
    assert_rows_equal(
        BatchLog(spark, output, "id long").before("batch65"), spark.range(65)
    )


def test_late_order_is_deduplicated_only_against_its_day_partition(spark, output):
    store = OrderStore(spark, output)
    daily_orders = [order(day, placed=f"2021-06-{day:02d}") for day in range(1, 10)]
    for batch_id, row in enumerate(daily_orders):
        store.admit(f"batch{batch_id}", create_df(spark, [row], ORDERS_SCHEMA))
    (day,) = store.counted.batch("batch1").select("order_day").first()
    corrupt_parquet_files(
        path
        for path in list_data_files(f"{output}/orders")
        if not path.parent.name.endswith((f"={day}", "batch8"))
    )
    late_df = create_df(
        spark, [daily_orders[1], order(99, placed="2021-06-02 10:00")], ORDERS_SCHEMA
    )
    assert_rows_equal(store.admit("late", late_df).select("order_id"), [(99,)])


def test_task_failure_during_write_preserves_published_tables(spark, output):
    publish_tables(output, one=spark.range(2), two=spark.range(3))
    published_files = list_data_files(output)
    with pytest.raises(Exception, match="stopped for the test"):
        publish_tables(
            output,
            one=spark.range(9),
            two=spark.range(9).filter(raise_error("stopped for the test").isNull()),
        )
    assert list_data_files(output) == published_files
    assert publish_tables(output, one=spark.range(5)).count() == 5
    assert len(
        list_data_files(f"{output}/_replaced") | list_data_files(f"{output}/two")
    ) == len(published_files)


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with staging_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert [files.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_read_raises_on_missing_column(spark, output, read):
    create_df(spark, [line()], INVOICE_LINES_SCHEMA).drop("price").write.parquet(output)
    with pytest.raises(MissingColumnsError, match="price"):
        read(spark, output, INVOICE_LINES_SCHEMA)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_writes_to_configured_checkpoint_dir(spark, output, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": output}.get)
    assert_rows_equal(materialize(spark.range(2)), [(0,), (1,)])
    assert list_data_files(output)
