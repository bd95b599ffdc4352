import pytest

from tests.building import read_table_rows
from tests.comparing import assert_matches_sql
from tillworth.cli import JOBS, main
from tillworth.queries.historical import HISTORICAL_CLTV_SQL
from tillworth.queries.inputs import SHEET_NAME
from tillworth.queries.streams import STREAM_WEEKLY_CHANNEL_SALES_SQL


@pytest.mark.parametrize("command", [*JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_job_runs_with_default_arguments(spark, small_tables, output):
    main(
        [
            "historical",
            "--lines",
            f"{small_tables}/invoice_lines.parquet",
            "--output",
            output,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/historical_cltv"),
        HISTORICAL_CLTV_SQL,
        small_tables,
    )


def test_historical_report_reads_lines_loaded_from_workbooks(
    spark, small_tables, tmp_path, output
):
    for row in read_table_rows(small_tables, "invoice_workbooks"):
        (tmp_path / f"{row['workbook_id']}.xlsx").write_bytes(row["file_bytes"])
    main(
        [
            "load-workbooks",
            "--workbooks",
            str(tmp_path),
            "--sheet-name",
            SHEET_NAME,
            "--output",
            output,
        ]
    )
    main(
        [
            "historical-report",
            "--lines",
            f"{output}/invoice_lines",
            "--output",
            f"{output}/report",
        ]
    )
    loaded_count = spark.read.parquet(f"{output}/invoice_lines").count()
    assert spark.read.parquet(f"{output}/report/table_shape").first() == (
        loaded_count,
        8,
    )


def test_score_command_uses_models_saved_by_fit_commands(spark, small_tables, output):
    common_args = [
        "--customers",
        f"{small_tables}/omnichannel_customers.parquet",
        "--output",
        output,
    ]
    main(["fit-purchases", *common_args, "--analysis-date", "2021-06-01"])
    main(["fit-spend", *common_args, "--penalizer", "0.001"])
    main(["score", *common_args, "--models", f"{output}/models", "--months", "2"])
    assert (
        spark.read.parquet(f"{output}/predictive_cltv")
        .select("cltv_segment")
        .distinct()
        .count()
        == 4
    )


def test_store_result_writes_stream_state_as_plain_table(spark, small_tables, output):
    stream_path = f"{small_tables}/channel_orders.parquet"
    main(
        [
            "stream-weekly-sales",
            "--order-stream",
            stream_path,
            "--output",
            output,
            "--store-result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}/result"),
        STREAM_WEEKLY_CHANNEL_SALES_SQL,
        small_tables,
    )
