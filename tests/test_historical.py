from datetime import date

import pytest

from tests.building import at, create_df, line
from tests.comparing import assert_rows_equal
from tests.stopping import list_data_files
from tillworth.operators.historical import historical_cltv
from tillworth.operators.lines import clean_lines
from tillworth.operators.segments import DuplicateBinEdgesError
from tillworth.plans.historical import run_historical, run_snapshots
from tillworth.plans.intake import run_line_cleaning
from tillworth.reports import historical, timeline
from tillworth.sources.schemas import INVOICE_LINES_SCHEMA

KEPT = [
    line("1001", 1, 2, 5.0),
    line("1001", 1, 1, 10.0),
    line("1002", 1, 4, 5.0),
    line("1003", 2, 2, 5.0),
    line("1004", 3, 1, 10.0),
    line("1004", 3, 1, 10.0),
    line("1005", 4, 3, 10.0),
    line("c1006", 4, 1, 0.0),
]
REJECTED_LINES_BY_REASON = {
    "cancelled": [line("C1007", 2, quantity=-1), line("10C08", 2)],
    "bad_quantity": [line("1009", 3, 0), line("1010", None, -1), line("1013", 3, None)],
    "incomplete": [
        line("1011", None),
        line("1012", 5, description=None),
        line(None, 5),
    ],
}


@pytest.fixture
def lines(spark):
    return create_df(
        spark,
        KEPT + [row for rows in REJECTED_LINES_BY_REASON.values() for row in rows],
        INVOICE_LINES_SCHEMA,
    )


def test_historical_cltv_matches_hand_computed_values(lines):
    assert_rows_equal(
        historical_cltv(lines),
        [
            (1, 2, 7, 40.0, 20.0, 0.5, 4.0, 10.0, 80.0, "A"),
            (2, 1, 2, 10.0, 10.0, 0.25, 1.0, 2.5, 5.0, "D"),
            (3, 1, 2, 20.0, 20.0, 0.25, 2.0, 5.0, 20.0, "C"),
            (4, 2, 4, 30.0, 15.0, 0.5, 3.0, 7.5, 45.0, "B"),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_cleaning_keeps_or_quarantines_every_line_and_is_idempotent(
    spark, lines, output, large, monkeypatch
):
    monkeypatch.setattr("tillworth.plans.intake.fills_all_cores", lambda _: large)
    assert run_line_cleaning(lines.limit(0), output).isEmpty()
    valid_df = run_line_cleaning(lines, output)
    assert_rows_equal(valid_df.drop("total_price"), [row.values() for row in KEPT])
    assert_rows_equal(clean_lines(valid_df), valid_df)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(
        quarantine_df,
        [
            (*row.values(), reason)
            for reason, rows in REJECTED_LINES_BY_REASON.items()
            for row in rows
        ],
    )


def test_cltv_and_segment_are_null_when_churn_is_zero(spark):
    repeat_buyer_lines = create_df(
        spark,
        [
            line(invoice, customer_id, customer_id)
            for invoice in "12"
            for customer_id in (1, 2)
        ],
        INVOICE_LINES_SCHEMA,
    )
    assert_rows_equal(
        historical_cltv(repeat_buyer_lines).select("cltv", "segment"),
        [(None, None)] * 2,
    )


def test_equal_spend_gives_identical_cltv_regardless_of_invoice_split(spark):
    rows = [line("1", 1, price=0.7), *(line(str(n), 2, price=0.1) for n in range(7))]
    rows += [
        line("1", customer_id, price=float(customer_id)) for customer_id in range(3, 9)
    ]
    assert (
        historical_cltv(create_df(spark, rows, INVOICE_LINES_SCHEMA))
        .select("cltv")
        .distinct()
        .count()
        == 7
    )


@pytest.mark.parametrize(
    "report",
    [
        historical_cltv,
        historical.cltv_by_country,
        historical.cltv_net_of_returns,
        historical.cltv_of_capped_lines,
        timeline.cohort_value_curves,
        timeline.monthly_snapshots,
    ],
)
def test_report_is_empty_without_valid_lines(spark, report):
    assert (
        report(
            create_df(
                spark, REJECTED_LINES_BY_REASON["cancelled"], INVOICE_LINES_SCHEMA
            )
        ).count()
        == 0
    )


def test_rerun_overwrites_table_and_failed_run_preserves_it(spark, lines, output):
    run_historical(lines, output)
    doubled_cltv = [(160.0,), (10.0,), (40.0,), (90.0,)]
    assert_rows_equal(
        run_historical(lines, output, profit_rate=0.2).select("cltv"), doubled_cltv
    )
    with pytest.raises(DuplicateBinEdgesError):
        run_historical(lines.filter("customer_id = 2"), output)
    assert_rows_equal(
        spark.read.parquet(f"{output}/historical_cltv").select("cltv"), doubled_cltv
    )


def test_snapshot_rerun_overwrites_only_target_month_partition(spark, output):
    later_lines = [
        line("2001", 2, invoice_date=at("2010-03-05")),
        line("3001", 6, invoice_date=at("2010-04-05")),
    ]
    run_snapshots(create_df(spark, KEPT + later_lines, INVOICE_LINES_SCHEMA), output)
    files_before = list_data_files(output)

    updated_df = create_df(
        spark,
        [*KEPT, *later_lines, line("2002", 7, invoice_date=at("2010-03-31 23:59"))],
        INVOICE_LINES_SCHEMA,
    )
    snapshots_df = run_snapshots(updated_df, output, month=date(2010, 3, 15))
    assert {path.parent.name for path in files_before ^ list_data_files(output)} == {
        "snapshot_month=2010-03-01"
    }
    march_filter = "snapshot_month = '2010-03-01'"
    assert_rows_equal(
        snapshots_df.filter(march_filter),
        timeline.monthly_snapshots(updated_df).filter(march_filter),
    )
