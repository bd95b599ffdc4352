"""Check that each query with reference SQL matches it on tables that include edge-case rows."""

import inspect
from math import inf, nan

import pytest

from tests.building import (
    at,
    customer,
    line,
    order,
    read_table_rows,
    make_customer_update,
    write_parquet,
)
from tests.comparing import assert_matches_sql
from tillworth.cli import discover_queries
from tillworth.queries.inputs import TABLE_SCHEMAS

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Synthetic rows covering invalid and boundary values that are rare or absent in the stored tables.
EDGE_CASE_ROWS = {
    "invoice_lines": [
        *[line("hot", 1, price=0.1)] * 2500,
        *(line(f"hot{i}", 1, invoice_date=at("2010-10-17 00:30")) for i in range(50)),
        line("", 2, description="", country=""),
        line("c7", 2, price=0.0, invoice_date=at("2010-11-30 23:59:59.999999")),
        line(
            "c7",
            2,
            price=-3.0,
            invoice_date=at("2010-12-01"),
            loaded_at=at("2011-07-01"),
        ),
        line("7C", 2, quantity=-400),
        line("8", 3, price=inf),
        line("8", 3, price=-inf),
        line("C9", 3, price=nan, loaded_at=at("2008-01-01")),
        line("10", 4, invoice_date=at("2009-02-28"), country="Elsewhere"),
        line("11", 4, invoice_date=at("2011-12-01"), country="Elsewhere"),
        *(line() | {column: None} for column in line() if column != "loaded_at"),
    ],
    "omnichannel_customers": [
        *(customer(f"twin{i}", orders=4.0, spend=22.0) for i in range(40)),
        customer("", first="2021-06-01", last="2021-06-01", order_channel=None),
        customer("same day", first="2018-11-04 00:30:00", last="2018-11-05 00:15:00"),
        customer(
            "hours reversed", first="2020-05-01 10:00:00", last="2020-05-01 09:00:00"
        ),
        customer("future", first="2021-05-01", last="2021-06-09"),
        customer("padded", first=" 2020-01-01", last="2021-01-01\n"),
        customer("short", first="2020-1-1", last="2021-01-01T00:00:00"),
        customer("impossible", first="0000-01-01", last="2021-01-01 24:00:00"),
        customer("infinite", orders=inf, spend=-inf),
        customer("not a number", orders=nan),
        customer("halves", orders=1.5, order_num_total_ever_offline=1.5),
        customer("absurd", orders=-1e300, first="0001-01-01"),
        customer("idle", orders=0.0, spend=0.0),
        customer("unknown count", orders=None, spend=0.0),
        customer("lists", interested_in_categories_12='[ a,a , ,"b",\tc,d\ne]'),
        customer("bracket", interested_in_categories_12="["),
    ],
    "customer_updates": [
        *[make_customer_update(9001, "2021-06-03", "twin0", orders=900.0)] * 40,
        make_customer_update(9002, "2021-06-10", "twin1", is_deleted=True),
        make_customer_update(9003, "2021-06-02", "twin1"),
        make_customer_update(9004, "2021-06-10", "twin2", is_deleted=True),
        make_customer_update(9005, "2021-06-10", "twin2", spend=99.0),
        make_customer_update(9006, "2021-06-10", "stranger", is_deleted=True)
        | customer("stranger"),
        make_customer_update(-1, "0001-01-01", "twin4"),
        make_customer_update(9007, "2021-06-10", "twin3"),
        make_customer_update(9008, "2021-06-20", "twin3", orders=None),
    ],
    "channel_orders": [
        *[order(1, "twin0")] * 200,
        order(2, "twin1", amount=-500.0, categories=[None, "A", "A", "B"]),
        order(
            3,
            "twin2",
            "2021-05-31 23:59:59.999999",
            categories=[None],
            channel="Offline ",
        ),
        order(4, "twin2", "2021-06-01", categories=None, received_at=at("2021-06-03")),
        order(5, "twin2", "2021-07-01 09:57:36", categories=[], channel=None),
        order(6, "infinite", channel="Offline"),
        order(7, "padded", "2019-01-01", received_at=at("2021-06-03")),
        order(8, "twin3", amount=inf),
        order(9, "twin3", amount=nan),
        order(10, "newcomer", "2021-09-01"),
        order(11, "newcomer", "2021-08-01", received_at=at("2021-11-01")),
    ],
}


@pytest.fixture(scope="module")
def odd_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    for table, edge_case_rows in EDGE_CASE_ROWS.items():
        write_parquet(
            data_dir / f"{table}.parquet" / "usual.parquet",
            read_table_rows(small_tables, table),
            TABLE_SCHEMAS[table],
        )
        write_parquet(
            data_dir / f"{table}.parquet" / "odd.parquet",
            edge_case_rows,
            TABLE_SCHEMAS[table],
        )
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_reference_sql(spark, odd_tables, name):
    assert_matches_sql(QUERIES[name](spark, odd_tables), SQL_BY_QUERY[name], odd_tables)
