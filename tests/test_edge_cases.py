"""The five marts on a hand-made edge case: orphans, NULLs, duplicate keys,
even-sized medians, malformed dates and join fan-out.  All rows are made up."""

from __future__ import annotations

import pytest

from martsmith.plans import marts

REGION = [(0, "EAST"), (1, "WEST")]
NATION = [(0, "ALPHA", 0), (1, "BETA", 1), (2, "GAMMA", 9)]
CUSTOMER = [
    (1, 0, 10.0, "AUTO"),
    (2, 0, 20.0, "AUTO"),
    (3, 0, 30.0, "AUTO"),
    (3, 0, 100.0, "AUTO"),
    (4, 1, None, "HOME"),
    (5, 2, 5.0, "AUTO"),
    (6, 7, 1.0, "AUTO"),
]
ORDERS = [
    (1, 1, "F", 110.0, "1995-01-01", "1-URGENT"),
    (2, 3, "O", 50.0, "1995-01-31", "1-URGENT"),
    (3, 99, "P", 70.0, "1995-02-01", "5-LOW"),
    (4, 6, "X", None, "1995-02-15", "5-LOW"),
    (5, 4, "F", 10.0, None, "5-LOW"),
]
LINEITEM = [
    (1, 10.0, 0.01, 0.02, "A", "1996-02-28", "1996-03-01"),
    (1, 20.0, 0.09, 0.04, "R", "1996-03-10", "1996-03-09"),
    (2, None, None, None, None, "1996-01-01", None),
    (3, 5.0, 0.05, 0.00, "a", "oops", "1996-01-05"),
    (3, 7.0, 0.03, 0.08, "N", "1996-01-01", "1996-01-05"),
]
SUPPLIER = [(1, 0, -5.0), (2, 0, 15.0), (3, 2, 7.0), (4, 7, 1.0)]
PART = [(1, "PROMO", "SM BOX", 10, 100.0), (2, "PROMO", "SM BOX", 1, 400.0), (3, "SMALL", "LG CASE", 5, 50.0)]
PARTSUPP = [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 6.0), (2, 3, 9.0), (2, 4, 3.0)]


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return {
        "region": df(REGION, "r_regionkey int, r_name string"),
        "nation": df(NATION, "n_nationkey int, n_name string, n_regionkey int"),
        "customer": df(CUSTOMER, "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string"),
        "orders": df(ORDERS, "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate string, o_orderpriority string"),
        "lineitem": df(LINEITEM, "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_shipdate string, l_receiptdate string"),
        "supplier": df(SUPPLIER, "s_suppkey bigint, s_nationkey int, s_acctbal double"),
        "part": df(PART, "p_partkey bigint, p_type string, p_container string, p_size int, p_retailprice double"),
        "partsupp": df(PARTSUPP, "ps_partkey bigint, ps_suppkey bigint, ps_supplycost double"),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_order_lines(t):
    assert rows(marts.order_lines_report(t["lineitem"])) == rows_of([
        (1, 2, 30.0, 0.01, 0.03, 0.5, 1, 1, 0),
        (2, 1, None, None, None, None, 0, 0, 0),
        (3, 2, 12.0, 0.03, 0.04, 4.0, 0, 0, 1),
    ])


def test_monthly_orders(t):
    got = marts.monthly_orders_report(t["orders"], t["customer"], t["nation"])
    assert rows(got) == rows_of([
        ("1995-01", "ALPHA", "1-URGENT", 3, 70.0, 210.0, 50.0, 110.0, 1, 2, 0),
        ("1995-02", None, "5-LOW", 2, 70.0, 70.0, 70.0, 70.0, 0, 0, 1),
        (None, "BETA", "5-LOW", 1, 10.0, 10.0, 10.0, 10.0, 1, 0, 0),
    ])


def test_customer_balances(t):
    got = marts.customer_balance_report(t["customer"], t["nation"], t["region"])
    assert rows(got) == rows_of([
        ("EAST", "ALPHA", "AUTO", 3, 40.0, 20.0, 10.0, 100.0),
        ("WEST", "BETA", "HOME", 1, None, None, None, None),
    ])


def test_supplier_balances(t):
    got = marts.supplier_balance_report(t["supplier"], t["nation"], t["region"])
    assert rows(got) == [("EAST", "ALPHA", 2, 5.0, -5.0, -5.0, 15.0)]


def test_part_supply(t):
    got = marts.part_supply_report(t["part"], t["partsupp"], t["supplier"], t["nation"])
    assert rows(got) == rows_of([
        ("ALPHA", "PROMO", "SM BOX", 3, 200.0, 21, 100.0, 100.0, 400.0, 3.0, 2.0, 1.0, 6.0),
        ("GAMMA", "PROMO", "SM BOX", 1, 400.0, 1, 400.0, 400.0, 400.0, 9.0, 9.0, 9.0, 9.0),
    ])


def rows_of(expected):
    return sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_median_is_exact_for_a_huge_order(spark):
    """One order with 20,001 made-up lines (far beyond where a sketch stays
    exact) still gets the exact lower median discount."""
    import random

    rng = random.Random(7)
    discounts = [round(rng.randint(0, 1000) / 10000, 4) for _ in range(20001)]
    rows = [(42, 1.0, d, 0.01, "N", "1996-01-01", "1996-01-02") for d in discounts] + [
        (43, 1.0, 0.05, 0.01, "N", "1996-01-01", "1996-01-02")
    ]
    df = spark.createDataFrame(
        rows,
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_shipdate string, l_receiptdate string",
    ).repartition(7)
    got = {r.l_orderkey: r.mean_discount for r in marts.order_lines_report(df).collect()}
    ordered = sorted(discounts)
    assert got[42] == ordered[(len(ordered) + 1) // 2 - 1]
    assert got[43] == 0.05
