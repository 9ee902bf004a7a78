"""Invariants of the marts at any scale: counts add up, medians lie between
extremes, and repartitioning the input changes no value."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martsmith.plans import marts
from martsmith.sources.tables import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_line_counts_add_up(raw):
    report = marts.order_lines_report(raw.lineitem)
    totals = report.agg(
        F.sum("count").alias("n"),
        F.sum(F.col("a_return_flags") + F.col("r_return_flags") + F.col("n_return_flags")).alias("flags"),
    ).first()
    assert totals.n == raw.lineitem.count()
    assert totals.flags == raw.lineitem.where(F.col("l_returnflag").isin("A", "R", "N")).count()


def test_order_counts_add_up(raw):
    report = marts.monthly_orders_report(raw.orders, raw.customer, raw.nation)
    orders, customers = raw.orders, raw.customer
    joined = orders.join(customers, orders.o_custkey == customers.c_custkey, "left")
    assert report.agg(F.sum("orders_count")).first()[0] == joined.count()


@pytest.mark.parametrize(
    "build, measures",
    [
        (lambda r: marts.customer_balance_report(r.customer, r.nation, r.region), ["acctbal"]),
        (lambda r: marts.supplier_balance_report(r.supplier, r.nation, r.region), ["acctbal"]),
        (lambda r: marts.part_supply_report(r.part, r.partsupp, r.supplier, r.nation), ["retailprice", "supplycost"]),
    ],
)
def test_medians_lie_between_extremes(raw, build, measures):
    report = build(raw)
    for m in measures:
        bad = report.where(
            (F.col(f"mean_{m}") < F.col(f"min_{m}"))
            | (F.col(f"mean_{m}") > F.col(f"max_{m}"))
            | (F.col(f"avg_{m}") < F.col(f"min_{m}"))
            | (F.col(f"avg_{m}") > F.col(f"max_{m}"))
        )
        assert bad.count() == 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("parts", [1, 7, 31])
def test_repartitioning_changes_no_value(raw, parts):
    """Sums are exact decimals, so the result is the same bit for bit
    whatever the partitioning of the input."""
    base = _rows(marts.order_lines_report(raw.lineitem))
    shuffled = _rows(marts.order_lines_report(raw.lineitem.repartition(parts, "l_partkey")))
    assert base == shuffled
    orders = raw.orders.repartition(parts, "o_totalprice")
    assert _rows(marts.monthly_orders_report(raw.orders, raw.customer, raw.nation)) == _rows(
        marts.monthly_orders_report(orders, raw.customer, raw.nation)
    )
