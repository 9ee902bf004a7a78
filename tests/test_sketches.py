"""Approximate reports stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math
import os

import pytest

from martsmith import jobs
from martsmith.plans.result_sql import result_sql
from tests.conftest import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_customers_by_month(spark, folder):
    got = {r.order_month: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = duck(folder).execute(
        """SELECT strftime(CAST(o_orderdate AS DATE), '%Y-%m'), COUNT(*), COUNT(DISTINCT o_custkey)
           FROM raw_orders WHERE o_orderdate IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for month, rows, customers in exact:
        assert got[month].orders == rows
        if customers == 0:
            assert got[month].customers == 0
        else:
            assert abs(got[month].customers - customers) <= 0.15 * customers


def test_distinct_parts_per_supplier(spark, folder):
    got = {r.l_suppkey: r for r in jobs.approx_distinct_parts_per_supplier(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT l_suppkey, COUNT(*), COUNT(DISTINCT l_partkey) FROM raw_lineitem GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for key, lines, parts in exact:
        assert got[key].lines == lines
        assert got[key].parts <= lines
        assert abs(got[key].parts - parts) <= 0.15 * parts


def test_heavy_hitters(spark, folder):
    share = 0.01
    got = {r.l_suppkey: r for r in jobs.heavy_hitter_suppliers(spark, folder, share).collect()}
    con = duck(folder)
    n = con.execute("SELECT COUNT(*) FROM raw_lineitem").fetchall()[0][0]
    counts = dict(con.execute("SELECT l_suppkey, COUNT(*) FROM raw_lineitem GROUP BY 1").fetchall())
    for key, c in counts.items():
        if c >= share * n:
            assert key in got
        if c < (share - 0.001) * n:
            assert key not in got
    for key, r in got.items():
        assert r.total_lines == n
        assert counts[key] - 0.001 * n <= r.estimated_lines <= counts[key]


def test_price_quantiles(spark, folder):
    got = jobs.approx_order_price_quantiles(spark, folder).collect()
    con = duck(folder)
    clean = result_sql("clean_orders")
    values = {}
    for pri, price in con.execute(f"SELECT o_orderpriority, o_totalprice FROM ({clean}) WHERE o_totalprice IS NOT NULL").fetchall():
        values.setdefault(pri, []).append(price)
    assert len(got) == 5 * len(values)
    for r in got:
        vals = sorted(values[r.o_orderpriority])
        n = len(vals)
        assert r.values == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, "value must be one of the group's values"
        assert min(abs(k - target) for k in ranks) <= n / 1000


def test_sampled_revenue(spark, folder):
    got = jobs.sampled_revenue_estimate(spark, folder).collect()
    clean = result_sql("clean_lineitem")
    exact = {
        y: (n, rev)
        for y, n, rev in duck(folder).execute(
            f"""SELECT year(l_shipdate), COUNT(*), SUM(l_extendedprice * (1 - l_discount)) FROM ({clean})
                WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY 1"""
        ).fetchall()
    }
    for r in got:
        assert r.ship_year in exact
        assert r.sampled_lines > 0
        n, rev = exact[r.ship_year]
        if n >= 100_000:
            assert abs(r.estimated_revenue - rev) <= 0.05 * rev
            assert abs(r.sampled_lines - 0.01 * n) <= 0.1 * 0.01 * n
    assert sum(r.sampled_lines for r in got) <= sum(n for n, _ in exact.values())
