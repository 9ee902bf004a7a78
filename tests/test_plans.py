"""Physical plans have the intended shape: pruned scans, partial aggregation,
broadcast dimensions, no Python evaluation and no cartesian products."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from martsmith import jobs
from martsmith.plans import marts
from martsmith.sources.tables import RawTables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_order_lines_plan(raw):
    plan = plan_of(marts.order_lines_report(raw.lineitem))
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double,l_tax:double,l_returnflag:string,l_shipdate:string,l_receiptdate:string>" in plan
    assert "partial_sum" in plan and "partial_count" in plan
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_monthly_orders_broadcasts_nation(raw):
    plan = plan_of(marts.monthly_orders_report(raw.orders, raw.customer, raw.nation))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<n_nationkey:int,n_name:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["nation_trade_matrix", "orphan_key_audit", "top_customers_by_nation", "balance_deciles_by_segment",
     "order_total_reconciliation", "supplier_rank_in_nation", "segment_priority_cube"],
)
def test_reports_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    plan = plan_of(df)
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
