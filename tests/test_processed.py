"""Reports give the same rows from the processed layer as from the raw tables."""

from __future__ import annotations

import inspect
import re

import pytest

from martsmith import jobs

#: Reports without a model or a stream, which take longer and are tested elsewhere.
REPORTS = [
    name
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if "processed_root" in inspect.signature(job).parameters and not name.endswith(("_model", "_clusters", "_components", "_forecast"))
]


@pytest.fixture(scope="module")
def processed(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("processed"))
    for clean in (jobs.clean_customer, jobs.clean_supplier, jobs.clean_part, jobs.clean_partsupp, jobs.clean_orders, jobs.clean_lineitem):
        clean(spark, sf0001, out_root=root)
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_same_rows(spark, sf0001, processed, name):
    job = getattr(jobs, name)
    assert sorted(map(str, job(spark, sf0001, processed_root=processed).collect())) == sorted(map(str, job(spark, sf0001).collect()))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_needed_columns_only(spark, sf0001, processed):
    text = plan(jobs.supplier_monthly_revenue(spark, sf0001, processed_root=processed))
    (columns,) = re.findall(r"ReadSchema: struct<(.*?)>", text)
    assert {c.split(":")[0] for c in columns.split(",")} == {"l_suppkey", "l_extendedprice", "l_discount", "l_shipdate"}
    assert text.count("Exchange") == 1


def test_lines_are_sampled_before_they_are_shuffled(spark, sf0001):
    text = plan(jobs.sampled_revenue_estimate(spark, sf0001))
    below = text[text.rindex("Exchange") :]
    assert "pmod(xxhash64(" in below
