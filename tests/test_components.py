"""Supplier networks equal a brute-force union-find over the same offers."""

from __future__ import annotations

import os

import pytest

from martsmith import jobs
from martsmith.plans.result_sql import result_sql
from tests.conftest import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    offers = duck(folder).execute(f"SELECT DISTINCT ps_suppkey, ps_partkey FROM ({result_sql('clean_partsupp')})").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_part = {}
    for s, p in offers:
        find(s)
        by_part.setdefault(p, []).append(s)
    for suppliers in by_part.values():
        for s in suppliers[1:]:
            a, b = find(suppliers[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for s in parent:
        members.setdefault(find(s), []).append(s)
    expected = {}
    for root, group in members.items():
        parts = {p for s, p in offers if s in set(group)}
        for s in group:
            expected[s] = (min(group), len(group), len(parts))
    got = {r.ps_suppkey: (r.component, r.component_size, r.parts) for r in jobs.supply_network_components(spark, folder).collect()}
    assert got == expected
