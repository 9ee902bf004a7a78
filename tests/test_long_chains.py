"""Connected components of shapes that take label propagation many rounds."""

from __future__ import annotations

from martsmith.operators.components import connected_components
from martsmith.plans.supply import supply_network_components


def test_a_chain_of_suppliers_is_one_network(spark):
    offers = [(s, p) for s in range(300) for p in (s, s + 1)] + [(1000, 5000)]
    rows = supply_network_components(spark.createDataFrame(offers, "ps_suppkey long, ps_partkey long")).collect()
    assert len(rows) == 301
    for r in rows:
        assert (r.component, r.component_size, r.parts) == ((1000, 1, 1) if r.ps_suppkey == 1000 else (0, 300, 301))


def test_components_of_odd_links(spark):
    links = [(5, 3), (3, 5), (7, 7), (None, 1), (9, 8), (8, 3), (20, 21)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {3: 3, 5: 3, 8: 3, 9: 3, 7: 7, 20: 20, 21: 20}
