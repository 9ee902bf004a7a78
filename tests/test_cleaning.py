"""The generic schema-driven cleaner agrees with the entity cleaners."""

from __future__ import annotations

import os

import pytest

from martsmith.operators.cleaning import clean_supplier, clean_table
from martsmith.sources.tables import DECLARED_SCHEMAS, RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_generic_cleaner_matches_supplier_cleaner(raw):
    generic = clean_table(raw.supplier, DECLARED_SCHEMAS["raw_supplier"], ("s_suppkey",))
    assert _rows(generic) == _rows(clean_supplier(raw.supplier))


def test_generic_cleaner_reads_declared_dates(raw):
    generic = clean_table(raw.lineitem, DECLARED_SCHEMAS["raw_lineitem"], ("l_orderkey", "l_linenumber"))
    assert dict(generic.dtypes)["l_shipdate"] == "date"
    raw_bad = raw.lineitem.where("l_shipdate = 'n/a'").count()
    assert raw_bad == 0 or generic.where("l_shipdate IS NULL").count() > 0
