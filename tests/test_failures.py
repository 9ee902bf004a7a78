"""Jobs fail the way their purpose requires: after writing what they can,
naming what failed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martsmith import jobs
from martsmith.loads.staging import LoadError


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _copy_tables(spark, source, names, drop=None):
    """Rewrite raw tables into a new folder, optionally dropping one column."""
    root = tempfile.mkdtemp(prefix="raw-")
    for name in names:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if drop and drop[0] == name:
            df = df.drop(drop[1])
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


ALL = ["raw_region", "raw_nation", "raw_customer", "raw_supplier", "raw_part", "raw_partsupp", "raw_orders", "raw_lineitem"]


def test_validation_fails_on_missing_column_after_writing(spark, sf001):
    # A supplier table without its phone column, damaged on purpose for the test.
    raw = _copy_tables(spark, sf001, ALL, drop=("raw_supplier", "s_phone"))
    out = tempfile.mkdtemp(prefix="validation-")
    with pytest.raises(jobs.MissingColumnsError, match="s_phone"):
        jobs.validate_raw_tables(spark, raw, out_root=out)
    written = spark.read.parquet(os.path.join(out, "raw_validation"))
    row = written.where((F.col("table_name") == "raw_supplier") & (F.col("column_name") == "s_phone")).first()
    assert row.present is False and row.null_count == 0 and row.bad_count == 0


def test_reload_names_the_failed_entity(spark, sf001):
    # A dump missing its offers table, removed on purpose for the test.
    raw = _copy_tables(spark, sf001, [n for n in ALL if n != "raw_partsupp"])
    with pytest.raises(LoadError) as err:
        jobs.load_staging_and_core(spark, raw, staging_db="staging_fail", core_db="core_fail")
    assert set(err.value.failed) == {"partsupp"}
    assert {e for e, _, _ in err.value.loaded} == {n[4:] for n in ALL} - {"partsupp"}
    assert spark.table("core_fail.lineitem").count() > 0
