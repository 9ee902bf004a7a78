"""Every query that has a plain-SQL statement returns the same rows as DuckDB
running that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from martsmith import jobs
from martsmith.plans.result_sql import result_sql, result_sql_names
from tests.conftest import assert_same_rows, duck_rows

NAMES = result_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = getattr(jobs, name)(spark, folder)
    con_rows = duck_rows(folder, result_sql(name))
    assert_same_rows(result, con_rows, result.columns)
