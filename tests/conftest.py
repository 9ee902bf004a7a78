"""Shared fixtures: one local Spark session and a DuckDB reader of the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martsmith-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("martsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')"
            )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_rows, columns, rel=1e-9, keys=None):
    """Multiset equality of rows, doubles compared to a relative tolerance.

    Rows are paired after sorting on ``keys`` (column names) and then on
    every column.
    """
    idx = [columns.index(k) for k in (keys or [])]

    def order(row):
        return _key(tuple(row[i] for i in idx)) + _key(row)

    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*columns).collect()), key=order)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=order)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b or (hasattr(a, "date") and str(a)[:10] == str(b)[:10]), (c, g, w)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    return con.execute(sql).fetchall()
