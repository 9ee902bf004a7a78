"""Merging a batch into a core table keeps every row when the job stops half-way."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.readwriter import DataFrameWriter

from martsmith.loads.upsert import upsert_table


@pytest.fixture
def core(spark: SparkSession, tmp_path):
    spark.sql(f"CREATE DATABASE upsert_test LOCATION '{tmp_path}/upsert_test.db'")
    spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string").write.saveAsTable("upsert_test.core")
    yield "upsert_test.core"
    spark.sql("DROP DATABASE upsert_test CASCADE")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stopped_merge_leaves_the_table_whole(spark, core, tmp_path, monkeypatch):
    batch = spark.createDataFrame([(2, "new"), (3, "d"), (1, "x"), (1, "y")], "k int, v string")
    before = rows(spark.table(core))

    def stop(writer, path):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "save", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_table(spark, core, batch, "k", f"{tmp_path}/quarantine", "b1")
    assert rows(spark.table(core)) == before

    expected = sorted([(1, "a"), (2, "new"), (3, "d"), (None, "c")], key=str)
    for _ in range(2):
        assert rows(upsert_table(spark, core, batch, "k", f"{tmp_path}/quarantine", "b1")) == expected
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine").select("k", "v")) == [(1, "x"), (1, "y")]
