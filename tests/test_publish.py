"""Writing and publishing marts: replacement, ordering, partial failure."""

from __future__ import annotations

import glob
import os
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martsmith import jobs
from martsmith.runtime import overlapping
from martsmith.sinks.marts import MARTS, MartRefreshError, build_and_publish, conform, publish_mart, refresh_marts
from martsmith.sources.s3 import s3_options
from martsmith.sources.tables import RawTables


def test_refresh_twice_and_sorted_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="marts-")
    first = {r.mart: r.row_count for r in refresh_marts(spark, sf0001, out, "marts_test").collect()}
    second = {r.mart: r.row_count for r in refresh_marts(spark, sf0001, out, "marts_test").collect()}
    assert first == second
    assert set(first) == set(MARTS)
    for name, spec in MARTS.items():
        table = spark.table(f"marts_test.{spec.table}")
        assert table.count() == first[name]
        assert [f.name for f in table.schema.fields] == [f.name for f in spec.schema.fields]
    versions = sorted(glob.glob(os.path.join(out, "lineitems_report", "*")))
    assert len(versions) == 2  # the former one stays for its readers
    files = sorted(glob.glob(os.path.join(versions[-1], "part-*.parquet")))
    keys = [k for f in files for k in pq.read_table(f, columns=["l_orderkey"]).column(0).to_pylist()]
    assert keys == sorted(keys)


def test_stopped_write_leaves_the_old_mart(spark, sf0001, tmp_path):
    spec, raw = MARTS["suppliers"], RawTables(spark, sf0001)
    table, rows = build_and_publish(spark, spec, raw, str(tmp_path), "marts_stopped")
    before = sorted(map(tuple, table.collect()), key=str)

    def stopping(tables):
        # The last rows fail on purpose, when others are written already.
        report = spec.build(tables).repartition(4)
        return report.withColumn("r_name", F.when(F.spark_partition_id() < 3, F.col("r_name")).otherwise(F.raise_error(F.lit("stopped"))))

    with pytest.raises(Exception, match="stopped"):
        build_and_publish(spark, replace(spec, build=stopping), raw, str(tmp_path), "marts_stopped")
    spark.catalog.refreshTable("marts_stopped.suppliers")
    assert sorted(map(tuple, spark.table("marts_stopped.suppliers").collect()), key=str) == before and len(before) == rows
    again, _ = build_and_publish(spark, spec, raw, str(tmp_path), "marts_stopped")
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_marts_without_a_folder_outlive_checkpoints(spark, sf0001):
    places = []
    for _ in range(2):
        assert jobs.refresh_marts(spark, sf0001, database="marts_default", only=["suppliers"]).count() == 1
        assert jobs.supplier_balance_report(spark, sf0001, database="marts_default").count() > 0
        details = spark.sql("DESCRIBE TABLE EXTENDED marts_default.suppliers").where("col_name = 'Location'")
        places.append(details.first()["data_type"])
    assert places[0] != places[1] and os.path.dirname(places[0]) == os.path.dirname(places[1])
    assert not any(overlapping(place, spark.conf.get("spark.checkpoint.dir")) for place in places)


def test_table_with_other_columns_is_made_anew(spark, tmp_path):
    for name, kind in (("a", "int"), ("b", "string")):
        spark.range(3).select(F.col("id").cast(kind).alias(name)).write.parquet(f"{tmp_path}/{name}")
        table = publish_mart(spark, "changed", f"{tmp_path}/{name}", spark.read.parquet(f"{tmp_path}/{name}").schema, "marts_changed")
        assert table.dtypes == [(name, kind)] and table.count() == 3


def test_overlapping_folders():
    assert overlapping("/data/raw", "file:/data/raw/") and overlapping("file:///data/raw/x", "/data/raw")
    assert overlapping("s3a://store/raw", "s3://store/raw/marts") and overlapping("/data/./raw", "/data/raw")
    assert not overlapping("/data/raw", "/data/raw2") and not overlapping("s3a://one/raw", "s3a://two/raw")


def test_failed_mart_does_not_block_others(spark, sf0001):
    raw = tempfile.mkdtemp(prefix="raw-")
    # A raw root without the line table: only the lines mart can fail.
    for name in os.listdir(sf0001):
        if name.startswith("raw_") and name != "raw_lineitem.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(raw, name))
    out = tempfile.mkdtemp(prefix="marts-")
    with pytest.raises(MartRefreshError) as err:
        refresh_marts(spark, raw, out, "marts_partial")
    assert set(err.value.failed) == {"lineitems"}
    assert {m for m, _ in err.value.published} == {"orders", "customers", "suppliers", "part"}
    assert spark.table("marts_partial.orders").count() > 0


def test_refuses_to_write_into_inputs(spark, sf0001):
    for out in (sf0001, f"file:{sf0001}"):
        with pytest.raises(MartRefreshError):
            refresh_marts(spark, sf0001, out, "marts_bad", only=["suppliers"])
    with pytest.raises(ValueError, match="input folder"):
        jobs.clean_supplier(spark, f"{sf0001}/processed", out_root=sf0001)


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1, 2)], "r_name int, other int")
    with pytest.raises(ValueError):
        conform(df, MARTS["suppliers"].schema)


def test_s3_options():
    opts = s3_options("https://storage.example.test", "region-1")
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "https://storage.example.test"
    assert opts["spark.hadoop.fs.s3a.endpoint.region"] == "region-1"
    assert "spark.hadoop.fs.s3a.access.key" not in opts
    assert "spark.sql.sources.commitProtocolClass" not in opts
    in_place = s3_options(commit_in_place=True)
    assert in_place["spark.sql.sources.commitProtocolClass"].endswith("PathOutputCommitProtocol")
    assert in_place["spark.sql.parquet.output.committer.class"].endswith("BindingParquetOutputCommitter")
    # Made-up keys for the test.
    keyed = s3_options(access_key="AKEXAMPLE", secret_key="not-a-real-secret")
    assert keyed["spark.hadoop.fs.s3a.access.key"] == "AKEXAMPLE"
    with pytest.raises(ValueError):
        s3_options(access_key="only-one")
