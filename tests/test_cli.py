"""The command line runs a job and saves its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from martsmith.cli import job_names, main


def test_cli_saves_a_report(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "suppliers")
    marts = tempfile.mkdtemp(prefix="cli-marts-")
    assert main(["supplier_balance_report", "--raw", folder, "--out", marts, "--save", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.count() > 0
    assert saved.columns[:3] == ["r_name", "n_name", "unique_supplers_count"]
    assert os.path.isdir(os.path.join(marts, "suppliers_report"))


def test_cli_lists_every_job():
    names = job_names()
    assert "refresh_marts" in names and "streaming_lineitem_ingest" in names
    assert all(not n.startswith("_") for n in names)


def test_chosen_marts_go_to_the_named_database(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["refresh_marts", "--raw", folder, "--out", str(tmp_path), "--database", "cli_marts", "--marts", "suppliers"]) == 0
    assert [t.name for t in spark.catalog.listTables("cli_marts")] == ["suppliers"]
    spark.sql("DROP DATABASE cli_marts CASCADE")


def test_options_a_job_does_not_take_are_refused():
    with pytest.raises(SystemExit):
        main(["order_net_revenue", "--raw", "unused", "--database", "unused"])
