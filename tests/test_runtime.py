"""Jobs write under the session's shared folder, a new folder per run."""

from __future__ import annotations

from martsmith.runtime import cut_lineage, run_folder, shared_root


def test_run_folders_are_new_and_shared(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "marts"), run_folder(spark, "marts")
    assert first != second
    assert first.startswith(root + "/martsmith/marts/")


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("id % 3 = 0"))
    assert cut.count() == 34
    assert sorted(r.twice for r in cut.collect())[:3] == [0, 6, 12]
