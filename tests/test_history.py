"""Version history: corrections close the old version and open the new one;
absent keys keep theirs; reloading a snapshot changes nothing.  Rows are
made up for the test."""

from __future__ import annotations

import datetime as dt

from martsmith.loads.history import apply_snapshot

SCHEMA = "c_custkey bigint, c_acctbal double, c_mktsegment string"


def _order(row):
    return tuple(str(x) for x in row)


def _state(df):
    return sorted(
        ((r.c_custkey, r.c_acctbal, r.c_mktsegment, str(r.valid_from), str(r.valid_to), r.is_current) for r in df.collect()),
        key=_order,
    )


def test_snapshots_build_a_dated_history(spark):
    first = spark.createDataFrame([(1, 10.0, "AUTOMOBILE"), (2, 20.0, None), (3, 30.0, "BUILDING")], SCHEMA)
    history = apply_snapshot(None, first, "c_custkey", "2024-01-01")
    second = spark.createDataFrame([(1, 15.0, "AUTOMOBILE"), (2, 20.0, None)], SCHEMA)
    history = apply_snapshot(history, second, "c_custkey", "2024-02-01")
    expected = [
        (1, 10.0, "AUTOMOBILE", "2024-01-01", "2024-02-01", False),
        (1, 15.0, "AUTOMOBILE", "2024-02-01", "None", True),
        (2, 20.0, None, "2024-01-01", "None", True),
        (3, 30.0, "BUILDING", "2024-01-01", "None", True),
    ]
    assert _state(history) == sorted(expected, key=_order)
    again = apply_snapshot(history, second, "c_custkey", "2024-03-01")
    assert _state(again) == _state(history)
    assert dt.date(2024, 2, 1) in {r.valid_to for r in again.collect()}


def test_feed_leaves_one_current_version(spark, sf001):
    from martsmith import jobs

    rows = jobs.customer_history_versions(spark, sf001).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.cf_custkey, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in versions] == [False] * (len(versions) - 1) + [True]
        assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]
    assert max(map(len, by_key.values())) > 1


def test_two_corrections_in_one_snapshot_leave_one_current_version(spark):
    from martsmith.loads.history import apply_snapshot

    first = apply_snapshot(None, spark.createDataFrame([(1, "a"), (2, "x")], "k int, v string"), "k", "2024-01-01")
    again = apply_snapshot(first, spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string"), "k", "2024-02-01")
    assert sorted((r.k, r.v) for r in again.where("is_current").collect()) == [(1, "c"), (2, "x")]
