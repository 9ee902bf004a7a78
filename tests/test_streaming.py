"""Streams over several arrival files: the incremental results equal a
from-scratch computation, also across restarts and restated rows.

All order and line rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import duck
from martsmith import jobs
from martsmith.sources.tables import RAW_LINEITEM_FILE_SCHEMA, RAW_ORDERS_FILE_SCHEMA
from martsmith.streaming.ingest import ingest_lineitem_files, read_processed_lineitem
from martsmith.streaming.sessions import read_closed_sessions, read_sessions, stream_customer_sessions

D = dt.date


def _ts(day):
    return dt.datetime(day.year, day.month, day.day)


def _orders_file(spark, folder, name, rows):
    spark.createDataFrame(
        [(k, c, "F", p, _ts(d) if d else None, "1-URGENT", "Clerk-1", 0, "made up") for k, c, p, d in rows],
        RAW_ORDERS_FILE_SCHEMA,
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _sessions_brute_force(rows):
    """Resolve each order key, then sessionize per customer in (day, key) order."""
    by_key = {}
    for k, c, p, d in rows:
        by_key.setdefault(k, []).append((c, p, d))

    def single(values):
        vals = {v for v in values if v is not None}
        return vals.pop() if len(vals) == 1 else None

    orders = []
    for k, versions in by_key.items():
        c, p, d = (single([v[i] for v in versions]) for i in range(3))
        if c is not None and d is not None:
            orders.append((c, d, k, p))
    orders.sort()
    sessions, current = [], None
    for c, d, k, p in orders:
        if current and current[0] == c and (d - current[2]).days <= 30:
            current[2] = d
            current[3] += 1
            current[4].append(p)
        else:
            if current:
                sessions.append(current)
            current = [c, d, d, 1, [p]]
    if current:
        sessions.append(current)
    out = set()
    for c, start, end, n, prices in sessions:
        known = [x for x in prices if x is not None]
        out.add((c, start, end, n, round(sum(known), 2) if known else None))
    return out


def test_sessions_follow_restatements_across_batches(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    wave1 = [
        (1, 10, 100.0, D(1995, 1, 1)),
        (2, 10, 50.0, D(1995, 1, 20)),
        (3, 10, 70.0, D(1995, 3, 15)),   # 54 days later: a second session
        (4, 20, 10.0, D(1995, 1, 5)),
        (5, 20, None, D(1995, 2, 4)),    # exactly 30 days later: same session
        (6, 30, 5.0, None),              # no date: left out
    ]
    wave2 = [
        (7, 10, 20.0, D(1995, 2, 20)),   # bridges customer 10's two sessions
        (1, 10, 100.0, D(1995, 1, 1)),   # exact repeat
        (4, 21, 10.0, D(1995, 1, 5)),    # conflicting customer: order 4 becomes unknown
    ]
    wave3 = [
        (6, 30, 5.0, D(1995, 6, 1)),     # order 6 gains its date
        (8, 30, None, D(1995, 6, 25)),
        (9, None, 9.0, D(1995, 7, 1)),   # no customer
    ]
    work = tempfile.mkdtemp(prefix="sessions-")
    source = os.path.join(folder, "*", "*.parquet")
    _orders_file(spark, folder, "a", wave1)
    stream_customer_sessions(spark, source, work, max_files_per_trigger=1)
    _orders_file(spark, folder, "b", wave2)
    _orders_file(spark, folder, "c", wave3)
    # Restart on the same checkpoint; two more micro-batches.
    stream_customer_sessions(spark, source, work, max_files_per_trigger=1)
    got = {
        (r.o_custkey, r.session_start, r.session_end, r.orders, None if r.session_value is None else round(r.session_value, 2))
        for r in read_sessions(spark, work).collect()
    }
    assert got == _sessions_brute_force(wave1 + wave2 + wave3)


def test_closed_sessions_are_emitted_once(spark):
    folder = tempfile.mkdtemp(prefix="orders-")
    work = tempfile.mkdtemp(prefix="sessions-")
    source = os.path.join(folder, "*", "*.parquet")
    _orders_file(spark, folder, "a", [(1, 10, 1.0, D(1995, 1, 1)), (2, 20, 2.0, D(1995, 1, 3))])
    _orders_file(spark, folder, "b", [(3, 10, 3.0, D(1995, 3, 1)), (4, 20, 4.0, D(1995, 1, 20))])
    _orders_file(spark, folder, "c", [(5, 30, 5.0, D(1995, 6, 1))])
    stream_customer_sessions(spark, source, work, max_files_per_trigger=1, lateness_days=10)
    emitted = [(r.o_custkey, r.session_start) for r in read_closed_sessions(spark, work).collect()]
    # With the latest day 1995-06-01, sessions ending before 1995-04-12 are closed.
    assert sorted(emitted) == [(10, D(1995, 1, 1)), (10, D(1995, 3, 1)), (20, D(1995, 1, 3))]


def _line(key, num, ship, flag="N", comment="made up"):
    return (key, 1, 1, num, 1.0, 100.0, 0.05, 0.01, flag, "O", ship, ship, ship, "NONE", "AIR", comment)


def test_ingest_is_exactly_once_across_files_and_restarts(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    work = tempfile.mkdtemp(prefix="ingest-")
    args = (os.path.join(folder, "*", "*.parquet"), f"{work}/processed", f"{work}/quarantine", f"{work}/checkpoint")

    def land(name, rows):
        spark.createDataFrame(rows, RAW_LINEITEM_FILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, name)
        )

    ledger = f"{work}/loaded_files"
    land("a", [_line(1, 1, "1995-01-01"), _line(1, 1, "1995-01-01"), _line(2, 1, " 1995-02-30 ")])
    ingest_lineitem_files(spark, *args, max_files_per_trigger=1, ledger_path=ledger)
    land("b", [_line(1, 1, "1995-01-01"), _line(1, 1, "1995-01-01", comment="restated"), _line(None, 1, "1995-01-02")])
    ingest_lineitem_files(spark, *args, max_files_per_trigger=1, ledger_path=ledger)
    ingest_lineitem_files(spark, *args, max_files_per_trigger=1, ledger_path=ledger)
    loaded = spark.read.parquet(ledger).collect()
    assert sorted((r.batch, r.rows) for r in loaded) == [(0, 3), (1, 3)]
    assert len({r.file for r in loaded}) == 2
    rows = read_processed_lineitem(spark, f"{work}/processed").collect()
    assert sorted((r.l_orderkey, r.l_comment, r.l_shipdate) for r in rows) == [
        (1, "made up", D(1995, 1, 1)),
        (1, "restated", D(1995, 1, 1)),
        (2, "made up", None),
    ]
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_late_lines_are_quarantined(spark, sf001):
    found = jobs.streaming_late_line_quarantine(spark, sf001)
    day = "CAST(regexp_extract(trim(lf_shipdate), '^(\\d{4}-\\d{2}-\\d{2})( 00:00:00)?$', 1) AS VARCHAR)"
    late = duck(sf001).execute(f"SELECT count(*) FROM raw_lineitem_feed WHERE lf_arrived > TRY_CAST(nullif({day}, '') AS DATE) + 180").fetchone()[0]
    assert found.count() == late > 0
    assert [f.name for f in found.schema][:2] == ["lf_rowid", "lf_arrived"]


def test_streamed_marts_equal_batch_marts_across_restarts(spark):
    from pyspark.sql import functions as F

    from martsmith.plans.marts import monthly_orders_report, order_lines_report
    from martsmith.streaming.marts import (
        MONTHLY_ORDER_COLUMNS,
        read_monthly_orders_mart,
        read_order_lines_mart,
        stream_monthly_orders,
        stream_order_lines_report,
    )

    lines_dir, orders_dir = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="orders-")
    work = tempfile.mkdtemp(prefix="marts-")
    line_waves = [
        [_line(1, 1, "1995-01-01"), _line(1, 2, "1995-01-03", flag="R"), _line(2, 1, "1995-02-01")],
        [_line(1, 3, "1995-01-05", flag="A"), _line(3, 1, "bad"), _line(2, 1, "1995-02-01")],
        [_line(1, 1, "1995-01-01")],
    ]
    order_waves = [
        [(1, 10, 100.0, D(1995, 1, 1)), (2, 99, 50.0, D(1995, 1, 2))],
        [(3, 10, None, D(1995, 2, 1)), (1, 10, 100.0, D(1995, 1, 1))],
        [(4, None, 5.0, None)],
    ]
    customers = spark.createDataFrame([(10, 0), (11, 1)], "c_custkey bigint, c_nationkey int")
    nations = spark.createDataFrame([(0, "ALPHA")], "n_nationkey int, n_name string")
    for i, (lw, ow) in enumerate(zip(line_waves, order_waves)):
        spark.createDataFrame(lw, RAW_LINEITEM_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(lines_dir, f"w{i}"))
        _orders_file(spark, orders_dir, f"w{i}", ow)
        # One run per wave, each resuming from the previous checkpoint.
        stream_order_lines_report(
            spark, os.path.join(lines_dir, "*", "*.parquet"), f"{work}/lines", f"{work}/lines_ckpt", parts=3
        )
        stream_monthly_orders(
            spark, os.path.join(orders_dir, "*", "*.parquet"), customers, nations, f"{work}/monthly", f"{work}/monthly_ckpt"
        )

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))

    all_lines = spark.read.schema(RAW_LINEITEM_FILE_SCHEMA).parquet(os.path.join(lines_dir, "*", "*.parquet"))
    assert rows(read_order_lines_mart(spark, f"{work}/lines")) == rows(order_lines_report(all_lines))
    all_orders = spark.read.schema(RAW_ORDERS_FILE_SCHEMA).parquet(os.path.join(orders_dir, "*", "*.parquet"))
    expected = monthly_orders_report(all_orders, customers, nations).select(*MONTHLY_ORDER_COLUMNS)
    assert rows(read_monthly_orders_mart(spark, f"{work}/monthly")) == rows(expected)
    assert all_lines.where(F.col("l_orderkey") == 1).count() == 4
    # Any Parquet reader sees one row per key.
    for path, keys in ((f"{work}/lines", ["l_orderkey"]), (f"{work}/monthly", ["o_month", "n_name", "o_orderpriority"])):
        plain = pq.read_table(path).to_pandas()
        assert len(plain) and not plain.duplicated(keys).any()


def test_a_mart_is_whole_again_after_a_stop_during_a_write(spark, monkeypatch):
    from martsmith.plans.marts import order_lines_report
    from martsmith.streaming import marts

    folder, work = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="marts-")
    source = os.path.join(folder, "*", "*.parquet")

    def land(name, rows):
        spark.createDataFrame(rows, RAW_LINEITEM_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))

    def run():
        marts.stream_order_lines_report(spark, source, f"{work}/mart", f"{work}/checkpoint", parts=2)

    land("a", [_line(k, 1, "1995-01-01") for k in range(20)])
    run()
    land("b", [_line(3, 2, "1995-01-02"), _line(40, 1, "1995-01-02")])
    replace_parts = marts.replace_parts

    def stops(rows, path, part):
        replace_parts(rows.limit(1), path, part)
        raise RuntimeError("stopped")

    monkeypatch.setattr(marts, "replace_parts", stops)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert marts.read_order_lines_mart(spark, f"{work}/mart").count() < 20
    monkeypatch.undo()
    run()
    lines = spark.read.schema(RAW_LINEITEM_FILE_SCHEMA).parquet(source)
    assert sorted(map(tuple, marts.read_order_lines_mart(spark, f"{work}/mart").collect())) == sorted(map(tuple, order_lines_report(lines).collect()))


def test_each_ship_day_is_appended_once(spark):
    from martsmith.streaming.events import close_open_days, read_daily_ship_volume, stream_daily_ship_volume

    folder, work = tempfile.mkdtemp(prefix="lines-"), tempfile.mkdtemp(prefix="days-")
    waves = [["1995-01-01", "1995-01-01", "bad"], ["1995-01-01", "1995-02-01"], ["1996-01-01", "1996-01-01", "1995-12-30"]]
    for i, days in enumerate(waves):
        rows = [_line(i, n, day) for n, day in enumerate(days)]
        spark.createDataFrame(rows, RAW_LINEITEM_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"w{i}"))
        stream_daily_ship_volume(spark, os.path.join(folder, "*", "*.parquet"), f"{work}/days", f"{work}/checkpoint")
    closed = {tuple(r) for r in read_daily_ship_volume(spark, f"{work}/days").collect()}
    assert closed == {(D(1995, 1, 1), 3, 3.0), (D(1995, 2, 1), 1, 1.0)}
    for _ in range(2):
        close_open_days(spark, f"{work}/days", f"{work}/checkpoint")
    every = sorted(tuple(r) for r in read_daily_ship_volume(spark, f"{work}/days").collect())
    assert every == [*sorted(closed), (D(1995, 12, 30), 1, 1.0), (D(1996, 1, 1), 2, 2.0)]
