"""Distributed ordered operators agree with a sequential computation, also
when one key spans many partitions."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from martsmith.operators.sequences import count_before, previous_in_key


def test_previous_in_key_with_hot_key(spark):
    rows = []
    # Key 7 holds most rows so that it is spread over several partitions.
    for i in range(400):
        rows.append((7, dt.date(1995, 1, 1) + dt.timedelta(days=i // 3), 1000 + i))
    for k in range(20):
        for j in range(k % 4):
            rows.append((k, dt.date(1996, 1, 1) + dt.timedelta(days=j), 10 * k + j))
    df = spark.createDataFrame(rows, "k bigint, d date, id bigint")
    got = previous_in_key(df, "k", ["d", "id"], ["id", "d"], partitions=6).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "d", "id"]).sort_values(["k", "d", "id"])
    pdf["prev_id"] = pdf.groupby("k")["id"].shift(1)
    pdf["prev_d"] = pdf.groupby("k")["d"].shift(1)
    merged = got.merge(pdf, on=["k", "d", "id"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    for _, r in merged.iterrows():
        if pd.isna(r["prev_id_want"]):
            assert pd.isna(r["prev_id"])
        else:
            assert int(r["prev_id"]) == int(r["prev_id_want"])
            assert r["prev_d"] == r["prev_d_want"]


def test_count_before_both_directions(spark):
    values = [(float(v), (v * 7) % 5 + 1) for v in range(-50, 150)]
    df = spark.createDataFrame(values, "v double, w bigint")
    asc = {r.v: r.before for r in count_before(df, "v", "w", partitions=7).collect()}
    desc = {r.v: r.before for r in count_before(df, "v", "w", descending=True, partitions=7).collect()}
    for v, _ in values:
        assert asc[v] == sum(w for x, w in values if x < v)
        assert desc[v] == sum(w for x, w in values if x > v)
