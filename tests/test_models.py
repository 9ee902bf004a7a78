"""Learned reports obey their laws: k-means fixed point, honest AUC, forecast shape."""

from __future__ import annotations

import math
import os

import pytest

from martsmith import jobs
from martsmith.plans.result_sql import result_sql
from tests.conftest import duck


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_return_risk_model(spark, folder):
    (row,) = jobs.return_risk_model(spark, folder).collect()
    clean = result_sql("clean_lineitem")
    train, test = duck(folder).execute(
        f"""SELECT COUNT(*) FILTER (WHERE l_shipdate < DATE '1994-01-01'), COUNT(*) FILTER (WHERE l_shipdate >= DATE '1994-01-01')
            FROM ({clean}) WHERE l_returnflag IN ('A', 'R') AND l_shipdate IS NOT NULL"""
    ).fetchall()[0]
    assert (row.train_lines, row.test_lines) == (train, test)
    assert row.auc >= 0.6


def test_late_delivery_model(spark, folder):
    (row,) = jobs.late_delivery_model(spark, folder).collect()
    assert row.train_lines > 0 and row.test_lines > 0
    assert 0.5 < row.auc <= 1.0


def test_forecast_covers_each_nation(spark, folder):
    rows = jobs.monthly_revenue_forecast(spark, folder, horizon=3).collect()
    nations = {r.n_name for r in rows}
    assert len(rows) == 3 * len(nations)
    for r in rows:
        assert 1 <= r.months_ahead <= 3 and r.fitted_months >= 1
        assert len(r.forecast_month) == 7 and math.isfinite(r.forecast_revenue)


def test_part_type_words_tolerate_short_and_missing_types(spark):
    from pyspark.sql import functions as F

    from martsmith.plans.models import _type_words

    df = spark.createDataFrame([("PROMO BRUSHED TIN",), ("SMALL",), (None,)], "p_type string")
    got = [tuple(r) for r in df.select(*_type_words(F.col("p_type"))).collect()]
    assert got == [("PROMO", "BRUSHED", "TIN"), ("SMALL", "?", "?"), ("?", "?", "?")]


def test_forecast_beats_the_last_value(spark):
    """Half a year held back from the revenue of a growing business, with a month that has just begun."""
    from datetime import date

    from martsmith.plans.models import monthly_revenue_forecast

    months = [(f"{1995 + i // 12}-{i % 12 + 1:02d}", 100.0 + 5 * i + 3 * (-1) ** i) for i in range(30)]
    known = spark.createDataFrame([("A", m, v) for m, v in [*months[:24], ("1997-01", 7.0)]], "n_name string, order_month string, revenue double")
    found = {r.forecast_month: r.forecast_revenue for r in monthly_revenue_forecast(known, date(1997, 1, 4), 6).collect()}
    assert set(found) == {m for m, _ in months[24:]}
    assert sum(abs(found[m] - v) for m, v in months[24:]) < 0.5 * sum(abs(months[23][1] - v) for _, v in months[24:])


def test_clusters_are_never_empty(spark):
    from martsmith.plans.models import _farthest

    points = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (9.0, 0.0)], "f1 double, f2 double")
    assert _farthest(points, [(0.0, 0.0)], 3) == [(9.0, 0.0), (1.0, 0.0)]
