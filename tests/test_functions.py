"""Column functions agree with a plain Python statement of the same rules on
generated odd text: impossible days, times, padding, garbage."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.functions.dates import text_date
from martsmith.functions.measures import average, total
from martsmith.functions.text import code, trimmed

DAY = re.compile(r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$", re.ASCII)


def python_text_date(s):
    if s is None or not DAY.match(s):
        return None
    try:
        return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def python_trimmed(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\x0b")
    return t or None


def python_code(s):
    t = python_trimmed(s)
    return None if t is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", t).upper()


dates = st.one_of(
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1990, 1999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.tuples(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(1999, 1, 1)), st.integers(0, 23), st.integers(0, 59)).map(
        lambda t: f"{t[0].isoformat()} {t[1]:02d}:{t[2]:02d}:00"
    ),
    st.sampled_from(["", " ", "n/a", "31/12/1995", "19950704", "1996-02-30", "1996-2-3", "1996-02-28 ", " 1996-02-28", "1996-02-28T00:00:00", "1996-02-28 7:05"]),
    st.text(alphabet="0123456789-: /.aT", max_size=22),
    st.none(),
)
texts = st.one_of(st.none(), st.text(alphabet=" \t\nabcXYZ é", max_size=12))


@settings(max_examples=20, deadline=None)
@given(st.lists(dates, min_size=1, max_size=60))
def test_text_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(text_date("s").alias("d")).collect()]
    assert got == [python_text_date(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_trim_and_code_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(trimmed("s").alias("t"), code("s").alias("c")).collect()
    assert [r.t for r in rows] == [python_trimmed(v) for v in values]
    assert [r.c for r in rows] == [python_code(v) for v in values]


def test_rates_of_more_than_two_decimals_are_not_rounded(spark):
    rates = spark.createDataFrame([(0.0625,), (0.0625,), (0.1,), (None,)], "rate double")
    sums = rates.select(total("rate"), average("rate")).first()
    assert sums[0] == 0.225 and sums[1] == 0.075
    assert rates.where("rate < 0.1").select(average("rate")).first()[0] == 0.0625
