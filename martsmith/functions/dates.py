"""Date column builders.

Raw line dates are text.  A text date is accepted only when it is
``yyyy-MM-dd`` naming a real calendar day, optionally followed by one space
and a clock time; everything else (blank, ``n/a``, ``31/12/1995``,
``19950704``, ``1996-02-30``) reads as NULL.  Parsing never raises, so one bad
row cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a text date: a day, then optionally a space and a time.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
# The same shape split in two, so the time part is only examined when present.
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIME_SUFFIX_PATTERN = r"^.{10} \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_date(c: Column | str) -> Column:
    """Parse strict ``yyyy-MM-dd[ time]`` text to a date, NULL otherwise.

    Equivalent to matching :data:`DATE_TEXT_PATTERN` and parsing the day;
    the day is checked first and the time suffix only on longer text, and a
    real-day check comes from the date cast (``1996-02-30`` is NULL).
    """
    c = _col(c)
    day = F.substring(c, 1, 10)
    shaped = day.rlike(DAY_PATTERN) & ((F.length(c) == 10) | c.rlike(TIME_SUFFIX_PATTERN))
    return F.when(shaped, day.try_cast("date"))


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a timestamp (or date); NULL stays NULL."""
    return F.to_date(_col(c))


def as_date(c: Column | str, text: bool = False) -> Column:
    """A date from text (strict, see :func:`text_date`) or from a timestamp."""
    return text_date(c) if text else calendar_day(c)


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp column; NULL stays NULL."""
    return F.date_format(calendar_day(day), "yyyy-MM")


def year_of(day: Column | str) -> Column:
    return F.year(_col(day))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))
