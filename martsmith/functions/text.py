"""Text cleaning column builders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters trimmed from both ends of text.
WHITESPACE = " \t\n\r\f\u000b"
INNER_SPACE = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Trim white space at both ends; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def code(c: Column | str) -> Column:
    """Trimmed, upper-cased text with inner runs of white space collapsed."""
    return F.upper(F.regexp_replace(trimmed(c), INNER_SPACE, " "))


def one_of(c: Column | str, allowed: Iterable[str]) -> Column:
    """The value when it is one of ``allowed`` (exact match), else NULL."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)
