"""Aggregate column builders shared by the marts and reports.

Summing ``double`` values makes the last digits depend on row order, which
changes with partitioning; the sums here therefore run in ``DECIMAL`` and are
cast to ``double`` once at the end, so a result is the same on 8 cores or
8,000.  Money has two decimals and rates such as 0.0625 a few more: values are
summed exactly up to six decimals, and rounded to six beyond that.  Products of money and
rates are rounded per row to the scale their exact value has (4 decimals for
price times discount, 6 with tax) before the decimal sum.

Every function returns an aggregate ``Column`` for ``groupBy().agg``; all of
them are built-in Catalyst expressions with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Median sketch accuracy: rank error is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10000
# Decimals that sums and averages keep of every value.
DECIMALS = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_of(c: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals as an exact decimal."""
    return _col(c).cast(f"decimal({18 + scale},{scale})")


def total(c: Column | str, scale: int | None = DECIMALS) -> Column:
    """Sum of non-NULL values as double, summed exactly at ``scale`` decimals.

    ``scale=None`` sums plain doubles.  NULL when there is no value.
    """
    c = _col(c)
    if scale is None:
        return F.sum(c)
    return F.sum(decimal_of(c, scale)).cast("double")


def average(c: Column | str, scale: int | None = DECIMALS) -> Column:
    """Average of non-NULL values: the exact decimal sum divided by their
    count in decimal (10 decimals), then cast to double, so identical values
    average to exactly that value.  NULL when there is no value."""
    c = _col(c)
    if scale is None:
        return F.avg(c)
    return decimal_mean(F.sum(decimal_of(c, scale)), F.count(c), scale)


def decimal_mean(decimal_sum: Column, count: Column, scale: int = 2) -> Column:
    """``decimal_sum / count`` rounded to 10 decimals, as double; NULL when
    ``count`` is 0.

    The sum is narrowed to 26 integer digits first: Spark sizes a decimal
    quotient from its operands' precision, and a sum of sums (38 digits)
    would leave only 6 decimals for the quotient.
    """
    narrowed = decimal_sum.cast(f"decimal({26 + scale},{scale})")
    return F.round(F.try_divide(narrowed, count), 10).cast("double")


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true; NULL counts as false; 0 if none."""
    return F.count_if(condition)


def category_counts(c: Column | str, names: Mapping[str, str]) -> list[Column]:
    """One count column per listed value (exact, case-sensitive match).

    Absent categories give 0 and unlisted values are ignored, unlike
    ``pivot().count()``, which gives NULL for absent ones.
    """
    c = _col(c)
    return [count_where(c == F.lit(value)).alias(name) for value, name in names.items()]


def approx_median(c: Column | str, accuracy: int = MEDIAN_ACCURACY) -> Column:
    """Lower median from a mergeable quantile sketch.

    Always an actual input value; its rank is within n / ``accuracy`` of the
    lower median, so it is exact for groups below ``accuracy`` values.
    """
    return F.percentile_approx(_col(c), F.lit(0.5), F.lit(accuracy))


def lower_median(column: str) -> Column:
    """Exact lower median: the smallest value with at least half of the
    group's non-NULL values at or below it (``percentile_disc(0.5)``).

    The aggregation buffer maps each distinct value to its count and merges
    map-side, so its size is bounded by the group's distinct values, not its
    rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def single_value(c: Column | str) -> Column:
    """The one distinct non-NULL value of a group; NULL if none or several."""
    c = _col(c)
    return F.when(F.min(c) == F.max(c), F.min(c))


def measure_profile(c: Column | str, suffix: str, scale: int | None = DECIMALS) -> list[Column]:
    """``avg_``, ``mean_`` (median), ``min_`` and ``max_`` of one measure."""
    c = _col(c)
    return [
        average(c, scale).alias(f"avg_{suffix}"),
        approx_median(c).alias(f"mean_{suffix}"),
        F.min(c).alias(f"min_{suffix}"),
        F.max(c).alias(f"max_{suffix}"),
    ]


def net_price(price: Column | str = "l_extendedprice", discount: Column | str = "l_discount") -> Column:
    """``price * (1 - discount)`` per row, exact at 4 decimals."""
    return decimal_of(_col(price) * (1 - _col(discount)), 4)


def charged_price(
    price: Column | str = "l_extendedprice",
    discount: Column | str = "l_discount",
    tax: Column | str = "l_tax",
) -> Column:
    """``price * (1 - discount) * (1 + tax)`` per row, exact at 6 decimals."""
    return decimal_of(_col(price) * (1 - _col(discount)) * (1 + _col(tax)), 6)


def decimal_total(c: Column) -> Column:
    """Sum of an already-decimal column, as double."""
    return F.sum(c).cast("double")
