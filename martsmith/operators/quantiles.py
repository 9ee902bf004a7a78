"""Exact quantiles without gathering a group's rows.

Rows are first counted per (group, value): a group with a billion rows but a
few thousand distinct values becomes a few thousand rows before any ordering
happens.  Two-decimal money, rates and small integers have few distinct
values, which is what keeps the ordered step small.  (A single exact lower
median is the built-in ``percentile_disc``; see
:func:`martsmith.functions.measures.lower_median`.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    prob_name: str = "q",
) -> DataFrame:
    """Per group and probability ``q``: the smallest value ``v`` with at least
    ``q`` of the group's non-NULL values ``<= v``; with the group's count.

    Returns ``groups + [prob_name, "value", "values"]``.  Ordering happens
    per group over distinct values only.
    """
    groups = list(groups)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_group = Window.partitionBy(*groups)
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = counted.select(
        *groups,
        F.col(value),
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(by_group).alias("values"),
    )
    probs = F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias(prob_name)
    # A value qualifies for q once cum >= q * n; compare in integers where
    # q is a multiple of 1/1000 to avoid float rounding at the boundary.
    candidates = cum.select("*", probs).where(
        F.col("_cum") * 1000 >= F.round(F.col(prob_name) * 1000) * F.col("values")
    )
    return candidates.groupBy(*groups, prob_name).agg(
        F.min(value).alias("value"), F.max("values").alias("values")
    )
