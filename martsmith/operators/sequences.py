"""Ordered computations that stay distributed when one key is huge.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task; with a customer holding a few percent of all orders that task holds a
few percent of the table.  The operators here instead range-partition the
rows on ``(key, order...)``, so a hot key spreads over several contiguous
partitions of bounded size (sized by adaptive execution unless a count is
given), compute within each partition with pandas, and
then repair the first rows of each partition from a table holding one row per
partition (its size is the partition count, a parameter, so broadcasting it
is bounded).

The per-partition step is materialized with a reliable checkpoint before the
repair, so the partition numbering it relies on cannot change if a task is
recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.runtime import cut_lineage


def _exact(series: pd.Series) -> pd.Series:
    """Integers as nullable ``Int64`` so shifting in a missing value keeps
    64-bit keys exact (a float column would round keys above 2**53)."""
    if pd.api.types.is_integer_dtype(series.dtype):
        return series.astype("Int64")
    return series


def _by_range(df: DataFrame, partitions: int | None, *cols) -> DataFrame:
    """Range-partition on ``cols``; with no count, adaptive execution sizes
    the partitions from the data (it coalesces adjacent ranges only, so the
    partition order still follows the range order)."""
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the row just
    before, within the same ``key``, in ``(key, *order)`` order; NULL on a
    key's first row.  ``order`` must make the order total (end it with a
    unique column).
    """
    order = list(order)
    carry = list(carry)
    ranged = _by_range(df, partitions, key, *order).sortWithinPartitions(key, *order)
    prev_fields = [T.StructField(f"prev_{c}", df.schema[c].dataType, True) for c in carry]
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + prev_fields
        + [T.StructField("_pid", T.IntegerType(), False), T.StructField("_head", T.BooleanType(), False)]
    )

    def per_partition(batches):
        pid = TaskContext.get().partitionId()
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = _exact(pdf[key])
            prev_keys = keys.shift(1)
            prev_vals = {c: _exact(pdf[c]).shift(1) for c in carry}
            if last is not None:
                prev_keys.iloc[0] = last[key]
                for c in carry:
                    prev_vals[c].iloc[0] = last[c]
            same = (prev_keys.eq(keys) & prev_keys.notna()).fillna(False).astype(bool)
            for c in carry:
                pdf[f"prev_{c}"] = prev_vals[c].where(same)
            pdf["_pid"] = pid
            head = pd.Series(False, index=pdf.index)
            if last is None:
                head.iloc[0] = True
            pdf["_head"] = head
            last = {c: pdf[c].iloc[-1] for c in [key] + carry}
            yield pdf

    local = cut_lineage(ranged.mapInPandas(per_partition, out_schema))
    tails = local.groupBy("_pid").agg(
        F.max_by(F.struct(*[F.col(c) for c in [key] + carry]), F.struct(*[F.col(c) for c in [key] + order])).alias("_tail")
    )
    before = tails.select("_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_before"))
    joined = local.join(F.broadcast(before), "_pid", "left")
    repair = F.col("_head") & (F.col("_before")[key] == F.col(key))
    fixed = [
        F.when(repair, F.col("_before")[c]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry
    ]
    return joined.select(*df.columns, *fixed)


def count_before(
    df: DataFrame,
    value: str,
    weight: str,
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """For rows with unique, non-NULL ``value``: add ``before``, the sum of
    ``weight`` over rows with a strictly smaller value (strictly larger when
    ``descending``).

    Feed it one row per distinct value with its count to get, for every
    value, how many rows of the original table rank below it.
    """
    sort_col = F.col(value).desc() if descending else F.col(value).asc()
    ranged = _by_range(df, partitions, sort_col).sortWithinPartitions(sort_col)
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField("_local", T.LongType(), False), T.StructField("_pid", T.IntegerType(), False)]
    )

    def per_partition(batches):
        pid = TaskContext.get().partitionId()
        running = 0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[weight].astype("int64")
            cum = w.cumsum()
            pdf["_local"] = (cum - w + running).astype("int64")
            running += int(w.sum())
            pdf["_pid"] = pid
            yield pdf

    local = cut_lineage(ranged.mapInPandas(per_partition, out_schema))
    totals = local.groupBy("_pid").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_pid", "inner").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias("before")
    )
