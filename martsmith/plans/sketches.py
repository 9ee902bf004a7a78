"""Approximate and sampled reports for the full history.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles a
mergeable quantile sketch (``percentile_approx``); both aggregate map-side,
so their memory per task is bounded whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.dates import month_label, year_of
from martsmith.functions.measures import net_price

# Relative standard deviation of the distinct-count sketch: 2% keeps the
# estimate well inside a 15% error bound.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
PRICE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_customers_by_month(orders: DataFrame) -> DataFrame:
    """Per order month: exact order rows and estimated distinct customers."""
    dated = orders.where(F.col("o_orderdate").isNotNull())
    return dated.groupBy(month_label("o_orderdate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("o_custkey", DISTINCT_RSD).alias("customers"),
    )


def approx_order_price_quantiles(clean_orders: DataFrame) -> DataFrame:
    """Per cleaned priority: exact value count and approximate quantiles of
    order total price."""
    priced = clean_orders.where(F.col("o_totalprice").isNotNull())
    qs = F.array(*[F.lit(q) for q in PRICE_QUANTILES])
    sketched = priced.groupBy("o_orderpriority").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("o_totalprice", qs, QUANTILE_ACCURACY).alias("_v"),
    )
    return sketched.select(
        "o_orderpriority", F.posexplode("_v").alias("_i", "value"), "values"
    ).select(
        "o_orderpriority",
        qs[F.col("_i")].alias("q"),
        "values",
        "value",
    )


def heavy_hitter_suppliers(lineitem: DataFrame, share: float = 0.01) -> DataFrame:
    """Suppliers shipping at least ``share`` of all line rows.

    One pass over the lines: per-supplier counts are combined map-side
    (memory per task bounded by the suppliers it sees, spilling if needed),
    and the total N is a scalar subquery over those same counts, whose
    shuffle Spark reuses.  Counts are exact, which satisfies any error bound
    on the estimate.
    """
    counts = lineitem.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("estimated_lines"))
    total = counts.agg(F.sum("estimated_lines")).scalar()
    return counts.where(F.col("estimated_lines") >= F.lit(share) * total).select(
        "l_suppkey", "estimated_lines", total.cast("bigint").alias("total_lines")
    )


def sampled_revenue_estimate(lines: DataFrame, fraction: float = 0.01, seed: int = 20240607) -> DataFrame:
    """Yearly net revenue estimated from a random sample of distinct lines.

    A hash of the whole line decides whether it is in the sample.  Copies of a line
    share its hash, so Spark samples before it looks for repeats, and only the
    sample is shuffled.
    """
    usable = lines.where(
        F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()
    )
    ticket = F.pmod(F.xxhash64(F.lit(seed), *lines.columns), F.lit(1 << 32))
    return usable.where(ticket < int(fraction * (1 << 32))).groupBy(year_of("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum(net_price()).cast("double") / F.lit(fraction)).alias("estimated_revenue"),
    )


def approx_distinct_parts_per_supplier(lineitem: DataFrame) -> DataFrame:
    """Per supplier key: exact line count and estimated distinct parts."""
    return lineitem.groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("l_partkey", DISTINCT_RSD).alias("_parts"),
    ).select("l_suppkey", "lines", F.least(F.col("_parts"), F.col("lines")).alias("parts"))
