"""The five data marts: per-order lines, monthly orders, customer balances,
supplier balances and part supply.

Each function maps raw DataFrames to one aggregate report.  None takes a
path, creates a session or runs an action; writing and publishing live in
:mod:`martsmith.sinks`.  Money is summed exactly (see
:mod:`martsmith.functions.measures`), so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.dates import day_diff, month_label, text_date
from martsmith.functions.measures import (
    approx_median,
    average,
    category_counts,
    count_where,
    lower_median,
    measure_profile,
    total,
)
from martsmith.operators.joins import part_offers, with_customer_nation, with_geography

RETURN_FLAG_COUNTS = {"A": "a_return_flags", "R": "r_return_flags", "N": "n_return_flags"}
ORDER_STATUS_COUNTS = {"F": "f_order_status", "O": "o_order_status", "P": "p_order_status"}


def order_lines_report(lineitem: DataFrame) -> DataFrame:
    """Per order key: line count, gross value, median discount, average tax,
    average delivery days and return-flag counts.

    Every raw row counts, repeats included.  Delivery days use only rows with
    two valid text dates.  The median discount is the exact lower median;
    its buffer holds one count per distinct discount, so even an order
    holding a large share of all lines aggregates in bounded memory, and all
    measures combine map-side before the single shuffle.
    """
    lines = lineitem.select(
        "l_orderkey",
        "l_discount",
        "l_extendedprice",
        "l_tax",
        "l_returnflag",
        day_diff(text_date("l_receiptdate"), text_date("l_shipdate")).alias("_line_days"),
    )
    return lines.groupBy("l_orderkey").agg(*order_line_measures())


def order_line_measures() -> list:
    """The per-order mart's aggregates over lines with ``_line_days``."""
    flag = F.col("l_returnflag")
    return [
        F.count(F.lit(1)).alias("count"),
        total("l_extendedprice").alias("sum_extendprice"),
        lower_median("l_discount").alias("mean_discount"),
        average("l_tax").alias("mean_tax"),
        F.avg("_line_days").alias("delivery_days"),
        *[count_where(flag == F.lit(v)).alias(name) for v, name in RETURN_FLAG_COUNTS.items()],
    ]


def monthly_orders_report(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per order month, customer nation and priority: order count, price
    statistics and status counts over orders left-joined to their customer's
    nation (unknown customers or nations give a NULL nation)."""
    joined = with_customer_nation(orders, customer, nation)
    return (
        joined.withColumn("o_month", month_label("o_orderdate"))
        .groupBy("o_month", "n_name", "o_orderpriority")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            average("o_totalprice").alias("avg_order_price"),
            total("o_totalprice").alias("sum_order_price"),
            F.min("o_totalprice").alias("min_order_price"),
            F.max("o_totalprice").alias("max_order_price"),
            *category_counts("o_orderstatus", ORDER_STATUS_COUNTS),
        )
    )


def _profile_with_distinct(
    rows: DataFrame, keys: list[str], entity_key: str, distinct_name: str, measure: str
) -> DataFrame:
    """Per group: exact distinct ``entity_key`` count plus the measure profile.

    The two are separate aggregations joined on the group keys (NULL-safe):
    combined in one aggregation, Spark's distinct rewrite would first group
    by (keys, entity_key) and carry a quantile sketch per entity.  Here the
    sketches are merged per group only, and the distinct count shuffles just
    the distinct (group, entity) pairs.
    """
    stats = rows.groupBy(*keys).agg(*measure_profile(measure, "acctbal"))
    distinct = (
        rows.select(*keys, entity_key)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(entity_key).alias(distinct_name))
        .select(*[F.col(k).alias(f"_{k}") for k in keys], distinct_name)
    )
    on = [stats[k].eqNullSafe(distinct[f"_{k}"]) for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    return stats.join(distinct, cond, "inner").select(
        *keys, distinct_name, "avg_acctbal", "mean_acctbal", "min_acctbal", "max_acctbal"
    )


def customer_balance_report(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per region, nation and market segment: distinct customers and account
    balance statistics; customers with unknown nation or region drop out."""
    joined = with_geography(customer, "c_nationkey", nation, region)
    return _profile_with_distinct(
        joined, ["r_name", "n_name", "c_mktsegment"], "c_custkey", "unique_customers_count", "c_acctbal"
    )


def supplier_balance_report(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per region and nation: distinct suppliers and account balance statistics."""
    joined = with_geography(supplier, "s_nationkey", nation, region)
    return _profile_with_distinct(joined, ["r_name", "n_name"], "s_suppkey", "unique_supplers_count", "s_acctbal")


def part_supply_report(
    part: DataFrame, partsupp: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Per supplier nation, part type and container: statistics over
    part-supplier offers (a part offered twice in a nation weighs twice)."""
    offers = part_offers(part, partsupp, supplier, nation)
    return offers.groupBy("n_name", "p_type", "p_container").agg(
        F.count("p_partkey").alias("parts_count"),
        average("p_retailprice").alias("avg_retailprice"),
        F.sum("p_size").cast("bigint").alias("size"),
        approx_median("p_retailprice").alias("mean_retailprice"),
        F.min("p_retailprice").alias("min_retailprice"),
        F.max("p_retailprice").alias("max_retailprice"),
        *measure_profile("ps_supplycost", "supplycost"),
    )
