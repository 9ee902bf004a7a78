"""Key joins between the order and supply entities.

All joins are single-key equi-joins; NULL keys never match and duplicate keys
multiply rows, as plain SQL joins do.  No join is hinted: Spark broadcasts a
side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(statically from file statistics, or at run time under adaptive execution)
and otherwise sort-merges, splitting skewed partitions when
``spark.sql.adaptive.skewJoin.enabled`` is on.  The nation and region tables
are fixed-size, so in practice they always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_geography(
    entity: DataFrame, nation_key: str, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Add ``n_name`` and ``r_name``; rows with an unknown nation or region drop."""
    nations = nation.select("n_nationkey", "n_name", "n_regionkey")
    regions = region.select("r_regionkey", "r_name")
    return (
        entity.join(nations, F.col(nation_key) == F.col("n_nationkey"), "inner")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
        .drop("n_nationkey", "n_regionkey", "r_regionkey")
    )


def with_customer_nation(
    orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Orders with their customer's ``c_nationkey`` and ``n_name``; every order kept.

    An order whose customer is unknown (or whose key is NULL) appears once
    with NULL nation columns; a customer key held by several customer rows
    repeats the order once per row.
    """
    customers = customer.select("c_custkey", "c_nationkey")
    nations = nation.select("n_nationkey", "n_name")
    return (
        orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .drop("c_custkey", "n_nationkey")
    )


def part_offers(
    part: DataFrame, partsupp: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Every supply offer with its part, supplier and supplier nation.

    Inner joins: an offer without a matching part, supplier or nation is
    absent.  The dominant supplier's many offers form one skewed join key,
    which adaptive execution splits.
    """
    parts = part.select("p_partkey", "p_type", "p_container", "p_size", "p_retailprice")
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    suppliers = supplier.select("s_suppkey", "s_nationkey")
    nations = nation.select("n_nationkey", "n_name")
    return (
        parts.join(offers, F.col("p_partkey") == F.col("ps_partkey"), "inner")
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "inner")
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "inner")
        .select(
            "p_partkey",
            "p_type",
            "p_container",
            "p_size",
            "p_retailprice",
            "ps_suppkey",
            "ps_supplycost",
            "s_nationkey",
            "n_name",
        )
    )
