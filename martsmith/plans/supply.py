"""Supply-side reports: offers, stock value, supplier networks, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.measures import average, decimal_mean, decimal_of
from martsmith.operators.components import connected_components
from martsmith.operators.resolve import resolved_suppliers
from martsmith.runtime import stored


def _stock_value() -> F.Column:
    """``ps_availqty * ps_supplycost`` per offer, exact at 2 decimals."""
    return decimal_of(F.col("ps_availqty") * F.col("ps_supplycost"), 2)


def cheapest_supplier_per_part(offers: DataFrame) -> DataFrame:
    """Per part, every supplier offering it at the part's lowest cost.

    Minimum and offer count are one aggregate per part; the cheapest offers
    are found by joining back on (part, cost), not by a window per part.
    """
    priced = offers.where(F.col("ps_supplycost").isNotNull())
    best = priced.groupBy("ps_partkey").agg(
        F.min("ps_supplycost").alias("ps_supplycost"), F.count(F.lit(1)).alias("offers")
    )
    return (
        priced.select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(best, ["ps_partkey", "ps_supplycost"], "inner")
        .dropDuplicates(["ps_partkey", "ps_suppkey"])
        .select("ps_partkey", "ps_suppkey", "ps_supplycost", "offers")
    )


def part_margin_by_type(offers: DataFrame, parts: DataFrame) -> DataFrame:
    """Per cleaned part type: offers, average retail price, average supply
    cost and average margin over (offer, part row) pairs."""
    pairs = offers.select("ps_partkey", "ps_supplycost").join(
        parts.select("p_partkey", "p_type", "p_retailprice"), F.col("ps_partkey") == F.col("p_partkey"), "inner"
    )
    margin = decimal_of("p_retailprice") - decimal_of("ps_supplycost")
    return pairs.groupBy("p_type").agg(
        F.count(F.lit(1)).alias("offers"),
        average("p_retailprice").alias("avg_retailprice"),
        average("ps_supplycost").alias("avg_supplycost"),
        decimal_mean(F.sum(margin), F.count(margin)).alias("avg_margin"),
    )


def supplier_stock_value(offers: DataFrame) -> DataFrame:
    """Per supplier: offers, distinct parts and stock value at supply cost."""
    return offers.groupBy("ps_suppkey").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("ps_partkey").alias("parts"),
        F.sum(_stock_value()).cast("double").alias("stock_value"),
    )


def important_stock_parts(
    offers: DataFrame, clean_supplier: DataFrame, nation: DataFrame, fraction: float = 0.001
) -> DataFrame:
    """Per supplier nation, parts whose stock value there exceeds ``fraction``
    of the nation's total stock value."""
    suppliers = resolved_suppliers(clean_supplier).where(F.col("s_nationkey").isNotNull())
    nations = nation.select("n_nationkey", "n_name")
    located = (
        offers.where(F.col("ps_supplycost").isNotNull())
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"), "inner")
        .join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "inner")
    )
    per_part = located.groupBy("n_name", "ps_partkey").agg(F.sum(_stock_value()).alias("_value"))
    per_nation = per_part.groupBy("n_name").agg(F.sum("_value").alias("_nation"))
    joined = per_part.join(per_nation, "n_name", "inner").select(
        "n_name",
        "ps_partkey",
        F.col("_value").cast("double").alias("value"),
        F.col("_nation").cast("double").alias("_nation_value"),
    )
    return joined.where(F.col("value") > F.lit(fraction) * F.col("_nation_value")).select(
        "n_name", "ps_partkey", "value", F.try_divide(F.col("value"), F.col("_nation_value")).alias("share")
    )


def supply_network_components(offers: DataFrame) -> DataFrame:
    """Connected supplier networks: suppliers sharing a part are linked.

    Every supplier of a part is linked to the part's smallest one, which
    connects the same suppliers as all pairs would and keeps the links as few as
    the offers.
    """
    edges = stored(offers.select("ps_suppkey", "ps_partkey").distinct(), "offers")
    least = stored(edges.groupBy("ps_partkey").agg(F.min("ps_suppkey").alias("_least")), "offers")
    found = connected_components(edges.join(least, "ps_partkey"), "ps_suppkey", "_least")
    labels = stored(found.select(F.col("node").alias("ps_suppkey"), "component"), "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    # All suppliers of a part are in one component, so its smallest one stands for the part.
    parts = least.join(labels, F.col("_least") == F.col("ps_suppkey")).groupBy("component").agg(F.count("ps_partkey").alias("parts"))
    return labels.join(sizes, "component").join(parts, "component").select("ps_suppkey", "component", "component_size", "parts")


def order_size_distribution(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Histogram of order keys by distinct line numbers (0 for no lines)."""
    keys = orders.select("o_orderkey").where(F.col("o_orderkey").isNotNull()).distinct()
    sizes = (
        lineitem.select("l_orderkey", "l_linenumber")
        .distinct()
        .groupBy("l_orderkey")
        .agg(F.count("l_linenumber").alias("_size"))
    )
    joined = keys.join(sizes, keys.o_orderkey == sizes.l_orderkey, "left")
    return joined.groupBy(F.coalesce(F.col("_size"), F.lit(0)).cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def frequent_part_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of parts bought together in at least ``min_orders`` orders.

    A pair is no more frequent than either part, so parts in fewer orders are
    dropped before the lines of an order are paired.
    """
    baskets = stored(lines.select("l_orderkey", "l_partkey").where("l_partkey IS NOT NULL").distinct(), "baskets")
    support = baskets.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_orders)
    support = stored(support, "supports")
    left = baskets.join(support, "l_partkey").select("l_orderkey", F.col("l_partkey").alias("part_a"), F.col("support").alias("support_a"))
    right = left.select(F.col("l_orderkey").alias("_order"), F.col("part_a").alias("part_b"), F.col("support_a").alias("support_b"))
    pairs = left.join(right, F.col("l_orderkey").eqNullSafe(F.col("_order")) & (F.col("part_a") < F.col("part_b")))
    counted = pairs.groupBy("part_a", "part_b", "support_a", "support_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders).select(
        "part_a", "part_b", "orders", "support_a", "support_b", (F.col("orders") / F.col("support_a")).alias("confidence")
    )
