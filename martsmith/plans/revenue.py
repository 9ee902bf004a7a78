"""Revenue and shipping reports over cleaned order lines.

Lines are the rows of :func:`martsmith.operators.cleaning.clean_lineitem`.
Net revenue is ``l_extendedprice * (1 - l_discount)`` summed exactly (see
:mod:`martsmith.functions.measures`).

Plan shape: wherever lines meet orders, customers, suppliers or parts, lines
are first aggregated to one row per join key (order, supplier, part) with a
map-side partial step.  The large line table is shuffled once, already
reduced, and hot keys such as the dominant supplier collapse before the
shuffle; the joins then run on key-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.dates import day_diff, month_label
from martsmith.functions.measures import (
    average,
    charged_price,
    count_where,
    decimal_of,
    net_price,
    total,
)
from martsmith.operators.resolve import (
    resolved_customers,
    resolved_orders,
    resolved_parts,
    resolved_suppliers,
    with_nation_name,
)

HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def _revenue_sum(c: Column | None = None) -> Column:
    """Exact decimal sum of net revenue, kept decimal for further sums."""
    return F.sum(net_price() if c is None else c)


def order_net_revenue(lines: DataFrame) -> DataFrame:
    """Per order: lines, gross value, net revenue and charged amount."""
    return lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        total("l_extendedprice").alias("gross"),
        _revenue_sum().cast("double").alias("net_revenue"),
        F.sum(charged_price()).cast("double").alias("charge"),
    )


def pricing_summary_by_flag_status(lines: DataFrame, cutoff: str = "1998-09-02") -> DataFrame:
    """Quantities, prices, discounts and charges per return flag and line
    status for lines shipped on or before ``cutoff``."""
    shipped = lines.where(F.col("l_shipdate").isNotNull() & (F.col("l_shipdate") <= F.lit(cutoff).cast("date")))
    return shipped.groupBy("l_returnflag", "l_linestatus").agg(
        total("l_quantity").alias("sum_qty"),
        total("l_extendedprice").alias("sum_base_price"),
        _revenue_sum().cast("double").alias("sum_disc_price"),
        F.sum(charged_price()).cast("double").alias("sum_charge"),
        average("l_quantity").alias("avg_qty"),
        average("l_extendedprice").alias("avg_price"),
        average("l_discount").alias("avg_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )


def monthly_shipments_by_mode(lines: DataFrame) -> DataFrame:
    """Per ship month and mode: lines, quantity, delivery days, late lines."""
    shipped = lines.where(F.col("l_shipdate").isNotNull())
    return shipped.groupBy(month_label("l_shipdate").alias("ship_month"), "l_shipmode").agg(
        F.count(F.lit(1)).alias("lines"),
        total("l_quantity").alias("quantity"),
        F.avg(day_diff("l_receiptdate", "l_shipdate")).alias("delivery_days"),
        count_where(F.col("l_receiptdate") > F.col("l_commitdate")).alias("late_lines"),
    )


def order_customer_nation(clean_orders: DataFrame, clean_customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per order key: its date and its customer's nation name, where both
    resolve to a single known value; orders that do not are absent."""
    orders = resolved_orders(clean_orders).where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    )
    customers = resolved_customers(clean_customer).where(F.col("c_nationkey").isNotNull())
    nations = nation.select("n_nationkey", "n_name", "n_regionkey")
    return (
        orders.join(customers, orders.o_custkey == customers.c_custkey, "inner")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "inner")
        .select("o_orderkey", "o_orderdate", "o_custkey", "c_nationkey", "n_name", "n_regionkey")
    )


def _per_order_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("l_orderkey").agg(
        _revenue_sum().alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )


def nation_yearly_revenue(
    lines: DataFrame, clean_orders: DataFrame, clean_customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Net revenue, lines and orders per customer nation and order year."""
    per_order = _per_order_revenue(lines)
    orders = order_customer_nation(clean_orders, clean_customer, nation)
    joined = per_order.join(orders, per_order.l_orderkey == orders.o_orderkey, "inner")
    return joined.groupBy("n_name", F.year("o_orderdate").alias("order_year")).agg(
        F.sum("_rev").cast("double").alias("revenue"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )


def _monthly_nation_revenue(lines, clean_orders, clean_customer, nation) -> DataFrame:
    priced = lines.where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull())
    per_order = _per_order_revenue(priced)
    orders = order_customer_nation(clean_orders, clean_customer, nation)
    joined = per_order.join(orders, per_order.l_orderkey == orders.o_orderkey, "inner")
    return joined.groupBy("n_name", month_label("o_orderdate").alias("order_month")).agg(
        F.sum("_rev").alias("_rev")
    )


def running_monthly_revenue(
    lines: DataFrame, clean_orders: DataFrame, clean_customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Per customer nation and order month: revenue and its running total.

    The running window is per nation over its months (a few hundred rows).
    """
    monthly = _monthly_nation_revenue(lines, clean_orders, clean_customer, nation)
    upto = Window.partitionBy("n_name").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "n_name",
        "order_month",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(upto).cast("double").alias("running_revenue"),
    )


def yearly_region_growth(
    lines: DataFrame, clean_orders: DataFrame, clean_customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Per customer region and order year: revenue and change on the year before."""
    priced = lines.where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull())
    per_order = _per_order_revenue(priced)
    orders = order_customer_nation(clean_orders, clean_customer, nation)
    regions = region.select("r_regionkey", "r_name")
    yearly = (
        per_order.join(orders, per_order.l_orderkey == orders.o_orderkey, "inner")
        .join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
        .groupBy("r_name", F.year("o_orderdate").alias("order_year"))
        .agg(F.sum("_rev").cast("double").alias("revenue"))
    )
    by_year = Window.partitionBy("r_name").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(by_year))
    return yearly.select("r_name", "order_year", "revenue", prev.alias("prev_revenue")).select(
        "r_name",
        "order_year",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"),
    )


def supplier_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Per supplier key and ship month: lines and net revenue."""
    shipped = lines.where(F.col("l_shipdate").isNotNull())
    return shipped.groupBy("l_suppkey", month_label("l_shipdate").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _revenue_sum().cast("double").alias("revenue"),
    )


def supplier_nation(clean_supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Per supplier key: its single known nation key and name (name NULL when
    the nation key is unknown or has no nation row)."""
    return with_nation_name(resolved_suppliers(clean_supplier), "s_nationkey", nation)


def nation_trade_matrix(
    lines: DataFrame,
    clean_orders: DataFrame,
    clean_customer: DataFrame,
    clean_supplier: DataFrame,
    nation: DataFrame,
) -> DataFrame:
    """Net revenue from each supplier nation to each customer nation per year."""
    per_pair = lines.groupBy("l_orderkey", "l_suppkey").agg(
        _revenue_sum().alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    orders = order_customer_nation(clean_orders, clean_customer, nation).select(
        "o_orderkey", F.year("o_orderdate").alias("order_year"), F.col("n_name").alias("customer_nation")
    )
    suppliers = supplier_nation(clean_supplier, nation).where(F.col("n_name").isNotNull()).select(
        "s_suppkey", F.col("n_name").alias("supplier_nation")
    )
    joined = per_pair.join(orders, per_pair.l_orderkey == orders.o_orderkey, "inner").join(
        suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "inner"
    )
    return joined.groupBy("supplier_nation", "customer_nation", "order_year").agg(
        F.sum("_rev").cast("double").alias("revenue"),
        F.sum("_lines").cast("bigint").alias("lines"),
    )


def _priced_shipped(lines: DataFrame) -> DataFrame:
    return lines.where(
        F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()
    )


def promo_revenue_share(lines: DataFrame, clean_part: DataFrame) -> DataFrame:
    """Per ship month: total and promotional net revenue and the promo share (%)."""
    per_part = _priced_shipped(lines).groupBy(month_label("l_shipdate").alias("ship_month"), "l_partkey").agg(
        _revenue_sum().alias("_rev")
    )
    parts = resolved_parts(clean_part)
    joined = per_part.join(parts, per_part.l_partkey == parts.p_partkey, "left")
    promo = F.coalesce(F.col("p_type").startswith("PROMO"), F.lit(False))
    monthly = joined.groupBy("ship_month").agg(
        F.sum("_rev").cast("double").alias("total_revenue"),
        F.sum(F.when(promo, F.col("_rev")).otherwise(F.lit(0))).cast("double").alias("promo_revenue"),
    )
    return monthly.withColumn(
        "promo_share",
        F.when(F.col("total_revenue") != 0, F.lit(100.0) * F.col("promo_revenue") / F.col("total_revenue")),
    )


def discount_cost_by_month(lines: DataFrame) -> DataFrame:
    """Per ship month and discount rate: lines, discount given away, gross."""
    return _priced_shipped(lines).groupBy(month_label("l_shipdate").alias("ship_month"), "l_discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(decimal_of(F.col("l_extendedprice") * F.col("l_discount"), 4)).cast("double").alias("discount_cost"),
        total("l_extendedprice").alias("gross"),
    )


def return_rate_by_part_type(lines: DataFrame, clean_part: DataFrame) -> DataFrame:
    """Per cleaned part type: received lines, returned lines, return rate."""
    received = lines.where(F.col("l_returnflag").isin("A", "R"))
    per_part = received.groupBy("l_partkey").agg(
        F.count(F.lit(1)).alias("_received"), count_where(F.col("l_returnflag") == "R").alias("_returned")
    )
    parts = resolved_parts(clean_part)
    joined = per_part.join(parts, per_part.l_partkey == parts.p_partkey, "left")
    return joined.groupBy("p_type").agg(
        F.sum("_received").cast("bigint").alias("received"),
        F.sum("_returned").cast("bigint").alias("returned"),
    ).withColumn("return_rate", F.col("returned") / F.col("received"))


def late_delivery_by_supplier(lines: DataFrame, clean_supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Per supplier: lines with known commit and receipt dates, late lines,
    late share and average days late."""
    known = lines.where(F.col("l_commitdate").isNotNull() & F.col("l_receiptdate").isNotNull())
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    per_supplier = known.groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(late).alias("late_lines"),
        F.avg(F.when(late, day_diff("l_receiptdate", "l_commitdate"))).alias("avg_days_late"),
    )
    names = supplier_nation(clean_supplier, nation).select("s_suppkey", "n_name")
    return per_supplier.join(names, per_supplier.l_suppkey == names.s_suppkey, "left").select(
        "l_suppkey",
        "n_name",
        "lines",
        "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_share"),
        "avg_days_late",
    )


def ship_mode_late_priority(lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per ship mode and receipt year: late-received lines of urgent/high
    priority orders against all other known priorities."""
    late = lines.where(
        (F.col("l_shipdate") < F.col("l_commitdate")) & (F.col("l_receiptdate") > F.col("l_commitdate"))
    )
    per_order = late.groupBy("l_orderkey", "l_shipmode", F.year("l_receiptdate").alias("receipt_year")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    priorities = resolved_orders(clean_orders).where(F.col("o_orderpriority").isNotNull()).select(
        "o_orderkey", "o_orderpriority"
    )
    joined = per_order.join(priorities, per_order.l_orderkey == priorities.o_orderkey, "inner")
    high = F.col("o_orderpriority").isin(*HIGH_PRIORITIES)
    return joined.groupBy("l_shipmode", "receipt_year").agg(
        F.coalesce(F.sum(F.when(high, F.col("_n"))), F.lit(0)).cast("bigint").alias("high_lines"),
        F.coalesce(F.sum(F.when(~high, F.col("_n"))), F.lit(0)).cast("bigint").alias("low_lines"),
    )


def top_parts_by_revenue(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` parts by net revenue (ties by smaller key).

    Uses a distributed top-k (per-partition heaps merged on one task), never
    a global window.
    """
    priced = lines.where(F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull())
    per_part = priced.groupBy("l_partkey").agg(_revenue_sum().alias("_rev"), F.count(F.lit(1)).alias("lines"))
    best = per_part.orderBy(F.col("_rev").desc(), F.col("l_partkey").asc()).limit(top)
    ranked = Window.orderBy(F.col("_rev").desc(), F.col("l_partkey").asc())
    return best.select(
        F.row_number().over(ranked).alias("rank"),
        "l_partkey",
        F.col("_rev").cast("double").alias("revenue"),
        "lines",
    )
