"""Customer and order reports: histories, scores, ranks, shares and cubes.

Orders are resolved to one row per order key (see
:mod:`martsmith.operators.resolve`): customer, date, price and priority are
the single known value among the key's cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.functions.dates import month_label
from martsmith.functions.measures import average, count_where, decimal_of, total
from martsmith.operators.joins import with_customer_nation
from martsmith.operators.quantiles import exact_quantiles
from martsmith.operators.resolve import resolved_customers, resolved_orders
from martsmith.operators.sequences import count_before, previous_in_key
from martsmith.runtime import cut_lineage

RFM_REFERENCE_DATE = "1998-08-02"


def customer_order_history(clean_orders: DataFrame) -> DataFrame:
    """Per customer key: orders, first and last order date, total and average value."""
    orders = resolved_orders(clean_orders).where(F.col("o_custkey").isNotNull())
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("o_orderdate").alias("first_order_date"),
        F.max("o_orderdate").alias("last_order_date"),
        total("o_totalprice").alias("total_value"),
        average("o_totalprice").alias("avg_value"),
    )


def _score(df: DataFrame, value: str, name: str, n: F.Column, descending: bool = False) -> DataFrame:
    """Join ``name`` = 1 + floor(5 * b / n), b = customers strictly below
    (strictly above when ``descending``) this customer's ``value``."""
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = count_before(distinct, value, "_w", descending=descending).select(
        value, F.col("before").alias(f"_b_{name}")
    )
    return df.join(ranked, value, "inner").withColumn(
        name, (F.lit(1) + F.floor(F.lit(5) * F.col(f"_b_{name}") / n)).cast("int")
    )


def customer_rfm_scores(clean_orders: DataFrame, reference_date: str = RFM_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every ordering customer.

    Each score counts the customers strictly worse than this one; the
    counting is distributed (:func:`martsmith.operators.sequences.count_before`)
    rather than a window over all customers.
    """
    history = customer_order_history(clean_orders).where(
        F.col("last_order_date").isNotNull() & F.col("total_value").isNotNull()
    )
    # Materialized once: the three scores and the count all read it.
    base = cut_lineage(
        history.select(
            "o_custkey",
            F.datediff(F.lit(reference_date).cast("date"), F.col("last_order_date")).alias("recency_days"),
            F.col("orders").alias("frequency"),
            F.col("total_value").alias("monetary"),
        )
    )
    # n as a scalar subquery: computed once, inlined into the score expression.
    n = base.agg(F.count(F.lit(1))).scalar()
    scored = _score(base, "recency_days", "r_score", n, descending=True)
    scored = _score(scored, "frequency", "f_score", n)
    scored = _score(scored, "monetary", "m_score", n)
    return scored.select(
        "o_custkey",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm"),
    )


def customer_order_gaps(clean_orders: DataFrame) -> DataFrame:
    """For every order with a known customer and date: the previous order of
    the same customer in (date, key) order and the days since it."""
    orders = resolved_orders(clean_orders).where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    ).select("o_orderkey", "o_custkey", "o_orderdate")
    prev = previous_in_key(orders, "o_custkey", ["o_orderdate", "o_orderkey"], ["o_orderkey", "o_orderdate"])
    return prev.select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        F.col("prev_o_orderkey").alias("prev_orderkey"),
        F.datediff("o_orderdate", "prev_o_orderdate").alias("gap_days"),
    )


def top_customers_by_nation(
    clean_orders: DataFrame, clean_customer: DataFrame, nation: DataFrame, top: int = 10, salt: int = 32
) -> DataFrame:
    """The ``top`` customers by total order value in each customer nation.

    Skew-safe top-k: customers are first ranked within (nation, salt)
    buckets and only each bucket's best ``top`` reach the per-nation rank,
    so a nation's window holds at most ``top * salt`` rows.
    """
    totals = customer_order_history(clean_orders).where(F.col("total_value").isNotNull()).select(
        F.col("o_custkey").alias("c_custkey"), "total_value"
    )
    customers = resolved_customers(clean_customer).where(F.col("c_nationkey").isNotNull()).select(
        "c_custkey", "c_nationkey"
    )
    nations = nation.select("n_nationkey", "n_name")
    ranked = totals.join(customers, "c_custkey", "inner").join(
        nations, F.col("c_nationkey") == F.col("n_nationkey"), "inner"
    )
    order = [F.col("total_value").desc(), F.col("c_custkey").asc()]
    bucket = F.pmod(F.xxhash64("c_custkey"), F.lit(salt))
    local = ranked.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("n_name", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= top)
    final = local.withColumn("rank", F.row_number().over(Window.partitionBy("n_name").orderBy(*order)))
    return final.where(F.col("rank") <= top).select("n_name", F.col("rank").cast("int"), "c_custkey", "total_value")


def balance_deciles_by_segment(clean_customer: DataFrame) -> DataFrame:
    """Exact account-balance deciles 1-9 per cleaned market segment."""
    deciles = exact_quantiles(
        clean_customer.select("c_mktsegment", "c_acctbal"),
        ["c_mktsegment"],
        "c_acctbal",
        [d / 10 for d in range(1, 10)],
        prob_name="_q",
    )
    return deciles.select(
        "c_mktsegment",
        F.round(F.col("_q") * 10).cast("int").alias("decile"),
        "value",
        F.col("values").cast("bigint"),
    )


def order_priority_monthly_share(clean_orders: DataFrame) -> DataFrame:
    """Per order month: orders and share at each priority."""
    orders = resolved_orders(clean_orders).where(
        F.col("o_orderdate").isNotNull() & F.col("o_orderpriority").isNotNull()
    )
    counts = orders.groupBy(month_label("o_orderdate").alias("order_month"), "o_orderpriority").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month = Window.partitionBy("order_month")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(month))


def segment_priority_cube(clean_orders: DataFrame, clean_customer: DataFrame) -> DataFrame:
    """Orders and value for every segment x priority combination and all
    subtotals.  The cube runs over the pre-aggregated combinations."""
    orders = resolved_orders(clean_orders).where(F.col("o_custkey").isNotNull())
    segments = resolved_customers(clean_customer).select(F.col("c_custkey"), "c_mktsegment")
    joined = orders.join(segments, orders.o_custkey == segments.c_custkey, "left")
    combos = joined.groupBy("c_mktsegment", "o_orderpriority").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(decimal_of("o_totalprice")).alias("_value")
    )
    return combos.cube("c_mktsegment", "o_orderpriority").agg(
        (F.grouping("c_mktsegment") == 1).alias("all_segments"),
        (F.grouping("o_orderpriority") == 1).alias("all_priorities"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_value").cast("double").alias("total_value"),
    ).select("c_mktsegment", "o_orderpriority", "all_segments", "all_priorities", "orders", "total_value")


def monthly_orders_rollup(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """The monthly orders mart with month-nation, month and grand subtotals.

    Level 0 is aggregated from the joined rows; the rollup then runs over
    those groups only.
    """
    joined = with_customer_nation(orders, customer, nation).withColumn("o_month", month_label("o_orderdate"))
    base = joined.groupBy("o_month", "n_name", "o_orderpriority").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(decimal_of("o_totalprice")).alias("_sum"),
        count_where(F.col("o_orderstatus") == "F").alias("_f"),
    )
    level = (
        F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).when(F.grouping_id() == 3, 2).otherwise(3)
    )
    return base.rollup("o_month", "n_name", "o_orderpriority").agg(
        level.alias("level"),
        F.sum("_n").cast("bigint").alias("orders_count"),
        F.sum("_sum").cast("double").alias("sum_order_price"),
        F.sum("_f").cast("bigint").alias("f_order_status"),
    ).select(
        F.col("level").cast("int"), "o_month", "n_name", "o_orderpriority", "orders_count", "sum_order_price", "f_order_status"
    )


def supplier_rank_in_nation(clean_supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Dense rank of suppliers by balance (highest first) within their nation.

    Ranks are computed over distinct (nation, balance) pairs, then joined
    back, so the ordered step never holds more than a nation's distinct
    balances.
    """
    nations = nation.select("n_nationkey", "n_name")
    rows = clean_supplier.where(F.col("s_acctbal").isNotNull()).join(
        nations, F.col("s_nationkey") == F.col("n_nationkey"), "inner"
    ).select("n_name", "s_suppkey", "s_acctbal")
    distinct = rows.groupBy("n_name", "s_acctbal").agg(F.count(F.lit(1)).alias("_n"))
    ranked = distinct.select(
        "n_name",
        "s_acctbal",
        F.dense_rank().over(Window.partitionBy("n_name").orderBy(F.col("s_acctbal").desc())).alias("balance_rank"),
        F.sum("_n").over(Window.partitionBy("n_name")).alias("suppliers_in_nation"),
    )
    return rows.join(ranked, ["n_name", "s_acctbal"], "inner").select(
        "n_name", "s_suppkey", "s_acctbal", F.col("balance_rank").cast("int"), F.col("suppliers_in_nation").cast("bigint")
    )
