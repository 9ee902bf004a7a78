"""Marts kept current while raw rows stream in.

Spark's checkpointed state store holds every group of a mart.  The mart itself
is a plain Parquet table with one row per key, cut into parts by a hash of the
key.  Each micro-batch replaces the parts in which a group has changed, whole and
from state, never from the table.  A job that stops during a write therefore
loses nothing: on the same checkpoint it repeats the batch and writes the same.

A batch whose rows touch every part rewrites the mart, so large marts want long
trigger intervals.

The per-order lines mart's exact lower median keeps one count per distinct
discount of an order in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.dates import day_diff, month_label, text_date
from martsmith.functions.measures import count_where, decimal_mean, decimal_of
from martsmith.plans.marts import ORDER_STATUS_COUNTS, order_line_measures
from martsmith.sources.tables import RAW_LINEITEM_FILE_SCHEMA, RAW_ORDERS_FILE_SCHEMA
from martsmith.streaming.runner import read_if_any, replace_parts, run_stream

ORDER_LINE_COLUMNS = [
    "l_orderkey", "count", "sum_extendprice", "mean_discount", "mean_tax", "delivery_days",
    "a_return_flags", "r_return_flags", "n_return_flags",
]
MONTHLY_ORDER_KEYS = ["o_month", "n_name", "o_orderpriority"]
MONTHLY_ORDER_COLUMNS = [
    *MONTHLY_ORDER_KEYS, "orders_count", "avg_order_price", "sum_order_price",
    "min_order_price", "max_order_price", "f_order_status", "o_order_status", "p_order_status",
]


def _keep_current(groups: DataFrame, columns: list[str], key: str, parts: int, path: str, checkpoint_path: str, once: bool):
    """Stream ``groups`` into the mart at ``path``, cut into ``parts`` by ``key``.

    ``_changed`` tells when a group last got a row, as the start of that
    micro-batch, which a repeated batch keeps.
    State is spread by the same hash, so a task writes few files.  The number of
    parts must stay the same for the life of a mart.
    """
    groups = groups.withColumn("_now", F.current_timestamp()).withColumn("part", F.pmod(F.hash(key), F.lit(parts)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = batch.where("_changed >= _now").select("part").distinct().collect()  # at most ``parts`` numbers
        replace_parts(batch.where(F.col("part").isin([r.part for r in changed])).select(*columns, "part"), path, "part")
        batch.unpersist()

    writer = groups.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    return run_stream(writer, once)


def stream_order_lines_report(
    spark: SparkSession,
    source: str,
    mart_path: str,
    checkpoint_path: str,
    parts: int = 64,
    once: bool = True,
):
    """Maintain the per-order lines mart at ``mart_path`` from line files."""
    lines = spark.readStream.schema(RAW_LINEITEM_FILE_SCHEMA).parquet(source).select(
        "l_orderkey",
        "l_discount",
        "l_extendedprice",
        "l_tax",
        "l_returnflag",
        day_diff(text_date("l_receiptdate"), text_date("l_shipdate")).alias("_line_days"),
        F.current_timestamp().alias("_arrived"),
    )
    groups = lines.groupBy("l_orderkey").agg(*order_line_measures(), F.max("_arrived").alias("_changed"))
    return _keep_current(groups, ORDER_LINE_COLUMNS, "l_orderkey", parts, mart_path, checkpoint_path, once)


def stream_monthly_orders(
    spark: SparkSession,
    orders_source: str,
    customer: DataFrame,
    nation: DataFrame,
    mart_path: str,
    checkpoint_path: str,
    parts: int = 8,
    once: bool = True,
):
    """Maintain the monthly orders mart at ``mart_path`` from order files,
    enriched from the customer and nation tables as they stand."""
    orders = spark.readStream.schema(RAW_ORDERS_FILE_SCHEMA).parquet(orders_source)
    customers = customer.select("c_custkey", "c_nationkey")
    nations = nation.select("n_nationkey", "n_name")
    joined = (
        orders.join(customers, orders.o_custkey == customers.c_custkey, "left")
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .withColumns({"o_month": month_label("o_orderdate"), "_arrived": F.current_timestamp()})
    )
    groups = joined.groupBy("o_month", "n_name", "o_orderpriority").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(decimal_of("o_totalprice")).alias("_sum"),
        F.count("o_totalprice").alias("_priced"),
        F.min("o_totalprice").alias("min_order_price"),
        F.max("o_totalprice").alias("max_order_price"),
        *[count_where(F.col("o_orderstatus") == F.lit(v)).alias(n) for v, n in ORDER_STATUS_COUNTS.items()],
        F.max("_arrived").alias("_changed"),
    )

    groups = groups.withColumns({
        "avg_order_price": decimal_mean(F.col("_sum"), F.col("_priced")),
        "sum_order_price": F.col("_sum").cast("double"),
    })
    return _keep_current(groups, MONTHLY_ORDER_COLUMNS, "o_month", parts, mart_path, checkpoint_path, once)


def _read_mart(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    mart = read_if_any(spark, path)
    if mart is None:
        raise FileNotFoundError(f"no mart rows at {path}")
    return mart.select(*columns)


def read_order_lines_mart(spark: SparkSession, path: str) -> DataFrame:
    """The maintained per-order lines mart, one row per order."""
    return _read_mart(spark, path, ORDER_LINE_COLUMNS)


def read_monthly_orders_mart(spark: SparkSession, path: str) -> DataFrame:
    """The maintained monthly orders mart, one row per month, nation and priority."""
    return _read_mart(spark, path, MONTHLY_ORDER_COLUMNS)


__all__ = [
    "MONTHLY_ORDER_COLUMNS",
    "ORDER_LINE_COLUMNS",
    "read_monthly_orders_mart",
    "read_order_lines_mart",
    "stream_monthly_orders",
    "stream_order_lines_report",
]
