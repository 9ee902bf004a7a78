"""Customer buying sessions kept current from the order stream.

An order counts with the single known customer, day and price among all rows
of its key delivered so far (unknown when none or when versions disagree),
exactly as the batch reports resolve orders.  A session is a maximal run of
a customer's orders, in (day, key) order, each at most 30 days after the
previous one.

Spark's state store keeps, per order key, the minimum and maximum of customer,
day and price.  A session that ended longer ago than the lateness allowance and
the gap can no longer grow: it is appended to ``closed``, once.  Each micro-batch
forms sessions only from orders after their customer's last closed session, and
replaces ``open`` by those that can still grow.  Both are plain Parquet tables.
A job that stops during a write repeats the batch on its checkpoint and reads
only what earlier batches closed, so it writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.sources.tables import RAW_ORDERS_FILE_SCHEMA
from martsmith.streaming.events import SESSION_GAP_DAYS, sessions_of
from martsmith.streaming.runner import append_batch, read_if_any, run_stream

SESSION_COLUMNS = ["o_custkey", "session_start", "session_end", "orders", "session_value"]


def write_sessions(orders: DataFrame, batch_id: int, work: str, gap_days: int = SESSION_GAP_DAYS, lateness_days: int = 400) -> None:
    """Write the sessions of ``orders``, all order keys as known at this micro-batch (see module doc)."""
    known = orders.where("_cmin = _cmax AND _dmin = _dmax").select(
        F.col("_cmin").alias("o_custkey"),
        F.col("_dmin").alias("o_day"),
        F.when(F.col("_pmin") == F.col("_pmax"), F.col("_pmin")).alias("o_totalprice"),
    )
    closed = read_if_any(orders.sparkSession, f"{work}/closed")
    if closed is not None:
        last = closed.where(F.col("batch") < batch_id).groupBy("o_custkey").agg(F.max("session_end").alias("_last"))
        known = known.join(last, "o_custkey", "left").where("_last IS NULL OR o_day > _last")
    sessions = sessions_of(known, gap_days).select(*SESSION_COLUMNS).persist()
    latest = sessions.agg(F.max("session_end")).first()[0]
    can_grow = F.col("session_end") >= F.date_sub(F.lit(latest).cast("date"), lateness_days + gap_days)
    append_batch(sessions.where(~can_grow), f"{work}/closed", batch_id)
    sessions.where(can_grow).write.mode("overwrite").parquet(f"{work}/open")
    sessions.unpersist()


def stream_customer_sessions(
    spark: SparkSession,
    orders_source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    lateness_days: int = 400,
):
    """Run the session stream over order files; checkpoint and tables lie under ``work``.

    ``lateness_days`` must exceed the longest delay of an order row: an order
    that arrives after its customer's sessions of that time were closed is left
    out.
    """
    reader = spark.readStream.schema(RAW_ORDERS_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(orders_source).where(F.col("o_orderkey").isNotNull()).select(
        "o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("o_day"), "o_totalprice"
    )
    orders = rows.groupBy("o_orderkey").agg(
        F.min("o_custkey").alias("_cmin"),
        F.max("o_custkey").alias("_cmax"),
        F.min("o_day").alias("_dmin"),
        F.max("o_day").alias("_dmax"),
        F.min("o_totalprice").alias("_pmin"),
        F.max("o_totalprice").alias("_pmax"),
    )
    writer = (
        orders.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_sessions(batch, batch_id, work, lateness_days=lateness_days))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return run_stream(writer, once)


def read_closed_sessions(spark: SparkSession, work: str) -> DataFrame:
    """Sessions that can no longer grow, with the batch that closed them."""
    return spark.read.parquet(f"{work}/closed")


def read_sessions(spark: SparkSession, work: str) -> DataFrame:
    """The sessions of every customer, closed and open."""
    still_open, closed = (read_if_any(spark, f"{work}/{name}") for name in ("open", "closed"))
    if still_open is None:
        return spark.createDataFrame([], "o_custkey bigint, session_start date, session_end date, orders bigint, session_value double")
    return still_open if closed is None else still_open.unionByName(closed.select(*SESSION_COLUMNS))


__all__ = ["read_closed_sessions", "read_sessions", "stream_customer_sessions", "write_sessions"]
