"""Event-time streams over order lines and orders.

* Daily ship volume: one-day event-time windows with a lateness allowance;
  a day is appended once, final, when the watermark passes its end.
* Late-line quarantine: lines that arrive when their ship day is more than the
  allowance past are kept apart for later reprocessing.
* Sessions of orders (batch form, used by :mod:`martsmith.streaming.sessions`).

Event times are ship (or order) days at UTC midnight, so window boundaries
are calendar days whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsmith.functions.dates import text_date
from martsmith.functions.measures import decimal_of
from martsmith.functions.text import trimmed
from martsmith.sources.tables import RAW_LINEITEM_FILE_SCHEMA
from martsmith.streaming.runner import append_batch, read_if_any, run_stream

LATENESS_DAYS = 180
SESSION_GAP_DAYS = 30
#: Number under which days are appended that were still open at the end of the input.
OPEN_DAYS = -1


def _midnight(day: F.Column) -> F.Column:
    """UTC midnight of a date as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def _day_of(ts: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _ship_lines(stream: DataFrame) -> DataFrame:
    return stream.select(text_date(trimmed("l_shipdate")).alias("ship_day"), "l_quantity").where(
        F.col("ship_day").isNotNull()
    )


def stream_daily_ship_volume(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint_path: str,
    lateness_days: int = LATENESS_DAYS,
    once: bool = True,
):
    """Append each closed ship day's lines and quantity to ``out_path``.

    The watermark trails the latest ship day by the allowance plus one
    second, so only rows more than ``lateness_days`` behind are ever dropped.
    """
    lines = _ship_lines(spark.readStream.schema(RAW_LINEITEM_FILE_SCHEMA).parquet(source))
    daily = (
        lines.withColumn("event_time", _midnight(F.col("ship_day")))
        .withWatermark("event_time", f"{lateness_days} days 1 second")
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(decimal_of("l_quantity")).alias("_qty"))
        .select(_day_of(F.col("window.start")).alias("ship_day"), "lines", F.col("_qty").cast("double").alias("quantity"))
    )
    writer = (
        daily.writeStream.outputMode("append")
        .foreachBatch(lambda days, batch_id: append_batch(days, out_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
    )
    return run_stream(writer, once)


def close_open_days(spark: SparkSession, out_path: str, checkpoint_path: str) -> None:
    """Append the days still open when a finite input has been fully streamed.

    Their counts are read from the stopped stream's state, not from the source.
    Call this only when no more lines will come: a stream that goes on would
    append these days again.
    """
    days = spark.read.format("statestore").load(checkpoint_path).select(
        _day_of(F.col("key.window.start")).alias("ship_day"),
        F.col("value.count").alias("lines"),
        F.when(~F.col("value.isEmpty"), F.col("value.sum")).cast("double").alias("quantity"),
    )
    append_batch(days, out_path, OPEN_DAYS)


def read_daily_ship_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """The days appended so far."""
    days = read_if_any(spark, out_path)
    if days is None:
        return spark.createDataFrame([], "ship_day date, lines bigint, quantity double")
    return days.select("ship_day", "lines", "quantity")


def stream_late_line_quarantine(
    spark: SparkSession, source: str, schema: StructType, out_path: str, checkpoint_path: str, lateness_days: int = LATENESS_DAYS, once: bool = True
):
    """Split a feed of shipped lines into ``out_path/late=false`` and ``late=true``.

    A line is late if the night it arrived (``lf_arrived``) is more than
    ``lateness_days`` after its ship day.  That depends on the line alone, so the
    split is the same however the feed is cut into files and batches.  Lines
    without a usable ship day are not late.
    """
    day = text_date(trimmed("lf_shipdate"))
    late = F.coalesce(F.col("lf_arrived") > F.date_add(day, lateness_days), F.lit(False))
    lines = spark.readStream.schema(schema).parquet(source).withColumn("late", late)
    writer = lines.writeStream.format("parquet").partitionBy("late").option("path", out_path).option("checkpointLocation", checkpoint_path)
    return run_stream(writer, once)


def sessions_of(orders: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Sessions of orders (one row per order key with ``o_custkey``, ``o_day``
    and ``o_totalprice``): per customer, runs of orders at most ``gap_days``
    apart.  Spark's session windows merge events closer than the gap, so the
    gap is widened by one second to include orders exactly ``gap_days`` apart.

    Orders are added up by day first, so a customer with very many orders
    brings no more rows to a task than there are days.
    """
    days = orders.groupBy("o_custkey", "o_day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(decimal_of("o_totalprice")).alias("value")
    )
    return (
        days.withColumn("event_time", _midnight(F.col("o_day")))
        .groupBy("o_custkey", F.session_window("event_time", f"{gap_days} days 1 second"))
        .agg(
            F.min("o_day").alias("session_start"),
            F.max("o_day").alias("session_end"),
            F.sum("orders").alias("orders"),
            F.sum("value").cast("double").alias("session_value"),
        )
        .drop("session_window")
    )
