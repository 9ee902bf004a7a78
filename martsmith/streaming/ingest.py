"""Exactly-once ingestion of raw lineitem files into the processed table.

Raw files are read with Structured Streaming's file source, which records in
its checkpoint which files each micro-batch took; a stopped job restarted on
the same checkpoint continues with the files not yet committed, and a
micro-batch interrupted half-way is replayed with the same files.

Each micro-batch is cleaned as :func:`martsmith.operators.cleaning.clean_lineitem`
defines.  Rows without a key go to a quarantine table.  Keyed rows are
deduplicated within the batch and against everything written before, then
written into partitions ``ship_month=<yyyy-MM>/batch=<id>``:

* The write replaces exactly the partitions of this batch id
  (dynamic partition overwrite), so a replayed batch rewrites its own output
  instead of appending it twice.
* The cross-batch check reads only earlier batches of the ship months present
  in the batch (partition pruning), not the whole table.  Lines arrive
  roughly in ship-date order, so a batch touches few months.
* Rows are shuffled by month before the write, so each micro-batch adds one
  file per month rather than one per task and month.

No streaming state holds the rows themselves, so memory does not grow with
the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.dates import month_label
from martsmith.operators.cleaning import clean_lineitem_columns
from martsmith.sources.tables import RAW_LINEITEM_FILE_SCHEMA
from martsmith.streaming.runner import read_if_any, run_stream

LINE_COLUMNS = [f.name for f in RAW_LINEITEM_FILE_SCHEMA.fields]
KEYS = ("l_orderkey", "l_linenumber")


def _same_row(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def write_lineitem_batch(
    batch: DataFrame, batch_id: int, processed_path: str, quarantine_path: str, ledger_path: str | None = None
) -> None:
    """Clean one micro-batch and commit it idempotently (see module doc).

    With ``ledger_path``, the batch's source files and their row counts are
    recorded there under the batch id (the batch carries ``_source_file``).
    """
    spark = batch.sparkSession
    if "_source_file" in batch.columns:
        if ledger_path:
            (
                batch.groupBy(F.col("_source_file").alias("file"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("batch", F.lit(batch_id))
                .write.option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .partitionBy("batch")
                .parquet(ledger_path)
            )
        batch = batch.drop("_source_file")
    cleaned = clean_lineitem_columns(batch)
    keyed = cleaned.dropna(how="any", subset=list(KEYS)).dropDuplicates()
    keyless = batch.where(F.col(KEYS[0]).isNull() | F.col(KEYS[1]).isNull())

    # Kept for this batch only: the months are listed from it and then it is
    # written; lost blocks are recomputed from the batch's own files.
    keyed = keyed.withColumn("ship_month", F.coalesce(month_label("l_shipdate"), F.lit("unknown"))).persist()
    months = [r.ship_month for r in keyed.select("ship_month").distinct().collect()]
    fresh = keyed
    previous = read_if_any(spark, processed_path)
    if previous is not None and months:
        earlier = previous.where(F.col("ship_month").isin(months) & (F.col("batch") < F.lit(batch_id)))
        fresh = keyed.join(earlier, _same_row(keyed, earlier, LINE_COLUMNS), "left_anti")

    (
        fresh.withColumn("batch", F.lit(batch_id))
        .repartition("ship_month")
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("ship_month", "batch")
        .parquet(processed_path)
    )
    keyed.unpersist()
    (
        keyless.withColumn("batch", F.lit(batch_id))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch")
        .parquet(quarantine_path)
    )


def ingest_lineitem_files(
    spark: SparkSession,
    source: str,
    processed_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    ledger_path: str | None = None,
):
    """Run the ingestion stream over ``source`` (a folder or glob of files).

    ``once=True`` processes every file available now and stops (a
    restartable batch load); ``once=False`` returns the running query.
    ``ledger_path`` records which files each batch loaded.
    """
    reader = spark.readStream.schema(RAW_LINEITEM_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if ledger_path:
        stream = stream.withColumn("_source_file", F.col("_metadata.file_path"))
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: write_lineitem_batch(df, batch_id, processed_path, quarantine_path, ledger_path)
        )
        .option("checkpointLocation", checkpoint_path)
    )
    return run_stream(writer, once)


def read_processed_lineitem(spark: SparkSession, processed_path: str) -> DataFrame:
    """The processed lineitem rows, without the layout columns."""
    return spark.read.parquet(processed_path).select(*LINE_COLUMNS)
