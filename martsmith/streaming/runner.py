"""Starting a stream either as a restartable batch load or as a service, and the Parquet tables it writes.

Micro-batches are numbered, and a batch that stops halfway is repeated with its
number.  Each write here replaces exactly what an earlier attempt at the same
batch wrote, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException


def run_stream(writer: DataStreamWriter, once: bool) -> StreamingQuery:
    """``once=True``: process every file available now, then stop (the
    checkpoint makes the next call continue where this one ended).
    ``once=False``: start the query and return it running."""
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if it has no folder or no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_parts(rows: DataFrame, path: str, part: str) -> None:
    """Write ``rows`` to ``path``, replacing those values of the column ``part`` that they hold."""
    rows.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(part).parquet(path)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of one micro-batch to ``path``, once however often the batch is repeated."""
    replace_parts(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), path, "batch")
