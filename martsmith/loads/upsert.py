"""Merging a batch of new and restated rows into a core table by key.

Per key of the batch: if all its batch rows are equal, that one row replaces
every core row of the key; if they differ, the key is quarantined and its
core rows stay.  Core keys absent from the batch are untouched.  Merging the
same batch twice gives the same table, and the quarantine partition of a
batch is rewritten, not appended, so a rerun is a no-op.

All steps are joins and aggregations on the key.  The merged rows go to a new
folder in the table's database, and the catalog then points the table at it in
one step: a job that stops before that leaves the table as it was, and its
rerun merges into whole data.  Former folders stay for readers that still use
them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_by_key(core: DataFrame, batch: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(merged rows, conflicting batch rows)."""
    versions = batch.dropDuplicates()
    per_key = versions.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    clean_keys = per_key.where(F.col("_versions") == 1).select(key)
    conflict_keys = per_key.where(F.col("_versions") > 1).select(key)
    accepted = versions.join(clean_keys, key, "left_semi")
    conflicts = batch.join(conflict_keys, key, "left_semi")
    kept = core.join(clean_keys, key, "left_anti")
    return kept.unionByName(accepted.select(*core.columns)), conflicts


def upsert_table(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str,
    quarantine_path: str,
    batch_id: str,
) -> DataFrame:
    """Merge ``batch`` into the unpartitioned Spark table ``table``; write the
    conflicting rows to ``quarantine_path`` under ``batch_id``.  Returns the
    merged table."""
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned")
    known = spark.catalog.getTable(table)
    provider = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()["data_type"]
    merged, conflicts = merge_by_key(spark.table(table), batch, key)
    (
        conflicts.withColumn("batch_id", F.lit(batch_id))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch_id")
        .parquet(quarantine_path)
    )
    database = spark.catalog.getDatabase(known.namespace[0]).locationUri
    folder = f"{database.rstrip('/')}/{known.name}-{uuid.uuid4().hex}"
    merged.write.format(provider).save(folder)
    location = folder.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
