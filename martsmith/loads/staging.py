"""Full reload of staging (raw copies) and core (cleaned) tables.

For each entity the staging table is replaced by an exact copy of the raw
rows and the core table by the cleaned rows read back from staging, so both
layers come from one read of the raw files.  Tables are managed Spark tables
in the two databases; a failing entity does not undo the entities loaded
before it, and the run reports every failure at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.cleaning import CLEANERS
from martsmith.sources.tables import RawTables

ENTITIES = ("region", "nation", "customer", "supplier", "part", "partsupp", "orders", "lineitem")


class LoadError(RuntimeError):
    def __init__(self, failed: dict[str, BaseException], loaded: list[tuple[str, int, int]]):
        self.failed = failed
        self.loaded = loaded
        super().__init__(f"entities failed to load: {', '.join(failed)}")


def ensure_database(spark: SparkSession, name: str, location: str | None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def load_entity(spark: SparkSession, raw: RawTables, entity: str, staging_db: str, core_db: str) -> tuple[str, int, int]:
    staging = f"`{staging_db}`.`{entity}`"
    core = f"`{core_db}`.`{entity}`"
    raw.table(entity).write.mode("overwrite").saveAsTable(staging)
    staged = spark.table(staging)
    cleaned = CLEANERS[entity](staged) if entity in CLEANERS else staged
    cleaned.write.mode("overwrite").saveAsTable(core)
    return entity, spark.table(staging).count(), spark.table(core).count()


def load_staging_and_core(
    spark: SparkSession,
    raw_root: str,
    staging_db: str = "staging",
    core_db: str = "core",
    location_root: str | None = None,
) -> DataFrame:
    """Reload all eight entities; one row per entity with its table sizes."""
    for db in (staging_db, core_db):
        ensure_database(spark, db, f"{location_root}/{db}.db" if location_root else None)
    raw = RawTables(spark, raw_root)
    loaded, failed = [], {}
    for entity in ENTITIES:
        try:
            loaded.append(load_entity(spark, raw, entity, staging_db, core_db))
        except Exception as exc:  # report every failed entity at the end
            failed[entity] = exc
    if failed:
        raise LoadError(failed, loaded)
    return spark.createDataFrame(loaded, "entity string, staging_rows bigint, core_rows bigint")
