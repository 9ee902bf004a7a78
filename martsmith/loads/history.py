"""Dated history of entity versions (slowly changing dimension, type 2).

Each snapshot is compared with the open versions of its keys: an open
version that the snapshot no longer contains is closed on the load date, and
a snapshot version that is not open yet is opened on it.  Keys absent from
the snapshot keep their versions.  Versions are compared on every attribute
(NULL-safe) through a row digest, so the merge is a join on (key, digest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")


def version_digest(columns: Sequence[str]) -> F.Column:
    """SHA-256 of the attributes, NULLs and separators made unambiguous."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame, key: str, load_date: str) -> DataFrame:
    """The history after loading ``snapshot`` on ``load_date`` (yyyy-MM-dd).

    A key has one open version at most.  Where a snapshot brings several
    versions of a key and so no order between them, the greatest counts.
    """
    attrs = [c for c in snapshot.columns]
    day = F.lit(load_date).cast("date")
    one = snapshot.groupBy(key).agg(F.max(F.struct(*attrs)).alias("_version")).select("_version.*")
    incoming = one.withColumn("_digest", version_digest(attrs))
    if history is None:
        return incoming.select(
            *attrs, "_digest", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
        ).drop("_digest")
    hist = history.withColumn("_digest", version_digest(attrs))
    open_rows = hist.where("is_current")
    closed_rows = hist.where(~F.col("is_current"))
    keys = incoming.select(key).distinct()
    touched = open_rows.join(keys, key, "left_semi")
    untouched = open_rows.join(keys, key, "left_anti")
    still_open = touched.join(incoming.select(key, "_digest"), [key, "_digest"], "left_semi")
    to_close = touched.join(incoming.select(key, "_digest"), [key, "_digest"], "left_anti").withColumn(
        "valid_to", day
    ).withColumn("is_current", F.lit(False))
    new_rows = incoming.join(open_rows.select(key, "_digest"), [key, "_digest"], "left_anti").select(
        *attrs, "_digest", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    cols = attrs + list(HISTORY_COLUMNS)
    return (
        closed_rows.select(*cols)
        .unionByName(untouched.select(*cols))
        .unionByName(still_open.select(*cols))
        .unionByName(to_close.select(*cols))
        .unionByName(new_rows.select(*cols))
    )


def versions_from_changes(changes: DataFrame, key: str, change: str, arrived: str) -> DataFrame:
    """The dated history that a feed of full states describes.

    ``change`` orders the changes of a key and ``arrived`` is the night of their
    arrival.  The last change of a night counts, and a state equal to the one
    before opens no version.  Each key has exactly one current version.
    """
    attrs = [c for c in changes.columns if c not in (key, change, arrived)]
    known = changes.where(F.col(key).isNotNull() & F.col(arrived).isNotNull())
    nightly = known.groupBy(key, arrived).agg(F.max(F.struct(change, *attrs)).alias("_state"))
    in_order = Window.partitionBy(key).orderBy(arrived)
    states = nightly.select(key, arrived, *[F.col("_state")[c].alias(c) for c in attrs]).withColumn("_digest", version_digest(attrs))
    changed = states.withColumn("_before", F.lag("_digest").over(in_order)).where("_before IS NULL OR _before <> _digest")
    ended = F.lead(arrived).over(in_order)
    return changed.select(key, *attrs, F.col(arrived).alias("valid_from"), ended.alias("valid_to"), ended.isNull().alias("is_current"))
