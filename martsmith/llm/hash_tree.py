"""Hash a dataset into one root, with a proof for every row.

The rows of a group are the leaves of a tree, and the groups' roots are the
leaves of a tree above.  A level is joined to itself: the first node of every
run computes the places of its siblings, meets them in an equijoin, and emits
the parent.  A row's path lists the digests beside it on the way up, so that the
row alone can be checked against the root.

Digests are lower-case hexadecimal SHA-256, and a parent is the digest of its
children's digests written one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.runtime import stored

DIGITS = 64


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def path_digest(path: Column) -> Column:
    """Digest of all digests on a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def root_from(digest: Column, path: Column) -> Column:
    """The root that a leaf with this ``digest`` leads to."""
    return F.aggregate(path, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's number of nodes, ``nodes``.

    Ranges of the order are numbered apart, so a large tree is spread over many tasks.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "leaves")
    # One short row per range and tree.
    pieces = ranged.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.sum("_size").over(tree.orderBy("_range")) - F.col("_size")
    pieces = pieces.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("nodes"))
    return ranged.join(pieces, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def _runs(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Each run of siblings as one row: its parent's ``place`` and ``digest``, and the ``run`` with what its nodes carry.

    A node that is its tree's last one moves up as it is.
    """
    siblings = F.least(F.col("nodes") - F.col("place"), F.lit(fan_out))
    first = nodes.where(F.col("place") % fan_out == 0).select("tree", "nodes", F.col("place").alias("first"), F.explode(F.sequence(F.lit(0), siblings - 1)).alias("slot"))
    first = first.withColumn("place", F.col("first") + F.col("slot"))
    carried = F.struct("slot", "digest", *[c for c in nodes.columns if c not in ("tree", "nodes", "place", "digest")])
    # As many nodes as a run holds, ``fan_out`` at most.
    runs = first.join(nodes.drop("nodes"), ["tree", "place"]).groupBy("tree", "nodes", "first").agg(F.sort_array(F.collect_list(carried)).alias("run"))
    digests = F.array_join(F.transform("run", lambda n: n["digest"]), "")
    parent = F.when(F.col("nodes") > 1, F.sha2(digests, 256)).otherwise(digests)
    return runs.select("tree", "nodes", F.floor(F.col("first") / fan_out).alias("place"), "run", parent.alias("digest"))


def _grow(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The runs of every level, from the leaves up; the last level has one run per tree."""
    most, levels = leaves.agg(F.max("nodes")).first()[0] or 0, []
    while not levels or most > 1:
        levels.append(stored(_runs(leaves, fan_out), "runs"))
        leaves = levels[-1].select("tree", "place", "digest", F.ceil(F.col("nodes") / fan_out).alias("nodes"))
        most = -(-most // fan_out)
    return levels


def _paths(top: DataFrame, levels: list[DataFrame], fan_out: int) -> DataFrame:
    """Hand the ``path`` of every tree in ``top``, and all that it carries, down to the leaves, each a struct ``node``."""
    carried = [c for c in top.columns if c not in ("tree", "path")]
    above = top.withColumn("place", F.lit(0).cast("bigint"))
    digests = F.array_join(F.transform("run", lambda n: n["digest"]), "").alias("digests")
    slot = F.col("node.slot")
    beside = F.struct(
        F.substring("digests", F.lit(1), slot * DIGITS).alias("before"), F.substring("digests", slot * DIGITS + DIGITS + 1, F.length("digests")).alias("after")
    )
    path = F.when(F.col("nodes") > 1, F.concat(F.array(beside), "path")).otherwise(F.col("path")).alias("path")
    for runs in reversed(levels):
        nodes = runs.drop("digest").join(above, ["tree", "place"]).select("tree", "place", "nodes", "path", digests, *carried, F.explode("run").alias("node"))
        nodes = nodes.select("tree", (F.col("place") * fan_out + slot).alias("place"), path, *carried, "node")
        above = nodes.drop("node")
    return nodes


def hash_tree(rows: DataFrame, group: str, order: str, digest: str, fan_out: int = 16) -> DataFrame:
    """``rows`` with ``place``, ``subroot``, ``root`` and ``path``.

    ``digest`` names the column with each row's digest (see :func:`row_digest`).
    The rows of a ``group`` are put in order of ``order``, NULL first, then of
    their digests, and numbered by ``place`` from 0.  As long as a group has
    several nodes, every ``fan_out`` of them get a parent; the last one is the
    group's ``subroot``.  The subroots, ordered by group (NULL first, then by
    bytes), lead to the ``root`` in the same way.

    ``path`` holds, for every level from the row up to the root, the digests
    ``before`` and ``after`` the row's own node among its siblings.
    :func:`root_from` gives the root for a digest and a path.

    Repeated rows are leaves of their own, and an empty table gives no rows.  All
    columns travel through the exchanges, so pass short ones, not the texts
    themselves.  Columns with the names of results are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("place", "subroot", "root", "path")]
    # Every group gets a name, in the groups' order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    levels = _grow(_numbered(stored(leaves, "digests"), "order", "digest").drop("order"), fan_out)
    groups = levels[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    upper = _grow(_numbered(groups, "group"), fan_out)
    path = F.expr("cast(array() as array<struct<before:string,after:string>>)")
    top = _paths(upper[-1].select("tree", F.col("digest").alias("root"), path.alias("path")), upper, fan_out)
    top = top.select(F.col("node.group").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path")
    found = _paths(top, levels, fan_out)
    return found.select(*[F.col("node.row")[c].alias(c) for c in kept], "place", "subroot", "root", "path")
