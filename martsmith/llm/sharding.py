"""Uniform shuffle into shards of exact sizes.

A random permutation of all rows, cut into equal shards, sends a known kind of
random number of rows from each input partition to each shard: the counts
follow the multivariate hypergeometric distribution.  So the counts are drawn
first, one short row per partition.  Each partition then permutes its rows
locally and deals them out by its counts, one exchange brings every shard's
rows together, and a second permutation orders them inside the shard.  The
result is as uniform as a global sort by a random key, but shard sizes are
exact and no row moves more than once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsmith.runtime import stored

#: Rows of a shard put in order together, about: whole documents take a few kilobytes each, and small groups spread evenly over tasks.
ROWS_PER_TASK = 1 << 12


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn without replacement are among the ``good``.

    Inverts the distribution over all counts within 12 standard deviations of
    the mean, so it takes populations of any size.
    """
    low, high = max(0, sample - bad), min(sample, good)
    if low == high:
        return low
    total = good + bad
    mean = sample * (good / total)
    spread = 12 * (mean * (bad / total) * ((total - sample) / max(1, total - 1))) ** 0.5 + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    ratio = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard.

    Row sums are ``rows``; column sums differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for count in rows:
        open_places, sent = sum(room), []
        for j in range(shards):
            open_places -= room[j]
            drawn = draw_hypergeometric(rng, room[j], open_places, count)
            sent.append(drawn)
            count -= drawn
        room = [a - b for a, b in zip(room, sent, strict=True)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``docs`` with columns ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2... within its shard).

    Shard sizes differ by one row at most, and every assignment with such sizes
    is equally likely.  Content does not matter: NULLs, repeated rows and texts
    of any length are dealt out like any other row, so no group of equal rows
    lands in one task.  Columns already named ``shard`` or ``slot`` are
    replaced.  An empty table gives no rows; with fewer rows than shards, some
    shards stay empty.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in (shard.lower(), slot.lower())]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(0).alias("none"))
    local = docs.select(row.alias("row"), F.rand(seed).alias("key")).sortWithinPartitions("key")
    # Ids count up from 2^33 times the partition's number, in the new local order.
    local = stored(local.select("row", F.monotonically_increasing_id().alias("id")), "shuffled")
    origin, place = F.shiftright("id", 33), F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    counts = local.groupBy(origin.alias("origin")).count().orderBy("origin").collect()

    matrix = communication_matrix([r["count"] for r in counts], shards, seed)
    bounds = [(r["origin"], np.cumsum(sent).tolist()) for r, sent in zip(counts, matrix, strict=True)]
    plan = spark.createDataFrame(bounds, "origin bigint, bounds array<bigint>")
    # One short row per input partition.
    dealt = local.withColumn("origin", origin).join(F.broadcast(plan), "origin")
    dealt = dealt.select("row", "id", F.size(F.filter("bounds", lambda b: b <= place)).alias("shard"))

    # A shard is put in order in pieces, so that its size is no task's size.
    total = sum(r["count"] for r in counts)
    pieces = max(1, -(-total // (shards * rows_per_task)))
    dealt = dealt.withColumn("key", F.xxhash64("id", F.lit(seed))).withColumn("piece", F.pmod("key", F.lit(pieces)))
    sizes = dealt.groupBy("shard", "piece").count()
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key", "id")) - 1
    ordered = dealt.withColumn("inside", inside).join(F.broadcast(starts), ["shard", "piece"])
    columns = [F.col("row")[c].alias(c) for c in kept]
    return ordered.select(*columns, F.col("shard").alias(shard), (F.col("start") + F.col("inside")).alias(slot))
