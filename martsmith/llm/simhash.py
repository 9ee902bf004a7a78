"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint: the bitwise majority over the hashes
of its word shingles.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

The comparison is exact.  Distinct fingerprints are cut into tiles of equal
population counts, taken over four 16-bit parts.  Two fingerprints within
``radius`` bits cannot differ by more than ``radius`` in these counts, so all
other pairs of tiles are skipped; the remaining pairs are compared in numpy
with exclusive-or and bit counts.  A pair of tiles yields a spanning forest of
its links, never all pairs of a group, and components are joined up by Spark.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.operators.components import connected_components
from martsmith.runtime import stored

#: Hashes unpacked into bits at a time, so that long texts need little memory.
HASH_BLOCK = 1 << 15
#: Fingerprints in a tile, about; a comparison holds a few rows of a tile pair at a time.
TILE = 4096
PARTS, PART_BITS = 4, 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash as a signed 64-bit integer.

    ASCII letters are lower-cased and words split at ASCII white space.  A text
    of fewer than ``shingle_words`` words is one shingle; one without words,
    or NULL, has fingerprint 0.  A bit is set if it is set in more than half of
    the shingles' XXH64 hashes (seed 42), repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, output: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``output`` (bigint), replacing a column of that name."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(output, hashed(F.col(text).cast("string")))


def links_between(left: np.ndarray, right: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits.

    With ``right`` None the tile is compared with itself.  Links that would
    close a circle are left out, so there are fewer links than fingerprints.
    """
    same = right is None
    right = left if same else right
    nodes = left if same else np.concatenate([left, right])
    shift = 0 if same else len(left)
    group = np.arange(len(nodes))
    found: list[tuple[int, int]] = []
    rows = max(1, (1 << 20) // max(1, len(right)))
    for start in range(0, len(left), rows):
        near = np.bitwise_count(left[start : start + rows, None] ^ right[None, :]) <= radius
        hit = near.sum(axis=1) > (1 if same else 0)
        for i in np.flatnonzero(hit):
            others = np.flatnonzero(near[i]) + shift
            own = group[start + i]
            groups, first = np.unique(group[others], return_index=True)
            new = groups != own
            if new.any():
                found += [(int(nodes[start + i]), int(nodes[others[k]])) for k in first[new]]
                group[np.isin(group, groups[new])] = own
    return found


def _offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences of part counts within ``radius`` altogether, one of each opposite pair."""
    steps = product(range(-radius, radius + 1), repeat=PARTS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]


def fingerprint_links(fingerprints: DataFrame, column: str, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``column`` within ``radius`` bits."""
    base = PART_BITS + 1
    values = fingerprints.select(F.col(column).alias("value")).distinct()
    parts = [F.bit_count(F.shiftrightunsigned("value", PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for i in range(PARTS)]
    values = stored(values.select("value", F.array(*parts).alias("counts")), "fingerprints")
    sizes = values.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("cuts"))
    # One row per combination of four counts from 0 to 16: 83,521 rows at most.
    cut = values.join(F.broadcast(sizes), "counts").withColumn("cut", F.pmod(F.xxhash64("value"), "cuts"))
    tiles = stored(cut.groupBy("counts", "cut").agg(F.collect_list("value").alias("members")), "tiles")

    near = F.array(*[F.array(*[F.lit(x) for x in s]) for s in _offsets(radius)])
    wanted = tiles.select(
        F.col("counts").alias("own"), F.col("cut").alias("own_cut"), F.col("members").alias("left_members"), F.explode(near).alias("step")
    ).withColumn("counts", F.zip_with("own", "step", lambda a, b: a + b))
    wanted = wanted.where(F.forall("counts", lambda c: c.between(0, base - 1)))
    pairs = wanted.join(tiles, "counts").where((F.col("own") != F.col("counts")) | (F.col("own_cut") <= F.col("cut")))
    same = (F.col("own") == F.col("counts")) & (F.col("own_cut") == F.col("cut"))
    pairs = pairs.select("left_members", F.when(~same, F.col("members")).alias("right_members"))

    def compare(batches):
        for batch in batches:
            found = []
            for left, right in zip(batch["left_members"], batch["right_members"], strict=True):
                left = np.asarray(left, np.int64)
                found += links_between(left, None if right is None else np.asarray(right, np.int64), radius)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (bigint), ``group_key`` and ``component_id``.

    Documents with fingerprints at most ``radius`` bits apart are linked;
    ``component_id`` is the smallest id among all documents reachable over
    links, the document's own included, and ``group_key`` the fingerprint that
    stands for the group.  Texts that are NULL or hold no words have fingerprint
    0 and are linked like any other.  A NULL id takes part in links but never
    names a group (a group of NULL ids has a NULL ``component_id``).  Repeated
    rows are kept.  Other columns are not read; an empty table gives no rows.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashed = stored(with_fingerprint(narrow, "text", shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    first = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = fingerprint_links(first, "fingerprint", radius)
    linked = stored(connected_components(links, "a", "b").join(first.withColumnRenamed("fingerprint", "node"), "node"), "groups")
    least = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "groups")
    named = linked.join(least, "component").select(F.col("node").alias("fingerprint"), "component", "component_id")
    groups = first.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("group_key"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return hashed.join(stored(groups, "groups"), "fingerprint").select("doc_id", "fingerprint", "group_key", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest id, then the smallest fingerprint; of repeated rows, any one.  All
    columns are kept as they are.  NULL ids come last.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "fingerprint")
    kept = stored(groups.groupBy("group_key").agg(F.min(order).alias("k")).select("k.doc_id", "k.fingerprint"), "kept")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.join(kept.select("doc_id").distinct(), rows["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    rows = with_fingerprint(rows, "text", shingle_words)
    match = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["fingerprint"] == kept["fingerprint"])
    return rows.join(kept, match, "left_semi").dropDuplicates(["doc_id", "fingerprint"]).select("row.*")
