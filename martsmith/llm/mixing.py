"""Mix document sources to target weights.

Every document gets an expected number of copies, in proportion to its weight,
so that the copies of a source together hold the words wanted of it.  The whole
part is allocated for certain.  The rest is the probability of one copy more,
and Pareto order sampling decides who gets it: every document is ranked by the
odds of a random number divided by the odds of its probability, and the lowest
ranks win.  Samples have a fixed size for each class of documents of about one
length.  The sizes are set from the longest class to the shortest, so shorter
documents make up for what longer ones add or leave open.  The random numbers
follow from ids and texts, so reruns agree.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.runtime import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are 53-bit integers; the first 12 bits divide a source into ranges.
RANK_BITS, RANGE_BITS = 53, 12
#: Lengths of one class differ by at most one part in so many.
LENGTH_STEPS = 64
#: Weights are rounded to so many steps for each doubling, and limited to this factor either way.
WEIGHT_STEPS, WEIGHT_LIMIT = 8, 1024.0


def share_by_weight(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the sum of all ``sizes`` by weight, none above ``most`` times its size.

    What a limit cuts off is shared again by weight among the others, until no
    share is above its limit.
    """
    shares, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > most * sizes[i]}
        for i in full or free:
            shares[i] = most * sizes[i] if full else level * weights[i]
        left -= sum(shares[i] for i in full)
        free = free - full if full else set()
    return shares


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weight: str | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words, ``target`` the words wanted of the
    document's source, ``copies`` how often the mix takes the document: at most
    ``most`` times, rounded up.  ``weights`` go to the sources in code point order, NULL
    last, and repeat.  All targets together are as large as all documents.

    Within a source, a document of twice the ``weight`` (a numeric column) is
    expected twice as often, up to ``most``.  Without that column the weight is
    the number of words for each character: links, codes and scripts without
    spaces hold more text than their words tell, and are taken less often.
    Weights that are NULL, NaN or not above 0 count as 1.

    A NULL or empty text has size 0 and is taken like any other document; texts
    of any length are counted whole.  Rows equal in id, text and weight are taken
    equally often.  Columns with the names of results are replaced; all others
    are kept.  An empty table gives no rows.
    """
    results = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in results]
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.xxhash64(F.col(text))).alias("random"),
        words.alias("size"),
        (F.col(weight).cast("double") if weight else F.try_divide(words, F.length(text))).alias("weight"),
    ).withColumns({"length_class": _length_class("size"), "weight_class": _weight_class("weight")})
    keys = ["source", "length_class", "weight_class"]
    sizes = stored(rows.select(*keys, "size", "random"), "sizes")
    groups = stored(sizes.groupBy(*keys).agg(F.count("*").alias("documents"), F.sum("size").alias("words")), "groups")

    # One short row per source.
    found = groups.groupBy("source").agg(F.sum("words").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    wanted = share_by_weight([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    targets = [(r["source"], r["size"], target) for r, target in zip(found, wanted, strict=True)]
    sources = docs.sparkSession.createDataFrame(targets, "source string, source_size bigint, target double")

    plan = _joined(groups, sources, ["source"]).groupBy("source").applyInPandas(
        lambda own: _plan_source(own, most, seed),
        "source string, length_class int, weight_class int, source_size bigint, target double, whole int, odds double, wanted bigint",
    )
    plan = stored(plan, "plan")
    ranked = _joined(sizes, plan.where("odds > 0"), keys).select("source", "length_class", "wanted", _rank().alias("rank"))
    plan = stored(_joined(plan, _last_ranks(stored(ranked, "ranks")), ["source", "length_class"], "left"), "plan")
    extra = F.when((F.col("odds") > 0) & (_rank() <= F.col("last")), 1).otherwise(0)
    return _joined(rows, plan, keys).select(
        *[F.col("row")[c].alias(c) for c in kept], "size", "source_size", "target", (F.col("whole") + extra).alias("copies")
    )


def _length_class(size: str) -> Column:
    """A number for all sizes that share their first binary digits; small sizes have their own."""
    doublings = F.greatest(F.length(F.bin(size)) - int(math.log2(LENGTH_STEPS)) - 1, F.lit(0))
    return (doublings * LENGTH_STEPS + F.call_function("shiftright", F.col(size), doublings)).cast("int")


def _weight_class(weight: str) -> Column:
    usable = F.when((F.col(weight) > 0) & ~F.isnan(weight), F.col(weight)).otherwise(1.0)
    limited = F.least(F.greatest(usable, F.lit(1 / WEIGHT_LIMIT)), F.lit(WEIGHT_LIMIT))
    return F.round(F.log2(limited) * WEIGHT_STEPS).cast("int")


def _rank() -> Column:
    """Random odds over inclusion odds, as an integer that keeps the order."""
    random = (F.shiftrightunsigned("random", 64 - RANK_BITS) + 0.5) / float(1 << RANK_BITS)
    ratio = random / (1 - random) / F.nullif(F.col("odds"), F.lit(0.0))
    return F.floor(ratio / (1 + ratio) * float(1 << RANK_BITS))


def _joined(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """A join in which NULL keys are equal; the keys come from ``left``."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same, how).drop(*[f"_{k}" for k in keys])


def _plan_source(own: pd.DataFrame, most: float, seed: int) -> pd.DataFrame:
    """Whole copies and odds of one more for each group of a source, and how many documents of each length get one.

    A class gets its expected number of copies, corrected by what longer classes
    have added or left open.  It leaves no more words open than shorter documents
    can fill, and takes no more than are open; if both can't be, the smaller miss
    decides.
    """
    own = own.sort_values(["length_class", "weight_class"], ascending=[False, True], ignore_index=True)
    weight, words, target = 2.0 ** (own["weight_class"] / WEIGHT_STEPS), own["words"], own["target"].iloc[0]
    # Words taken grow in straight lines with the factor, and bend where a weight reaches the limit.
    factors = np.concatenate([[0.0], np.unique(most / weight)])
    factor = np.interp(target, [(np.minimum(most, f * weight) * words).sum() for f in factors], factors)
    expected = np.minimum(most, factor * weight).round(9)
    own["whole"] = np.floor(expected).astype("int32")
    part = expected - own["whole"]
    own["odds"] = part / (1 - part)

    able = own.assign(part=part, likely=part * own["documents"], likely_words=part * words)[part > 0]
    classes = able.groupby("length_class", sort=False)[["documents", "words", "likely", "likely_words"]].sum()
    still_open, left, likely_left = target - float((own["whole"] * words).sum()), float(classes["words"].sum()), float(classes["likely_words"].sum())
    random, taken = np.random.default_rng([seed, zlib.crc32(str(own["source"].iloc[0]).encode())]), {}
    for c in classes.itertuples():
        count = c.likely
        if still_open < likely_left:
            count *= max(still_open, 0.0) / likely_left
        elif left > likely_left:
            count += (c.documents - c.likely) * min((still_open - likely_left) / (left - likely_left), 1.0)
        count = math.floor(count + random.random())
        left, likely_left = left - c.words, likely_left - c.likely_words
        if c.words:
            length = c.words / c.documents
            fewest, largest = math.ceil((still_open - left) / length - 1e-6), math.floor(still_open / length + 1e-6)
            if fewest > largest:
                fewest = largest = largest if still_open - left - largest * length < fewest * length - still_open else fewest
            count = min(max(count, fewest), largest)
        taken[c.Index] = min(max(count, 0), int(c.documents))
        still_open -= taken[c.Index] * c.words / c.documents
    own["wanted"] = own["length_class"].map(taken).fillna(0).astype("int64")
    return own[["source", "length_class", "weight_class", "source_size", "target", "whole", "odds", "wanted"]]


def _last_ranks(ranked: DataFrame) -> DataFrame:
    """The ``last`` rank of the sample of each source and length.

    Counts per range of ranks show in which range a sample ends; only that range
    (one of 4096) is put in order.
    """
    keys = ["source", "length_class"]
    ranked = ranked.withColumn("range", F.shiftright("rank", RANK_BITS - RANGE_BITS))
    upto = Window.partitionBy(*keys).orderBy("range")
    ranges = ranked.groupBy(*keys, "wanted", "range").count().withColumn("reached", F.sum("count").over(upto))
    ends = ranges.where("wanted > 0 AND reached >= wanted").groupBy(*keys).agg(F.min(F.struct("range", "reached", "count")).alias("end"))
    ends = ends.select(*keys, F.col("end.range").alias("range"), (F.col("end.reached") - F.col("end.count")).alias("before"))
    within = _joined(ranked, ends, [*keys, "range"]).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("rank")))
    return within.where(F.col("before") + F.col("place") == F.col("wanted")).select(*keys, F.col("rank").alias("last"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as :func:`mix_sources` takes it, columns unchanged."""
    named = {c: options.pop(c, c) for c in ("doc_id", "text", "source")}
    if options.get("weight"):
        named["weight"] = options["weight"]
        options["weight"] = "weight"
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[docs[c].alias(name) for name, c in named.items()])
    return mix_sources(row, **options).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")

