"""Nearest vectors by cosine, searched through a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted files of the first of them.  A query
opens the files of its own nearest pivots, ranks what is posted there by the
footrule distance between the two orders of pivots, and reranks the best by their
true cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.runtime import stored


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, in double precision."""
    return (vectors * query).sum(axis=1) / (_norms(vectors) * _norms(query))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def footrule_order(places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rows of ``order`` by footrule distance to a query, nearest first.

    ``places`` has the query's place of each pivot; pivots missing from a list
    count as if they followed its end.
    """
    length = order.shape[1]
    shared = np.maximum(length - np.maximum(places[order], np.arange(length)), 0).sum(axis=1)
    # Each shared pivot takes twice this much off the distance of disjoint lists.
    return np.argsort(-shared, kind="stable")


def _usable(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _found(known: DataFrame, asked: DataFrame, k: int, pivots: int, order_length: int, posted: int, opened: int, reranked: float, file_size: int) -> DataFrame:
    """Near pairs of vectors of one length: the query's ``key``, and ``vec_id`` and ``score`` of what its files hold."""
    # As many vectors as there are pivots, which grow with the square root of the table.
    centres = _matrix(known.orderBy(F.xxhash64("key")).limit(pivots).select("vector").toPandas()["vector"])
    centres /= _norms(centres)[:, None]
    length = min(order_length, len(centres))

    @F.pandas_udf("array<int>")
    def nearest_pivots(column: pd.Series) -> pd.Series:
        near = -(_matrix(column) @ centres.T)
        first = np.argpartition(near, length - 1, axis=1)[:, :length] if near.size else np.zeros((0, length), int)
        order = np.take_along_axis(first, np.lexsort((first, np.take_along_axis(near, first, axis=1))), axis=1)
        return pd.Series(list(order.astype(np.int32)))

    def posts(df: DataFrame, files: int) -> DataFrame:
        return df.withColumn("order", nearest_pivots("vector")).withColumn("pivot", F.explode(F.slice("order", 1, files)))

    index = stored(posts(known, posted), "postings")
    # One short row per pivot; long files are searched in parts.
    parts = index.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / file_size).cast("int").alias("parts"))
    index = index.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).drop("parts")
    wanted = posts(asked.select("key", "vector").dropDuplicates(["key"]), opened).join(F.broadcast(parts), "pivot")
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            rows, order, ids = _matrix(right["vector"]), np.stack(right["order"].to_numpy()), right["ids"].to_numpy()
            compared = max(10 * k, int(reranked * len(rows)))
            for key, query, own in zip(left["key"], _matrix(left["vector"]), left["order"], strict=True):
                places = np.full(len(centres), length)
                places[own] = np.arange(length)
                best = footrule_order(places, order)[:compared]
                scores = cosines(query, rows[best])
                near = np.argsort(-scores, kind="stable")
                # Ties at the end of the list stay, for the ids to decide.
                near = near[scores[near] >= scores[near[min(k, len(near) - 1)]]]
                found += [(key, int(i), float(scores[n])) for n in near for i in ids[best[n]]]
        return pd.DataFrame(found, columns=["key", "vec_id", "score"]).astype({"key": "int64", "vec_id": "int64", "score": "float64"})

    return wanted.groupBy("pivot", "part").cogroup(index.groupBy("pivot", "part")).applyInPandas(search, "key bigint, vec_id bigint, score double")


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    pivots: float = 4.0,
    order_length: int = 48,
    posted: int = 8,
    opened: int = 48,
    reranked: float = 0.3,
    file_size: int = 8192,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine; ties go to the smaller id.  A row with the query's own id is no
    candidate.  The pivots are a sample of the vectors, ``pivots`` times the square
    root of their number; every vector is posted in the files of its ``posted``
    nearest.  A query searches ``opened`` files and compares the share ``reranked`` of
    each exactly, so the work of a query grows with the square root of the
    table, and a true neighbour can be missed.  The defaults find over nine in ten
    even among vectors without clear clusters; opening more files finds more.

    Vectors that are NULL, all zero, or hold NULL or non-finite components take
    no part.  Vectors of each length are searched among themselves.
    Equal vectors are indexed once, with the ``k + 1`` smallest of their ids, which
    is all that a result can hold.  Rows without an id are left out.
    """

    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
        return df.where(F.col("vec_id").isNotNull() & _usable("vector")).withColumn("key", F.xxhash64("vector"))

    nth = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    known = clean(vectors).distinct().withColumn("nth", nth).where(F.col("nth") <= k + 1)
    known = known.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    known = stored(known, "vectors")
    asked = stored(clean(queries).select("vec_id", "key", "vector").distinct(), "queries")

    pairs = vectors.sparkSession.createDataFrame([], "key bigint, vec_id bigint, score double")
    for width, count in sorted(known.groupBy(F.size("vector")).count().collect()):  # one row per length
        of_width = F.size("vector") == width
        near = _found(known.where(of_width), asked.where(of_width), k, math.ceil(pivots * math.sqrt(count)), order_length, posted, opened, reranked, file_size)
        pairs = pairs.unionByName(near)
    nearest = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    pairs = pairs.distinct().withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1)
    answers = asked.select(F.col("vec_id").alias("query_id"), "key").join(stored(pairs.drop("nth"), "answers"), "key").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
