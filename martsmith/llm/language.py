"""Tell the language of a text by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, most
frequent first.  A text gets a profile of the same kind, and the language whose
profile has the text's n-grams least out of place wins.  Profiles are learned
from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Code points are 21 bits wide, so three of them fit into a 64-bit integer.
POINT_BITS = 21
LONGEST = 3
SPACE = ord(" ")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as integers, and their counts.

    Letters are lower-cased; everything else is a space, and runs of spaces are
    one.  N-grams of spaces alone are left out.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    used, places = np.unique(points, return_inverse=True)
    letters = np.array([chr(p).isalpha() for p in used.tolist()], bool)
    points = np.where(letters[places], points, SPACE) if len(points) else points
    points = np.concatenate([[SPACE], points, [SPACE]])
    points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
    grams, found = points, [points[points != SPACE]]
    for _ in range(1, LONGEST):
        grams = (grams[:-1] << POINT_BITS) | points[len(points) - len(grams) + 1 :]
        found.append(grams)
    return np.unique(np.concatenate(found) if len(found[0]) else found[0], return_counts=True)


def top_ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by value."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


class Profiles:
    """Ranked n-grams of several languages, looked up together."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(ranked), size
        self.grams = np.unique(np.array([g for v in ranked.values() for g in v] or [0], np.int64))
        # N-grams that a language lacks are as far out of place as can be.
        self.places = np.full((len(self.grams) + 1, len(ranked)), -1, np.int64)
        for column, language in enumerate(self.languages):
            grams = np.array(ranked[language], np.int64)
            self.places[np.searchsorted(self.grams, grams), column] = np.arange(len(grams))

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The nearest language, and 1 less the out-of-place distance as a share of the largest possible."""
        grams = top_ranked(*ngram_counts(text or ""), self.size)
        if not len(grams) or not self.languages:
            return None, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at = np.where(self.grams[at] == grams, at, len(self.grams))
        places = self.places[at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(grams))


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang", size: int = 400, documents: int = 4000) -> Profiles:
    """Profiles of every language named in ``labelled``.

    About ``documents`` different texts of a language are read at most, chosen by
    their hash, and copies count once; rows without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    rows = rows.withColumn("hash", F.xxhash64("text", F.lit("profile")))
    texts = rows.groupBy("language").agg(F.approx_count_distinct("hash", 0.01).alias("texts"))
    found = {r["language"]: r["texts"] for r in texts.collect()}  # one row per language
    if not found:
        return Profiles({}, size)
    share = F.create_map(*[F.lit(x) for name, n in found.items() for x in (name, min(1.0, documents / n))])
    chosen = F.pmod("hash", F.lit(1 << 30)) < F.element_at(share, F.col("language")) * (1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                grams, counts = ngram_counts("\n".join(texts))
                yield pd.DataFrame({"language": name, "gram": grams, "count": counts})

    counts = rows.where(chosen).dropDuplicates(["language", "hash"]).select("language", "text").mapInPandas(count, "language string, gram bigint, count bigint")
    counts = counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("count"), "gram"))
    ranked: dict[str, list[int]] = {name: [] for name in found}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("language", "rank").collect():  # ``size`` rows per language
        ranked[r["language"]].append(r["gram"])
    return Profiles(ranked, size)


def predict_language(text: Column, profiles: Profiles) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) for a text column.

    The language is ``und`` and the score 0 if the text is NULL or has no
    letter, or if no language was learned.  Ties go to the language whose name
    comes first.  Texts of any length are read whole.
    """

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = [profiles.predict(t) for t in texts]
        return pd.DataFrame({"language": [name or "und" for name, _ in found], "score": [float(score) for _, score in found]})

    return predicted(text.cast("string"))
