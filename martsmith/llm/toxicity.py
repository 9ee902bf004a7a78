"""Score texts for toxicity with gradient-boosted trees.

A text becomes a few dense features: how densely it uses words of toxic
lexicons, how near these stand to the second person, and its rates of capitals,
punctuation and disguised words.  One lexicon is given, the others are learned:
word beginnings that turn up almost only in toxic documents.  Three separate
parts of the labelled documents serve to learn the lexicons, to grow the trees,
and to calibrate their output by isotonic regression, so no step is judged on
what the step before it has seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.runtime import stored

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot moron stupid dumb loser clown scum trash garbage pathetic worthless disgusting filthy imbecile cretin "
    "bastard bitch asshole fool dummkopf arschloch trottel abschaum dreckskerl hure crétin connard salaud ordure "
    "abruti enculé imbécil estúpido cabrón pendejo basura asqueroso".split()
)
#: Pronouns of the second person in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted vosotros".split())
#: Characters that stand in for letters, and the letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
WORDS = re.compile(r"[^\W_]+(?:[@$!*_.][^\W_]+)*")
#: Learned lexicons hold word beginnings of these lengths.
STEMS = (4, 5)
NEAR = 6
FEATURES = (
    "insults", "insulting", *[f"stems_{n}" for n in STEMS], *[f"distinct_{n}" for n in STEMS],
    "near_person", "person", "capitals", "shouted", "punctuation", "exclaimed", "disguised", "length",
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned lexicons (one per stem length) and the fitted trees with their calibration."""

    lexicons: tuple[frozenset[str], ...]
    trees: PipelineModel | None
    base_rate: float


def measure(text: str | None, lexicons: tuple[frozenset[str], ...]) -> list[float]:
    """The values of :data:`FEATURES` for one text; rates are per word or character."""
    text = text or ""
    raw = WORDS.findall(text)
    words = [w.lower() for w in raw]
    count = max(1, len(words))
    disguised = 0
    if not text.isascii() or any(c in text for c in "@$!*_.013457"):
        for i, w in enumerate(words):
            if not w.isalpha() and any(map(str.isalpha, w)):
                plain = re.sub(r"[^\w]|_", "", w.translate(DISGUISE))
                disguised += plain in INSULTS
                words[i] = plain if plain in INSULTS else w
    hits = {i for i, w in enumerate(words) if w in INSULTS}
    insults, stems, distinct = len(hits), [], []
    for size, lexicon in zip(STEMS, lexicons, strict=True):
        own = [i for i, w in enumerate(words) if w[:size] in lexicon] if lexicon else []
        stems.append(len(own) / count)
        distinct.append(float(len({words[i][:size] for i in own})))
        hits.update(own)
    persons = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and persons:
        places = np.array(persons)
        own = np.array(sorted(hits))
        near = int((np.searchsorted(places, own + NEAR, "right") > np.searchsorted(places, own - NEAR)).sum())
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    size = max(1, len(text))
    marks = octets[33:48].sum() + octets[58:65].sum() + octets[91:97].sum() + octets[123:127].sum()
    return [
        insults / count, float(insults), *stems, *distinct, near / count, len(persons) / count, octets[65:91].sum() / size,
        sum(w.isupper() and len(w) > 1 for w in raw) / count, marks / size, octets[33] / size, disguised / count, float(np.log1p(len(words))),
    ]


def with_features(docs: DataFrame, lexicons: tuple[frozenset[str], ...], text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``features``; texts of any length are read whole."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, lexicons) for t in texts], columns=FEATURES, dtype="float64")

    return docs.withColumn("features", measured(F.col(text).cast("string")))


def learn_lexicon(labelled: DataFrame, size: int, least: int = 3, precision: float = 0.8, most: int = 1000) -> frozenset[str]:
    """Word beginnings of ``size`` letters that mark toxic documents.

    They occur in ``least`` toxic documents or more, and the share of toxic
    documents among all that hold them is ``precision`` or more, counted with
    one clean document added.  The ``most`` frequent are kept.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= size), lambda w: F.substring(w, 1, size)))
    counts = labelled.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("all"))
    kept = counts.where((F.col("toxic") >= least) & (F.col("toxic") / (F.col("all") + 1) >= precision))
    return frozenset(r["stem"] for r in kept.orderBy(F.desc("toxic"), "stem").limit(most).collect())


def train_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", documents: int = 20_000, seed: int = 0) -> ToxicityModel:
    """Fit a model to documents labelled 1 (toxic) or 0.

    About ``documents`` rows at most are used, chosen by a hash of their text.
    Rows without text or label are left out.  If only one label occurs, every
    score is that label; without any rows it is 0.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    part = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    share = min(1.0, documents / max(1, rows.count()))
    rows = stored(rows.withColumn("part", part / share).where("part < 1"), "labelled")
    labels = rows.agg(F.count("toxic"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    none = tuple(frozenset() for _ in STEMS)
    if labels[1] in (0.0, 1.0):
        return ToxicityModel(none, None, labels[1])
    lexicons = tuple(learn_lexicon(rows.where("part < 0.4"), size) for size in STEMS)
    measured = stored(with_features(rows.where("part >= 0.4").repartition(8), lexicons).select("toxic", "part", "features.*"), "features").coalesce(4)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    grown, held = measured.where("part < 0.75"), measured.where("part >= 0.75")
    if any(side.select("toxic").distinct().count() < 2 for side in (grown, held)):
        grown = held = measured  # too few rows to set some apart
    if grown.select("toxic").distinct().count() < 2:
        return ToxicityModel(none, None, labels[1])
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed).fit(assembler.transform(grown))
    raw = PipelineModel([assembler, trees])
    margins = raw.transform(held).select("toxic", vector_to_array("probability")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="calibrated").fit(margins)
    return ToxicityModel(lexicons, PipelineModel([raw, calibration]), labels[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that it is toxic.

    A NULL or empty text is scored like any text without words.  Repeated rows
    are kept, other columns are not read, an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if model.trees is None:
        return rows.select("doc_id", F.lit(float(model.base_rate)).alias("score"))
    raw, calibration = model.trees.stages
    scored = raw.transform(with_features(rows, model.lexicons).select("doc_id", "features.*"))
    scored = scored.select("doc_id", vector_to_array("probability")[1].alias("margin"))
    return calibration.transform(scored).select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))
