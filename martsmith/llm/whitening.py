"""Whiten embeddings: project them on their principal components and give each variance 1.

The eigendecomposition grows vector by vector.  A centred vector adds a matrix of
rank one to the scatter of those before it; the new eigenvalues are the roots of
the secular equation, and directions that the vector does not touch, or whose
eigenvalues are equal, are deflated first.  Every partition ends with a spectrum,
and spectra are combined by adding one's directions to the other, again one rank at
a time.  A Rayleigh-Ritz step over all vectors then refines the result to double
precision.

Vectors are integers (see :func:`fixed_point`), so counts, sums and differences
from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.runtime import stored

EPSILON = float(np.finfo(float).eps)
#: Partial results that one task combines.
FAN_IN = 16
LARGEST = 1 << 31


def fixed_point(vector: Column | str, steps: int = 64, offset: int = 0) -> Column:
    """A vector's entries as integers: ``floor(steps * entry) + offset``.

    NULL if the vector is NULL, or an entry is NULL, not finite, or 2**31 steps or more.
    """
    entries = F.transform(vector, lambda x: x.cast("double") * steps)
    readable = F.forall(entries, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(readable, F.transform(entries, lambda x: F.floor(x) + offset))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root))``, one above each pole, and the poles less each root.

    ``poles`` ascend and ``weights`` are positive.  A root is sought as its distance
    from the nearest pole, so that the differences keep their precision.
    """
    size = len(poles)
    rows = np.arange(size)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    right = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    right[-1] = False
    nearest = rows + right
    apart = poles - poles[nearest][:, None]
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    others = np.broadcast_to(weights, (size, size)).copy()
    others[rows, nearest] = 0.0
    own, at = weights[nearest], (low + high) / 2
    # The pole on the root's other side; above the last root there is none, so one is set beyond its range.
    far = np.where(right, -gaps, gaps)
    far[-1] *= 2
    for _ in range(60):
        away = apart - at[:, None]
        away[rows, nearest] = 1.0
        terms = others / away
        rest, slope = 1 + terms.sum(axis=1), (terms / away).sum(axis=1)
        above = (at * rest > own) == (at > 0)
        low, high = np.where(above, low, at), np.where(above, at, high)
        # Let both poles stand for all, with the same value and slope here, and solve that.
        weight = slope * (far - at) ** 2
        constant = rest - slope * (far - at)
        linear = constant * far + own + weight
        new = 2 * own * far / (linear + np.sqrt(np.maximum(linear * linear - 4 * constant * own * far, 0)))
        still = np.abs(new - at) > 64 * EPSILON * np.abs(at)
        at = np.where(still & ((new <= low) | (new >= high)), (low + high) / 2, new)
        if not still.any():
            break
    return poles[nearest] + at, apart - at[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and the eigenvectors (columns) of a matrix after adding the product of ``x`` with itself."""
    z = x @ vectors
    scale = max(float(values[-1]), float(z @ z))
    if not scale:
        return values, vectors
    # Among equal eigenvalues, turn the directions until one of them holds all of ``x``.
    near = np.flatnonzero(np.diff(values) <= 8 * EPSILON * scale)
    if len(near):
        vectors, z = vectors.copy(), z.copy()
        for group in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
            own = slice(group[0], group[-1] + 2)
            length = float(np.sqrt(z[own] @ z[own]))
            if length:
                mirror = z[own].copy()
                z[own] = 0.0
                z[own.start] = -length if mirror[0] >= 0 else length
                mirror[0] -= z[own.start]
                vectors[:, own] -= np.outer(vectors[:, own] @ mirror, mirror * (2 / (mirror @ mirror)))
    touched = np.abs(z) > 8 * EPSILON * np.sqrt(scale)
    if not touched.any():
        return values, vectors
    roots, away = secular_roots(values[touched], z[touched] ** 2)
    turned = z[touched] / away
    turned /= np.sqrt((turned * turned).sum(axis=1))[:, None]
    values, new = values.copy(), vectors.copy()
    values[touched], new[:, touched] = roots, vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], new[:, order]


@dataclass
class Spectrum:
    """Some vectors' number, sums, and the eigenvalues and eigenvectors of their scatter around the mean."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Spectrum:
        """Spectrum of integer vectors, taken in one after the other."""
        width = rows.shape[1]
        own = cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
        for row in rows:
            own.add(row)
        return own

    def add(self, row: np.ndarray) -> None:
        if self.count:
            apart = (self.count * row - self.sums) / np.sqrt(float(self.count) * (self.count + 1))
            self.values, self.vectors = add_rank_one(self.values, self.vectors, apart)
        self.count, self.sums = self.count + 1, self.sums + row

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        between = self.sums / self.count - other.sums / other.count
        more = [between * np.sqrt(self.count / (self.count + other.count) * other.count)]
        more += list((other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
        for x in more:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, x)
        self.count, self.sums = self.count + other.count, self.sums + other.sums

    def row(self, part: int) -> pd.DataFrame:
        data = [part, self.count, self.sums.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]
        return pd.DataFrame([data], columns=["part", "size", "sums", "values", "vectors"])

    @classmethod
    def read(cls, row) -> Spectrum:
        values = np.array(row.values, float)
        return cls(int(row.size), np.array(row.sums, np.int64), values, np.array(row.vectors, float).reshape(len(values), -1))


def _combined(parts: DataFrame, combine: Callable[[pd.DataFrame], pd.DataFrame]):
    """The only row left after combining up to :data:`FAN_IN` rows at a time, by their ``part``."""
    parts = stored(parts, "parts")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(combine, parts.schema), "parts")
        last //= FAN_IN
    return parts.first()


def _spectrum(fitted: DataFrame) -> Spectrum:
    """Spectrum of all vectors: one per partition, then combined."""

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = None
        for batch in batches:
            rows = _matrix(batch["x"])
            if own is None and len(rows):
                own = Spectrum.of(rows[:0])
            for row in rows:
                own.add(row)
        if own:
            yield own.row(TaskContext.get().partitionId())

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = [Spectrum.read(r) for r in rows.sort_values("part").itertuples(index=False)]
        for other in others:
            first.merge(other)
        return first.row(int(rows["part"].min()) // FAN_IN)

    return Spectrum.read(_combined(fitted.mapInPandas(partition, "part bigint, size bigint, sums array<bigint>, values array<double>, vectors array<double>"), combine))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64) if len(column) else np.zeros((0, 0), np.int64)


def _products(fitted: DataFrame, count: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections on ``directions``, summed over all partitions."""
    size = directions.shape[1]

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                projected = (count * _matrix(batch["x"]) - sums) / count @ directions
                total += projected.T @ projected
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "products": [total.ravel()]})

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [int(rows["part"].min()) // FAN_IN], "products": [np.sum(np.stack(rows.sort_values("part")["products"].to_numpy()), axis=0)]})

    total = _combined(fitted.mapInPandas(partition, "part bigint, products array<double>"), combine)
    return np.array(total.products).reshape(size, size) / count


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the fitted vectors, components by falling variance.

    ``directions`` are the components as columns, ``explained`` their share of all
    variance, and ``identity_error`` the largest difference between the
    covariance of the whitened vectors and the identity.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 16) -> Whitening:
    """Fit up to ``components`` components to the distinct integer vectors of one length.

    Equal vectors count once, and the covariance is divided by their number.
    Components without variance cannot be whitened and are left out, so equal
    vectors alone, or none at all, give no component.
    """
    fitted = stored(vectors.select(F.col(vector).alias("x")).where("size(x) > 0").distinct(), "vectors")
    if fitted.isEmpty():
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rough = _spectrum(fitted)
    basis, _ = np.linalg.qr(rough.vectors[:, ::-1])
    values, turned = np.linalg.eigh(_products(fitted, rough.count, rough.sums, basis))
    values, directions = values[::-1], basis @ turned[:, ::-1]
    total = values.sum()
    kept = min(components, int((values > total * len(values) * EPSILON).sum()))
    directions = directions[:, :kept]
    # The largest entry of a component is positive, so that fits agree.
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(kept)])
    off = _products(fitted, rough.count, rough.sums, directions / np.sqrt(values[:kept])) - np.eye(kept) if kept else np.zeros(1)
    return Whitening(rough.count, rough.sums, values[:kept], directions, values[:kept] / (total or 1), float(np.abs(off).max()))


def whitened(vector: Column, fit: Whitening) -> Column:
    """Struct of the ``whitened`` vector and its ``deviation`` from the mean, for integer vectors of the fitted length.

    ``deviation`` is the squared distance of the vector, times the number of fitted
    vectors, from their sum; it is exact, and NULL where it exceeds 64 bits.
    """
    directions = fit.directions / np.sqrt(fit.variances)

    @F.pandas_udf("whitened array<double>, deviation bigint")
    def project(column: pd.Series) -> pd.DataFrame:
        apart = fit.count * _matrix(column) - fit.sums
        exact = apart if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62 else apart.astype(object)
        deviation = pd.Series([int(d) if d < 2**63 else None for d in (exact * exact).sum(axis=1)], dtype="Int64")
        return pd.DataFrame({"whitened": list(apart / fit.count @ directions), "deviation": deviation})

    return project(vector)


def whiten_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``vector`` holds integers.  Vectors of each length are fitted by themselves, to
    ``n`` distinct ones.  NULL and empty vectors are left out, repeated rows and NULL
    ids are kept, and an empty table gives no rows.  Other columns are not read.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("x")).where("size(x) > 0")
    result = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = vectors.sparkSession.createDataFrame([], result)
    for length in sorted(r[0] for r in rows.select(F.size("x")).distinct().collect()):  # one row per length
        own = rows.where(F.size("x") == length)
        fit = fit_whitening(own, "x", components)
        if not len(fit.variances):
            continue
        own = own.select("vec_id", whitened(F.col("x"), fit).alias("own")).select("vec_id", "own.deviation", F.posexplode("own.whitened").alias("at", "whitened"))
        share = F.get(F.array(*[F.lit(float(e)) for e in fit.explained]), F.col("at"))
        found = found.unionByName(
            own.select(
                "vec_id",
                (F.col("at") + 1).alias("component"),
                F.lit(fit.count).cast("bigint").alias("n"),
                "deviation",
                "whitened",
                share.alias("explained"),
                F.lit(fit.identity_error).alias("identity_error"),
            )
        )
    return found
