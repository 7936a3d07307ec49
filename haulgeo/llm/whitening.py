"""Whitening of embeddings: vectors projected on the leading eigenvectors of their covariance, each to variance 1.

Tasks sum the vectors exactly and then the products of the centred vectors, so the driver only
holds one matrix of dimension by dimension. Its leading eigenvalues are found by spectrum
slicing (Parlett, "The Symmetric Eigenvalue Problem", 1998): the signs of the LDL' pivots of the
shifted matrix count the eigenvalues above the shift. Counts part an eigenvalue from its
neighbours, Rayleigh quotient iteration finds its vector, and counts confirm its number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulgeo.llm.staging import stage
from haulgeo.runtime import ship_package

#: Entries are rounded down to this fraction of one, so that sums are exact in any order, and moved above zero.
STEPS, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Eigenvalues below this share of the largest are rounding noise of a direction without variance.
NO_VARIANCE = 1e-12
#: Entries beyond this many steps count as this many.
_FARTHEST = float(1 << 60)
_LOW = (1 << 32) - 1


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix``, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            part = a[k + 1:, k:]
            part -= np.outer(v, v @ part) * (2 / size)
            part = a[k:, k + 1:]
            part -= np.outer(part @ v, v) * (2 / size)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the tridiagonal matrix exceed ``shift``: the positive pivots of its shifted LDL' form."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0)) + np.finfo(float).tiny
    pivot, above = 1.0, 0
    for own, link in zip((diagonal - shift).tolist(), [0.0, *(beside * beside).tolist()]):
        pivot = own - link / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], rounding: float) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its unit vector, orthogonal to the vectors ``found``."""
    basis, unit = np.array(found).reshape(-1, len(matrix)), np.eye(len(matrix))
    vector, last = np.random.default_rng(len(found)).standard_normal(len(matrix)), np.inf
    for _ in range(100):
        for _ in range(2):
            vector -= (basis @ vector) @ basis
            vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error <= rounding and error >= last / 2:
            break
        last = error
        # An eigenvalue lies within the error of the quotient; until that is surely the wanted one, the interval's middle leads.
        shift = value if low <= value - error and value + error <= high else (low + high) / 2
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + rounding / 8) * unit, vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric ``matrix``, falling, and their unit vectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    if not matrix.any():
        return np.zeros(min(k, len(matrix))), np.eye(len(matrix))[:k]
    diagonal, beside = tridiagonal(matrix)
    # Every eigenvalue lies within the largest row sum (Gershgorin).
    bound = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0)
    slack = 8 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = [], []
    for number in range(min(k, len(matrix))):
        low, high = -bound - 2 * slack, bound + 2 * slack
        at_low, at_high = len(matrix), 0
        # Halve until only this eigenvalue is left between the shifts, or its neighbours equal it to rounding.
        while (at_high != number or at_low != number + 1 or high - low > bound / 16) and high - low > slack:
            middle = (low + high) / 2
            above = count_above(diagonal, beside, middle)
            if above > number:
                low, at_low = middle, above
            else:
                high, at_high = middle, above
        value, vector = _refine(matrix, low - slack, high + slack, vectors, slack)
        if not count_above(diagonal, beside, value + 2 * slack) <= number < count_above(diagonal, beside, value - 2 * slack):
            raise ArithmeticError(f"eigenvalue {number + 1} was not separated from its neighbours")
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(matrix))


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, their exact sums, and the kept components (rows) with their variances; ``total`` is the variance over all dimensions."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less its mean; the mean's whole part is taken off first, which is exact."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, NaN along components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > NO_VARIANCE * self.variances.max(initial=0.0), 1 / np.sqrt(self.variances), np.nan)
        return self.centred(x) @ self.components.T * scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row the sum of ``(n * x - sums) ** 2``, exact; None where it exceeds a long."""
        rough = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        # Differences that fit are right although the products may wrap around.
        sums = np.array([s & ((1 << 64) - 1) for s in self.sums], np.uint64).view(np.int64)
        exact = ((x * np.int64(self.n) - sums) ** 2).sum(axis=1).tolist()
        for i in np.flatnonzero(rough > 2.0**62):
            value = sum((self.n * a - s) ** 2 for a, s in zip(x[i].tolist(), self.sums))
            exact[i] = value if value < 1 << 63 else None
        return exact


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def stepped_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` for the usable rows of ``vectors`` (``vec_id``, ``embedding``), entries as whole steps.

    Null vectors, empty ones and those with a null or non-finite entry are left out, and so are
    vectors of another length than most (of equally common lengths the longest counts).
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(usable & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()

    def steps(c):
        return F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(_FARTHEST)), F.lit(-_FARTHEST))) + SHIFT

    return rows.filter(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", F.transform("embedding", steps).alias("x"))


def _exact_sums(batches):
    for batch in batches:
        x = _matrix(batch.column("x"))
        for half, part in ((0, x & _LOW), (1, x >> 32)):
            sums = part.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)) * 2 + half), pa.array(sums), pa.array(np.full(len(sums), len(x)))], names=["at", "sum", "n"])


def fit_whitening(x: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """The whitening of all rows of ``x`` (see ``stepped_vectors``) on ``k`` components; None without rows."""
    halves = x.select("x").mapInArrow(_exact_sums, "at long, sum long, n long")
    # Batch sums are below 2 ** 60, so decimals add them without overflow.
    rows = {r["at"]: r for r in halves.groupBy("at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("n").alias("n")).collect()}
    if not rows:
        return None
    sums = tuple(int(rows[i]["sum"]) + (int(rows[i + 1]["sum"]) << 32) for i in range(0, len(rows), 2))
    plain, size = Whitening(rows[0]["n"], sums, np.zeros((0, len(sums))), np.zeros(0), 0.0), len(sums)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = plain.centred(_matrix(batch.column("x")))
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], names=["at", "product"])

    summed = x.select("x").mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product").alias("product")).toArrow()
    covariance = np.zeros(size * size)
    covariance[summed.column("at").to_numpy()] = summed.column("product").to_numpy() / plain.n
    covariance = covariance.reshape(size, size)
    variances, components = leading_eigenpairs((covariance + covariance.T) / 2, k)
    return Whitening(plain.n, sums, components, np.maximum(variances, 0.0), float(np.trace(covariance)))


def whiten(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every usable row of ``vectors``; see ``stepped_vectors``.

    ``n`` counts the vectors, ``deviation`` is the squared distance of ``n`` times the vector from
    the sum of all (null beyond a long), ``whitened`` and ``explained`` hold one entry for each of up
    to ``k`` components, by falling variance: the coordinate, and the component's share of all
    variance. ``identity_error`` is the largest difference between the covariance of all
    coordinates and the identity. Along a component without variance the coordinate is null.
    Repeated rows count and come back each; an empty table gives an empty one.
    """
    ship_package(vectors.sparkSession)
    x = stage(stepped_vectors(vectors), "stepped-vectors")
    fit = fit_whitening(x, k)
    kind = x.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation long, whitened array<double>, explained array<double>"
    if fit is None:
        return x.sparkSession.createDataFrame([], schema + ", identity_error double")
    explained = pa.array((fit.variances / fit.total).tolist() if fit.total > 0 else [None] * len(fit.variances), pa.float64())

    def project(batches):
        for batch in batches:
            rows = _matrix(batch.column("x"))
            flat = pa.array(fit.apply(rows).reshape(-1), from_pandas=True)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(explained)
            shares = pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays([explained] * len(rows))) if len(rows) else pa.array([], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(np.full(len(rows), fit.n)), pa.array(fit.deviations(rows), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), flat), shares],
                names=["vec_id", "n", "deviation", "whitened", "explained"],
            )

    rows = stage(x.mapInArrow(project, schema), "whitened-vectors")
    pairs = [(i, j) for i in range(len(fit.variances)) for j in range(i + 1)]
    spread = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    errors = [abs(c - (i == j)) for (i, j), c in zip(pairs, spread) if c is not None]
    return rows.withColumn("identity_error", F.lit(max(errors, default=None)).cast("double"))


def whitened_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding's whitened coordinates, one row for each component, with the checks of the fit."""
    rows = whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    parts = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
