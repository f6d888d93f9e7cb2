"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Vectors are put on a fixed grid of integers, so that counts, sums and products
add up exactly, in whatever order tasks deliver them. One pass gives the mean,
a second the covariance about it; both are summed by Spark, and only the
covariance itself, dimensions squared, reaches the driver program.

Its eigenvectors are first computed in single precision. Iterations of matrix
products in double precision (Ogita and Aishima, 2018) then correct them, about
doubling the right digits each time. Eigenvalues too close for that are solved
again within the space of their own eigenvectors, shifted and scaled, which
keeps their differences apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

STEPS = 1024  # grid steps in a unit
LIFT = 100_000  # added to a grid number
LARGEST = float(1 << 40)  # an entry from here on has no exact grid number

#: grid numbers of vectors of one length -> numbers to add up, a row for each dimension and one for the count
Products = Callable[[np.ndarray], np.ndarray]


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors, as columns, in double precision."""
    size = len(matrix)
    norm = np.linalg.norm(matrix, 2) or 1.0
    scaled = matrix / norm
    x = np.linalg.eigh(scaled.astype(np.float32))[1].astype(float)
    before = np.inf
    for _ in range(rounds):
        short = np.eye(size) - x.T @ x
        turned = x.T @ scaled @ x
        values = np.diag(turned) / (1 - np.diag(short))
        unsure = 2 * (np.linalg.norm(turned - np.diag(values), 2) + np.linalg.norm(short, 2))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= unsure
        change = np.where(close, short / 2, (turned + values * short) / np.where(close, 1.0, gaps))
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        cuts = [0, *(np.flatnonzero(values[:-1] - values[1:] > unsure) + 1).tolist(), size]
        turns = 0.0
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                x[:, a:b], turn = _separated(scaled, x[:, a:b], values[a:b].mean())
                turns = max(turns, turn)
        moved = max(np.abs(change).max(initial=0.0), turns)
        if moved < 1e-15 or (moved < 1e-6 and moved >= before / 2):
            break
        before = moved
    x = x @ (1.5 * np.eye(size) - 0.5 * x.T @ x)  # very close eigenvalues leave rounding errors in the angles
    values = np.einsum("ij,ij->j", x, matrix @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _separated(matrix: np.ndarray, basis: np.ndarray, middle: float) -> tuple[np.ndarray, float]:
    """The eigenvectors of close eigenvalues around ``middle``, from a basis of their space, and how far they turned."""
    part = basis.T @ (matrix @ basis - middle * basis)
    width = np.abs(part).max()
    if width < 1e-15:  # equal as far as can be told: any basis will do
        return basis, 0.0
    turn = np.linalg.eigh((part / width).astype(np.float32))[1].astype(float)[:, ::-1]
    off = part - np.diag(np.diag(part))
    if np.abs(off).max() < 1e-15:
        return basis, 0.0
    # The single-precision turn is made orthogonal again before it is applied.
    turn = turn @ (1.5 * np.eye(len(turn)) - 0.5 * turn.T @ turn)
    return basis @ turn, float(np.abs(off).max())


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid numbers of vectors of equal length."""
    for batch in batches:
        lengths = np.asarray(batch.column(1).value_lengths())
        for length in np.unique(lengths).tolist():
            rows = pa.array(np.flatnonzero(lengths == length))
            entries = np.asarray(batch.column(1).take(rows).flatten()).astype(float).reshape(-1, length)
            yield batch.column(0).take(rows), np.floor(STEPS * entries).astype(np.int64) + LIFT


def _summed(vectors: DataFrame, products: Products) -> dict[int, np.ndarray]:
    """``products`` of all vectors, added up for each length of vectors."""
    columns = "length int, line int, numbers array<double>"

    def rows(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        keys = [pa.array([k[i] for k in sums], pa.int32()) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(list(sums.values()), pa.list_(pa.float64()))], ["length", "line", "numbers"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, grid in _by_length(batches):
            length = grid.shape[1]
            sums[length] = sums.get(length, 0.0) + products(grid)
        yield rows({(length, line): numbers for length, table in sums.items() for line, numbers in enumerate(table)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, line, numbers in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                sums[length, line] = sums.get((length, line), 0.0) + np.asarray(numbers.values)
        yield rows(sums)

    parts = vectors.mapInArrow(read, columns).repartition("length", "line").mapInArrow(add, columns)
    tables: dict[int, dict[int, list[float]]] = {}
    for length, line, numbers in parts.collect():
        tables.setdefault(length, {})[line] = numbers
    return {length: np.array([table[k] for k in range(len(table))]) for length, table in tables.items()}


class Whitening:
    """The mean and the leading components of vectors of one length."""

    def __init__(self, count: int, sums: list[int]):
        self.count, self.sums = count, sums
        self.middle = np.array([(2 * s + count) // (2 * count) for s in sums])  # the mean, to the nearest grid number
        self.rest = [s - count * int(m) for s, m in zip(sums, self.middle)]  # what is left of the sums about it
        self.shift = np.array([r / count for r in self.rest])
        self.axes, self.explained, self.error = np.zeros((len(sums), 0)), np.zeros(0), 0.0

    def products(self, grid: np.ndarray) -> np.ndarray:
        near = (grid - self.middle).astype(float)  # whole numbers, so their products add up exactly
        return near.T @ near

    def fit(self, products: np.ndarray, components: int) -> None:
        covariance = products / self.count - np.outer(self.shift, self.shift)
        values, vectors = refined_eigenvectors(covariance)
        values, vectors = values[:components], vectors[:, :components]
        total = np.trace(covariance)
        flat = values <= total * len(covariance) * np.finfo(float).eps
        self.explained = np.where(flat, 0.0, values / (total or 1.0))
        self.axes = vectors / np.sqrt(np.where(flat, np.nan, values))

    def project(self, grid: np.ndarray) -> np.ndarray:
        return ((grid - self.middle) - self.shift) @ self.axes

    def squares(self, grid: np.ndarray) -> np.ndarray:
        known = np.nan_to_num(self.project(grid))
        return np.vstack([known.T @ known, known.sum(0)])

    def check(self, squares: np.ndarray) -> None:
        """Keep how far the covariance of the whitened vectors is from the identity."""
        mean = squares[-1] / self.count
        off = squares[:-1] / self.count - np.outer(mean, mean) - np.eye(len(mean))
        some = ~np.isnan(self.axes[0])
        self.error = float(np.abs(off[np.ix_(some, some)]).max(initial=0.0))

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Sum of (count * number - sum)**2 over the dimensions of each vector, exactly."""
        near = grid - self.middle
        if np.abs(near).max(initial=0) >= 1 << 24:
            near = near.astype(object)
        own, cross = (near * near).sum(1).astype(object), (near.astype(object) if self.count >= 1 << 31 else near) @ np.array(self.rest)
        return (self.count**2 * own - 2 * self.count * cross.astype(object) + sum(r * r for r in self.rest)).tolist()


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened coordinates of each vector of ``vectors`` (vec_id, embedding).

    Returns a row for each vector and component (from 1, by falling variance):
    vec_id, component, n (vectors fitted), deviation (the vector's squared
    distance from the mean in grid steps, times n squared, exact), whitened,
    explained (the component's share of the variance) and identity_error (how
    far the covariance of all whitened vectors is from the identity).

    Vectors that are null or empty or hold a null, a non-finite number or one
    of 2**40 or more are left out. Repeated rows and ids count one by one.
    Vectors of different lengths are whitened apart. A component without
    variance has the share 0 and no whitened value.
    """
    id_type = vectors.schema["vec_id"].dataType
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    rows = vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", "embedding")

    def sums(grid: np.ndarray) -> np.ndarray:
        near = grid - LIFT  # smaller numbers add up exactly for longer
        return np.vstack([near.sum(0), np.full(grid.shape[1], len(grid))]).astype(float)

    models = {}
    for length, (total, count) in _summed(rows, sums).items():
        n = int(count[0])
        models[length] = Whitening(n, [int(t) + n * LIFT for t in total])
    for length, products in _summed(rows, lambda grid: models[grid.shape[1]].products(grid)).items():
        models[length].fit(products, components)
    for length, squares in _summed(rows, lambda grid: models[grid.shape[1]].squares(grid)).items():
        models[length].check(squares)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grid in _by_length(batches):
            model = models[grid.shape[1]]
            values = model.project(grid)
            times = values.shape[1]
            row = np.repeat(np.arange(len(grid)), times)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, times + 1), len(grid)), pa.int32()),
                    pa.array(np.full(len(row), model.count)),
                    pa.array(model.deviations(grid), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array(values.reshape(-1), from_pandas=True),
                    pa.array(np.tile(model.explained, len(grid))),
                    pa.array(np.full(len(row), model.error)),
                ],
                schema=pa.schema(
                    {
                        "vec_id": to_arrow_type(id_type), "component": pa.int32(), "n": pa.int64(), "deviation": pa.decimal128(38, 0),
                        "whitened": pa.float64(), "explained": pa.float64(), "identity_error": pa.float64(),
                    }
                ),
            )

    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, f"vec_id {id_type.simpleString()}, {columns}")


def whitened_vectors_query(spark, tables_dir: str) -> DataFrame:
    """Eight whitened coordinates of every embedding; a deviation too large for 64 bits is null."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
