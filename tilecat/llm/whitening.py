"""Whitens embeddings: centred, turned onto their main axes and scaled to unit variance.

The axes are the leading eigenvectors of the vectors' covariance.  A block Jacobi-Davidson search
finds them without ever forming that matrix; all it asks of the table is the product of the
centred vectors with a few directions, one pass of Spark tasks for all directions at once:

1. Rayleigh-Ritz: the best eigenpairs inside the space searched so far.
2. Pairs whose residual has reached double precision are locked and taken out of the search.
3. For each other pair, MINRES steps solve the correction equation on the complement of the pair
   and of all locked ones.  The corrections widen the search space.

The driver holds the search space (vector length times some dozen directions); the vectors stay in
packed blocks in the shared work folder, so a lost executor costs its running tasks only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecat.llm.texts import stored, without

COMPONENTS = 8
#: An entry c becomes floor(SCALE * c) + OFFSET; entries beyond LARGEST are no embeddings.
SCALE, OFFSET, LARGEST = 1024, 100_000, 1e9
#: A residual of so many rounding errors of the largest eigenvalue counts as double precision.
ROUNDING = 64
#: MINRES steps for one correction, directions searched besides the wanted ones, and size of the search space.
INNER_STEPS, SPARE, SPACE = 6, 4, 96
#: Partial sums that one pass may bring to the driver.
PARTIAL_SUMS = 256


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with exact column ``sums``, and the axes of their covariance (columns, largest variance first)."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` has entries (``length`` of them), all finite and within :data:`LARGEST`."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.where((F.size("embedding") > 0 if length is None else F.size("embedding") == length) & finite)


def _whole(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    flat = column.flatten().cast(pa.float64()).to_numpy()
    return np.floor(flat.reshape(len(column), -1) * SCALE).astype(np.int64) + OFFSET


def pack(vectors: DataFrame) -> DataFrame:
    """Stored blocks of usable vectors: ``n``, exact column ``sums`` and the numbers ``x`` (little-endian 64 bit)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _whole(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(x)], pa.int64()), pa.array([x.sum(0).tolist()], pa.list_(pa.int64())),
                     pa.array([x.tobytes()])], names=["n", "sums", "x"])
    return stored(vectors.select("embedding").mapInArrow(run, "n long, sums array<long>, x binary"), "packed")


def added_up(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``part(x)`` over all blocks, where ``x`` has one vector of ``length`` a row."""
    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for a in arrays:
            out = a.astype(np.longdouble) if out is None else out + a
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["part"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part(np.frombuffer(x.as_py(), np.int64).reshape(-1, length)).ravel() for b in batches for x in b.column(0))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(x.as_py(), np.longdouble) for b in batches for x in b.column(0))

    parts = blocks.select("x").mapInArrow(first, "part binary")
    tasks = blocks.rdd.getNumPartitions()
    while tasks > PARTIAL_SUMS:
        tasks = -(-tasks // PARTIAL_SUMS)
        parts = parts.repartition(tasks).mapInArrow(again, "part binary")
    return sum(np.frombuffer(r.part, np.longdouble) for r in parts.collect()).astype(float)


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``; columns that add nothing go."""
    kept = []
    for c in columns.T:
        size = np.linalg.norm(c)
        for _ in range(3):  # repeated, as one projection leaves rounding errors of the size removed
            for basis in (against, np.array(kept).T if kept else against[:, :0]):
                c = c - basis @ (basis.T @ c)
        left = np.linalg.norm(c)
        if left > 1e-10 * size > 0:
            kept.append(c / left)
    return np.array(kept).T.reshape(len(columns), len(kept))


def corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, vectors: np.ndarray,
                residuals: np.ndarray, locked: np.ndarray) -> np.ndarray:
    """MINRES solutions of the correction equations of several eigenpairs, their steps made together.

    Pair (value, u) asks for t orthogonal to u and the ``locked`` vectors with P (V - value) P t = -residual,
    where P projects onto that complement.
    """
    def project(t: np.ndarray) -> np.ndarray:
        for _ in range(2):
            t = t - vectors * (vectors * t).sum(0)
            t = t - locked @ (locked.T @ t)
        return t

    r = project(-residuals)
    t, steps, images = np.zeros_like(r), [], []
    direction = r
    start = np.linalg.norm(r, axis=0)
    for _ in range(INNER_STEPS):
        image = project(product(direction) - direction * values)
        # new directions are made conjugate to the last two, which for a symmetric operator are all
        for s, i in zip(steps[-2:], images[-2:]):
            share = (image * i).sum(0)
            direction, image = direction - s * share, image - i * share
        size = np.linalg.norm(image, axis=0)
        scale = np.where(size > 1e-300, 1 / np.maximum(size, 1e-300), 0)
        direction, image = direction * scale, image * scale
        step = (r * image).sum(0)
        t, r = t + direction * step, r - image * step
        steps.append(direction)
        images.append(image)
        if (np.linalg.norm(r, axis=0) <= 1e-3 * start).all():
            break
        direction = image
    return project(t)


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors of the symmetric matrix behind ``product``."""
    searched = min(wanted + SPARE, length)
    space = orthonormal(np.random.default_rng(1).normal(size=(length, searched)), np.zeros((length, 0)))
    images = product(space)
    locked, locked_values = np.zeros((length, 0)), []
    while True:
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        space, images = space @ turn[:, ::-1], images @ turn[:, ::-1]
        values = values[::-1]
        residuals = images - space * values
        largest = max([values[0], *locked_values])
        open_now = min(wanted - len(locked_values), len(values))
        # inside a space that holds everything, what is left of the residuals is rounding
        whole = locked.shape[1] + space.shape[1] >= length
        done = np.linalg.norm(residuals, axis=0) <= ROUNDING * np.finfo(float).eps * abs(largest)
        ready = int(np.argmin(np.append((done | whole)[:open_now], False)))
        if ready:
            locked = np.column_stack([locked, space[:, :ready]])
            locked_values += values[:ready].tolist()
            space, images, values, residuals = space[:, ready:], images[:, ready:], values[ready:], residuals[:, ready:]
        if len(locked_values) >= wanted:
            order = np.argsort(locked_values)[::-1]
            return np.array(locked_values)[order], locked[:, order]
        if space.shape[1] + searched > max(SPACE, 3 * searched):  # restart from the best directions
            space, images = space[:, :2 * searched], images[:, :2 * searched]
        active = slice(0, min(searched - len(locked_values), space.shape[1]))
        wider = corrections(product, values[active], space[:, active], residuals[:, active], locked)
        new = orthonormal(wider, np.column_stack([locked, space]))
        if not new.shape[1]:  # nothing left to correct with: go on in a random direction
            new = orthonormal(np.random.default_rng(space.shape[1]).normal(size=(length, 1)), np.column_stack([locked, space]))
        space, images = np.column_stack([space, new]), np.column_stack([images, product(new)])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """The whitening of all usable vectors (column ``embedding``), and its error.

    The error is the largest entry of the whitened vectors' covariance minus the identity.  Vectors of another
    than the commonest length take no part, axes without variance are left out, and without vectors there is no
    whitening.
    """
    size = F.size("embedding").alias("length")
    lengths = usable(vectors).groupBy(size).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    if not lengths:
        return None, None
    blocks = pack(usable(vectors, lengths[0]["length"]))
    totals = blocks.select("n", F.posexplode("sums").alias("at", "s")).groupBy("at").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()
    n, sums = totals[0]["n"], [int(r["s"]) for r in totals]
    mean, length = np.array([s / n for s in sums]), len(sums)

    def product(directions: np.ndarray) -> np.ndarray:
        return added_up(blocks, lambda x: (x - mean).T @ ((x - mean) @ directions), length).reshape(length, -1) / n

    trace = float(added_up(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), length)[0]) / n
    if trace == 0:
        return Whitening(n, sums, np.zeros(0), np.zeros((length, 0)), 0.0), None
    values, axes = leading_pairs(product, length, min(components, length))
    real = values > length * np.finfo(float).eps * ROUNDING * values[0]
    fitted = Whitening(n, sums, values[real], axes[:, real], trace)
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.vstack([w.T @ w, w.sum(0)])

    found = added_up(blocks, moments, length).reshape(-1, scaled.shape[1]) / n
    return fitted, float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(scaled.shape[1])).max())


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Usable rows with ``whitened`` (one number for each axis) and ``deviation`` added; columns of these names go.

    ``deviation`` is the exact squared distance from the mean times n squared, null where no long holds it.
    Without a whitening there are no rows.
    """
    rows = without(usable(vectors, len(fitted.sums) if fitted else None), ["whitened", "deviation"])
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, whitened array<double>, deviation long"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    at, mean, sums, scaled = rows.columns.index("embedding"), fitted.mean, fitted.sums, fitted.axes / np.sqrt(fitted.variances)

    def squares(x: np.ndarray) -> list:
        apart = fitted.n * x.astype(float) - np.array(sums, float)
        if (apart ** 2).sum(1).max() < 2.0 ** 62:
            return ((fitted.n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
        exact = [sum((fitted.n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]
        return [d if d < 1 << 63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _whole(batch.column(at))
                added = [pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())), pa.array(squares(x), pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "whitened", "deviation"])
    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of the embeddings table on its first eight whitened axes."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    fitted, error = fit_whitening(vectors)
    rows = whiten(vectors.select("vec_id", "embedding"), fitted).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
    shares = [] if fitted is None else (fitted.variances / fitted.trace).tolist()
    explained = F.array(*[F.lit(s) for s in shares]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
