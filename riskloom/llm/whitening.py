"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of the centred vectors are found without their
covariance matrix.  From a direction v, the product Xv gives a number u for each
row, and the product of these numbers with the rows, Xᵀu, gives the next direction.
In the directions and row numbers found so X is bidiagonal, and the singular value
decomposition of this small matrix yields the components and their deviations.

Each step is one pass over the vectors.  Every new direction is made orthogonal to
all earlier ones, and so are the row numbers.  These are never stored: they are
always X times a short vector, which the driver keeps.  There are as many steps as
dimensions, so that components of equal weight are found, too.

Entries are first rounded down to a grid of whole numbers.  Their sums are exact, so
the mean does not depend on the order in which rows are added.

Defined results: a vector that is missing, or has an entry that is missing, infinite
or beyond 2**40, is left out, and so is one whose length is not the most frequent one
(the longest of these).  Repeated rows count and are returned each time.  Along a component without
variance ``whitened`` is missing, as is a ``deviation`` that no 64 bit number holds.  A table without vectors gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import fresh_folder

COMPONENTS = 32
#: Steps of the grid in a unit, and the whole number that stands for 0.
GRID, ORIGIN = 64, 1_000_000
#: Deviations below this share of the largest are taken as rounding errors.
NEGLIGIBLE = 1e-9


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids of each batch, and its vectors as rows of whole numbers."""
    for batch in batches:
        if batch.num_rows:
            packed = batch["vector"].cast(pa.large_binary())
            bounds = np.frombuffer(packed.buffers()[1], dtype=np.int64)[packed.offset :][: len(packed) + 1]
            data = np.frombuffer(packed.buffers()[2], dtype=np.int64, count=(bounds[-1] - bounds[0]) // 8, offset=bounds[0])
            yield batch["id"], data.reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the list of numbers that ``part`` makes of a matrix of some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _matrices(batches):
            total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([np.arange(len(total)), total], names=["at", "value"])

    sums = vectors.mapInArrow(add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sums.orderBy("at").collect()])


def _on_grid(vectors: DataFrame) -> DataFrame:
    """Vectors of full and finite entries, rounded down to the grid and packed as 64 bit numbers."""
    entries = F.transform("vector", lambda c: F.floor(c.cast("double") * GRID) + ORIGIN)
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) <= 2.0**40, F.lit(False)))
    grid = vectors.where(usable).select("id", entries.cast("array<long>").alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)) * 8
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(lists.flatten().to_numpy()))]
            packed = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], packed], names=["id", "vector"])

    return grid.mapInArrow(pack, f"id {vectors.schema['id'].dataType.simpleString()}, vector binary")


def principal_components(
    products: Callable[[np.ndarray, np.ndarray], np.ndarray], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as columns, and the length of X along each, largest first.

    ``products`` takes a vector w and a matrix of earlier ones, W.  With u = Xw it
    gives Xᵀu, the products of u with the columns of XW, and u times itself.
    """
    random = np.random.default_rng(0)
    v = np.zeros((dimensions, 0))
    # The row numbers u found so far, as the vectors w with u = Xw, and their products Xᵀu.
    w, images = np.zeros((dimensions, 0)), np.zeros((dimensions, 0))
    bidiagonal = np.zeros((dimensions, dimensions))
    ahead, link, largest = np.zeros(0), 0.0, 0.0

    def orthogonal(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - v @ (v.T @ x)
        return x

    for step in range(dimensions):
        if not link:
            ahead = orthogonal(random.standard_normal(dimensions))
        direction = orthogonal(ahead / np.linalg.norm(ahead))
        direction /= np.linalg.norm(direction)
        v = np.column_stack([v, direction])
        new = direction
        if link:
            new = direction - link * w[:, -1]
            bidiagonal[step - 1, step] = link
        # Once is enough unless much of u lay in the earlier row numbers.
        for _ in range(2):
            image, share, square = np.split(products(new, w), [dimensions, dimensions + step])
            new, image = new - w @ share, image - images @ share
            rest = float(square[0] - share @ share)
            if share @ share <= 1e-12 * rest:
                break
        length = np.sqrt(max(rest, 0.0))
        largest = max(largest, length, link)
        if length <= NEGLIGIBLE * largest:
            new, image, length = np.zeros(dimensions), np.zeros(dimensions), 0.0
        bidiagonal[step, step] = length
        w, images = (np.column_stack([m, x / (length or 1.0)]) for m, x in ((w, new), (images, image)))
        ahead = orthogonal(images[:, -1] - length * direction)
        link = float(np.linalg.norm(ahead))
        if link <= NEGLIGIBLE * largest:
            link = 0.0
    _, lengths, turned = np.linalg.svd(bidiagonal)
    return v @ turned.T, lengths


_RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector and component: the vector's coordinate, scaled to a variance of 1.

    ``n`` is the number of vectors and ``deviation`` the squared distance of the
    vector from the mean, on the grid and times n squared.  ``explained`` is the
    component's share of all variance, and ``identity_error`` tells how far the
    covariance of all coordinates is from the identity.
    """
    spark = embeddings.sparkSession
    folder = fresh_folder(spark, "whitening-vectors")
    _on_grid(embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    kind = vectors.schema["id"].dataType.simpleString()
    size = F.octet_length("vector")
    found = vectors.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not found:
        return spark.createDataFrame([], f"{id_column} {kind}, {_RESULT}")
    size_of_all, n = found
    vectors, dimensions = vectors.where(size == size_of_all), size_of_all // 8
    # The mean as a whole number and a rest, so that nothing is rounded before it is subtracted.
    mean, rest = np.divmod(_total(vectors, lambda rows: rows.sum(axis=0), "long"), n)

    def products(new: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            x = (rows - mean) - rest / n
            u = x @ new
            return np.concatenate([x.T @ u, (x @ earlier).T @ u, [u @ u]])

        return _total(vectors, part)

    directions, lengths = principal_components(products, dimensions)
    used = min(components, dimensions)
    varied = lengths[:used] > NEGLIGIBLE * lengths[0]
    scaled = directions[:, :used][:, varied] * (np.sqrt(n) / lengths[:used][varied])
    explained = lengths[:used] ** 2 / max((lengths**2).sum(), np.finfo(float).tiny)

    def covariance(rows: np.ndarray) -> np.ndarray:
        y = ((rows - mean) - rest / n) @ scaled
        return (y.T @ y).reshape(-1) / n

    error = float(np.abs(_total(vectors, covariance) - np.eye(scaled.shape[1]).reshape(-1)).max()) if varied.any() else 0.0

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches):
            far = (rows - mean) * n - rest
            squares = pa.array((far**2).sum(axis=1), mask=(far.astype(float) ** 2).sum(axis=1) > 9e18)
            whitened = np.full((len(rows), used), np.nan)
            whitened[:, varied] = ((rows - mean) - rest / n) @ scaled
            row = pa.array(np.repeat(np.arange(len(rows)), used))
            columns = [
                ids.take(row),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(row), n)),
                squares.take(row),
                pa.array(whitened.reshape(-1), from_pandas=True),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(row), error)),
            ]
            names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(coordinates, f"{id_column} {kind}, {_RESULT}")
