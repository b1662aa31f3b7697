"""Vectors of whole numbers, for operators whose results must be exact.

Scaled and rounded down, components are integers. Products and sums of integers do
not depend on the order in which machines add them, so every run gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components must be smaller than this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27

#: Float64 holds every integer up to this many bits.
EXACT_BITS = 53


def whole_vectors(vectors: DataFrame, scale: int, dimensions: int, id_column: str, vector_column: str, *keep: str) -> DataFrame:
    """Columns ``id``, the columns in ``keep``, and ``vector``: each component times ``scale``, rounded down.

    Leaves out vectors that are null, do not have ``dimensions`` components, or hold a
    null or non-finite one. Components too large for exact sums are an error.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), *keep, F.col(vector_column).cast("array<double>").alias("vector"))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(batch["vector"].value_lengths(), dimensions), False))
            matrix = pc.fill_null(batch["vector"].flatten(), np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            sound = np.isfinite(matrix).all(axis=1)
            whole = np.floor(matrix[sound] * scale)
            if np.abs(whole).max(initial=0) >= LIMIT:
                raise ValueError(f"a vector holds a component of {LIMIT // scale} or more, too large for exact sums")
            yield with_vectors(batch.filter(pa.array(sound)), whole.astype(np.int32))

    return rows.mapInArrow(scaled, rows.withColumn("vector", F.lit(None).cast("array<int>")).schema)


def with_vectors(batch: pa.RecordBatch, matrix: np.ndarray, column: str = "vector") -> pa.RecordBatch:
    """``batch`` with the rows of ``matrix`` as its last column, in place of a column of that name."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    names = [c for c in batch.schema.names if c != column]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))], names=[*names, column])


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of numbers of ``bits`` bits, lowest first, that make up ``matrix``."""
    out, rest = [], matrix.astype(np.int64)
    while np.abs(rest).max(initial=0) >> bits:
        out.append((rest & ((1 << bits) - 1)).astype(np.float64))
        rest = rest >> bits
    return [*out, rest.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, as exact 64-bit integers.

    Both are split into limbs so short that floating-point matrix products of them are exact.
    """
    bits = (EXACT_BITS - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def square_sums(matrix: np.ndarray) -> np.ndarray:
    """The squared length of each row, exact."""
    whole = matrix.astype(np.int64)
    return (whole * whole).sum(axis=-1)


def column_sums(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int, kind: str) -> list:
    """Sums over all rows of ``size`` numbers, added up per task and then between tasks.

    ``add`` adds a batch to its task's sums. ``kind`` is ``long`` for exact sums or ``double``.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            add(sums, batch)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(sums[at])], names=["at", "part"])

    parts = rows.mapInArrow(total, f"at int, part {kind}")
    wide = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    out = [0] * size
    for at, value in parts.groupBy("at").agg(F.sum(wide)).collect():
        out[at] = int(value) if kind == "long" else value
    return out


def moved_centres(rows: DataFrame, centres: np.ndarray, assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Replace each centre by the mean of its vectors, rounded down; centres without vectors stay.

    ``assign`` gives for a batch the numbers of the centres, and the vectors that belong to them.
    """
    n, width = centres.shape

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        numbers, vectors = assign(batch)
        np.add.at(sums.reshape(n, width + 1), numbers, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))

    sums = column_sums(rows, add, n * (width + 1), "long")
    out = centres.copy()
    for i in range(n):
        *total, count = sums[i * (width + 1) : (i + 1) * (width + 1)]
        if count:
            out[i] = [t // count for t in total]
    return out


def principal_axes(rows: DataFrame, dimensions: int, centred: bool) -> np.ndarray:
    """Right singular vectors of all rows of ``vector``, strongest first, as columns.

    With ``centred``, the mean vector is taken off first, which gives the principal components.
    """

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        x = np.column_stack([matrix_of(batch["vector"]), np.ones(len(batch))]) if len(batch) else np.zeros((0, dimensions + 1))
        sums += (x.T @ x).ravel()

    moments = np.array(column_sums(rows.select("vector"), add, (dimensions + 1) ** 2, "double")).reshape(dimensions + 1, -1)
    squares, total, count = moments[:-1, :-1], moments[-1, :-1], max(moments[-1, -1], 1)
    if centred:
        squares = squares - np.outer(total, total) / count
    return np.linalg.eigh(squares)[1][:, ::-1]
