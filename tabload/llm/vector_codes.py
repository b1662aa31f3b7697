"""Vectors compressed to short codes by exact product quantisation.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry of its codebook. Distances come from matrix products over integers that are
split into limbs, so they are exact at the speed of floating-point products.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables
from tabload.llm.whole_vectors import exact_products, matrix_of, moved_centres, square_sums, whole_vectors
from tabload.operators.bounded import broadcast_if_small


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and its squared distance for parts (row, part, component), by codebook (part, entry, component)."""
    codes = np.zeros(parts.shape[:2], dtype=np.int64)
    errors = np.zeros(parts.shape[:2], dtype=np.int64)
    for p, book in enumerate(books):
        distances = square_sums(book) - 2 * exact_products(parts[:, p], book)
        codes[:, p] = distances.argmin(axis=1)
        errors[:, p] = distances[np.arange(len(parts)), codes[:, p]] + square_sums(parts[:, p])
    return codes, errors


def compress_vectors(vectors: DataFrame, n_parts: int = 8, entries: int = 16, turns: int = 6, scale: int = 4096, dimensions: int = 64,
                     id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Compress vectors of ``dimensions`` components to ``n_parts`` codebook numbers each.

    Components are multiplied by ``scale`` and rounded down. The codebooks start as
    the parts of the vectors with the smallest ids; each turn moves every entry to the
    mean of its parts, rounded down. Of equally near entries the first is taken.

    Returns ``vec_id``; ``code``, two hex digits per part; ``error``, the squared
    distance between the vector and what its code stands for; ``label_error``, its sum
    over all vectors with the same label, nulls together; and ``codebooks_sha256``, a
    fingerprint of the codebooks.

    Vectors that are null, of another length, or hold a null or non-finite component
    are left out. Fewer vectors than ``entries`` give shorter codebooks. Rows that
    share an id are separate vectors; those without one come last. Other columns are
    ignored; an empty table gives an empty result.
    """
    if dimensions % n_parts or not 0 < entries <= 256:
        raise ValueError("parts must have equal lengths, and codebooks 1 to 256 entries")
    tables = SharedTables(vectors.sparkSession)
    width = dimensions // n_parts
    named = vectors.select(F.col(id_column).alias("key"), F.col(vector_column).alias("components"), F.col(label_column).alias("label"))
    rows = tables.save(whole_vectors(named, scale, dimensions, "key", "components", "label"))
    first = matrix_of(rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"])
    books = first.astype(np.int64).reshape(len(first), n_parts, width).transpose(1, 0, 2)
    size = len(first)

    def parts_of(batch: pa.RecordBatch) -> np.ndarray:
        return matrix_of(batch["vector"]).reshape(len(batch), n_parts, width)

    for _ in range(turns if size else 0):

        def assign(batch: pa.RecordBatch, books: np.ndarray = books) -> tuple[np.ndarray, np.ndarray]:
            parts = parts_of(batch)
            codes, _ = nearest_entries(parts, books)
            return (codes + np.arange(n_parts) * size).ravel(), parts.reshape(-1, width)

        books = moved_centres(rows.select("vector"), books.reshape(-1, width), assign).reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(parts_of(batch), books)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(text, pa.string()), pa.array(errors.sum(axis=1))], names=["id", "label", "code", "error"])

    label_type = rows.schema["label"].dataType.simpleString()
    coded = tables.save(rows.mapInArrow(encode, f"id long, label {label_type}, code string, error long"))
    tables.free(rows)
    sums = tables.save(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    fingerprint = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    out = coded.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("same")))
    return out.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(fingerprint).alias("codebooks_sha256"))
