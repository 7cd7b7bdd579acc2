"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, *more: Column) -> DataFrame:
    """``id``, ``vector`` and ``more`` columns of the rows that a cosine is defined for.

    Left out are null ids, null and zero vectors, those that hold a null or a number
    that isn't finite, and those whose length isn't the table's most frequent one.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    length = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (length["size"] if length else 0)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), *more)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = np.asarray(column.flatten()).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; first to a largest part of 1, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def chosen_by_hash(vectors: DataFrame, size: int, rows: int | None = None) -> DataFrame:
    """At most ``size`` vectors, those whose ids have the smallest hashes.

    Given the number of ``rows``, only hashes that can be among them are sorted, so what
    one task gathers doesn't grow with the table.
    """
    share = 2 * size / rows if rows else 1
    likely = vectors.where(F.xxhash64("id") < int((share - 0.5) * 2.0**64)) if share < 1 else vectors
    return likely.orderBy(F.xxhash64("id"), "id").limit(size)


def sample(vectors: DataFrame, size: int, rows: int | None = None) -> np.ndarray:
    """At most ``size`` vectors, scaled to length 1 (see ``chosen_by_hash``)."""
    found = matrix(chosen_by_hash(vectors, size, rows).select("vector").toArrow().column("vector"))
    return units(found) if len(found) else found
