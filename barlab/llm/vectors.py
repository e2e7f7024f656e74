"""Embedding vectors as integers, so that scores and distances are exact and equal on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.llm.graph import stored

#: A component x is read as floor(SCALE * x).
SCALE = 256
#: Integers beyond this are refused, so that no sum over a vector leaves 64 bits.
LIMIT = 1 << 27


def integer_vectors(vectors: DataFrame, vector: str, **others: Column) -> DataFrame:
    """A stored table of ``others`` and ``vector``, its components turned into integers.

    Left out are rows whose vector is null, empty, or holds a null, infinite or NaN component, and
    those whose vector has another length than most (of equally common lengths, the shortest stays).
    Components whose integer is beyond ``LIMIT`` raise an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("vector", lambda x: F.abs(x) <= LIMIT)
    refused = F.raise_error(F.lit(f"vector components must lie within {LIMIT // SCALE} of 0"))
    found = vectors.where(finite & (F.size(vector) > 0)).select(scaled.alias("vector"), *[c.alias(name) for name, c in others.items()])
    found = found.select(*others, F.when(fits, F.col("vector").cast("array<int>")).otherwise(refused).alias("vector"))
    found = stored(found.withColumn("length", F.size("vector")), "vectors")
    usual = found.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    return found.where(F.col("length") == (usual.length if usual else 0)).drop("length")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of equal length as rows of 64-bit integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``; in doubles wherever these can hold them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T
