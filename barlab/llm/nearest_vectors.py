"""Exact search for the vectors with the highest inner products, by an index of distances to pivots.

Every vector is keyed by its nearest pivot and the distance to it. Sorted by this key, the vectors
around a pivot form rings of about ``RING`` vectors each; copies and other crowded places are cut by
id. A query begins with the ring that it lies in itself. From the score of its k-th best vector there,
the triangle inequality tells which other rings can hold anything as good: a vector x in a ring at
distances r1 to r2 from pivot p is at least g = max(r1 - |q - p|, |q - p| - r2, 0) away from query q, and

    q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2 <= (|q|^2 + |x|^2 - g^2) / 2.

Only these rings are searched further. Scores are integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlab.llm.graph import small_side, stored
from barlab.llm.vectors import integer_vectors, matrix, products
from barlab.session import ship_package

#: Vectors that serve as pivots, drawn at random.
PIVOTS = 32
#: Vectors in a ring, and queries that one task compares with them.
RING, QUERIES = 1 << 14, 1 << 16

_LOWEST = np.iinfo(np.int64).min
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_RING = ["pivot", "shelf"]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * products(vectors, pivots)
    return np.sqrt(squares.astype(np.float64))


def _keys(pivots: np.ndarray):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector")).reshape(batch.num_rows, -1)
            if not batch.num_rows:
                continue
            distances = _distances(vectors, pivots)
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(nearest)), nearest]),
                    pa.array((vectors**2).sum(axis=1)),
                ],
                names=[*batch.schema.names, "pivot", "distance", "square"],
            )

    return keys


def _pivot_distances(pivots: np.ndarray):
    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _distances(matrix(batch.column("vector")), pivots)
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(pivots))
                reach = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, reach], names=[*batch.schema.names, "reach"])

    return distances


def _best_in_ring(k: int):
    """Of one ring, the ``k`` best vectors for each query, if they are as good as what the query has already."""

    def best(queries: pa.Table, ring: pa.Table) -> pa.Table:
        if not queries.num_rows or not ring.num_rows:
            return _FOUND.empty_table()
        wanted, vectors = matrix(queries.column("vector")), matrix(ring.column("vector"))
        query_ids, ids = queries.column("query_id").to_numpy(), ring.column("vec_id").to_numpy()
        least = queries.column("least").to_numpy()
        found = []
        for at in range(0, len(wanted), 256):
            scores = products(wanted[at : at + 256], vectors)
            scores[query_ids[at : at + 256, None] == ids] = _LOWEST
            floor = np.maximum(least[at : at + 256], _LOWEST + 1)
            if len(ids) > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero(scores >= floor[:, None])
            score = scores[row, column]
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((query_ids[at + row[kept]], ids[column[kept]], score[kept]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=_FOUND)

    return best


def _search(queries: DataFrame, index: DataFrame, k: int, batches: int) -> DataFrame:
    """Compare each row of ``queries`` with the ring it names. Many queries are dealt into ``batches``."""
    by = [*_RING, "batch"]
    queries = queries.withColumn("batch", F.pmod(F.xxhash64("query_id"), F.lit(batches)).cast("int"))
    rings = index.select(*_RING, "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    found = queries.groupBy(by).cogroup(rings.groupBy(by)).applyInArrow(_best_in_ring(k), "query_id long, vec_id long, score long")
    return stored(found, "nearest-vectors")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each vector where ``is_query`` holds, the ``k`` others with the highest inner products.

    Components are read as integers, see ``integer_vectors``, which also says which rows take no part;
    rows without an id don't either. Returns ``query_id``, ``rank`` (from 1; of equal scores, the smaller
    id is first), ``vec_id`` and ``score``; fewer than ``k`` rows for a query if there are fewer vectors.
    An id stands for one vector: rows that share the query's id are no result for it, and if
    queries share an id, the one with the least components counts.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(F.col(id_column).isNotNull())
    rows = integer_vectors(rows, vector_column, vec_id=F.col(id_column).cast("long"), is_query=F.coalesce(is_query, F.lit(False)))
    drawn = [row.vector for row in rows.orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOTS).collect()]
    pivots = np.unique(np.array(drawn or [[0]], dtype=np.int64), axis=0)

    keyed = rows.mapInArrow(_keys(pivots), "vec_id long, is_query boolean, vector array<int>, pivot int, distance double, square long")
    shelves = max(1, ceil(rows.count() / RING))
    index = keyed.repartitionByRange(shelves, "pivot", "distance", "vec_id").withColumn("shelf", F.spark_partition_id())
    index = stored(index, "vector-index")
    rings = index.groupBy(_RING).agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("square").alias("longest"))
    rings = stored(rings, "vector-rings")

    queries = index.where("is_query").groupBy(F.col("vec_id").alias("query_id"))
    queries = stored(queries.agg(F.min(F.struct("vector", "square", *_RING)).alias("q")).select("query_id", "q.*"), "vector-queries")
    batches = max(1, ceil(queries.count() / QUERIES))
    own = _search(queries.withColumn("least", F.lit(_LOWEST)), index, k, batches)

    reached = own.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    open_queries = queries.join(reached, "query_id", "left").select(
        "query_id", "vector", "square", *[F.col(c).alias(f"own_{c}") for c in _RING], F.coalesce("least", F.lit(_LOWEST)).alias("least")
    )
    reach = open_queries.mapInArrow(
        _pivot_distances(pivots),
        "query_id long, vector array<int>, square long, own_pivot int, own_shelf int, least long, reach array<double>",
    )
    reach = reach.select("*", F.posexplode("reach").alias("around", "away")).drop("reach")
    gap = F.greatest(F.col("near") - F.col("away"), F.col("away") - F.col("far"), F.lit(0.0))
    squares = F.col("square") + F.col("longest")
    rounding = squares * 1e-12 + 1
    others = reach.join(
        small_side(rings),
        (F.col("around") == F.col("pivot"))
        & ((F.col("own_pivot") != F.col("pivot")) | (F.col("own_shelf") != F.col("shelf")))
        & ((squares - gap * gap) / 2 + rounding >= F.col("least")),
    )
    rest = _search(others.select("query_id", "vector", "least", *_RING), index, k, batches)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = own.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


#: The same result by comparing every query with every vector.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len(embedding) > 0
), scores AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5"""
