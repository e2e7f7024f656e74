"""Short codes for embedding vectors: product quantisation with codebooks fitted by ball k-means.

Vectors are cut into equal parts, and each part is replaced by the index of an entry in the codebook
of its position. Codebooks are fitted to all vectors by k-means in which triangles save most distances
(Xia et al., 2020). The parts that an entry had in the last round form a ball around it. For a part at
distance d from its entry, only entries within 2d of that entry can be nearer. So

- the ball's radius decides which entries are its neighbours at all;
- parts closer than half the way to the nearest neighbour, the stable core, keep their entry;
- the others lie in rings, and a part in the n-th ring is compared with the n nearest neighbours.

Every task does this for its own share of each ball. A round gives Spark one row of sums for each
part position, entry and component, whatever the number of vectors. All arithmetic is in integers,
so codes and codebooks don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.graph import small_side, stored
from barlab.llm.vectors import integer_vectors, matrix
from barlab.session import ship_package

_ASSIGNED = "vec_id long, label long, vector array<int>, code binary, error long"
_SUMS = "part int, entry int, place int, total long, members long"


def nearest_entries(parts: np.ndarray, entries: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, of equally near ones the first, and its squared distance.

    ``last`` is any entry for each part, best the nearest one of the round before.
    """
    gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    reach = 4 * ((parts - entries[last]) ** 2).sum(axis=1)
    radius = np.zeros(len(entries), dtype=np.int64)
    np.maximum.at(radius, last, reach)
    neighbours = (gaps <= radius[:, None]).sum(axis=1)

    best, least = last.copy(), reach // 4
    ring = np.arange(len(parts))
    for n in range(int(neighbours.max(initial=0))):
        ring = ring[gaps[last[ring], n] <= reach[ring]]
        other = order[last[ring], n]
        distance = ((parts[ring] - entries[other]) ** 2).sum(axis=1)
        closer = (distance < least[ring]) | ((distance == least[ring]) & (other < best[ring]))
        best[ring[closer]], least[ring[closer]] = other[closer], distance[closer]
    return best, least


def _assign(codebooks: np.ndarray):
    """Give each vector the nearest entries of ``codebooks[part, entry, place]``, starting from its last code."""
    n_parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = matrix(batch.column("vector")).reshape(-1, n_parts, width)
            last = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, n_parts)
            code, error = np.empty_like(last), np.zeros(len(parts), dtype=np.int64)
            for p in range(n_parts):
                best, least = nearest_entries(parts[:, p], codebooks[p], last[:, p].astype(np.int64))
                code[:, p] = best
                error += least
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), codes, pa.array(error)],
                names=["vec_id", "label", "vector", "code", "error"],
            )

    return assign


def _sums(shape: tuple[int, int, int]):
    """Of all parts in a task: how many each entry has, and their sum in each place."""
    n_parts, n_entries, width = shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros(shape, dtype=np.int64), np.zeros(shape[:2], dtype=np.int64)
        for batch in batches:
            parts = matrix(batch.column("vector")).reshape(-1, n_parts, width)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(-1, n_parts)
            for p in range(n_parts):
                np.add.at(total[p], code[:, p], parts[:, p])
                members[p] += np.bincount(code[:, p], minlength=n_entries)
        part, entry, place = np.nonzero(np.broadcast_to(members[:, :, None] > 0, shape))
        found = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), total[part, entry, place], members[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["part", "entry", "place", "total", "members"])

    return sums


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Codebooks begin with the vectors of the ``entries`` smallest ids (null ids last; among rows that
    share an id, by their components). In each round, all parts go to their nearest entry, which then moves to their mean,
    rounded down; an entry without parts stays. Returns a stored table of ``vec_id``, ``label``,
    ``code`` (a byte for each part) and ``error`` (squared distance from the vector to its code's
    entries), and the codebooks as integers ``[part, entry, place]``. Which vectors take no part is
    said in ``integer_vectors``; repeated rows count each time. Without vectors, codebooks are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    ship_package(vectors.sparkSession)
    rows = integer_vectors(vectors, vector_column, vec_id=F.col(id_column).cast("long"), label=F.col(label_column).cast("long"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    begin = np.array([row.vector for row in first], dtype=np.int64)
    if begin.shape[1] % parts:
        raise ValueError(f"vectors of {begin.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = begin.reshape(len(begin), parts, -1).transpose(1, 0, 2).copy()

    rows = rows.withColumn("code", F.lit(bytes(parts)))
    for _ in range(rounds):
        rows = stored(rows.mapInArrow(_assign(codebooks), _ASSIGNED), "vector-codes")
        moved = rows.mapInArrow(_sums(codebooks.shape), _SUMS).groupBy("part", "entry", "place")
        for row in moved.agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
            codebooks[row.part, row.entry, row.place] = row.total // row.members
    codes = rows.mapInArrow(_assign(codebooks), _ASSIGNED).select("vec_id", "label", "code", "error")
    return stored(codes, "vector-codes"), codebooks


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(small_side(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
