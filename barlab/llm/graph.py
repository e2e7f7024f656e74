"""Tables written between jobs, array sums over all tasks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.session import new_run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the session's shared checkpoint folder and read it back.

    Cuts the lineage: an executor lost later costs no more than the tasks it was running.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """A stored table as one side of a join: broadcast if it has at most ``most_rows`` short rows, else shuffled."""
    return F.broadcast(frame) if frame.count() <= most_rows else frame


def summed(frame: DataFrame, shape: tuple[int, ...], add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """An array of integers to which ``add`` adds what it counts in each batch of ``frame``.

    Each task has an array of its own, and their sum is returned. The shape bounds what a task keeps and what the driver gets. The array is cut into strips, so
    that partial sums meet in many tasks.
    """
    size, strip = int(np.prod(shape)), 1 << 16

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            add(batch, counts)
        total = counts.ravel()
        strips = [total[at : at + strip].tobytes() for at in range(0, size, strip)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(strips)), pa.int32()), pa.array(strips)], names=["strip", "sums"])

    def whole(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype=np.int64) for x in table.column("sums").to_pylist())
        return pa.table({"strip": table.column("strip")[:1], "sums": [total.tobytes()]})

    parts = frame.coalesce(frame.sparkSession.sparkContext.defaultParallelism)
    parts = parts.mapInArrow(partial, "strip int, sums binary").groupBy("strip").applyInArrow(whole, "strip int, sums binary")
    found = dict(parts.collect())
    if not found:
        return np.zeros(shape, dtype=np.int64)
    return np.concatenate([np.frombuffer(found[k], dtype=np.int64) for k in sorted(found)]).reshape(shape)


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; a component is named by its least node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which need a number of
    rounds that grows with the logarithm of the longest path. A node with very many edges is
    reduced by partial aggregates and joined, never gathered. Null ends and loops are left out.
    """
    edges = edges.select("u", "v").where("u is not null and v is not null and u <> v")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "components")
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
