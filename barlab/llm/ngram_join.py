"""Documents whose sets of word n-grams overlap: a similarity join on Jaccard.

Each document is a set of hashed word n-grams. Documents with one and the same set form a class,
and only one of them takes part in what follows. The join then works in three steps.

1. Min-hash bands put classes that may be similar into one cluster. The number of bands follows
   from the threshold, so that a pair that reaches it is missed with a chance below ``MISSED``.
   Sharing a passage alone rarely brings two documents together.
2. In a cluster, the n-grams are hashed into ``GROUPS`` groups. The counts per group are a point,
   and the points are packed into the leaves of an R-tree. The sum of the smaller counts bounds the
   overlap of two points from above, and that of two leaves by their upper corners.
3. Pairs that the bound leaves are compared by their whole sets.

One R-tree over all documents would not do: for long random texts the counts in a group differ by
less than the threshold allows, so a tree prunes by size only and the search grows with the square
of the number of documents. The bands keep each tree small.

A cluster whose sets are too large for one task is cut into slices, and each pair of slices is a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.graph import connected_components, stored
from barlab.llm.words import find_words, mix, span_hashes, text_blocks, whole_windows, window_hashes
from barlab.session import ship_package

MISSED = 1e-9
BAND_ROWS = 4
GROUPS = 64
LEAF = 64
#: One task compares two slices of at most about so many n-grams and so many sets.
SLICE_GRAMS = 1 << 20
SLICE_SETS = 4096


def n_bands(threshold: float) -> int:
    """Bands needed to find a pair of similarity ``threshold`` with a chance of 1 - MISSED."""
    return ceil(log(MISSED) / log(1 - min(threshold, 0.999) ** BAND_ROWS))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, in order of the column.

    A text of fewer than ``size`` words is one n-gram, its whole word sequence; without words the set is empty.
    """
    for block in text_blocks(column):
        words = find_words(block)
        hashes = span_hashes(block.data, words.starts, words.ends, lower=True)
        grams = window_hashes(hashes, size)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= size:
                yield _distinct(grams[a : b - size + 1])
            elif b > a:
                yield window_hashes(hashes[a:b], int(b - a)) ^ np.uint64(b - a)
            else:
                yield np.zeros(0, dtype=np.uint64)


class MinHash:
    """Band keys of sets; two sets share a band's key if its ``BAND_ROWS`` min-hashes agree."""

    def __init__(self, bands: int) -> None:
        random = np.random.default_rng(7)
        self.bands = bands
        self.odd = random.integers(0, 2**32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
        self.flip = random.integers(0, 2**32, bands * BAND_ROWS, dtype=np.uint32)

    def least(self, grams: np.ndarray) -> np.ndarray:
        """The least value of each hash function over one set."""
        small = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.odd), 2**32 - 1, dtype=np.uint32)
        for at in range(0, len(small), 1024):
            part = small[at : at + 1024, None] ^ self.flip
            part *= self.odd
            np.minimum(least, part.min(axis=0), out=least)
        return least

    def keys(self, least: list[np.ndarray]) -> np.ndarray:
        """Sets by bands, from what ``least`` gave for each set."""
        rows = np.array(least, dtype=np.uint64).reshape(-1, self.bands, BAND_ROWS)
        key = np.arange(self.bands, dtype=np.uint64) + np.zeros((len(rows), 1), dtype=np.uint64)
        for k in range(BAND_ROWS):
            key = mix(key * np.uint64(0x100000001B3) + rows[:, :, k])
        return key


def _sketches(size: int, bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands)
        for batch in batches:
            counts, low, high, least = [], [], [], []
            for grams in gram_sets(batch.column(1), size):
                counts.append(len(grams))
                low.append(np.bitwise_xor.reduce(grams * (grams >> np.uint64(31) | np.uint64(1))))
                high.append(grams.sum())
                least.append(minhash.least(grams))
            keys = minhash.keys(least).view(np.int64)
            first = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(first, keys.ravel()),
                ],
                names=["id", "n_shingles", "low", "high", "bands"],
            )

    return sketch


def _grams(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for grams in gram_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "grams"])

    return read


class CountTree:
    """R-tree leaves over the group counts of some sets, packed in order of size."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.argsort(self.sizes, kind="stable")
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        group = (np.concatenate(sets) % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS)
        self.counts = counts.reshape(-1, GROUPS)
        self.leaves = [self.order[k : k + LEAF] for k in range(0, len(sets), LEAF)]
        self.corners = np.array([self.counts[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf[0]] for leaf in self.leaves])

    def search(self, other: CountTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (points here, points there) whose bound on the overlap still allows a link."""
        for k, leaf in enumerate(self.leaves):
            bound = np.minimum(self.corners[k], other.corners).sum(axis=1)
            near = np.flatnonzero((100 + percent) * bound >= percent * (self.least[k] + other.least))
            for there in (other.leaves[j] for j in near):
                bound = np.zeros((len(leaf), len(there)), dtype=np.int64)
                for g in range(GROUPS):
                    bound += np.minimum.outer(self.counts[leaf, g], other.counts[there, g])
                need = percent * np.add.outer(self.sizes[leaf], other.sizes[there])
                rows, columns = np.nonzero((100 + percent) * bound >= need)
                yield leaf[rows], there[columns]


def linked(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of links: 100 * size of the intersection >= ``percent`` * size of the union."""
    here, there = CountTree(sets), CountTree(others)
    links = np.zeros((len(sets), len(others)), dtype=bool)
    together = np.concatenate([*sets, *others])
    owner = np.repeat(np.arange(len(sets) + len(others)), np.concatenate((here.sizes, there.sizes)))
    _, column, times = np.unique(together, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    first = np.searchsorted(owner, np.arange(len(sets) + len(others) + 1))
    for a, b in here.search(there, percent):
        if not len(a):
            continue
        if len(a) <= 4:
            both = np.array([len(np.intersect1d(sets[i], others[j], assume_unique=True)) for i, j in zip(a, b, strict=True)])
        else:
            both = _overlaps(owner, column, first, a, b + len(sets))
        links[a, b] = (100 + percent) * both >= percent * (here.sizes[a] + there.sizes[b])
    return links


def _overlaps(owner: np.ndarray, column: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets a[i] and b[i], by products of 0/1 matrices."""
    left, right = np.unique(a), np.unique(b)
    both = np.zeros((len(left), len(right)), dtype=np.float64)
    members = [np.concatenate([column[first[i] : first[i + 1]] for i in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), first[side + 1] - first[side]) for side in (left, right)]
    used = np.intersect1d(*members)
    for at in range(0, len(used), 4096):
        part = used[at : at + 4096]
        dense = []
        for side, ids, row in zip((left, right), members, rows, strict=True):
            place = np.minimum(np.searchsorted(part, ids), len(part) - 1)
            found = part[place] == ids
            matrix = np.zeros((len(side), len(part)), dtype=np.float32)
            matrix[row[found], place[found]] = 1
            dense.append(matrix)
        both += dense[0] @ dense[1].T
    return both[np.searchsorted(left, a), np.searchsorted(right, b)].astype(np.int64)


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("grams").to_pylist()]
        side = table.column("slice").to_numpy()
        within = table.column("left")[0].as_py() == table.column("right")[0].as_py()
        here, there = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        if not within and side.min() == side.max():
            return _RESULT.empty_table()
        links = linked([sets[i] for i in here], [sets[i] for i in there], percent)
        if within:
            np.fill_diagonal(links, False)
        n_links = np.zeros(len(ids), dtype=np.int64)
        n_links[here] += links @ copies[there]
        if not within:
            n_links[there] += copies[here] @ links
        return pa.table({"id": ids, "root": ids[_roots(len(ids), here, there, links)], "n_links": n_links})

    return compare


def _roots(count: int, here: np.ndarray, there: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each set the first one that links lead to."""
    a, b = np.nonzero(links)
    a, b = here[a], there[b]
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


_RESULT = pa.schema([("id", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())])


def similar_documents(
    documents: DataFrame, percent: int = 80, size: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document with an id: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the least id that links lead to, its own included) and ``n_links`` (documents
    linked to it directly). A null or blank text has an empty set and no links. Rows without an id
    are left out; ids are expected to be unique, and rows that share one get a result each. Other
    columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    sketch = texts.mapInArrow(
        _sketches(size, n_bands(percent / 100)), "id long, n_shingles long, low long, high long, bands array<long>"
    )
    sketch = stored(sketch, "sketches")
    same = ["n_shingles", "low", "high"]
    classes = sketch.where("n_shingles > 0").groupBy(same)
    classes = classes.agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")

    keys = classes.select("rep", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.min("rep").alias("u"), F.max("rep").alias("other")).where("u < other")
    clusters = stored(connected_components(keys.join(crowded, "band").select("u", F.col("rep").alias("v"))), "clusters")

    members = clusters.join(classes.select(F.col("rep").alias("node"), "copies", *same), "node")
    volume = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / SLICE_GRAMS), F.ceil(F.count("*") / SLICE_SETS)).cast("int").alias("slices")
    )
    members = members.join(volume, "component").select(
        F.col("node").alias("id"), "component", "copies", "slices", F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice")
    )
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    members = members.select(
        "id", "component", "copies", "slice", F.least("slice", "other").alias("left"), F.greatest("slice", "other").alias("right")
    )
    chosen = texts.join(clusters.select(F.col("node").alias("id")), "id").mapInArrow(_grams(size), "id long, grams binary")
    links = (
        members.join(chosen, "id")
        .groupBy("component", "left", "right")
        .applyInArrow(_compare(percent), "id long, root long, n_links long")
    )
    links = stored(links, "links")

    joined = connected_components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    named = (
        classes.join(joined, classes["rep"] == joined["node"], "left")
        .join(counts, classes["rep"] == counts["id"], "left")
        .select(
            *same,
            F.coalesce("component", "rep").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sketch.join(named, same, "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def run_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, linked at a Jaccard similarity of 0.85 over four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85, size=4)
