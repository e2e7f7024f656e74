"""Vector search and vector codes against plain searches over all vectors, on made-up vectors."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from barlab.llm import nearest_vectors, vector_codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, distance string, code string"


def made_up_rows():
    """Three loose groups of vectors, copies and near copies, equal scores, and rows that take no part."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(3, 16)) / 3
    rows = [(k, (centres[k % 3] + random.normal(size=16) / 8).tolist(), k % 3 or None) for k in range(300)]
    rows += [(400 + k, rows[7][1], 7) for k in range(40)]
    rows += [(500 + k, [0.25] * 15 + [k / 1024], 8) for k in range(30)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [0.5] * 3]
    rows += [(600 + k, v, None) for k, v in enumerate(odd)]
    return [(i, v, label, "x", None) for i, v, label in rows]


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


def whole_vectors():
    kept = [(i, v, label) for i, v, label, *_ in made_up_rows() if v and len(v) == 16 and all(x is not None and isfinite(x) for x in v)]
    return {i: (np.array([floor(256 * float(np.float32(x))) for x in v]), label) for i, v, label in kept}


@pytest.mark.parametrize("ring", [16, 1 << 14])
def test_nearest_vectors_match_a_search_over_all(embeddings, monkeypatch, ring):
    monkeypatch.setattr(nearest_vectors, "RING", ring)
    monkeypatch.setattr(nearest_vectors, "QUERIES", ring)
    found = nearest_vectors.nearest_vectors(embeddings, F.col("vec_id") % 7 == 0, k=5)
    whole = whole_vectors()
    expected = set()
    for q in (i for i in whole if i % 7 == 0):
        ranked = sorted((-int(whole[q][0] @ v), i) for i, (v, _) in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_rings_that_the_triangle_inequality_rules_out_are_not_searched(spark, monkeypatch):
    # made-up vectors in two far groups, each query with close neighbours in its own
    rows = [(k, [(-1.0) ** k, 0.001 * (k % 20), 0.002 * (k % 17)]) for k in range(400)]
    monkeypatch.setattr(nearest_vectors, "RING", 50)
    searched, search = [], nearest_vectors._search

    def counted(queries, index, *rest):
        searched.append((queries.count(), index.select("pivot", "shelf").distinct().count()))
        return search(queries, index, *rest)

    monkeypatch.setattr(nearest_vectors, "_search", counted)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    nearest_vectors.nearest_vectors(frame, F.col("vec_id") < 40).collect()
    (first, rings), (further, _) = searched
    assert first == 40 and 0 < further <= 40 * rings / 2


def test_few_repeated_and_missing_vectors(spark, embeddings):
    few = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (2, [1.0]), (None, [9.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(few, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 65536), (1, 2, 2, 65536), (2, 1, 1, 65536)]
    none = embeddings.where("vec_id < 0")
    assert nearest_vectors.nearest_vectors(none, F.lit(True)).count() == 0
    assert nearest_vectors.nearest_vectors(embeddings, F.lit(None).cast("boolean")).count() == 0
    codes, books = vector_codes.compress_vectors(none)
    assert codes.count() == 0 and books.size == 0


def test_integers_beyond_64_bits_of_a_sum_are_refused(spark):
    frame = spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="vector components must lie within"):
        vectors.integer_vectors(frame, "embedding", vec_id=F.col("vec_id"))


def codes_by_full_search(whole, parts, entries, rounds):
    ids = sorted(whole)
    cut = np.array([whole[i][0] for i in ids]).reshape(len(ids), parts, -1)
    books = cut[:entries].copy()

    def nearest():
        return ((cut[:, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        code = nearest().argmin(axis=1)
        for p in range(parts):
            for e in range(len(books)):
                members = cut[code[:, p] == e, p]
                if len(members):
                    books[e, p] = members.sum(axis=0) // len(members)
    distance = nearest()
    return dict(zip(ids, zip(map(bytes, distance.argmin(axis=1).astype(np.uint8)), distance.min(axis=1).sum(axis=1), strict=True), strict=True)), books


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 64, 2), (16, 20, 5), (1, 256, 1), (2, 3, 0)])
def test_vector_codes_match_a_full_search(embeddings, parts, entries, rounds):
    codes, books = vector_codes.compress_vectors(embeddings, parts, entries, rounds)
    expected, expected_books = codes_by_full_search(whole_vectors(), parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert (books == expected_books.transpose(1, 0, 2)).all()


def test_rings_around_entries_lose_no_nearest_entry():
    random = np.random.default_rng(5)
    parts, entries = random.integers(-9, 9, (500, 2)), random.integers(-9, 9, (40, 2))
    best, least = vector_codes.nearest_entries(parts, entries, random.integers(0, 40, 500))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (best == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_registered_vector_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert oracle.compare(nearest_vectors.run_nearest_vectors(spark, data_dir), data_dir, nearest_vectors.NEAREST_VECTORS_SQL) == []
    rows = vector_codes.run_vector_codes(spark, data_dir).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label_error, []).append(r.error)
    assert rows and all(len(r.code) == 32 for r in rows) and len({r.codebooks_sha256 for r in rows}) == 1
    assert all(total % sum(errors) == 0 for total, errors in by_label.items() if sum(errors))
