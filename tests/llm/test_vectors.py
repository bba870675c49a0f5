"""Nearest vectors and vector codes against plain searches over small invented vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vorpark.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string, id long"


def some_vectors(n: int = 300, width: int = 16) -> list[tuple]:
    """Clusters of vectors; a third are one and the same, and some can't be used."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        own = centres[i % 6] + rng.normal(scale=0.3, size=width) if i % 3 else centres[0]
        rows.append((i * 7, [float(x) for x in own.astype(np.float32)], i % 4 or None))
    odd = [None, [None] * width, [math.nan] + [1.0] * (width - 1), [math.inf] * width]
    rows += [(10_000 + i * 70, vector, 1) for i, vector in enumerate(odd)]
    return [(*row, 1, "x", 2) for row in rows]


def nearest_of(rows: list[tuple], queries: set[int], k: int) -> dict[int, list]:
    own = {i: np.array(v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {
        q: sorted((math.dist(own[q], v), i) for i, v in own.items() if i != q and len(v) == len(own[q]))[:k]
        for q in queries & own.keys()
    }


@pytest.mark.parametrize("shard_rows, block_rows, leaf_rows", [(8192, 8192, 64), (60, 20, 4)])
def test_exact_search(spark, monkeypatch, shard_rows, block_rows, leaf_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rows = some_vectors()
    rows += [(5000, [0.0] * 16, 1, 1, "x", 2), (5001, [1.0, 2.0], 1, 1, "x", 2), (5002, [1.0, 3.0], 1, 1, "x", 2), rows[10]]
    vectors = spark.createDataFrame([*rows, (None, rows[0][1], 1, 1, "x", 2)], SCHEMA)
    got: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 5 = 0 or vec_id > 4000"), k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    want = nearest_of(rows, {r[0] for r in rows if r[0] % 5 == 0 or r[0] > 4000}, 7)
    assert got.keys() == want.keys()
    for query, own in want.items():
        found = sorted(got[query])
        assert [r[0] for r in found] == list(range(1, len(own) + 1))
        assert [r[2] for r in found] == [i for _, i in own]
        assert np.allclose([r[1] for r in found], [d for d, _ in own], rtol=1e-12, atol=0)


def test_relaxed_search_finds_most(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    rows = some_vectors(1200)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(vectors, vectors.where("vec_id % 35 = 0"), k=5, relax=2.0).collect()
    want = nearest_of(rows, {r[0] for r in rows if r[0] % 35 == 0}, 5)
    near = {(q, i) for q, own in want.items() for _, i in own}
    assert len(got) == len(near)
    assert len({(r.query_id, r.vec_id) for r in got} & near) > 0.9 * len(near)


def test_search_without_rows(spark):
    vectors = spark.createDataFrame(some_vectors(10), SCHEMA)
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest(vectors, vectors.limit(0)).count() == 0


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, str]:
    """K-means with every part compared with every entry in every round."""
    rows = sorted(r for r in rows if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    numbers = np.array([[math.floor(4096 * x) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squared = ((numbers[:, :, None] - books) ** 2).sum(axis=3)
        codes = squared.argmin(axis=2)
        for p in range(parts if step < rounds else 0):
            for e in set(codes[:, p]):
                own = numbers[codes[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    errors = squared.min(axis=2).sum(axis=1)
    labels: dict = {}
    for r, error in zip(rows, errors, strict=True):
        labels[r[2]] = labels.get(r[2], 0) + int(error)
    text = ",".join(str(x) for x in books.ravel())
    result = [(r[0], "".join(f"{e:02x}" for e in c), int(x), labels[r[2]]) for r, c, x in zip(rows, codes, errors, strict=True)]
    return result, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n, entries, rounds", [(300, 16, 6), (300, 5, 9), (9, 16, 6), (300, 1, 2)])
def test_codes(spark, n, entries, rounds):
    rows = some_vectors(n)
    rows += [(5000, [0.0] * 16, None, 1, "x", 2), (5001, [], None, 1, "x", 2), rows[4], (None, rows[0][1], 1, 1, "x", 2)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.compress(vectors, entries=entries, rounds=rounds).collect()
    want, books = plain_codes(rows, 8, entries, rounds)
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted(want)
    assert {r.codebooks_sha256 for r in got} == {books}


def test_bounds_save_comparisons():
    rng = np.random.default_rng(2)
    parts = (rng.normal(size=(5000, 4)) * 300 + rng.integers(0, 8, 5000)[:, None] * 2000).astype(np.int64)
    history = np.array([[[i * 2000 + step] * 4 for i in range(8)] for step in (100, 50, 20)])
    state = vector_codes.measure(parts, history[0], 0)
    for now in (1, 2):
        state, compared = vector_codes.reassign(parts, state, history, now)
        assert (state["entry"] == vector_codes.distances(parts, history[now]).argmin(axis=1)).all()
        assert compared < 50


def test_codes_of_odd_tables(spark):
    vectors = spark.createDataFrame(some_vectors(10), SCHEMA)
    assert vector_codes.compress(vectors.limit(0)).count() == 0
    for odd in ([1.0] * 8, [1e6] * 16):
        with pytest.raises(ValueError, match="component"):
            vector_codes.compress(vectors.union(spark.createDataFrame([(1, odd, 1, 1, "x", 2)], SCHEMA)))
