"""Nearest vectors by vantage-point trees, one for each shard of the vectors.

A tree node keeps a vantage point and how near and how far the vectors of its two halves lie
from it. By the triangle inequality no vector of a half can be nearer to a query than the gap
between the query's own distance and that range. A half is skipped when ``relax`` times the gap
exceeds the distance of the query's k-th neighbour so far: 1 gives exact results, more gives
faster ones that may miss neighbours.

Vectors are dealt to shards by id and queries to blocks; each shard meets each block in a cell
of its own, so no task holds more than one of each, whatever the size of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 32768
LEAF_ROWS = 64
#: Queries compared with a leaf at once.
SLICE_ROWS = 1024
#: Far above the rounding errors of a distance, far below any difference that matters.
SLACK = 1e-9
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """The vectors ``rows`` of a shard; without halves a leaf."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    halves: tuple[Node, Node] | None = None
    ranges: tuple[tuple[float, float], tuple[float, float]] | None = None


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Halve the vectors by their distance to the one that lies farthest from their mean."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    own = points[rows]
    vantage = own[np.argmax(distances(own, own.mean(axis=0)))]
    away = distances(own, vantage)
    order = np.argsort(away, kind="stable")
    inner, outer = np.array_split(order, 2)
    return Node(
        rows,
        vantage,
        (build_tree(points, rows[inner]), build_tree(points, rows[outer])),
        ((away[inner[0]], away[inner[-1]]), (away[outer[0]], away[outer[-1]])),
    )


class Search:
    """The ``k`` nearest vectors of one shard for each query of a block, nearest first."""

    def __init__(self, points, ids, queries, query_ids, k: int, relax: float):
        self.points, self.ids, self.queries, self.query_ids = points, ids, queries, query_ids
        self.k, self.relax = k, relax
        self.norms = np.square(points).sum(axis=1)
        self.score = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(build_tree(points, np.arange(len(points))), np.arange(len(queries)))

    def visit(self, node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.halves is None:
            for at in range(0, len(who), SLICE_ROWS):
                self.compare(node.rows, who[at : at + SLICE_ROWS])
            return
        away = distances(self.queries[who], node.vantage)
        (_, near_end), (far_start, _) = node.ranges
        inside = away < (near_end + far_start) / 2
        for half, own in zip(node.halves, (inside, ~inside), strict=True):
            self.visit(half, who[own])
        for half, own, (start, end) in zip(node.halves, (~inside, inside), node.ranges, strict=True):
            gap = np.maximum(start - away, away - end) - SLACK * (away + end)
            self.visit(half, who[own & (self.relax * gap <= self.score[who, -1])])

    def compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        """Quick distances by products rule out most pairs; the others are measured exactly."""
        queries, last = self.queries[who], self.score[who, -1]
        own = np.square(queries).sum(axis=1)
        scale = own[:, None] + self.norms[rows]
        squared = scale - 2 * (queries @ self.points[rows].T)
        close = (squared - SLACK * scale <= np.square(last)[:, None]) & (self.query_ids[who][:, None] != self.ids[rows])
        some = np.flatnonzero(close.any(axis=1))
        q, r = np.nonzero(close[some])
        score = np.full((len(some), len(rows)), np.inf)
        score[q, r] = distances(queries[some[q]], self.points[rows[r]])
        found = np.where(np.isfinite(score), self.ids[rows], np.iinfo(np.int64).max)
        score = np.hstack([self.score[who[some]], score])
        found = np.hstack([self.found[who[some]], found])
        first = np.lexsort((found, score), axis=1)[:, : self.k]
        self.score[who[some]] = np.take_along_axis(score, first, axis=1)
        self.found[who[some]] = np.take_along_axis(found, first, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in ascending order and their vectors; of several, the smallest vector."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
    return ids[order], vectors[order]


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the vectors that have a direction: not null, all components finite, not all zero."""
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _dealt(vectors: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Rows with their own part, once for each part of the other side."""
    return vectors.select(
        "id", "vector", F.size("vector").alias("width"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id, rank, vec_id, score``, nearest first and ties by smaller id. A query's own id is
    no neighbour of it. Rows with a null id and vectors that are null, zero or hold a null or
    non-finite component take no part; an id that comes several times counts once, with its
    smallest vector. Vectors only meet those of their own length. With fewer than ``k``
    neighbours all are returned, from empty tables none.
    """
    vectors, queries = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    cell = ["width", "shard", "block"]

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        if not points.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        (ids, own), (query_ids, wanted) = _matrix(points), _matrix(asked)
        result = Search(own, ids, wanted, query_ids, k, relax)
        there = np.isfinite(result.score)
        return pa.table({"query_id": np.broadcast_to(query_ids[:, None], there.shape)[there],
                         "vec_id": result.found[there], "score": result.score[there]})

    dealt = _dealt(vectors, "shard", shards, "block", blocks).groupBy(*cell)
    asked = _dealt(queries, "block", blocks, "shard", shards).groupBy(*cell)
    found = dealt.cogroup(asked).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
